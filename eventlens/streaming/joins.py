"""Joins of two live streams within a span of event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.session import use_rocksdb_state
from eventlens.streaming.jobs import start_query


def interval_join_stream(clicks: DataFrame, browses: DataFrame, out_path: str, checkpoint: str,
                         lower: str = "10 minutes", disorder: str = "6 hours", available_now: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Append each pair of a click and a browse of the same user up to ``lower``
    before it, both ends included, whichever of the two arrives first.

    Both are streams of ``marketing_events``. Each side is kept until the
    watermark, ``disorder`` behind the latest event of the slower stream, shows
    that no partner can come: the time range of the join tells Spark when.
    """
    use_rocksdb_state(clicks.sparkSession)
    left = (clicks.where(F.col("behavior") == "CLICK")
            .select(F.col("user_id").alias("clicker"), F.col("event_id").alias("click_event_id"),
                    F.col("ts").alias("click_ts")).withWatermark("click_ts", disorder))
    right = (browses.where(F.col("behavior") == "BROWSE")
             .select("user_id", F.col("event_id").alias("browse_event_id"), F.col("ts").alias("browse_ts"))
             .withWatermark("browse_ts", disorder))
    pairs = left.join(right, F.expr(
        f"clicker = user_id AND browse_ts >= click_ts - INTERVAL {lower} AND browse_ts <= click_ts"))
    rows = pairs.select("user_id", "click_event_id", "click_ts", "browse_event_id", "browse_ts")
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return start_query(rows.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, out_path,
                       state_partitions)
