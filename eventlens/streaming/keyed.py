"""Streaming jobs whose state has a form of its own: filters, reminders and ranges."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from eventlens.operators.sketches import GrowingFilter
from eventlens.operators.windows import floor_to, to_micros
from eventlens.session import ship_package, use_rocksdb_state
from eventlens.streaming.jobs import folder_writer, start_query
from eventlens.streaming.ordered import with_state


class NewVisitors(StatefulProcessor):
    """Counts the users of one window and shard that its filter has not seen."""

    def __init__(self, size_ms: int):
        self.size_ms = size_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "count long, bits binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        users = GrowingFilter(*self.seen.get()) if self.seen.exists() else GrowingFilter()
        for pdf in rows:
            users.add_new(pdf["user_id"].to_numpy())
        self.seen.update((users.count, users.to_bytes()))
        self.handle.registerTimer(key[0] // 1000 + self.size_ms)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        count = self.seen.get()[0]
        self.seen.clear()
        yield pd.DataFrame({"start_us": [key[0]], "users": [count]})


def visitors_membership_stream(clicks: DataFrame, out_path: str, checkpoint: str, size: str = "1 hour",
                               delay: str = "6 hours", shards: int = 64, available_now: bool = True,
                               state_partitions: int | None = None) -> StreamingQuery:
    """Write each closed window's number of page-viewing users once, remembering
    them in Bloom filters only; read it with :func:`read_visitors`.

    A window's users are dealt over ``shards`` filters, which grow as needed. The
    count never exceeds the exact one and falls short of it by less than 1 %.
    """
    use_rocksdb_state(clicks.sparkSession)
    ship_package(clicks.sparkSession)
    views = (clicks.where(F.col("behavior") == "pv").withColumn("event_time", F.timestamp_seconds("ts"))
             .withWatermark("event_time", delay)
             .select("event_time", "user_id", F.unix_micros(floor_to("event_time", size)).alias("start_us"),
                     F.pmod(F.xxhash64("user_id"), F.lit(shards)).alias("shard")))
    counted = with_state(views.groupBy("start_us", "shard"), NewVisitors(to_micros(size) // 1000),
                         "start_us long, users long", "EventTime")
    save = folder_writer(out_path, ["window_start", "window_end", "uv_estimate"])

    def write(batch: DataFrame, batch_id: int) -> None:
        # The watermark closes all shards of a window in the same batch.
        total = batch.groupBy("start_us").agg(F.sum("users").cast("double").alias("uv_estimate"))
        save(total.select(F.timestamp_micros("start_us").alias("window_start"),
                          F.timestamp_micros(F.col("start_us") + F.lit(to_micros(size))).alias("window_end"), "uv_estimate"), batch_id)

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return start_query(counted.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger,
                       state_partitions=state_partitions)


def read_visitors(spark: SparkSession, out_path: str) -> DataFrame:
    """The counts written by :func:`visitors_membership_stream`."""
    return spark.read.schema("window_start timestamp, window_end timestamp, uv_estimate double").parquet(out_path)


class Reminders(StatefulProcessor):
    """A sensor's reminders, by the time they are due, with the readings behind each."""

    def __init__(self, key: str, after_ms: int):
        self.key, self.after_ms = key, after_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.pending = handle.getMapState("pending", "due_ms long", "readings long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        due = timerValues.getCurrentProcessingTimeInMs() + self.after_ms
        before = self.pending.getValue((due,))
        self.pending.updateValue((due,), (sum(map(len, rows)) + (before[0] if before else 0),))
        self.handle.registerTimer(due)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs()
        readings = self.pending.getValue((due,))[0]
        self.pending.removeKey((due,))
        yield pd.DataFrame({self.key: [key[0]], "due_ms": [due], "fired_ms": [timerValues.getCurrentProcessingTimeInMs()],
                            "reading_count": [readings]})


def reminder_stream(readings: DataFrame, out_path: str, checkpoint: str, after: str = "10 seconds",
                    once: bool = False, state_partitions: int | None = None) -> StreamingQuery:
    """Append a reminder for a sensor ``after`` its readings came in, by the job's clock.

    Readings taken in together share one. Reminders that are pending when the
    job stops fire after its restart. With ``once`` the job ends when the readings
    that are there have been taken in, whatever is pending then.
    """
    use_rocksdb_state(readings.sparkSession)
    ship_package(readings.sparkSession)
    fired = with_state(readings.select("sensor_id").groupBy("sensor_id"), Reminders("sensor_id", to_micros(after) // 1000),
                       "sensor_id string, due_ms long, fired_ms long, reading_count long", "ProcessingTime")
    rows = fired.select("sensor_id", F.timestamp_millis("due_ms").alias("timer_ts"),
                        F.timestamp_millis("fired_ms").alias("fired_ts"), "reading_count")
    # A job with a clock never runs out of work, so "all that is available" would not end.
    trigger = {"once": True} if once else {"processingTime": "1 second"}
    return start_query(rows.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, out_path,
                       state_partitions)


def join_ranges(ranges: list[list[int]], offsets: np.ndarray) -> list[list[int]]:
    """Sorted ``[first, last]`` ranges of whole numbers with further numbers added."""
    points = sorted([*map(tuple, ranges), *((o, o) for o in offsets.tolist())])
    joined: list[list[int]] = []
    for first, last in points:
        if joined and first <= joined[-1][1] + 1:
            joined[-1][1] = max(joined[-1][1], last)
        else:
            joined.append([first, last])
    return joined


class Undelivered(StatefulProcessor):
    """Lets a record through once, remembering the ranges of offsets delivered."""

    def init(self, handle) -> None:
        self.delivered = handle.getValueState("delivered", "ranges string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        ranges = json.loads(self.delivered.get()[0]) if self.delivered.exists() else []
        for pdf in rows:
            pdf = pdf.drop_duplicates("record_offset")
            offsets = pdf["record_offset"].to_numpy()
            if ranges:
                firsts, lasts = np.array(ranges).T
                at = np.searchsorted(firsts, offsets, "right") - 1
                new = (at < 0) | (offsets > lasts[at])
                pdf, offsets = pdf[new], offsets[new]
            if len(pdf):
                ranges = join_ranges(ranges, offsets)
                yield pdf[["record_key", "record_value"]]
        self.delivered.update((json.dumps(ranges),))


def topic_relay_stream(records: DataFrame, source: str, target: str, write: Callable[[DataFrame, int], None],
                       checkpoint: str, available_now: bool = True, block: int = 1 << 16,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Copy the records of one topic to another, each once, from where the checkpoint left off.

    ``write(batch, batch_id)`` delivers a batch of ``topic, record_key,
    record_value`` rows, to a bus (``sources.topics.write_to_topic``) or a folder
    (``jobs.folder_writer``); an interrupted batch is delivered again.
    Redeliveries are told at any distance by the ranges of offsets delivered so
    far: one range for every ``block`` offsets of a partition, once they are all in.
    """
    if source == target:
        raise ValueError(f"refusing to relay topic {source!r} into itself")
    use_rocksdb_state(records.sparkSession)
    ship_package(records.sparkSession)
    rows = records.where(F.col("topic") == source).select(
        "topic_partition", F.floor(F.col("record_offset") / F.lit(block)).alias("block"), "record_offset", "record_key", "record_value")
    once = with_state(rows.groupBy("topic_partition", "block"), Undelivered(), "record_key binary, record_value binary", "None")
    relayed = once.where(F.col("record_value").isNotNull()).select(F.lit(target).alias("topic"), "record_key", "record_value")
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return start_query(relayed.writeStream.foreachBatch(write), checkpoint, trigger, state_partitions=state_partitions)
