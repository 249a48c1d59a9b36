"""Event-time handling: watermarks, late rows and window corrections.

These jobs replay a stored log in arrival order and answer what a stream with
a given watermark delay would have done: which rows it would have called late,
which windows it would have fired and with which counts. Keyed events come
from the ``key seconds`` text feeds (arrival order ``line_id``); readings use
arrival order ``(ingest_ts, reading_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.routing import split_routes
from eventlens.operators.scan import prefix_scan
from eventlens.operators.watermark import row_late, watermark_of, window_closed, with_watermark_before
from eventlens.operators.windows import add_time, floor_to, long_lit, to_micros, tumbling_aggregate
from eventlens.session import materialize
from eventlens.sources.lines import keyed_events, keyed_line_source
from eventlens.sources.tables import read_table

WINDOW = "5 seconds"


def watermark_audit(spark: SparkSession, folder: str, delay="10 seconds") -> DataFrame:
    """For every reading, the fleet-wide watermark in force when it arrived."""
    table = read_table(spark, folder, "sensor_readings", "reading_id", "ts", "ingest_ts")
    marked = with_watermark_before(table, "ts", ["ingest_ts", "reading_id"], delay)
    return marked.select("reading_id", "ts", "watermark")


def late_data_report(spark: SparkSession, folder: str, delay="5 seconds") -> DataFrame:
    """Per hour of event time: readings, late readings and the greatest arrival lag."""
    table = read_table(spark, folder, "sensor_readings", "reading_id", "ts", "ingest_ts")
    marked = with_watermark_before(table, "ts", ["ingest_ts", "reading_id"], delay)
    lag_us = F.unix_micros("ingest_ts") - F.unix_micros("ts")
    lag_ms = (lag_us - F.pmod(lag_us, long_lit(1000))) / long_lit(1000)
    out = tumbling_aggregate(
        marked.select("ts", row_late(F.col("ts"), F.col("watermark")).alias("late"),
                      lag_ms.cast("long").alias("lag_ms")),
        [], "ts", "1 hour",
        [F.count(F.lit(1)).alias("reading_count"), F.count_if("late").alias("late_count"),
         F.max("lag_ms").alias("max_lag_ms")], end=None)
    return out


def merged_watermark(events: DataFrame, feeds: tuple[str, str], delay, before: dict[str, int] | None = None) -> DataFrame:
    """Add the ``watermark`` before each event of two merged feeds, in order of
    ``line_id``: the lower of the feeds' own marks, null until both have
    delivered a row. ``before`` holds marks from earlier rows, in microseconds."""
    scanned = prefix_scan(events, [], ["line_id"], [
        (f"_high_{i}", "max", F.when(F.col("feed") == feed, F.col("ts"))) for i, feed in enumerate(feeds)], inclusive=False)
    highs = [F.greatest(f"_high_{i}", F.timestamp_micros(F.lit((before or {}).get(feed)).cast("long"))) for i, feed in enumerate(feeds)]
    wm = F.when(highs[0].isNotNull() & highs[1].isNotNull(), F.least(*(watermark_of(high, delay) for high in highs)))
    return scanned.select(*events.columns, wm.alias("watermark"))


def union_watermark(spark: SparkSession, folder: str, feeds=("keyed_a", "keyed_b"),
                    delay="0 seconds") -> DataFrame:
    """The watermark of two merged feeds: the lower of the two feeds' own marks,
    null until both have delivered a row."""
    events = keyed_line_source(spark, folder).where(F.col("feed").isin(list(feeds)))
    return merged_watermark(events, feeds, delay).select("line_id", "feed", "event_key", "ts", "watermark")


def _keyed_with_watermark(spark, folder, delay, feed="keyed_a", size=WINDOW) -> DataFrame:
    events = keyed_events(spark, folder, feed)
    marked = with_watermark_before(events, "ts", ["line_id"], delay)
    return (marked.withColumn("window_start", floor_to("ts", size))
            .withColumn("window_end", add_time("window_start", size)))


def event_time_window_count(spark: SparkSession, folder: str, delay="5 seconds",
                            size=WINDOW) -> DataFrame:
    """Events per key and window; rows whose window had closed are dropped."""
    marked = _keyed_with_watermark(spark, folder, delay, size=size)
    kept = marked.where(~window_closed(F.col("window_end"), F.col("watermark")))
    return (kept.groupBy("event_key", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("row_count")))


def late_window_routing(spark: SparkSession, folder: str, delay="0 seconds",
                        size=WINDOW) -> DataFrame:
    """Counts of on-time rows per key and window (route ``count``) and every
    row whose window had closed (route ``late``). The marked rows are written
    once and feed both."""
    marked = materialize(_keyed_with_watermark(spark, folder, delay, size=size))
    closed = window_closed(F.col("window_end"), F.col("watermark"))
    routed = split_routes(marked, [("count", ~closed), ("late", closed)])
    counts = (routed.where(F.col("route") == "count")
              .groupBy("route", "event_key", "window_start", "window_end")
              .agg(F.count(F.lit(1)).alias("row_count"))
              .withColumn("line_id", F.lit(None).cast("bigint")))
    late = (routed.where(F.col("route") == "late")
            .select("route", "event_key", "window_start", "window_end",
                    F.lit(None).cast("bigint").alias("row_count"), "line_id"))
    return counts.unionByName(late)


def late_row_routing(spark: SparkSession, folder: str, delay="0 seconds") -> DataFrame:
    """Rows whose own time is below the watermark (the late output)."""
    events = keyed_events(spark, folder)
    marked = with_watermark_before(events, "ts", ["line_id"], delay)
    routed = split_routes(marked, [("main", ~row_late(F.col("ts"), F.col("watermark"))),
                                   ("late", row_late(F.col("ts"), F.col("watermark")))])
    return routed.where(F.col("route") == "late").select("line_id", "event_key", "ts", "watermark")


def allowed_lateness_updates(spark: SparkSession, folder: str, delay="5 seconds",
                             lateness="5 seconds", size=WINDOW) -> DataFrame:
    """Window counts fired when the watermark passes, then re-fired for each late
    row during the allowed lateness; firings labelled ``first`` or ``update``.

    * A window fires on time after the first arrival whose watermark reaches its
      last instant; that arrival is the first row with ``ts >= end + delay``,
      found by a suffix minimum of arrival ids over event times.
    * A row joining a window whose last instant the watermark had already
      passed fires it again with the count so far.
    * A window that never fired fires at the end of input.
    """
    delay_us = to_micros(delay)
    marked = materialize(_keyed_with_watermark(spark, folder, delay, size=size))
    joined = marked.where(~window_closed(F.col("window_end"), F.col("watermark"), lateness))
    # A (key, window) group holds one key's rows of one short window, bounded
    # by time rather than by the key's size, so a plain window counts it.
    running = Window.partitionBy("event_key", "window_start").orderBy("line_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = joined.withColumn("row_count", F.count(F.lit(1)).over(running))
    late = window_closed(F.col("window_end"), F.col("watermark"))
    # First arrival whose time reaches each window end + delay.
    times = (marked.groupBy(F.unix_micros("ts").alias("time_us"))
             .agg(F.min("line_id").alias("first_id"), F.lit(0).alias("probe")))
    probes = (joined.select((F.unix_micros("window_end") + long_lit(delay_us)).alias("time_us"))
              .distinct().select("time_us", F.lit(None).cast("bigint").alias("first_id"),
                                 F.lit(1).alias("probe")))
    suffix = prefix_scan(times.unionByName(probes).withColumn("neg_time", -F.col("time_us")),
                         [], ["neg_time", "probe"], [("fire_id", "min", F.col("first_id"))])
    fire_at = suffix.where(F.col("probe") == 1).select(
        F.timestamp_micros(F.col("time_us") - long_lit(delay_us)).alias("window_end"), "fire_id")
    per_window = (counted.join(fire_at, "window_end", "left")
                  .groupBy("event_key", "window_start", "window_end")
                  .agg(F.max("fire_id").alias("fire_id"),
                       F.count_if(F.col("line_id") <= F.col("fire_id")).alias("on_time_count"),
                       F.count(F.lit(1)).alias("total"),
                       F.min(F.when(late, F.col("line_id"))).alias("first_late_id")))
    on_time = per_window.where(F.col("fire_id").isNotNull() & (F.col("on_time_count") > 0)).select(
        "event_key", "window_start", "window_end", F.col("on_time_count").alias("row_count"),
        F.lit("first").alias("label"))
    at_end = per_window.where(F.col("fire_id").isNull()).select(
        "event_key", "window_start", "window_end", F.col("total").alias("row_count"),
        F.lit("first").alias("label"))
    late_firings = (counted.where(late)
                    .join(per_window.select("event_key", "window_start", "on_time_count", "first_late_id"),
                          ["event_key", "window_start"])
                    .select("event_key", "window_start", "window_end", "row_count",
                            F.when((F.col("on_time_count") == 0) & (F.col("line_id") == F.col("first_late_id")),
                                   F.lit("first")).otherwise(F.lit("update")).alias("label")))
    return on_time.unionByName(at_end).unionByName(late_firings).withColumn(
        "row_count", F.col("row_count").cast("long"))


# Reference SQL (DuckDB). Keyed events are the valid lines of feed keyed_a.
_KEYED_A = """
keyed AS (
  SELECT line_id, split_part(line_text, ' ', 1) AS event_key,
         make_timestamp(CAST(split_part(line_text, ' ', 2) AS BIGINT) * 1000000) AS ts
  FROM text_lines
  WHERE feed = 'keyed_a' AND regexp_full_match(line_text, '[^ ]+ [0-9]+')
    AND TRY_CAST(split_part(line_text, ' ', 2) AS BIGINT) BETWEEN 946684800 AND 4102444799),
marked AS (
  SELECT *, max(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL {delay_ms} MILLISECOND AS watermark,
         make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS window_start,
         make_timestamp((epoch_us(ts) // 5000000) * 5000000) + INTERVAL 5 SECOND AS window_end
  FROM keyed)"""

WATERMARK_AUDIT_SQL = """
SELECT reading_id, ts,
       max(ts) OVER (ORDER BY ingest_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 10001 MILLISECOND AS watermark
FROM sensor_readings
"""

LATE_DATA_REPORT_SQL = """
WITH marked AS (
  SELECT ts, ingest_ts,
         max(ts) OVER (ORDER BY ingest_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 5001 MILLISECOND AS watermark
  FROM sensor_readings)
SELECT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start,
       count(*) AS reading_count, count(*) FILTER (WHERE ts < watermark) AS late_count,
       max(floor((epoch_us(ingest_ts) - epoch_us(ts)) / 1000))::BIGINT AS max_lag_ms
FROM marked GROUP BY ALL
"""

UNION_WATERMARK_SQL = """
WITH keyed AS (
  SELECT line_id, feed, split_part(line_text, ' ', 1) AS event_key,
         make_timestamp(CAST(split_part(line_text, ' ', 2) AS BIGINT) * 1000000) AS ts
  FROM text_lines
  WHERE feed IN ('keyed_a', 'keyed_b') AND regexp_full_match(line_text, '[^ ]+ [0-9]+')
    AND TRY_CAST(split_part(line_text, ' ', 2) AS BIGINT) BETWEEN 946684800 AND 4102444799),
marks AS (
  SELECT *,
    max(CASE WHEN feed = 'keyed_a' THEN ts END) OVER w - INTERVAL 1 MILLISECOND AS wa,
    max(CASE WHEN feed = 'keyed_b' THEN ts END) OVER w - INTERVAL 1 MILLISECOND AS wb
  FROM keyed WINDOW w AS (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT line_id, feed, event_key, ts, CASE WHEN wa IS NOT NULL AND wb IS NOT NULL THEN least(wa, wb) END AS watermark
FROM marks
"""

EVENT_TIME_WINDOW_COUNT_SQL = "WITH " + _KEYED_A.format(delay_ms=5001) + """
SELECT event_key, window_start, window_end, count(*) AS row_count
FROM marked WHERE NOT coalesce(window_end - INTERVAL 1 MILLISECOND <= watermark, false)
GROUP BY ALL
"""

LATE_WINDOW_ROUTING_SQL = "WITH " + _KEYED_A.format(delay_ms=1) + """
SELECT 'count' AS route, event_key, window_start, window_end, count(*) AS row_count,
       CAST(NULL AS BIGINT) AS line_id
FROM marked WHERE NOT coalesce(window_end - INTERVAL 1 MILLISECOND <= watermark, false)
GROUP BY ALL
UNION ALL
SELECT 'late', event_key, window_start, window_end, NULL, line_id
FROM marked WHERE coalesce(window_end - INTERVAL 1 MILLISECOND <= watermark, false)
"""

LATE_ROW_ROUTING_SQL = "WITH " + _KEYED_A.format(delay_ms=1) + """
SELECT line_id, event_key, ts, watermark FROM marked WHERE ts < watermark
"""
