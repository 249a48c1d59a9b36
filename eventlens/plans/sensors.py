"""Sensor monitoring over ``sensor_readings`` (and the control tables).

A reading has ``reading_id`` (unique, increasing with arrival), ``sensor_id``,
event time ``ts``, ``temperature`` (may be null) and arrival clock
``ingest_ts``. Per-sensor order is ``(ts, reading_id)``; arrival order is
``(ingest_ts, reading_id)``. Windows are half-open and aligned to the epoch.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.aggregates import register_mean_from_parts, register_plain_mean, salted_mean
from eventlens.functions.text import plain_decimal, utc_format
from eventlens.operators.changelog import running_count_changelog
from eventlens.operators.ranking import top_n
from eventlens.operators.routing import split_routes
from eventlens.operators.scan import prefix_scan
from eventlens.operators.stateful import keyed_process
from eventlens.operators.windows import add_time, to_micros, tumbling_aggregate
from eventlens.session import materialize
from eventlens.sources.tables import read_table

READING_COLUMNS = ["reading_id", "sensor_id", "ts", "temperature", "ingest_ts"]


def readings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings", *(columns or READING_COLUMNS))


# --- one row in, one row out -------------------------------------------------

def map_project(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading reduced to its id, sensor and temperature."""
    return readings(spark, folder, "reading_id", "sensor_id", "temperature")


def filter_rows(spark: SparkSession, folder: str, above: float = 0.0) -> DataFrame:
    """Readings warmer than ``above`` degrees (null and equal values drop out)."""
    return readings(spark, folder).where(F.col("temperature") > F.lit(above))


def table_select_filter(spark: SparkSession, folder: str, sensor: str = "sensor_1") -> DataFrame:
    """The readings as a table: rename the sensor column, keep one sensor, project."""
    table = readings(spark, folder, "reading_id", "sensor_id", "temperature")
    return (table.withColumnsRenamed({"sensor_id": "id"})
            .where(F.col("id") == F.lit(sensor))
            .select("reading_id", "id", "temperature"))


def time_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with ``event_ts`` declared as event time and a processing-time ``pt``."""
    table = readings(spark, folder, "reading_id", "sensor_id", "temperature", "ts")
    return (table.withColumnRenamed("ts", "event_ts")
            .withWatermark("event_ts", "0 seconds")
            .select("reading_id", "sensor_id", "temperature", "event_ts",
                    F.current_timestamp().alias("pt")))


def reading_line(sensor_id="sensor_id", ts="ts", temperature="temperature"):
    """``SensorReading(<id>,<epoch ms>,<temperature>)``, ``null`` for no temperature."""
    return F.concat(F.lit("SensorReading("), F.col(sensor_id), F.lit(","),
                    F.unix_millis(ts).cast("string"), F.lit(","),
                    F.coalesce(plain_decimal(temperature), F.lit("null")), F.lit(")"))


def result_sink(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Each reading as one line of text; with ``out_path`` the lines are also
    written there as text files."""
    lines = readings(spark, folder).select("reading_id", reading_line().alias("line"))
    if out_path:
        lines.select("line").write.mode("overwrite").text(out_path)
    return lines


LOW_TEMPERATURE = 32.0


def low_temperature_routes(table: DataFrame, threshold: float = LOW_TEMPERATURE) -> DataFrame:
    """Every reading on route ``main``; readings below ``threshold`` also on ``alarm``."""
    alarm = F.col("temperature") < F.lit(threshold)
    return split_routes(table, [("main", F.lit(True)), ("alarm", alarm)])


def low_temperature_side_output(spark: SparkSession, folder: str,
                                threshold: float = LOW_TEMPERATURE,
                                out_path: str | None = None) -> DataFrame:
    """Alarms for readings below ``threshold``. With ``out_path`` every reading
    and the alarms are also written, in one pass, as folders ``route=main`` and
    ``route=alarm``."""
    table = readings(spark, folder, "reading_id", "sensor_id", "ts", "temperature")
    if out_path:
        low_temperature_routes(table, threshold).write.mode("overwrite").partitionBy("route").parquet(out_path)
    return table.where(F.col("temperature") < F.lit(threshold))


# --- windows -------------------------------------------------------------------

def window_min(spark: SparkSession, folder: str, size="5 seconds") -> DataFrame:
    """Lowest temperature per sensor per tumbling window."""
    table = readings(spark, folder, "sensor_id", "ts", "temperature").where(F.col("temperature").isNotNull())
    return tumbling_aggregate(table, ["sensor_id"], "ts", size, [F.min("temperature").alias("min_temperature")])


def window_avg(spark: SparkSession, folder: str, size="5 seconds") -> DataFrame:
    """Mean temperature per sensor per window from a mergeable (sum, count)."""
    table = readings(spark, folder, "sensor_id", "ts", "temperature").where(F.col("temperature").isNotNull())
    out = tumbling_aggregate(table, ["sensor_id"], "ts", size,
                             [F.sum("temperature").alias("_sum"), F.count("temperature").alias("_n")])
    return out.select("sensor_id", "window_start", "window_end",
                      (F.col("_sum") / F.col("_n")).alias("avg_temperature"))


def window_min_max(spark: SparkSession, folder: str, size="5 seconds") -> DataFrame:
    """Lowest and highest temperature per sensor per window, with a text label."""
    table = readings(spark, folder, "sensor_id", "ts", "temperature").where(F.col("temperature").isNotNull())
    out = tumbling_aggregate(table, ["sensor_id"], "ts", size,
                             [F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp")])
    fmt = "yyyy-MM-dd HH:mm:ss"
    label = F.concat(utc_format("window_start", fmt), F.lit("~"), utc_format("window_end", fmt))
    return out.select("sensor_id", "min_temp", "max_temp", "window_start", "window_end",
                      label.alias("window_label"))


SQL_TUMBLE_COUNT = """
SELECT sensor_id, window.start AS window_start, window.end AS window_end, count(*) AS reading_count
FROM {view}
GROUP BY sensor_id, window(ts, '10 seconds')
"""


def sql_tumble_count(spark: SparkSession, folder: str, view: str = "readings") -> DataFrame:
    """Readings per sensor per ten-second window, stated in SQL over a named view."""
    readings(spark, folder, "sensor_id", "ts").createOrReplaceTempView(view)
    return spark.sql(SQL_TUMBLE_COUNT.format(view=view))


def sensor_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly dashboard per sensor: readings, missing values, min, max and mean."""
    table = readings(spark, folder, "sensor_id", "ts", "temperature")
    out = tumbling_aggregate(table, ["sensor_id"], "ts", "1 hour", [
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(F.col("temperature").isNull()).alias("null_count"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.avg("temperature").alias("avg_temp")], end=None)
    return out.select("sensor_id", "window_start", "reading_count", "null_count",
                      "min_temp", "max_temp", "avg_temp")


# --- whole-history aggregates ------------------------------------------------------

def continuous_group_count(spark: SparkSession, folder: str, sensor: str = "sensor_1") -> DataFrame:
    """Count of one sensor's readings (the final state of a continuously updated count)."""
    return (readings(spark, folder, "sensor_id").where(F.col("sensor_id") == F.lit(sensor))
            .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("reading_count")))


def udaf_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor through the registered ``mean_from_parts`` aggregate.

    Partial (sum, count) pairs are built per sensor and salt by built-in
    aggregation; the user-defined aggregate merges at most one pair per salt.
    SQL can also call ``plain_mean(temperature)``, on groups of moderate size.
    """
    register_mean_from_parts(spark)
    register_plain_mean(spark)
    table = readings(spark, folder, "reading_id", "sensor_id", "temperature")
    return salted_mean(table, "sensor_id", "temperature", "avg_temperature")


def table_aggregate_top2(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The ``n`` highest temperatures per sensor with their rank, counting repeats."""
    table = readings(spark, folder, "reading_id", "sensor_id", "temperature").where(F.col("temperature").isNotNull())
    ranked = top_n(table, ["sensor_id"], [F.col("temperature").desc(), F.col("reading_id")], n)
    return ranked.select("sensor_id", "temperature", "rank_no")


# --- running aggregates ------------------------------------------------------------

def rolling_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: the sensor's highest temperature so far and its first time."""
    table = readings(spark, folder, "reading_id", "sensor_id", "ts", "temperature")
    scanned = prefix_scan(table, ["sensor_id"], ["ts", "reading_id"], [
        ("first_ts", "min", F.col("ts")),
        ("max_temperature", "max", F.col("temperature"))])
    return scanned.select("reading_id", "sensor_id", "first_ts", "max_temperature")


def rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: the warmest reading of its sensor so far (earlier wins ties)."""
    table = readings(spark, folder, "reading_id", "sensor_id", "ts", "temperature").where(
        F.col("temperature").isNotNull())
    warmest = F.struct(F.col("temperature").alias("t"), (-F.unix_micros("ts")).alias("neg_ts"),
                       (-F.col("reading_id")).alias("neg_id"))
    scanned = prefix_scan(table, ["sensor_id"], ["ts", "reading_id"], [("w", "max", warmest)])
    return scanned.select(
        "reading_id", "sensor_id",
        (-F.col("w.neg_id")).alias("warmest_reading_id"),
        F.timestamp_micros(-F.col("w.neg_ts")).alias("warmest_ts"),
        F.col("w.t").alias("max_temperature"))


def retract_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor as a changelog: withdraw the old count, add the new."""
    table = readings(spark, folder, "reading_id", "sensor_id", "ingest_ts")
    return running_count_changelog(table, "sensor_id", ["ingest_ts", "reading_id"], "reading_id",
                                   "reading_count")


# --- timers ---------------------------------------------------------------------------

def event_time_timer(spark: SparkSession, folder: str, delay="10 seconds") -> DataFrame:
    """A reminder ``delay`` after each reading's event time; equal reminders fire once."""
    return (readings(spark, folder, "sensor_id", "ts")
            .select("sensor_id", add_time("ts", delay).alias("timer_ts")).distinct())


def processing_time_timer(spark: SparkSession, folder: str, delay="10 seconds") -> DataFrame:
    """A reminder ``delay`` after each reading's arrival; equal reminders fire once."""
    return (readings(spark, folder, "sensor_id", "ingest_ts")
            .select("sensor_id", add_time("ingest_ts", delay).alias("timer_ts")).distinct())


def _previous_reading(table: DataFrame) -> DataFrame:
    """Add ``_prev``: the sensor's previous reading (ts, reading_id, temperature)
    in (ts, reading_id) order, and ``_before``: how many readings came before."""
    prev = F.struct("ts", "reading_id", "temperature")
    return prefix_scan(table, ["sensor_id"], ["ts", "reading_id"],
                       [("_prev", "max", prev), ("_before", "sum", F.lit(1))], inclusive=False, keep_buckets=True)


def _number_segments(table: DataFrame, starts) -> DataFrame:
    """Add ``segment``: how many segment starts came up to each reading of its sensor."""
    flagged = table.withColumn("_start", F.when(starts, 1).otherwise(0))
    return prefix_scan(flagged, ["sensor_id"], ["ts", "reading_id"], [("segment", "sum", F.col("_start"))])


class RiseAlarm:
    """One stretch of a sensor's readings in which no alarm is pending at the
    start: a rise arms the alarm if none is pending, a fall cancels it, and it
    fires when a later reading (or what follows the stretch) passes it."""

    def __init__(self, key, delay_us: int):
        self.sensor = key[0]
        self.delay = delay_us
        self.pending = None
        self.rise_id = None
        self.next_ts = None

    def process(self, rows) -> list[tuple]:
        following = rows["next_ts"][-1]
        self.next_ts = None if pd.isna(following) else int(following)
        return self.fold(rows)

    def fold(self, rows) -> list[tuple]:
        out = []
        for ts, temp, prev, rid in zip(*(rows[c].tolist() for c in
                                         ("ts", "temperature", "prev_temperature", "reading_id"))):
            if self.pending is not None and self.pending < ts:
                out.append((self.sensor, self.pending, self.rise_id))
                self.pending = None
            if prev == prev:  # a previous reading exists (NaN marks none)
                if temp > prev and self.pending is None:
                    self.pending, self.rise_id = ts + self.delay, rid
                elif temp < prev:
                    self.pending = None
        return out

    def finish(self) -> list[tuple]:
        if self.pending is not None and (self.next_ts is None or self.pending < self.next_ts):
            return [(self.sensor, self.pending, self.rise_id)]
        return []


def temperature_rise_alert(spark: SparkSession, folder: str, delay="1 second") -> DataFrame:
    """Alert when a sensor's temperature rises and does not fall for ``delay``.

    Each sensor's readings, in (ts, reading_id) order, are cut where the alarm's
    state resets, at every fall and after every gap longer than the delay, and
    the stretches are folded independently, so a busy sensor is spread over many
    tasks; previous readings and stretch numbers come from distributed prefix scans.
    """
    delay_us = to_micros(delay)
    table = readings(spark, folder, "reading_id", "sensor_id", "ts", "temperature").where(
        F.col("temperature").isNotNull())
    with_prev = _previous_reading(table)
    gap = F.unix_micros("ts") - F.unix_micros("_prev.ts")
    starts = F.col("_prev").isNull() | (gap > F.lit(delay_us)) | (F.col("temperature") < F.col("_prev.temperature"))
    segmented = materialize(_number_segments(with_prev, starts))
    first_of_next = (segmented.groupBy("sensor_id", "segment").agg(F.min("ts").alias("next_ts"))
                     .withColumn("segment", F.col("segment") - 1))
    rows = (segmented.join(first_of_next, ["sensor_id", "segment"], "left")
            .select("sensor_id", "segment", "ts", "reading_id", "temperature",
                    F.col("_prev.temperature").alias("prev_temperature"), "next_ts"))
    fired = keyed_process(rows, ["sensor_id", "segment"], ["ts", "reading_id"],
                          lambda key: RiseAlarm(key, delay_us),
                          "sensor_id string, alert_us long, rise_reading_id long", time_cols=["ts", "next_ts"])
    return fired.select("sensor_id", F.timestamp_micros("alert_us").alias("alert_ts"), "rise_reading_id")


class PeriodicCount:
    """One stretch of a sensor's readings that starts with no timer pending: a
    reading starts a timer if none is pending; the timer reports all of the
    sensor's readings handled so far."""

    def __init__(self, key, period_us: int):
        self.sensor = key[0]
        self.period = period_us
        self.count = None
        self.timer = None

    def process(self, rows) -> list[tuple]:
        out = []
        if self.count is None:
            self.count = int(rows["_before"][0])
        for ts in rows["ts"].tolist():
            out += self.expire(ts)
            self.count += 1
            if self.timer is None:
                self.timer = ts + self.period
        return out

    def deadline(self) -> int | None:
        return self.timer

    def expire(self, until: int) -> list[tuple]:
        """Fire the timer if it lies before ``until``."""
        if self.timer is None or self.timer >= until:
            return []
        out, self.timer = [(self.sensor, self.timer, self.count)], None
        return out

    def finish(self) -> list[tuple]:
        return [(self.sensor, self.timer, self.count)] if self.timer is not None else []


def periodic_cumulative_count(spark: SparkSession, folder: str, period="10 seconds") -> DataFrame:
    """Every ``period`` after activity, the number of readings each sensor has sent so far.

    Each sensor's readings, in (ts, reading_id) order, are cut after every gap
    longer than the period, where the pending timer has surely fired, and the
    stretches are folded independently, so a busy sensor spreads over many
    tasks; each stretch starts
    from the count of the readings before it, taken from a distributed prefix scan.
    """
    period_us = to_micros(period)
    table = readings(spark, folder, "reading_id", "sensor_id", "ts")
    with_prev = _previous_reading(table.withColumn("temperature", F.lit(None).cast("double")))
    gap = F.unix_micros("ts") - F.unix_micros("_prev.ts")
    segmented = _number_segments(with_prev, F.col("_prev").isNull() | (gap > F.lit(period_us)))
    rows = segmented.select("sensor_id", "segment", "ts", "reading_id", "_before")
    fired = keyed_process(rows, ["sensor_id", "segment"], ["ts", "reading_id"],
                          lambda key: PeriodicCount(key, period_us),
                          "sensor_id string, fire_us long, reading_count long", time_cols=["ts"])
    return fired.select("sensor_id", F.timestamp_micros("fire_us").alias("fire_ts"), "reading_count")


# --- control streams ------------------------------------------------------------------

def level_in_force(table: DataFrame, controls: DataFrame, default_level: str = "LOW") -> DataFrame:
    """Attach to each reading the fleet-wide control row in force at its time.

    Readings and control rows are merged into one time order, control rows
    first at equal times, and the latest control row is carried forward with
    a distributed prefix scan; no row waits for a single task.
    """
    reading_rows = table.select("*", F.lit(1).alias("_kind"), F.col("reading_id").alias("_id"),
                                F.lit(None).cast("struct<ts:timestamp,level_id:bigint,level:string>")
                                .alias("_ctl"))
    control_rows = controls.select(
        *[F.lit(None).cast(t).alias(c) for c, t in table.dtypes if c != "ts"],
        F.col("ts"), F.lit(0).alias("_kind"), F.col("level_id").alias("_id"),
        F.struct("ts", "level_id", F.col("smoke_level").alias("level")).alias("_ctl"))
    merged = reading_rows.unionByName(control_rows)
    scanned = prefix_scan(merged, [], ["ts", "_kind", "_id"], [("_in_force", "max", F.col("_ctl"))])
    return (scanned.where(F.col("_kind") == 1)
            .select(*table.columns,
                    F.coalesce(F.col("_in_force.level"), F.lit(default_level)).alias("level"),
                    F.col("_in_force.level_id").alias("level_id")))


def smoke_control_alert(spark: SparkSession, folder: str, above: float = 10.0) -> DataFrame:
    """Readings warmer than ``above`` while the fleet's smoke level in force is HIGH."""
    table = readings(spark, folder, "reading_id", "sensor_id", "ts", "temperature")
    controls = read_table(spark, folder, "smoke_levels", "level_id", "ts", "smoke_level")
    with_level = level_in_force(table, controls)
    return (with_level.where((F.col("level") == "HIGH") & (F.col("temperature") > F.lit(above)))
            .select("reading_id", "sensor_id", "ts", "temperature", "level_id"))


def sensor_switch_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrive while a switch command holds their sensor's gate open.

    Each switch opens the gate at ``ts`` and closes it at ``ts + duration``;
    closings are never cancelled. Per sensor, the latest gate event before a
    reading (closings, then openings, then readings at equal times) decides.
    """
    table = readings(spark, folder, "reading_id", "sensor_id", "ts", "temperature")
    switches = (read_table(spark, folder, "sensor_switches", "switch_id", "sensor_id", "ts", "duration_ms")
                .where(F.col("duration_ms") > 0))
    gate_type = "struct<ts:timestamp,kind:int,id:bigint,open:boolean>"

    def gate_events(ts, kind: int, is_open: bool) -> DataFrame:
        """Openings (kind 1) or closings (kind 0) as rows of the merged order."""
        return switches.select(
            F.lit(None).cast("bigint").alias("reading_id"), "sensor_id", ts.alias("ts"),
            F.lit(None).cast("double").alias("temperature"), F.lit(kind).alias("_kind"),
            F.col("switch_id").alias("_id"),
            F.struct(ts.alias("ts"), F.lit(kind).alias("kind"), F.col("switch_id").alias("id"),
                     F.lit(is_open).alias("open")).alias("_gate"))

    closing_ts = F.timestamp_micros(F.unix_micros("ts") + F.col("duration_ms") * 1000)
    merged = (table.select("reading_id", "sensor_id", "ts", "temperature", F.lit(2).alias("_kind"),
                           F.col("reading_id").alias("_id"), F.lit(None).cast(gate_type).alias("_gate"))
              .unionByName(gate_events(F.col("ts"), 1, True))
              .unionByName(gate_events(closing_ts, 0, False)))
    scanned = prefix_scan(merged, ["sensor_id"], ["ts", "_kind", "_id"], [("_last", "max", F.col("_gate"))])
    return (scanned.where((F.col("_kind") == 2) & F.coalesce(F.col("_last.open"), F.lit(False)))
            .select("reading_id", "sensor_id", "ts", "temperature"))


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """All sensor alerts in one feed: low temperature, sustained rise, high smoke."""
    low = low_temperature_side_output(spark, folder).select(
        F.lit("low_temperature").alias("kind"), "sensor_id", F.col("ts").alias("alert_ts"), "reading_id")
    rising = temperature_rise_alert(spark, folder).select(
        F.lit("rising").alias("kind"), "sensor_id", "alert_ts", F.col("rise_reading_id").alias("reading_id"))
    smoke = smoke_control_alert(spark, folder).select(
        F.lit("smoke").alias("kind"), "sensor_id", F.col("ts").alias("alert_ts"), "reading_id")
    return low.unionByName(rising).unionByName(smoke)


# Reference SQL (DuckDB) for the jobs above, over the tables as views.
def _tumble(size_us: int, col: str = "ts") -> str:
    return f"make_timestamp((epoch_us({col}) // {size_us}) * {size_us})"


MAP_PROJECT_SQL = "SELECT reading_id, sensor_id, temperature FROM sensor_readings"
FILTER_ROWS_SQL = ("SELECT reading_id, sensor_id, ts, temperature, ingest_ts FROM sensor_readings "
                   "WHERE temperature > 0")
TABLE_SELECT_FILTER_SQL = ("SELECT reading_id, sensor_id AS id, temperature FROM sensor_readings "
                           "WHERE sensor_id = 'sensor_1'")
RESULT_LINES_SQL = """
SELECT reading_id, 'SensorReading(' || sensor_id || ',' || epoch_ms(ts) || ','
       || coalesce(CAST(temperature AS VARCHAR), 'null') || ')' AS line
FROM sensor_readings
"""
LOW_TEMPERATURE_ALARMS_SQL = ("SELECT reading_id, sensor_id, ts, temperature FROM sensor_readings "
                              "WHERE temperature < 32.0")
WINDOW_MIN_SQL = f"""
SELECT sensor_id, {_tumble(5_000_000)} AS window_start, {_tumble(5_000_000)} + INTERVAL 5 SECOND AS window_end,
       min(temperature) AS min_temperature
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL
"""
WINDOW_AVG_SQL = f"""
SELECT sensor_id, {_tumble(5_000_000)} AS window_start, {_tumble(5_000_000)} + INTERVAL 5 SECOND AS window_end,
       avg(temperature) AS avg_temperature
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL
"""
WINDOW_MIN_MAX_SQL = f"""
SELECT sensor_id, min(temperature) AS min_temp, max(temperature) AS max_temp,
       {_tumble(5_000_000)} AS window_start, {_tumble(5_000_000)} + INTERVAL 5 SECOND AS window_end,
       strftime({_tumble(5_000_000)}, '%Y-%m-%d %H:%M:%S') || '~' ||
       strftime({_tumble(5_000_000)} + INTERVAL 5 SECOND, '%Y-%m-%d %H:%M:%S') AS window_label
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id, window_start
"""
SQL_TUMBLE_COUNT_SQL = f"""
SELECT sensor_id, {_tumble(10_000_000)} AS window_start, {_tumble(10_000_000)} + INTERVAL 10 SECOND AS window_end,
       count(*) AS reading_count
FROM sensor_readings GROUP BY ALL
"""
SENSOR_HOURLY_SUMMARY_SQL = f"""
SELECT sensor_id, {_tumble(3_600_000_000)} AS window_start, count(*) AS reading_count,
       count(*) FILTER (WHERE temperature IS NULL) AS null_count,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM sensor_readings GROUP BY ALL
"""
CONTINUOUS_GROUP_COUNT_SQL = ("SELECT sensor_id, count(*) AS reading_count FROM sensor_readings "
                              "WHERE sensor_id = 'sensor_1' GROUP BY sensor_id")
UDAF_AVERAGE_SQL = "SELECT sensor_id, avg(temperature) AS avg_temperature FROM sensor_readings GROUP BY sensor_id"
TABLE_AGGREGATE_TOP2_SQL = """
SELECT sensor_id, temperature, CAST(rn AS INTEGER) AS rank_no FROM (
  SELECT sensor_id, temperature,
         row_number() OVER (PARTITION BY sensor_id ORDER BY temperature DESC, reading_id) AS rn
  FROM sensor_readings WHERE temperature IS NOT NULL) AS t
WHERE rn <= 2
"""
ROLLING_MAX_SQL = """
SELECT reading_id, sensor_id,
       first_value(ts) OVER w AS first_ts, max(temperature) OVER w AS max_temperature
FROM sensor_readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
ROLLING_REDUCE_SQL = """
SELECT reading_id, sensor_id, -best.nid AS warmest_reading_id,
       make_timestamp(-best.nts) AS warmest_ts, best.t AS max_temperature
FROM (
  SELECT reading_id, sensor_id,
         max({'t': temperature, 'nts': -epoch_us(ts), 'nid': -reading_id}) OVER (
           PARTITION BY sensor_id ORDER BY ts, reading_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM sensor_readings WHERE temperature IS NOT NULL) AS t
"""
RETRACT_CHANGELOG_SQL = """
WITH counted AS (
  SELECT reading_id, sensor_id,
         count(*) OVER (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM sensor_readings)
SELECT reading_id, true AS is_add, sensor_id, n AS reading_count FROM counted
UNION ALL
SELECT reading_id, false AS is_add, sensor_id, n - 1 AS reading_count FROM counted WHERE n > 1
"""
EVENT_TIME_TIMER_SQL = "SELECT DISTINCT sensor_id, ts + INTERVAL 10 SECOND AS timer_ts FROM sensor_readings"
PROCESSING_TIME_TIMER_SQL = ("SELECT DISTINCT sensor_id, ingest_ts + INTERVAL 10 SECOND AS timer_ts "
                             "FROM sensor_readings")
SMOKE_CONTROL_ALERT_SQL = """
SELECT t.reading_id, t.sensor_id, t.ts, t.temperature, t.level_id FROM (
  SELECT r.reading_id, r.sensor_id, r.ts, r.temperature,
         (SELECT s.level_id FROM smoke_levels s WHERE s.ts <= r.ts
          ORDER BY s.ts DESC, s.level_id DESC LIMIT 1) AS level_id
  FROM sensor_readings r) AS t
JOIN smoke_levels s ON s.level_id = t.level_id
WHERE s.smoke_level = 'HIGH' AND t.temperature > 10.0
"""
SENSOR_SWITCH_GATE_SQL = """
WITH events AS (
  SELECT sensor_id, ts, 2 AS kind, reading_id AS id, CAST(NULL AS BOOLEAN) AS is_open,
         reading_id, temperature FROM sensor_readings
  UNION ALL
  SELECT sensor_id, ts, 1, switch_id, true, NULL, NULL FROM sensor_switches WHERE duration_ms > 0
  UNION ALL
  SELECT sensor_id, ts + to_milliseconds(duration_ms), 0, switch_id, false, NULL, NULL
  FROM sensor_switches WHERE duration_ms > 0),
gated AS (
  SELECT *, last_value(is_open IGNORE NULLS) OVER (
    PARTITION BY sensor_id ORDER BY ts, kind, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open_now
  FROM events)
SELECT reading_id, sensor_id, ts, temperature FROM gated WHERE kind = 2 AND coalesce(open_now, false)
"""
