"""Ingest and cleaning jobs: raw click-log lines, bus topics and re-delivered readings.

Each job tags rows with a ``route`` so that one pass yields both the clean
rows and a quarantine output; with an output folder, both are written in that
pass, partitioned by route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.routing import route
from eventlens.sources.clicklog import TYPED_COLUMNS, route_click_lines
from eventlens.sources.tables import read_table
from eventlens.sources.topics import distinct_records, relay_records, route_record_values

BEHAVIOR_TOPIC = "behavior"


def write_routes(routed: DataFrame, out_path: str) -> None:
    """Write every route of a tagged frame in one pass, one folder per route."""
    routed.write.mode("overwrite").partitionBy("route").parquet(out_path)


def behavior_csv_routes(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "behavior_lines", "line_no", "line")
    return route_click_lines(lines, "line")


def behavior_csv_ingest(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Typed click-log rows from the raw CSV lines; bad lines are quarantined
    with their number and text."""
    routed = behavior_csv_routes(spark, folder)
    if out_path:
        write_routes(routed, out_path)
    return route(routed, "valid").select("line_no", *TYPED_COLUMNS)


def behavior_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return route(behavior_csv_routes(spark, folder), "quarantine").select("line_no", "line")


def topic_routes(spark: SparkSession, folder: str, topic: str = BEHAVIOR_TOPIC) -> DataFrame:
    records = read_table(spark, folder, "topic_records")
    return route_record_values(distinct_records(records, topic))


def topic_source(spark: SparkSession, folder: str, topic: str = BEHAVIOR_TOPIC) -> DataFrame:
    """A topic's records once each, values decoded as text; null and
    undecodable values are quarantined."""
    return route(topic_routes(spark, folder, topic), "valid").select(
        "topic", "topic_partition", "record_offset", "record_ts", "value_text")


def topic_quarantine(spark: SparkSession, folder: str, topic: str = BEHAVIOR_TOPIC) -> DataFrame:
    return route(topic_routes(spark, folder, topic), "quarantine").select(
        "topic", "topic_partition", "record_offset")


def topic_relay(spark: SparkSession, folder: str, source: str = BEHAVIOR_TOPIC,
                target: str = "behavior_relay") -> DataFrame:
    """The records copied from ``source`` to ``target`` (refused when they are equal)."""
    if source == target:
        raise ValueError(f"refusing to relay topic {source!r} into itself")
    return relay_records(read_table(spark, folder, "topic_records"), source, target)


def dedup_routes(table: DataFrame) -> DataFrame:
    """Readings without temperature to ``quarantine``; of each set of copies
    equal in (sensor_id, ts, temperature), the one with the smallest id to
    ``clean``. Copies are reduced by aggregation, combined map-side."""
    quarantine = table.where(F.col("temperature").isNull()).withColumn("route", F.lit("quarantine"))
    # The temperature as stored: as a grouping key, -0.0 would become 0.0.
    keep = F.min(F.struct("reading_id", "ingest_ts", F.col("temperature").alias("stored"))).alias("_first")
    clean = (table.where(F.col("temperature").isNotNull())
             .groupBy("sensor_id", "ts", "temperature").agg(keep)
             .select(F.col("_first.reading_id").alias("reading_id"), "sensor_id", "ts",
                     F.col("_first.stored").alias("temperature"), F.col("_first.ingest_ts").alias("ingest_ts"), F.lit("clean").alias("route")))
    return clean.unionByName(quarantine.select(clean.columns))


def dedup_sensor_readings(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Readings cleaned for storage: re-deliveries dropped, missing temperatures quarantined."""
    table = read_table(spark, folder, "sensor_readings", "reading_id", "sensor_id", "ts", "temperature", "ingest_ts")
    routed = dedup_routes(table)
    if out_path:
        write_routes(routed, out_path)
    return route(routed, "clean")


# Reference SQL (DuckDB).
BEHAVIOR_CSV_INGEST_SQL = """
WITH f AS (SELECT line_no, string_split(line, ',') AS p FROM behavior_lines WHERE line IS NOT NULL)
SELECT line_no, CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS item_id,
       CAST(p[3] AS BIGINT) AS category_id, p[4] AS behavior,
       make_timestamp(CAST(p[5] AS BIGINT) * 1000000) AS event_time
FROM f
WHERE len(p) = 5 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[2], '[0-9]+')
  AND regexp_full_match(p[3], '[0-9]+') AND length(p[4]) > 0 AND regexp_full_match(p[5], '[0-9]+')
  AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
  AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
  AND TRY_CAST(p[5] AS BIGINT) BETWEEN 946684800 AND 4102444799
"""

TOPIC_SOURCE_SQL = """
SELECT DISTINCT topic, topic_partition, record_offset, record_ts, decode(record_value) AS value_text
FROM topic_records
WHERE topic = 'behavior' AND record_value IS NOT NULL AND TRY(decode(record_value)) IS NOT NULL
"""

TOPIC_RELAY_SQL = """
SELECT 'behavior_relay' AS topic, record_key, record_value FROM (
  SELECT DISTINCT topic_partition, record_offset, record_key, record_value FROM topic_records
  WHERE topic = 'behavior' AND record_value IS NOT NULL) AS t
"""

DEDUP_SENSOR_READINGS_SQL = """
SELECT arg_min(reading_id, reading_id) AS reading_id, sensor_id, ts, temperature,
       arg_min(ingest_ts, reading_id) AS ingest_ts
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id, ts, temperature
"""
