"""Readers for the stored event tables.

Every reader takes the folder holding ``<name>.parquet`` and selects only the
columns a job needs, so the scan reads no other column and filters reach it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column layout of each event table, in stored order.
SCHEMAS = {
    "user_behavior": "user_id BIGINT, item_id BIGINT, category_id BIGINT, behavior STRING, ts BIGINT",
    "behavior_lines": "line_no BIGINT, line STRING",
    "sensor_readings": "reading_id BIGINT, sensor_id STRING, ts TIMESTAMP, temperature DOUBLE, ingest_ts TIMESTAMP",
    "smoke_levels": "level_id BIGINT, ts TIMESTAMP, smoke_level STRING",
    "sensor_switches": "switch_id BIGINT, sensor_id STRING, ts TIMESTAMP, duration_ms BIGINT",
    "login_events": "event_id BIGINT, user_id STRING, ip STRING, event_type STRING, ts TIMESTAMP",
    "order_events": "event_id BIGINT, order_id STRING, event_type STRING, ts TIMESTAMP",
    "payments": "pay_id BIGINT, order_id STRING, channel STRING, ts TIMESTAMP",
    "marketing_events": "event_id BIGINT, user_id STRING, behavior STRING, channel STRING, ts TIMESTAMP",
    "text_lines": "line_id BIGINT, feed STRING, arrival_ts TIMESTAMP, line_text STRING",
    "topic_records": ("topic STRING, topic_partition INT, record_offset BIGINT, record_ts TIMESTAMP, "
                      "record_key BINARY, record_value BINARY"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read one table; with columns given, only those are scanned."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def click_log(spark: SparkSession, folder: str) -> DataFrame:
    """The typed click log with event time: ``ts`` (epoch seconds) becomes ``event_time``."""
    return (read_table(spark, folder, "user_behavior")
            .withColumn("event_time", F.timestamp_seconds("ts")))


def page_views(clicks: DataFrame) -> DataFrame:
    """Page-view rows of a click log: behaviour exactly ``pv``."""
    return clicks.where(F.col("behavior") == "pv")


def literal_table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """A small bounded input (control rules, test rows) with a table's column layout."""
    return spark.createDataFrame(rows, SCHEMAS[name])


# Columns stored as instants (timestamps with a time zone), per table.
INSTANT_COLUMNS = {
    "sensor_readings": ["ts", "ingest_ts"],
    "smoke_levels": ["ts"],
    "sensor_switches": ["ts"],
    "login_events": ["ts"],
    "order_events": ["ts"],
    "payments": ["ts"],
    "marketing_events": ["ts"],
    "text_lines": ["arrival_ts"],
    "topic_records": ["record_ts"],
}


_UTC_MARK = "-- stored instants read as UTC"


def in_utc(sql: str) -> str:
    """DuckDB SQL over the tables with every stored instant read as a UTC
    timestamp without zone, the same values a UTC Spark session shows, so
    results compare whatever the SQL session's time zone is. Apply it once, to
    the outermost query."""
    if sql.lstrip().startswith(_UTC_MARK):
        return sql
    used = [t for t in INSTANT_COLUMNS if re.search(rf"\b{t}\b", sql)]
    if not used:
        return sql
    views = []
    for t in used:
        conversions = ", ".join(f"{c} AT TIME ZONE 'UTC' AS {c}" for c in INSTANT_COLUMNS[t])
        views.append(f"{t} AS (SELECT * REPLACE ({conversions}) FROM {t})")
    body = sql.strip()
    if body[:5].upper() == "WITH ":
        return f"{_UTC_MARK}\nWITH " + ",\n".join(views) + ",\n" + body[5:]
    return f"{_UTC_MARK}\nWITH " + ",\n".join(views) + "\n" + body
