"""Sensor readings kept in external stores: latest value per sensor and a search index.

Each job returns the content the store holds after all readings have been
written. Given a client (or JDBC settings), it also writes through the sink
and reads the store's content back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import plain_decimal
from eventlens.sinks.stores import HashStoreSink, JdbcUpsertSink, SearchIndexSink, latest_per_key
from eventlens.sources.tables import read_table

ORDER = ["ts", "reading_id"]


def _measured(spark: SparkSession, folder: str) -> DataFrame:
    return (read_table(spark, folder, "sensor_readings", "reading_id", "sensor_id", "ts", "temperature")
            .where(F.col("temperature").isNotNull()))


def sensor_latest_upsert(spark: SparkSession, folder: str, jdbc_url: str | None = None,
                         table: str = "sensor_latest", properties: dict | None = None) -> DataFrame:
    """Each sensor's latest temperature as kept in a relational table by upserts."""
    readings = _measured(spark, folder)
    if jdbc_url:
        sink = JdbcUpsertSink(jdbc_url, table, "sensor_id", ORDER, ["temperature"], properties)
        sink.write_batch(readings, 0)
        return spark.read.jdbc(jdbc_url, table, properties=properties or {}).select("sensor_id", "temperature", "ts")
    return latest_per_key(readings, "sensor_id", ORDER, ["temperature"]).select("sensor_id", "temperature", "ts")


def sensor_hash_store(spark: SparkSession, folder: str, client_factory: Callable | None = None,
                      hash_name: str = "sensor") -> DataFrame:
    """Each sensor's latest temperature as a field of one hash."""
    sink = HashStoreSink(client_factory, hash_name, "sensor_id", ORDER, "temperature")
    readings = _measured(spark, folder)
    if client_factory:
        sink.write_batch(readings, 0)
        content = client_factory().hgetall(hash_name)
        rows = [(hash_name, k, v) for k, v in sorted(content.items())]
        return spark.createDataFrame(rows, "hash_name string, field string, field_value string")
    return sink.payload(readings).select(F.lit(hash_name).alias("hash_name"), "field", "field_value")


def search_documents(readings: DataFrame, index: str) -> DataFrame:
    """One document per reading: id from the reading id, body ``{"data": "<temperature>"}``."""
    return readings.select(
        F.col("reading_id").cast("string").alias("doc_id"), F.lit(index).alias("index_name"),
        F.to_json(F.struct(plain_decimal("temperature").alias("data"))).alias("document"))


def sensor_search_index(spark: SparkSession, folder: str, client_factory: Callable | None = None,
                        index: str = "sensor") -> DataFrame:
    """One search document per reading with a temperature, safe to replay."""
    docs = search_documents(_measured(spark, folder), index)
    if client_factory:
        SearchIndexSink(client_factory, index).write_batch(docs, 0)
        content = client_factory().documents(index)
        return spark.createDataFrame([(d, index, body) for d, body in sorted(content.items())],
                                     "doc_id string, index_name string, document string")
    return docs


# The latest row per sensor, picked by row number so the value (negative zero
# included) is the stored one.
_LATEST_READING = """
SELECT sensor_id, temperature, ts FROM (
  SELECT sensor_id, temperature, ts,
         row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, reading_id DESC) AS rn
  FROM sensor_readings WHERE temperature IS NOT NULL) AS t
WHERE rn = 1
"""

SENSOR_LATEST_SQL = _LATEST_READING

SENSOR_HASH_SQL = f"""
SELECT 'sensor' AS hash_name, sensor_id AS field, CAST(temperature AS VARCHAR) AS field_value
FROM ({_LATEST_READING}) AS latest
"""

SENSOR_SEARCH_SQL = """
SELECT CAST(reading_id AS VARCHAR) AS doc_id, 'sensor' AS index_name,
       '{"data":"' || CAST(temperature AS VARCHAR) || '"}' AS document
FROM sensor_readings WHERE temperature IS NOT NULL
"""
