"""Records of a message-bus topic.

A record is identified by ``(topic, topic_partition, record_offset)``;
redelivered records are identical copies and are read once. Record values are
bytes: null values (tombstones) and values that are not valid UTF-8 go to a
quarantine output.

``read_topic_stream`` reads a live topic through Spark's Kafka source (the
connector must be on the classpath); ``from_kafka_frame`` maps its columns to
the names used here, so stored records and live ones share every later step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.routing import split_routes

RECORD_KEY = ["topic", "topic_partition", "record_offset"]


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """A streaming read of one topic from its earliest record; the query's
    checkpoint keeps the read position across restarts."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return from_kafka_frame(raw)


def from_kafka_frame(raw: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the record columns used here."""
    return raw.select("topic", F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("record_offset"), F.col("timestamp").alias("record_ts"),
                      F.col("key").alias("record_key"), F.col("value").alias("record_value"))


def distinct_records(records: DataFrame, topic: str) -> DataFrame:
    """The records of one topic, each once."""
    return records.where(F.col("topic") == F.lit(topic)).dropDuplicates(RECORD_KEY)


def route_record_values(records: DataFrame) -> DataFrame:
    """Add ``value_text`` and a ``route``: ``valid`` for UTF-8 values, else ``quarantine``."""
    text = F.col("record_value").cast("string")
    ok = F.col("record_value").isNotNull() & F.coalesce(F.is_valid_utf8(text), F.lit(False))
    return split_routes(records.withColumn("value_text", F.when(ok, text)),
                        [("valid", ok), ("quarantine", ~ok)])


def relay_records(records: DataFrame, source_topic: str, target_topic: str) -> DataFrame:
    """The records to write to ``target_topic``: every distinct source record
    with a value, key and value bytes unchanged. Refuses to write into the
    topic it reads, which would feed its own output back forever."""
    if source_topic == target_topic:
        raise ValueError(f"refusing to relay topic {source_topic!r} into itself")
    return (distinct_records(records, source_topic).where(F.col("record_value").isNotNull())
            .select(F.lit(target_topic).alias("topic"), "record_key", "record_value"))


def to_kafka_frame(rows: DataFrame) -> DataFrame:
    """``topic, record_key, record_value`` rows in the column layout of Spark's Kafka sink."""
    return rows.select("topic", F.col("record_key").alias("key"), F.col("record_value").alias("value"))


def write_to_topic(rows: DataFrame, servers: str) -> None:
    """Write ``topic, record_key, record_value`` rows with Spark's Kafka sink
    (at least once per record)."""
    to_kafka_frame(rows).write.format("kafka").option("kafka.bootstrap.servers", servers).save()
