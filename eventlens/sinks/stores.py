"""Sinks that keep the latest value per key in an external store.

Every sink first reduces a batch to one row per key (the latest by an order
such as ``(ts, reading_id)``) with a built-in aggregate, so the store receives
one write per key and batch instead of one per row. Each write is guarded by
that order, so an earlier reading never replaces a later one: replaying a
batch, or applying batches out of order, leaves the store unchanged. Use the
``write_batch`` methods with ``foreachBatch`` on a stream or call them on a
stored table.

Clients are created on the executors by a caller-supplied factory, once per
partition, and receive the partition's writes in bulk requests of bounded size.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from itertools import islice
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import plain_decimal

BULK_SIZE = 1000


def chunks(rows: Iterable, size: int = BULK_SIZE):
    """Consecutive lists of at most ``size`` rows, so a partition is never held whole."""
    it = iter(rows)
    while chunk := list(islice(it, size)):
        yield chunk


def latest_per_key(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the ``values`` (and ``order``) of its greatest ``order``."""
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, *[F.col(f"_latest.{c}").alias(c) for c in [*order, *values]])


class JdbcUpsertSink:
    """Latest value per key in a relational table: update rows whose key exists
    (when the new row is later), then insert the rest, in one transaction.

    The batch is written to a staging table of its own with Spark's JDBC writer
    (in parallel from the executors); two statements that all common databases
    accept then run in the database. Connection settings and credentials come
    from the caller.
    """

    def __init__(self, url: str, table: str, key: str, order: list[str], values: list[str],
                 properties: dict[str, str] | None = None):
        self.url, self.table, self.key = url, table, key
        self.order, self.values = order, values
        self.properties = dict(properties or {})

    def upsert_statements(self, staging: str) -> list[str]:
        table, key = self.table, self.key
        cols = [key, *self.order, *self.values]
        same = f"s.{key} = {table}.{key}"
        newer = " OR ".join(
            "(" + " AND ".join([*(f"s.{o} = {table}.{o}" for o in self.order[:i]), f"s.{last} > {table}.{last}"]) + ")"
            for i, last in enumerate(self.order))
        updates = ", ".join(f"{c} = (SELECT s.{c} FROM {staging} s WHERE {same})" for c in self.values + self.order)
        return [f"UPDATE {table} SET {updates} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {same} AND ({newer}))",
                f"INSERT INTO {table} ({', '.join(cols)}) SELECT {', '.join('s.' + c for c in cols)} FROM {staging} s "
                f"WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {same})"]

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        staging = f"{self.table}_staging_{uuid4().hex[:12]}"
        batch = latest_per_key(df, self.key, self.order, self.values)
        batch.write.jdbc(self.url, staging, properties=self.properties)
        jvm = df.sparkSession.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            statement = conn.createStatement()
            for sql in self.upsert_statements(staging):
                statement.executeUpdate(sql)
            conn.commit()
            statement.executeUpdate(f"DROP TABLE {staging}")
            conn.commit()
        finally:
            conn.close()


class HashStoreSink:
    """Latest value per key as fields of one hash in a key-value store.

    ``client_factory()`` must return an object with ``hmget(name, fields)`` and
    ``hset(name, mapping=...)``, as a Redis client does. A companion hash
    ``<name>:version`` holds each field's order, so only later values are set.
    """

    def __init__(self, client_factory: Callable[[], object], hash_name: str, key: str,
                 order: list[str], value: str):
        self.client_factory, self.hash_name = client_factory, hash_name
        self.key, self.order, self.value = key, order, value

    def payload(self, df: DataFrame) -> DataFrame:
        latest = latest_per_key(df, self.key, self.order, [self.value])
        types = dict(df.dtypes)
        version = F.to_json(F.array(*[F.unix_micros(o) if types[o].startswith("timestamp")
                                      else F.col(o).cast("long") for o in self.order]))
        return latest.select(F.col(self.key).cast("string").alias("field"),
                             plain_decimal(self.value).alias("field_value"), version.alias("version"))

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        factory, name = self.client_factory, self.hash_name

        def write_partition(rows: Iterable) -> None:
            client = None
            for chunk in chunks(rows):
                client = client or factory()
                current = client.hmget(f"{name}:version", [r.field for r in chunk])
                newer = [r for r, v in zip(chunk, current)
                         if v is None or json.loads(r.version) > json.loads(v)]
                if newer:
                    client.hset(name, mapping={r.field: r.field_value for r in newer})
                    client.hset(f"{name}:version", mapping={r.field: r.version for r in newer})

        self.payload(df).foreachPartition(write_partition)


class SearchIndexSink:
    """One document per row in a search index, sent in bulk per partition.

    The document id is derived from the row, so a replayed row overwrites its
    own document. ``client_factory()`` must return an object with
    ``bulk_index(index, [(doc_id, json_text), ...])``.
    """

    def __init__(self, client_factory: Callable[[], object], index: str):
        self.client_factory, self.index = client_factory, index

    def write_batch(self, docs: DataFrame, batch_id: int) -> None:
        factory, index = self.client_factory, self.index

        def write_partition(rows: Iterable) -> None:
            client = None
            for chunk in chunks(rows):
                client = client or factory()
                client.bulk_index(index, [(r.doc_id, r.document) for r in chunk])

        docs.select("doc_id", "document").foreachPartition(write_partition)
