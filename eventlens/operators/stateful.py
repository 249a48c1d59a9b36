"""Keyed sequential processing with state and timers (a keyed process function).

Some logic cannot be stated as a fixed window frame: a timer whose deadline
depends on when the previous one fired, or a matcher with one waiting slot
per side. For those, rows are hash-partitioned by key, sorted within each
partition by ``(key, order)`` and folded by a small Python handler, one key at
a time, through ``mapInArrow``. Arrow batches stream through; the handler
keeps only its own state (a few values per key), never a key's rows, so memory
stays bounded however many rows a key has.

A handler is a class whose instances hold one key's state:

* ``process(rows)`` receives consecutive rows of the key in order, as a dict
  of column name to numpy array, and returns a list of output tuples;
* ``finish()`` runs after the key's last row (end of input closes all timers)
  and returns a list of output tuples.

Time columns reach the handler as epoch microseconds (int64), so handlers do
integer arithmetic and do not depend on time zones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.session import ship_package


def _runs(arrays: dict[str, np.ndarray], key_cols: list[str], n: int) -> list[tuple[int, int]]:
    if n == 0:
        return []
    change = np.zeros(n - 1, dtype=bool)
    for c in key_cols:
        v = arrays[c]
        change |= v[1:] != v[:-1]
    starts = [0, *(np.flatnonzero(change) + 1).tolist(), n]
    return list(zip(starts[:-1], starts[1:]))


def _fold_batches(key_cols: list[str], make_handler: Callable, schema: pa.Schema):
    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type, from_pandas=True) for column, field in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, handler = None, None
        for batch in batches:
            # Integers stay integers beside nulls; as doubles, large ids would be rounded.
            arrays = {c: batch.column(c).to_pandas(integer_object_nulls=True).to_numpy() for c in batch.schema.names}
            out: list[tuple] = []
            for a, b in _runs(arrays, key_cols, batch.num_rows):
                key = tuple(arrays[c][a] for c in key_cols)
                if key != current_key:
                    if handler is not None:
                        out.extend(handler.finish())
                    current_key, handler = key, make_handler(key)
                out.extend(handler.process({c: v[a:b] for c, v in arrays.items()}))
            if out:
                yield table(out)
        if handler is not None:
            tail = handler.finish()
            if tail:
                yield table(tail)
    return run


def keyed_process(df: DataFrame, keys: list[str], order: list[str | Column],
                  make_handler: Callable, output_schema: str,
                  time_cols: list[str] = (), partitions: int | None = None) -> DataFrame:
    """Run ``make_handler(key)`` instances over each key's rows in ``order``.

    ``time_cols`` are timestamp columns passed to the handler as epoch
    microseconds. Output timestamp fields are epoch microseconds too and are
    converted back when ``output_schema`` names them ``*_us``; the caller
    renames them.
    """
    ship_package(df.sparkSession)
    prepared = df
    for c in time_cols:
        prepared = prepared.withColumn(c, F.unix_micros(c))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = prepared.repartition(n, *keys).sortWithinPartitions(*keys, *order)
    schema = to_arrow_schema(StructType.fromDDL(output_schema))
    return ordered.mapInArrow(_fold_batches(keys, make_handler, schema), output_schema)


def gap_segments(df: DataFrame, keys: list[str], order: list[str], time_col: str, gap) -> DataFrame:
    """Add ``segment``: per key, a new stretch starts at the first row and at
    every row more than ``gap`` after the row before it (in ``order``, which
    starts with ``time_col``). Handlers whose state resets after such a gap can
    fold each stretch on its own, so a busy key is spread over many tasks.
    Both the previous time and the stretch number come from distributed
    prefix scans.
    """
    from eventlens.operators.scan import prefix_scan
    from eventlens.operators.windows import long_lit, to_micros

    with_prev = prefix_scan(df, keys, order, [("_prev_t", "max", F.col(time_col))], inclusive=False, keep_buckets=True)
    start = F.col("_prev_t").isNull() | (
        F.unix_micros(time_col) - F.unix_micros("_prev_t") > long_lit(to_micros(gap)))
    flagged = with_prev.withColumn("_start", F.when(start, 1).otherwise(0)).drop("_prev_t")
    return prefix_scan(flagged, keys, order, [("segment", "sum", F.col("_start"))]).drop("_start")
