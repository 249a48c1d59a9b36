"""Running (prefix) aggregates along an order, per key or over the whole input.

A window ``partitionBy(key).orderBy(t)`` runs each key in one task, and a
window with no key runs the whole input in one task. This operator spreads the
work instead, as a two-level scan:

1. cut the sort order ``(keys, order)`` into buckets of similar row counts:
   a sample of sort keys, taken by each task on its own, gives the bucket bounds, and
   each row's bucket is found by a binary search over the bounds (nested
   ``CASE`` expressions, or an array search for many buckets). The bucket is a
   pure function of the row, so a recomputed task
   puts every row in the same bucket, and a key or instant holding a large
   share of the rows spans several buckets;
2. run the aggregate within each (bucket, key) stretch of the order;
3. total each stretch, scan those totals per key across buckets (a table of at
   most keys + buckets rows) and combine the carry from earlier buckets with
   every row.

Supported aggregates are associative: ``max``, ``min`` and ``sum``. Max and min
accept struct columns, which gives arg-max style results (the warmest reading,
the latest control row) with ties settled by later struct fields.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}
BUCKET = "_scan_bucket"
SAMPLES_PER_BUCKET = 20
MAX_SAMPLE = 1_000_000
# Up to this many bounds the search is a tree of CASE expressions, compiled
# with the rest of the stage; beyond it (where generated code would grow too
# large) it is a binary search over one constant array of bounds.
CASE_TREE_LIMIT = 256


def _combine(op: str, local: Column, carry: Column) -> Column:
    if op == "max":
        return F.greatest(local, carry)
    if op == "min":
        return F.least(local, carry)
    return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))


def sort_key(df: DataFrame, cols: list[str]) -> Column:
    """The columns as one comparable struct; timestamps become epoch microseconds."""
    types = dict(df.dtypes)
    parts = []
    for i, c in enumerate(cols):
        col = F.unix_micros(c) if types[c].startswith("timestamp") else F.col(c)
        parts.append(col.alias(f"k{i}"))
    return F.struct(*parts)


def _literal_key(values, key_type: T.StructType) -> Column:
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, key_type.fields)])


def _search(key: Column, bounds: list[Column], lo: int, hi: int) -> Column:
    """Number of bounds <= key, known to lie in [lo, hi]."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(key >= bounds[mid - 1], _search(key, bounds, mid, hi)).otherwise(
        _search(key, bounds, lo, mid - 1))


def _search_array(key: Column, bounds: list[Column]) -> Column:
    """Number of bounds <= key by binary search over a constant array."""
    arr = F.array(*bounds)
    n = len(bounds)
    steps = max(1, math.ceil(math.log2(n + 1)))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"] + 1) / 2).cast("int")
        ge = key >= F.element_at(arr, F.greatest(mid, F.lit(1)))
        live = acc["lo"] < acc["hi"]
        return F.struct(F.when(live & ge, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(live & ~ge, mid - 1).otherwise(acc["hi"]).alias("hi"))

    start = F.struct(F.lit(0).alias("lo"), F.lit(n).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)["lo"]


def order_buckets(df: DataFrame, cols: list[str], buckets: int, seed: int = 17) -> Column:
    """A column numbering at most ``buckets`` contiguous, similar-sized stretches
    of the order ``cols``.

    The bounds come from a sample of sort keys: each task keeps the keys whose
    hash falls below a threshold, set from the number of rows so that about
    ``SAMPLES_PER_BUCKET`` keys per bucket pass. No task sees more than its own
    rows, and every run picks the same keys.
    """
    keyed = df.select(sort_key(df, cols).alias("k"))
    key_type = keyed.schema["k"].dataType
    total = df.count()
    wanted = min(buckets * SAMPLES_PER_BUCKET, MAX_SAMPLE)
    draw = F.pmod(F.xxhash64("k", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    sample = [tuple(r.k) for r in keyed.where(draw < wanted / max(total, 1)).orderBy("k").collect()]
    bounds = []
    for i in range(1, buckets):
        bound = sample[i * len(sample) // buckets] if sample else None
        if bound is not None and (not bounds or bound != bounds[-1]):
            bounds.append(bound)
    literals, key = [_literal_key(b, key_type) for b in bounds], sort_key(df, cols)
    if len(cols) == 1:
        # Plain values compare much faster than structs of one field.
        literals, key = [F.lit(b[0]).cast(key_type[0].dataType) for b in bounds], key["k0"]
    if len(literals) <= CASE_TREE_LIMIT:
        return _search(key, literals, 0, len(literals))
    return _search_array(key, literals)


def prefix_scan(df: DataFrame, keys: list[str], order: list[str],
                specs: list[tuple[str, str, Column]], inclusive: bool = True,
                buckets: int | None = None, keep_buckets: bool = False) -> DataFrame:
    """Add one column per spec ``(name, op, column)``: ``op`` of ``column`` over
    the rows of the same key that come earlier in ``order`` (and the row itself
    when ``inclusive``). ``order`` should be unique within a key and keys must
    not be null. A prefix with no rows gives null for max and min and 0 for sum.

    With ``keep_buckets`` the result keeps the rows' buckets in a column, which a
    further scan by the same keys and order uses: it takes no sample, so that the
    first scan runs once, and needs no shuffle of its own.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    b = BUCKET
    frame_end = Window.currentRow if inclusive else -1
    bucketed = df if b in df.columns else df.withColumn(b, order_buckets(df, [*keys, *order], n))
    w_local = (Window.partitionBy(b, *keys).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, frame_end))
    local = bucketed.select("*", *[_AGG[op](c).over(w_local).alias(f"_local_{name}")
                                   for name, op, c in specs])
    totals = local.groupBy(b, *keys).agg(*[_AGG[op](c).alias(f"_total_{name}")
                                           for name, op, c in specs])
    w_carry = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(b, *keys, *[_AGG[op](f"_total_{name}").over(w_carry).alias(f"_carry_{name}")
                                      for name, op, _ in specs])
    if not keys:
        # One row per bucket: a size fixed by the bucket count.
        carry = F.broadcast(carry)
    joined = local.join(carry, [b, *keys], "left")
    return joined.select(
        *[F.col(c) for c in bucketed.columns if c != b or keep_buckets],
        *[_combine(op, F.col(f"_local_{name}"), F.col(f"_carry_{name}")).alias(name)
          for name, op, _ in specs])
