"""Properties of the distributed operators against plain sequential computations."""

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators.patterns import with_next_rows
from eventlens.operators.scan import prefix_scan

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),   # one key holds most rows
              st.integers(min_value=0, max_value=50),             # coarse times: many ties
              st.one_of(st.none(), st.integers(min_value=-20, max_value=20))),
    min_size=0, max_size=260)


def _frame(spark, rows):
    pdf = pd.DataFrame([(k, t, i, v) for i, (k, t, v) in enumerate(rows)], columns=["k", "t", "id", "v"])
    return spark.createDataFrame(pdf.astype({"v": "Int64"}) if len(pdf) else pdf,
                                 "k string, t long, id long, v long")


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, inclusive=st.booleans(), buckets=st.sampled_from([2, 3, 8]))
def test_prefix_scan_equals_sequential(spark, rows, inclusive, buckets):
    df = _frame(spark, rows)
    got = prefix_scan(df, ["k"], ["t", "id"], [("mx", "max", F.col("v")), ("n", "sum", F.lit(1)),
                                              ("first", "min", F.struct("t", "id"))],
                      inclusive=inclusive, buckets=buckets)
    got = {r.id: (r.mx, r.n, None if r.first is None else r.first.id) for r in got.collect()}
    want = {}
    by_key = {}
    for i, (k, t, v) in sorted(enumerate(rows), key=lambda x: (x[1][0], x[1][1], x[0])):
        seen = by_key.setdefault(k, [])
        window = seen + [(t, i, v)] if inclusive else list(seen)
        values = [x[2] for x in window if x[2] is not None]
        want[i] = (max(values) if values else None, len(window), min(window)[1] if window else None)
        seen.append((t, i, v))
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy)
def test_next_rows_equal_lead_within_limit(spark, rows):
    df = _frame(spark, rows).withColumn("ts", F.timestamp_seconds(F.col("t") * 7))
    got = with_next_rows(df, ["k"], "ts", "id", 2, "20 seconds", ["id", "ts"], chunk="1 minute")
    got = {r.id: tuple(None if n is None or (n.ts - r.ts).total_seconds() >= 20 else n.id
                       for n in (r.next_1, r.next_2)) for r in got.collect()}
    want = {}
    for k in {k for k, _, _ in rows}:
        seq = sorted((t * 7, i) for i, (kk, t, _) in enumerate(rows) if kk == k)
        for pos, (t, i) in enumerate(seq):
            nxt = []
            for j in (1, 2):
                n = seq[pos + j] if pos + j < len(seq) else None
                nxt.append(n[1] if n is not None and n[0] - t < 20 else None)
            want[i] = tuple(nxt)
    assert got == want


def test_many_buckets_use_the_array_search(spark):
    df = spark.range(0, 30000).select((F.col("id") % 7).cast("string").alias("k"), F.col("id").alias("t"),
                                      (F.col("id") * 37 % 101).alias("v"))
    got = prefix_scan(df, ["k"], ["t"], [("m", "max", F.col("v")), ("n", "sum", F.lit(1))], buckets=600)
    want = df.toPandas().sort_values(["k", "t"])
    want["m"] = want.groupby("k")["v"].cummax()
    want["n"] = want.groupby("k").cumcount() + 1
    got = got.toPandas().sort_values(["k", "t"])
    assert got["m"].tolist() == want["m"].tolist() and got["n"].tolist() == want["n"].tolist()


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40),
                               st.integers(-5, 5)), max_size=80),
       slide=st.sampled_from([1, 2, 5]), panes=st.sampled_from([1, 3, 4]))
def test_sliding_aggregate_equals_brute_force(spark, rows, slide, panes):
    from eventlens.operators.windows import sliding_aggregate
    size = slide * panes
    pdf = pd.DataFrame(rows, columns=["k", "t", "v"])
    df = spark.createDataFrame(pdf, "k string, t long, v long").withColumn("ts", F.timestamp_seconds("t"))
    got = sliding_aggregate(df, ["k"], "ts", f"{size} seconds", f"{slide} seconds",
                            [("n", "count", None), ("s", "sum", "v"), ("lo", "min", "v"), ("hi", "max", "v")])
    def order(x):
        return (x[0] is None, x[0] or "", x[1:])
    got = sorted(((r.k, int(r.window_start.timestamp()), r.n, r.s, r.lo, r.hi) for r in got.collect()), key=order)
    want = {}
    for k, t, v in rows:
        first = (t // slide) * slide - size + slide
        for start in range(first, t + 1, slide):
            if start <= t < start + size:
                n, s_, lo, hi = want.get((k, start), (0, 0, None, None))
                want[(k, start)] = (n + 1, s_ + v, v if lo is None else min(lo, v), v if hi is None else max(hi, v))
    want = sorted(((k, st_, *vals) for (k, st_), vals in want.items()), key=order)
    assert got == [tuple(w) for w in want]


@pytest.mark.parametrize("job", ["temperature_rise_alert", "periodic_cumulative_count", "rolling_reduce",
                                 "sensor_switch_gate"])
def test_results_do_not_depend_on_partitioning(spark, odd, job):
    from eventlens.plans import sensors
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(tuple(r) for r in getattr(sensors, job)(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
