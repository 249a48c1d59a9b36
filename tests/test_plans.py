"""The physical plans have the shape the jobs are designed for."""

import pytest

from eventlens.operators.scan import order_buckets
from eventlens.operators.stateful import gap_segments
from eventlens.plans import  sequences

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def large(request):
    import os
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def test_interval_join_keys_include_a_time_bucket(spark, large):
    plan = plan_of(sequences.interval_join(spark, large))
    assert "_bucket" in plan and "Join" in plan


def test_buckets_are_of_similar_size(spark):
    """Bounds from a hash sample cut the order into stretches of similar size."""
    rows = spark.range(10_000)
    bucket = order_buckets(rows, ["id"], 8)
    sizes = [r["count"] for r in rows.groupBy(bucket.alias("b")).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 3 * min(sizes)


def test_a_scan_on_a_scan_shares_its_buckets(spark):
    rows = spark.range(5_000).selectExpr("id % 7 AS k", "id AS ts_us", "timestamp_micros(id * 1000000) AS ts")
    plan = plan_of(gap_segments(rows, ["k"], ["ts", "ts_us"], "ts", "7 seconds"))
    assert plan.count("Exchange hashpartitioning(_scan_bucket") <= 4
    segments = gap_segments(rows, ["k"], ["ts", "ts_us"], "ts", "6 seconds")
    assert segments.groupBy("k").agg({"segment": "max"}).where("`max(segment)` < 700").isEmpty()
