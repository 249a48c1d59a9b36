"""Streaming forms over small folders of files built by the tests."""

import os
import tempfile
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.operators.sketches import GrowingFilter
from eventlens.operators.windows import apply_per_window
from eventlens.plans import sensors
from eventlens.sources.tables import literal_table, read_table
from eventlens.streaming import jobs, keyed, sequences


def _parts(df, folder, n=3, order="line_id"):
    """Write ``df`` as ``n`` files in arrival order, each in its own folder."""
    pdf = df.toPandas().sort_values(order)
    for i in range(n):
        chunk = pdf.iloc[i * len(pdf) // n:(i + 1) * len(pdf) // n]
        os.makedirs(f"{folder}/part-{i}", exist_ok=True)
        chunk.to_parquet(f"{folder}/part-{i}/data.parquet", coerce_timestamps="us", index=False)


def test_literal_table_has_the_table_layout(spark):
    df = literal_table(spark, "smoke_levels", [(1, None, "HIGH")])
    assert df.columns == ["level_id", "ts", "smoke_level"] and df.count() == 1


def test_running_count_stream_ends_at_the_batch_count(spark, small):
    folder = tempfile.mkdtemp(prefix="count-stream-")
    _parts(read_table(spark, small, "sensor_readings"), f"{folder}/in", order="reading_id")
    stream = jobs.read_table_stream(spark, f"{folder}/in/*", "sensor_readings", max_files=1)
    jobs.running_count_stream(stream, "sensor_id", f"{folder}/out", f"{folder}/ck").awaitTermination()
    got = {r.sensor_id: r["count"] for r in jobs.read_latest_counts(spark, f"{folder}/out", "sensor_id").collect()}
    want = {r.sensor_id: r["count"] for r in read_table(spark, small, "sensor_readings").groupBy("sensor_id").count().collect()}
    assert got == want


def test_apply_per_window_sees_whole_windows(spark, small):
    def extremes(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sensor_id": [pdf.sensor_id.iloc[0]], "window_start": [pdf.window_start.iloc[0]],
                             "min_temp": [pdf.temperature.min()], "max_temp": [pdf.temperature.max()]})
    table = read_table(spark, small, "sensor_readings").where(F.col("temperature").isNotNull())
    got = apply_per_window(table, ["sensor_id"], "ts", "5 seconds", extremes,
                           "sensor_id string, window_start timestamp, min_temp double, max_temp double")
    want = sensors.window_min_max(spark, small).select("sensor_id", "window_start", "min_temp", "max_temp")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_reconcile_stream_handles_disorder_restarts_and_large_ids(spark, tmp_path):
    big = 2**60 + 5
    at = datetime(2024, 1, 1)

    def arrive(part, shop, provider):
        for table, rows in (("order_events", [(i, o, "pay", t) for i, o, t in shop]),
                            ("payments", [(i, o, None, t) for i, o, t in provider])):
            table_rows = [(r[0], r[1], r[2], at + timedelta(seconds=r[3])) for r in rows]
            schema = {"order_events": "event_id long, order_id string, event_type string, ts timestamp",
                      "payments": "pay_id long, order_id string, channel string, ts timestamp"}[table]
            spark.createDataFrame(table_rows, schema).write.parquet(f"{tmp_path}/{table}/{part}")
        streams = [jobs.read_table_stream(spark, f"{tmp_path}/{t}/*", t) for t in ("order_events", "payments")]
        sequences.reconcile_stream(*streams, f"{tmp_path}/out", f"{tmp_path}/ck", state_partitions=2, shards=2).awaitTermination()

    arrive("first", [(big, "a", 9), (2, "b", 0)], [(4, "b", 20)])
    arrive("second", [(3, "a", 1), (9, "end", 90000)], [(big + 1, "a", 10), (9, "end", 90000)])
    got = spark.read.parquet(f"{tmp_path}/out").select("order_id", "order_event_id", "pay_id", "status").collect()
    assert {tuple(r) for r in got} == {("a", big, big + 1, "matched"), ("a", 3, None, "unmatched_order"),
                                       ("b", 2, None, "unmatched_order"), ("b", None, 4, "unmatched_payment")}
    assert len(got) == 4


def test_relay_refuses_its_own_topic(spark):
    with pytest.raises(ValueError):
        keyed.topic_relay_stream(None, "behavior", "behavior", None, "unused")


def test_growing_filter_never_overcounts_and_survives_storage():
    values = np.random.default_rng(1).integers(0, 1 << 40, 60_000)
    users = GrowingFilter()
    for part in np.array_split(np.concatenate([values, values[:9_000]]), 23):
        users.add_new(part)
        users = GrowingFilter(users.count, users.to_bytes())
    exact = len(np.unique(values))
    assert exact * 0.995 <= users.count <= exact
    assert len(users.to_bytes()) < 8 * exact


def test_ranges_of_offsets_join():
    ranges = keyed.join_ranges([], np.array([5, 3, 4, 9]))
    assert ranges == [[3, 5], [9, 9]]
    assert keyed.join_ranges(ranges, np.array([8, 7, 6, 20, 4])) == [[3, 9], [20, 20]]
