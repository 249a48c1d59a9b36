"""Values that must come through unchanged: large ids, signs of zero, odd line ends."""

import datetime as dt
import math

from pyspark.sql import functions as F

from eventlens.functions.tables import register_hash_pieces
from eventlens.functions.text import plain_decimal, split_on_hash, split_words
from eventlens.operators.stateful import keyed_process
from eventlens.plans.ingest import dedup_routes
from eventlens.plans.sequences import Reconciler
from eventlens.streaming.jobs import read_ingested

NOON = dt.datetime(2024, 11, 11, 12)


def test_reconciled_ids_are_not_rounded(spark):
    big = 2 ** 60
    rows = [("a", NOON, 0, big + 1), ("a", NOON, 1, big + 3), ("b", NOON, 1, big + 5), ("c", NOON, 0, big + 7)]
    table = spark.createDataFrame(rows, "order_id string, ts timestamp, side int, row_id long")
    found = keyed_process(table, ["order_id"], ["ts", "side"], lambda key: Reconciler(key, 5_000_000),
                          "order_id string, order_event_id long, pay_id long, status string", ["ts"], partitions=1)
    assert {tuple(r)[:3] for r in found.collect()} == {("a", big + 1, big + 3), ("b", None, big + 5), ("c", big + 7, None)}


def test_only_separators_end_a_text(spark):
    for text, words in (("x  ", ["x", " "]), ("a b \n", ["a", "b"]), ("a\r\nb", ["a", "", "b"])):
        assert spark.range(1).select(split_words(F.lit(text))).first()[0] == words
    register_hash_pieces(spark, "pieces_of")
    for text, pieces in (("a#\r", ["a", "\r"]), ("a#\n", ["a", "\n"]), ("a##", ["a"]), ("##", [])):
        assert spark.range(1).select(split_on_hash(F.lit(text))).first()[0] == pieces
        spark.createDataFrame([(text,)], "t string").createOrReplaceTempView("one_text")
        assert [r.word for r in spark.sql("SELECT p.word FROM one_text, LATERAL pieces_of(t) p").collect()] == pieces


def test_cleaned_readings_keep_the_sign_of_zero(spark):
    rows = spark.createDataFrame([(1, "s", NOON, -0.0, NOON), (2, "s", NOON, 0.0, NOON)],
                                 "reading_id long, sensor_id string, ts timestamp, temperature double, ingest_ts timestamp")
    kept = dedup_routes(rows).collect()
    assert len(kept) == 1 and math.copysign(1, kept[0].temperature) == -1


def test_huge_values_do_not_fail(spark):
    assert spark.range(1).select(plain_decimal(F.lit(1e21))).first()[0] is not None


def test_ingested_table_before_its_first_batch(spark, tmp_path):
    assert read_ingested(spark, str(tmp_path)).count() == 0
