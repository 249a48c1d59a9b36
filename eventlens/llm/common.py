"""Helpers shared by the corpus operators."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import new_work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_freed(spark: SparkSession):
    """Jobs run inside delete their shuffle files as soon as they end, so a
    chain of jobs needs the disk of its largest one, not of all together."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def stored(df: DataFrame, purpose: str, by: str | None = None) -> DataFrame:
    """``df`` written once to the cluster's shared work folder and read back:
    later steps do not recompute it, and a lost executor loses none of it.
    Rows that differ in ``by``, its last column, go to folders of their own."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    with shuffle_files_freed(spark):
        df.write.mode("overwrite").parquet(path, partitionBy=by)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote in this run and no later step reads."""
    for table in tables:
        sc = table.sparkSession.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(table.stored_at)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def partitions_for(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def uniform(*columns: str | Column, seed: int = 0) -> Column:
    """A number in [0, 1) that depends only on the row's columns and the seed,
    so a recomputed task draws the same one."""
    bits = F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11)
    return bits / F.lit(float(1 << 53))


# ASCII signs and control characters part words; other bytes belong to letters.
_SPACED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case, without ASCII signs, as UTF-8."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_SPACED).split()


def in_fold(column: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the value as text leaves ``fold`` when divided by
    ``folds``: the rows held out from learning. False for null."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, by: str, most: int, seed: int = 5) -> DataFrame:
    """About ``most`` rows at the most, as many from each value of ``by``
    as it has, up to an equal part; chosen by hash, so every run takes the same."""
    counts = {r[0]: r[1] for r in rows.groupBy(by).count().collect()}
    part = most // max(1, len(counts))
    chance = F.lit(0.0)
    for value, count in counts.items():
        chance = F.when(F.col(by) == value, part / count).otherwise(chance)
    return rows.where(uniform("doc_id", seed=seed) < chance).limit(most * 2)
