"""User-defined aggregates.

Spark runs a grouped-aggregate pandas UDF on a whole group at once, so a
user-defined aggregate here merges *partial states* rather than raw rows: the
rows are first reduced with built-in, map-side-combined aggregates to at most
one ``(sum, count)`` pair per group and salt, and the registered aggregate
merges those pairs. However many rows a group has, the aggregate sees at most
``salts`` rows of it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import ship_package

DEFAULT_SALTS = 64


def _merge_mean(sums: pd.Series, counts: pd.Series) -> float:
    """Merge (sum, count) accumulators into a mean; null when the count is 0."""
    n = counts.sum()
    return float(sums.sum() / n) if n else None


_UDFS: dict = {}


def mean_from_parts():
    """The grouped-aggregate UDF ``(sum, count) -> mean``, made once per process."""
    if "mean" not in _UDFS:
        _UDFS["mean"] = F.pandas_udf(_merge_mean, "double")
    return _UDFS["mean"]


def register_mean_from_parts(spark: SparkSession, name: str = "mean_from_parts") -> None:
    """Make the aggregate callable from SQL as ``name(sum, count)``."""
    spark.udf.register(name, mean_from_parts())


def _plain_mean(values: pd.Series) -> float:
    """The mean of the values that are not null; null when there are none."""
    return _merge_mean(values, values.notna())


def register_plain_mean(spark: SparkSession, name: str = "plain_mean") -> None:
    """Make the mean callable from SQL on the column itself, as ``name(column)``.

    Spark hands a user-defined aggregate all values of a group at once, so a group
    has to fit a task's memory; :func:`salted_mean` has no such limit.
    """
    ship_package(spark)
    if "plain" not in _UDFS:
        _UDFS["plain"] = F.pandas_udf(_plain_mean, "double")
    spark.udf.register(name, _UDFS["plain"])


def partial_sums(df: DataFrame, key: str, value: str, salt_by: Column,
                 salts: int = DEFAULT_SALTS) -> DataFrame:
    """Per key and salt (a hash of ``salt_by``): ``_sum`` and ``_count`` of non-null values."""
    salt = F.pmod(F.xxhash64(salt_by), F.lit(salts))
    return (df.groupBy(key, salt.alias("_salt"))
            .agg(F.sum(value).alias("_sum"), F.count(value).alias("_count")))


def salted_mean(df: DataFrame, key: str, value: str, name: str, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Mean of ``value`` per ``key`` through :func:`mean_from_parts`.

    The salt is a hash of every column of the row, so it is the same when a
    task is recomputed.
    """
    ship_package(df.sparkSession)
    parts = partial_sums(df, key, value, F.struct(*df.columns), salts)
    return parts.groupBy(key).agg(mean_from_parts()("_sum", "_count").alias(name))


def mean_of(value) -> Column:
    """The same mean as a built-in aggregate expression for table code."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v) / F.count(v)
