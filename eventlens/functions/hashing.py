"""A 32-bit string hash over UTF-16 code units, as SQL and as a Column.

For a string, ``h`` starts at 0 and for each UTF-16 code unit ``c`` (a
character beyond the basic plane is two units) becomes ``31 * h + c``, wrapped
to a signed 32-bit integer. That is the JVM's own string hash, so SQL's
``reflect`` calls it directly on each value, in the executors' JVM, with no
Python worker. The function multiplies ``h`` by a factor fixed when it is
registered, wrapped to 32 bits with 64-bit arithmetic, which cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_FACTOR = 12
_WORD = 4294967296  # 2^32
_HALF = 2147483648  # 2^31

_HASH_SQL = "CASE WHEN {s} IS NULL THEN NULL ELSE CAST(reflect('java.util.Objects', 'hashCode', {s}) AS BIGINT) END"


def _wrap_signed(x: str) -> str:
    return f"(CASE WHEN pmod({x}, {_WORD}L) >= {_HALF}L THEN pmod({x}, {_WORD}L) - {_WORD}L " \
           f"ELSE pmod({x}, {_WORD}L) END)"


def string_hash_sql(arg: str) -> str:
    """SQL for the unscaled hash of the string expression ``arg``."""
    return _HASH_SQL.format(s=arg)


def scaled_hash_sql(arg: str, factor: int) -> str:
    """SQL for ``hash(arg) * factor`` wrapped to a signed 32-bit integer."""
    return f"CAST({_wrap_signed(f'({string_hash_sql(arg)}) * {int(factor)}L')} AS INT)"


def string_hash(col: str, factor: int = 1) -> Column:
    """The hash (times ``factor``) of a string column, as a Column expression."""
    return F.expr(scaled_hash_sql(f"`{col}`", factor))


def register_string_hash(spark: SparkSession, name: str = "id_hash", factor: int | None = None) -> None:
    """Register ``name(s STRING) RETURNS INT`` with the factor fixed now
    (``DEFAULT_FACTOR`` when not given)."""
    f = DEFAULT_FACTOR if factor is None else factor
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
              f"RETURN {scaled_hash_sql('s', f)}")
