"""Table functions: one input value, several output rows.

``hash_pieces`` cuts a string at every ``#`` after removing trailing ``#``
characters and returns ``(pos, word, piece_length)`` rows; a string of ``#``
only gives none and a string without ``#`` (the empty string too) gives one.
It is registered as a SQL table function, so SQL calls it with ``LATERAL`` and
the work stays in the JVM; :func:`hash_piece_rows` is the same for DataFrame
code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import split_on_hash

_PIECES_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING)
RETURNS TABLE (pos INT, word STRING, piece_length INT)
RETURN SELECT p.pos, p.col, length(p.col)
FROM (SELECT posexplode(
        CASE WHEN length(s) > 0 AND length(regexp_replace(s, '#+\\\\z', '')) = 0 THEN array()
             ELSE split(regexp_replace(s, '#+\\\\z', ''), '#', -1) END) AS (pos, col)) AS p
"""


def register_hash_pieces(spark: SparkSession, name: str = "hash_pieces") -> None:
    """Register the SQL table function ``name(s)``."""
    spark.sql(_PIECES_SQL.format(name=name))


def hash_piece_rows(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """Inner lateral join of each row to its pieces: ``keep`` columns, pos, word, piece_length."""
    return (df.select(*keep, F.posexplode(split_on_hash(text_col)).alias("pos", "word"))
            .withColumn("piece_length", F.length("word")))
