"""String column functions: UTC rendering, decimal text and word splitting.

All are Column expressions, evaluated in the JVM inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.operators.windows import col_of

# The whitespace characters that separate words: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"


def utc_format(ts, pattern: str) -> Column:
    """Render a timestamp as UTC wall-clock text, whatever the session time zone."""
    local_wall_clock = col_of(ts).cast("timestamp_ntz")
    utc_wall_clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"), local_wall_clock)
    return F.date_format(utc_wall_clock, pattern)


def plain_decimal(x) -> Column:
    """A double as plain decimal text: at least one digit after the point and
    no superfluous trailing zeros (``35.2``, ``-3.0``, ``0.0``); null stays null.

    Within [1e-3, 1e7) the shortest round-trip text is already plain; outside,
    the decimal value is written out in full and trailing zeros trimmed.
    """
    c = col_of(x)
    shortest = c.cast("string")
    digits = F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    expanded = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    magnitude = F.abs(c)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when((magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7)), shortest)
            .otherwise(F.coalesce(expanded, shortest)))


def split_pieces(text, separator_regex: str) -> Column:
    """Cut text at every single separator; trailing empty pieces are removed,
    other empty pieces stay. Text made only of separators gives an empty
    array, and the empty string gives one empty piece."""
    t = col_of(text)
    trimmed = F.regexp_replace(t, rf"(?:{separator_regex})+\z", "")
    only_separators = (F.length(t) > 0) & (F.length(trimmed) == 0)
    return (F.when(t.isNull(), F.lit(None))
            .when(only_separators, F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, separator_regex, -1)))


def split_words(text) -> Column:
    """Words of a line, cut at every single whitespace character."""
    return split_pieces(text, WHITESPACE_CLASS)


def split_on_hash(text) -> Column:
    """Pieces of a line cut at every ``#``."""
    return split_pieces(text, "#")
