"""The headerless five-field click-log CSV line: ``user,item,category,behavior,seconds``.

A line is valid when it splits on ``,`` into exactly five fields; fields 1, 2,
3 and 5 are non-empty runs of ASCII digits that fit a signed 64-bit integer;
field 4 is non-empty; and field 5, as epoch seconds, falls in the years 2000
to 2099 (UTC). Nothing is trimmed, so spaces, a carriage return, a header or
an empty line make it invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.routing import split_routes
from eventlens.sources.lines import epoch_seconds_in_range

DIGITS = r"\A[0-9]+\z"


def _long_field(field: Column) -> Column:
    return F.when(field.rlike(DIGITS), field.try_cast("bigint"))


def parse_click_line(line: Column) -> Column:
    """A struct ``(valid, user_id, item_id, category_id, behavior, event_time)``."""
    fields = F.split(line, ",", -1)
    five = F.size(fields) == 5
    user, item, category = (_long_field(F.get(fields, i)) for i in range(3))
    behavior, seconds = F.get(fields, 3), F.get(fields, 4)
    secs = _long_field(seconds)
    valid = (line.isNotNull() & five & user.isNotNull() & item.isNotNull() & category.isNotNull()
             & (F.length(behavior) > 0) & secs.isNotNull() & epoch_seconds_in_range(seconds))
    valid = F.coalesce(valid, F.lit(False))
    return F.struct(valid.alias("valid"),
                    F.when(valid, user).alias("user_id"), F.when(valid, item).alias("item_id"),
                    F.when(valid, category).alias("category_id"), F.when(valid, behavior).alias("behavior"),
                    F.when(valid, F.timestamp_seconds(secs)).alias("event_time"))


def route_click_lines(df: DataFrame, line_col: str) -> DataFrame:
    """Add the parsed fields and a ``route`` of ``valid`` or ``quarantine``."""
    parsed = df.select("*", parse_click_line(F.col(line_col)).alias("_p")).select(
        *df.columns, "_p.*")
    return split_routes(parsed, [("valid", F.col("valid")), ("quarantine", ~F.col("valid"))]).drop("valid")


TYPED_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "event_time"]
