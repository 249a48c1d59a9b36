"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

from eventlens.sources.tables import in_utc


def duck_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/Los_Angeles'")  # results must not depend on it
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype("float64") + 0.0
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("object").where(s.notna(), None)
        else:
            out[c] = s.astype("object").where(s.notna(), None)
    return out


def _sort(df: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame({c: df[c].map(lambda v: (v is None or (isinstance(v, float) and math.isnan(v)), str(v)))
                         for c in df.columns})
    order = keys.apply(tuple, axis=1).sort_values().index
    return df.loc[order].reset_index(drop=True)


def assert_same(spark_df, folder: str, sql: str, rel_tol: float = 1e-9) -> int:
    """Assert equal rows (as multisets); return the row count."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(duck_result(folder, in_utc(sql)))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got, want = _sort(got), _sort(want)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c], want[c])):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
                    assert (a is None or (isinstance(a, float) and math.isnan(a))) and \
                           (b is None or (isinstance(b, float) and math.isnan(b))), (c, i, a, b)
                else:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (c, i, a, b)
            else:
                if hasattr(a, "item"):
                    a = a.item()
                if hasattr(b, "item"):
                    b = b.item()
                assert a == b or (pd.isna(a) and pd.isna(b)), (c, i, a, b)
    return len(got)
