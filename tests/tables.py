"""Write small tables built by a test as parquet files in a new folder."""

import os
import tempfile

import pandas as pd

BASE = pd.Timestamp("2024-11-11 00:00:00", tz="UTC")


def at(seconds: float) -> pd.Timestamp:
    """A time ``seconds`` after midnight of 2024-11-11 UTC."""
    return BASE + pd.Timedelta(milliseconds=round(seconds * 1000))


def write_tables(**tables: pd.DataFrame) -> str:
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, df in tables.items():
        df.to_parquet(os.path.join(folder, f"{name}.parquet"), coerce_timestamps="us", index=False)
    return folder
