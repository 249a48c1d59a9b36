"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """The rows whose vector holds only finite numbers, and the vectors' length.

    Vectors of another length than most (of several, the greatest) can't be
    compared with the rest and are left out too.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = rows.where(finite & (F.size(column) > 0))
    most = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = most["size"] if most else 0
    return whole.where(F.size(column) == size), size


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A batch's vectors, one to a row, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
