"""Whitening of embeddings: principal components by Jacobi-Davidson.

The covariance matrix is never formed. The solver only asks for its products
with a few vectors at a time, and each product is one pass over the centred rows
on the executors, for all these vectors together.

* The solver keeps a small subspace and its products. The eigenvectors of the
  covariance within it (Rayleigh-Ritz) are the present guesses.
* Each guess that is not yet exact asks for a correction: the solution of the
  covariance less its eigenvalue, on what is orthogonal to all that is locked
  and to the guess itself. A few steps of MINRES solve it roughly, in step for
  all guesses.
* Corrections widen the subspace. A guess whose residual has come down to
  rounding error is locked, in order of eigenvalue, until all are.

Rows are taken as whole numbers (64 times an entry, rounded down, plus a million),
so sums and deviations are exact and rows are centred before they are multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import stored
from eventlens.llm.vectors import matrix, usable_vectors
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

PACK_ROWS = 512
INNER_STEPS = 6
RESIDUAL = 3e-15


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Entries beyond 2**25 in size count as 2**25, so that sums stay within 64 bits."""
    return np.floor(64 * np.clip(vectors, -2.0 ** 25, 2.0 ** 25)).astype(np.int64) + 1_000_000


def summed(rows: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray], kind=np.float64) -> np.ndarray | None:
    """The sum of an array over all batches: per task, then per group of tasks, then here."""
    def pack(total) -> Iterator[pa.RecordBatch]:
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(batch)
                total = part if total is None else total + part
        yield from pack(total)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in batch.column("part").to_pylist():
                part = np.frombuffer(part, kind)
                total = part if total is None else total + part
        yield from pack(total)

    groups = max(1, isqrt(rows.rdd.getNumPartitions()))
    parts = rows.mapInArrow(each, "part binary").repartition(groups).mapInArrow(merge, "part binary").collect()
    return sum(np.frombuffer(p.part, kind) for p in parts) if parts else None


def minres(apply: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, steps: int) -> np.ndarray:
    """Rough solutions x of ``apply(x) = wanted``, a symmetric problem per column.

    Each step applies the operator once more and takes the combination of all
    steps that leaves the smallest residual, column by column.
    """
    tried, results, rest, found = [], [], wanted, np.zeros_like(wanted)
    for _ in range(steps):
        direction = results[-1] if results else wanted
        result = apply(direction)
        # Symmetry leaves only the last two results to be orthogonal to.
        for old, old_result in list(zip(tried, results))[-2:]:
            part = (old_result * result).sum(0)
            direction, result = direction - part * old, result - part * old_result
        length = np.sqrt((result ** 2).sum(0))
        length[length == 0] = np.inf
        direction, result = direction / length, result / length
        tried.append(direction)
        results.append(result)
        part = (result * rest).sum(0)
        found, rest = found + part * direction, rest - part * result
    return found


def principal_axes(product: Callable[[np.ndarray], np.ndarray], size: int, most: int,
                   seed: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric operator on ``size``
    dimensions, falling, and their unit eigenvectors as columns."""
    most = min(most, size)
    room = min(size, 4 * most)
    space = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(size, most + 4))))[0]
    image = product(space)
    least = np.full(most, np.inf)
    stale = 0
    while True:
        inside = space.T @ image
        values, turn = np.linalg.eigh((inside + inside.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        residuals = image[:, :most] - space[:, :most] * values[:most]
        sizes = np.sqrt((residuals ** 2).sum(0))
        exact = sizes <= RESIDUAL * np.sqrt(size) * abs(values[0])
        # Rounding sets the last digits: stop as well once nothing gets better.
        stale = 0 if (sizes < 0.5 * least).any() else stale + 1
        least = np.minimum(least, sizes)
        if exact.all() or stale > 3:
            return values[:most], space[:, :most]
        locked = space[:, :most][:, np.cumprod(exact).astype(bool)]
        open_ = np.flatnonzero(~exact)
        guesses, near = space[:, open_], values[open_]

        def aside(x: np.ndarray) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - guesses * (guesses * x).sum(0)

        fixes = aside(minres(lambda x: aside(product(aside(x)) - near * aside(x)), -aside(residuals[:, open_]), INNER_STEPS))
        if space.shape[1] + len(open_) > room:
            keep = max(most, room - len(open_))
            space, image = space[:, :keep], image[:, :keep]
        for _ in range(2):
            fixes = fixes - space @ (space.T @ fixes)
            axes, lengths, _ = np.linalg.svd(fixes, full_matrices=False)
            fixes = axes[:, lengths > 1e-12 * max(lengths[0], 1e-300)][:, :size - space.shape[1]]
        if fixes.shape[1]:
            space, image = np.column_stack([space, fixes]), np.column_stack([image, product(fixes)])


def whiten(embeddings: DataFrame, most: int = 32) -> DataFrame:
    """Every vector's first ``most`` whitened coordinates, a row for each.

    Returned are ``vec_id``, ``component`` (from 1, by falling variance), ``n``
    (vectors), ``deviation`` (sum over dimensions of (n x - S)^2, S being the sum
    of all x; null where it passes 64 bits), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error``, the largest entry
    by which the covariance of all whitened coordinates differs from the identity.

    Vectors that are null, empty, of a length of their own or hold null or
    non-finite entries are left out. Repeated rows count each time, null ids are
    kept, other columns are ignored. Components without variance are left out: a
    table whose vectors are all equal gives no row.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    rows, size = usable_vectors(embeddings.select("vec_id", "embedding"))
    kind = dict(rows.dtypes)["vec_id"]
    schema = (f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")

    def sums_of(batch: pa.RecordBatch) -> np.ndarray:
        x = whole_numbers(matrix(batch.column("embedding"), size))
        return np.concatenate([[len(x)], x.sum(0)])

    sums = summed(rows, sums_of, np.int64)
    if sums is None:
        return spark.createDataFrame([], schema)
    n, total = int(sums[0]), sums[1:]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = (n * whole_numbers(matrix(batch.column("embedding"), size)) - total) / n
            packs = [apart[i:i + PACK_ROWS].tobytes() for i in range(0, len(apart), PACK_ROWS)]
            yield pa.RecordBatch.from_arrays([pa.array(packs, pa.binary())], names=["pack"])

    centred = stored(rows.mapInArrow(pack, "pack binary"), "centred-vectors")

    def over_packs(part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return summed(centred, lambda batch: sum(part(np.frombuffer(p.as_py()).reshape(-1, size)).ravel()
                                                 for p in batch.column("pack"))) / n

    def product(axes: np.ndarray) -> np.ndarray:
        return over_packs(lambda rows: rows.T @ (rows @ axes)).reshape(size, -1)

    trace = over_packs(lambda rows: (rows ** 2).sum(keepdims=True))[0]
    if trace == 0:
        return spark.createDataFrame([], schema)
    values, axes = principal_axes(product, size, most)
    varied = values > 1e-12 * values[0]
    values, axes = values[varied], axes[:, varied]
    scaled = axes / np.sqrt(values)
    k = len(values)

    def moments(rows: np.ndarray) -> np.ndarray:
        white = rows @ scaled
        return np.vstack([white.T @ white, white.sum(0)])

    moments = over_packs(moments).reshape(k + 1, k)
    error = float(np.abs(moments[:k] - np.outer(moments[k], moments[k]) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * whole_numbers(matrix(batch.column("embedding"), size)) - total
            fits = (apart.astype(np.float64) ** 2).sum(1) < 2.0 ** 63
            each = np.repeat(np.arange(len(apart)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(apart))),
                 pa.array(np.full(len(each), n)), pa.array((apart ** 2).sum(1)[each], mask=~fits[each]),
                 pa.array((apart / n @ scaled).ravel()), pa.array(np.tile(values / trace, len(apart))),
                 pa.array(np.full(len(each), error))], names=schema_names)

    schema_names = [c.split()[0] for c in schema.split(", ")]
    return rows.mapInArrow(project, schema)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened coordinates of every row of ``embeddings``."""
    return whiten(read_table(spark, folder, "embeddings", "vec_id", "embedding"))
