"""Approximate nearest neighbours by largest inner product, along Hilbert curves.

Vectors that are near each other tend to lie near each other on a space-filling
curve, so a sorted table can be searched by looking a little way up and down
from where the query stands. One curve cuts some neighbours apart; several, each
through its own random projection and shifted by a random offset, rarely all do.

1. Every vector gets its place on each curve. The table is sorted by curve and
   place (``repartitionByRange``) and cut into blocks of a fixed number of rows.
2. How far to look is measured, not guessed: for a bounded sample of queries the
   true neighbours are found by comparing them with all rows, and the window is
   the number of blocks that reaches ``recall`` of those on one curve or another.
   Data without structure gets wide windows, clustered data narrow ones.
3. Every query visits the blocks in its window on each curve. Neighbouring blocks
   share a task, which merges what a query finds in them; the rest is merged and
   ranked by query.

A largest inner product is a smallest distance once a coordinate is added that
brings every candidate to the same length (and is zero for queries).

Equal vectors have equal scores, so only as many copies as a result can hold are
entered, those of the smallest ids. A group of copies is never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import partitions_for, stored
from eventlens.llm.vectors import matrix, usable_vectors
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

CURVES = 4
AXES, BITS = 8, 7
BLOCK_ROWS = 4096
SAMPLE = 256
HELD_PAIRS = 2_000_000
FOUND = "query_id bigint, vec_id bigint, score double"


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with whole coordinates, one row each,
    by Skilling's transform of the coordinates into the place's bits."""
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            high = (axis >> level & 1).astype(bool)
            swapped = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(high, low, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turned
    place = np.zeros_like(turned)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | axis >> level & 1
    return place


class Curves:
    """Random projections to a few axes, each with a shifted grid."""

    def __init__(self, sample: np.ndarray, longest: float, seed: int = 13):
        rng, size = np.random.default_rng(seed), sample.shape[1]
        self.longest = longest
        self.axes = rng.standard_normal((CURVES, size + 1, AXES)) / np.sqrt(size)
        self.shifts = rng.random((CURVES, AXES))
        seen = np.einsum("ns,csa->nca", self.levelled(sample), self.axes)
        self.middle, self.spread = seen.mean(0), seen.std(0) + 1e-12 * max(longest, 1e-300)

    def levelled(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0)
        return np.column_stack([vectors, np.sqrt(missing)])

    def places(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """A column per curve. Three standard deviations to either side fill the grid."""
        if query:
            lengths = np.sqrt((vectors ** 2).sum(1, keepdims=True))
            vectors = np.column_stack([vectors * (self.longest / lengths), np.zeros(len(vectors))])
        else:
            vectors = self.levelled(vectors)
        found = []
        for axes, middle, spread, shift in zip(self.axes, self.middle, self.spread, self.shifts):
            grid = ((vectors @ axes - middle) / spread / 6 + 0.5) * ((1 << BITS) - 1) + shift
            found.append(hilbert_places(np.clip(grid, 0, (1 << BITS) - 1), BITS))
        return np.column_stack(found)


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, most: int) -> Iterator[tuple]:
    """For each query its ``most`` nearest vectors of a block: query ids, ids and scores."""
    # A query's own row and the copies of one vector may stand among the best.
    wanted = min(2 * most + 2, len(ids))
    for i in range(0, len(queries), 1024):
        some, some_ids = queries[i:i + 1024], query_ids[i:i + 1024]
        near = np.argpartition(some @ vectors.T, len(ids) - wanted, axis=1)[:, len(ids) - wanted:]
        # Summed in one order wherever the pair meets, so that equal pairs have equal scores.
        scores = (some[:, None, :] * vectors[near]).sum(-1)
        scores[ids[near] == some_ids[:, None]] = -np.inf
        order = np.lexsort((ids[near], -scores), axis=1)[:, :most]
        near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
        row, column = np.nonzero(scores > -np.inf)
        yield some_ids[row], ids[near[row, column]], scores[row, column]


def merged(found: Iterator[tuple], most: int) -> Iterator[pa.RecordBatch]:
    """What a task has found, down to the best of each query before it is sent on.
    A task that meets very many queries sends in between."""
    held, size = [], 0

    def best() -> tuple:
        query_ids, ids, scores = map(np.concatenate, zip(*held))
        order = np.lexsort((ids, -scores, query_ids))
        query_ids, ids, scores = query_ids[order], ids[order], scores[order]
        again = (query_ids[1:] == query_ids[:-1]) & (ids[1:] == ids[:-1]) & (scores[1:] == scores[:-1])
        new = np.concatenate([[True], ~again])
        query_ids, ids, scores = query_ids[new], ids[new], scores[new]
        begins = np.flatnonzero(np.concatenate([[True], query_ids[1:] != query_ids[:-1]]))
        rank = np.arange(len(ids)) - np.repeat(begins, np.diff([*begins, len(ids)]))
        return query_ids[rank < most], ids[rank < most], scores[rank < most]

    def batch(columns: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["query_id", "vec_id", "score"])

    for part in found:
        if len(part[0]):
            held.append(part)
            size += len(part[0])
        if size > HELD_PAIRS:
            held = [best()]
            size = len(held[0][0])
            if size > HELD_PAIRS // 2:
                yield batch(held.pop())
                size = 0
    if held:
        yield batch(best())


def nearest(found: DataFrame, most: int) -> DataFrame:
    """The best ``most`` pairs of each query; a pair found more than once counts once."""
    place = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most).dropDuplicates(["query_id", "rank"])


def true_neighbours(vectors: DataFrame, sample: np.ndarray, sample_ids: np.ndarray, most: int) -> DataFrame:
    """The nearest of all rows for a few queries, which every task holds."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            if batch.num_rows:
                block = matrix(batch.column("embedding"), sample.shape[1])
                yield from best_of(sample, sample_ids, block, batch.column("vec_id").to_numpy(), most)
    return nearest(vectors.mapInArrow(lambda batches: merged(compare(batches), most), FOUND), most)


def sorted_along(vectors: DataFrame, queries: DataFrame, curves: Curves, size: int) -> DataFrame:
    """Vectors and queries with the ``block`` they stand in on each ``curve``."""
    def place(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = curves.places(matrix(batch.column("embedding"), size), query)
                for curve, places in enumerate(found.T):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(batch.num_rows, curve, np.int32)), pa.array(places),
                         pa.array(np.full(batch.num_rows, query)), *batch.columns],
                        names=["curve", "place", "is_query", "vec_id", "embedding"])
        return run

    columns = f"curve int, place bigint, is_query boolean, vec_id bigint, embedding {vectors.schema['embedding'].dataType.simpleString()}"
    both = vectors.mapInArrow(place(False), columns).unionByName(queries.mapInArrow(place(True), columns))
    order = ["curve", "place", "vec_id", "is_query"]
    ordered = both.repartitionByRange(partitions_for(vectors.sparkSession), *order).sortWithinPartitions(*order)
    # The number of a row holds its partition above bit 33 and its place there below.
    ordered = stored(ordered.withColumn("row", F.monotonically_increasing_id()), "curve-order")
    part = F.shiftright("row", 33)
    sizes = sorted(map(tuple, ordered.groupBy(part.alias("part")).count().collect()))
    starts = [(p, start) for (p, _), start in zip(sizes, accumulate((n for _, n in sizes), initial=0))]
    starts = F.broadcast(vectors.sparkSession.createDataFrame(starts, "part bigint, start bigint"))
    number = F.col("start") + F.col("row").bitwiseAND((1 << 33) - 1)
    return (ordered.withColumn("part", part).join(starts, "part")
            .withColumn("block", F.floor(number / BLOCK_ROWS)).drop("part", "start", "row", "place"))


def window_for(ordered: DataFrame, truth: DataFrame, recall: float) -> int:
    """Blocks to look to either side so that ``recall`` of the true pairs meet on some curve."""
    truth = F.broadcast(truth.select("query_id", "vec_id"))
    mine = ordered.where("is_query").select(F.col("vec_id").alias("query_id"), "curve", F.col("block").alias("own"))
    theirs = ordered.where("not is_query").select("vec_id", "curve", "block").join(truth, "vec_id")
    apart = theirs.join(mine, ["query_id", "curve"]).groupBy("query_id", "vec_id").agg(
        F.min(F.abs(F.col("block") - F.col("own"))).alias("blocks"))
    return int(np.ceil(apart.agg(F.percentile("blocks", recall)).first()[0] or 0))


def search(embeddings: DataFrame, queries: DataFrame, most: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``most`` nearest rows of ``embeddings`` for each row of ``queries``
    (both ``vec_id``, ``embedding``): ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the inner product in double precision; ties go to the smaller
    id, and a row is no neighbour of its own id. ``recall`` is what the windows
    are set to reach.

    Rows without an id, and vectors that are null, zero, of a length of their own
    or hold null or non-finite entries, take no part. Repeated rows count once.
    Rows that share an id but not the vector are all compared. Other columns are
    ignored. Fewer candidates give fewer rows, an empty table none.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    usable, size = usable_vectors(embeddings.select("vec_id", "embedding"))
    nonzero = F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
    usable = usable.where(nonzero)
    asked = queries.select("vec_id", "embedding").where(nonzero & (F.size("embedding") == size))
    asked = usable_vectors(asked)[0].distinct()
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    vectors = stored(usable.distinct().withColumn("copy", copy).where(F.col("copy") <= most + 1).drop("copy"), "vectors")
    sample = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().combine_chunks()
    if not sample.num_rows or vectors.isEmpty():
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    seen, seen_ids = matrix(sample.column("embedding").combine_chunks(), size), sample.column("vec_id").to_numpy()
    longest = vectors.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).first()[0] ** 0.5
    ordered = sorted_along(vectors, asked, Curves(seen, longest), size)
    window = window_for(ordered, true_neighbours(vectors, seen, seen_ids, most), recall)

    visits = F.when(F.col("is_query"), F.sequence(F.col("block") - window, F.col("block") + window)).otherwise(F.array("block"))
    meeting = (ordered.select("curve", F.explode(visits).alias("block"), "is_query", "vec_id", "embedding")
               .repartitionByRange("curve", "block").sortWithinPartitions("curve", "block", "is_query"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """A block's vectors come first and are held; its queries pass by."""
        at, held, ids, ready = None, [], [], None
        for batch in batches:
            where = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("curve", "block", "is_query")])
            cuts = [0, *(np.flatnonzero((where[1:] != where[:-1]).any(1)) + 1), len(where)]
            rows, row_ids = matrix(batch.column("embedding"), size), batch.column("vec_id").to_numpy()
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if at != tuple(where[a][:2]):
                    at, held, ids, ready = tuple(where[a][:2]), [], [], None
                if not where[a][2]:
                    held.append(rows[a:b])
                    ids.append(row_ids[a:b])
                elif held:
                    ready = ready or (np.concatenate(held), np.concatenate(ids))
                    yield from best_of(rows[a:b], row_ids[a:b], *ready, most)

    found = meeting.mapInArrow(lambda batches: merged(compare(batches), most), FOUND)
    return nearest(found, most).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every row whose id is divisible by 20."""
    rows = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    return search(rows, rows.where(F.col("vec_id") % 20 == 0))
