"""Benchmark items that leaked into documents, with DataFrame functions only.

A leak is a window of a document as long as the item (cut off at the document's
ends) whose five-word shingles agree with the item's: weighted Jaccard
similarity (shingles weighted by how often they occur) of 0.8 or more.

1. A window that similar holds at least four fifths of the item's shingles, so it
   holds one of any fifth of them and one more. Each item is entered under its
   rarest ones; documents look up their shingles there, and around each hit every
   window with enough of the item's shingles is taken.
2. Each such window gets a SimHash over its shingles. Twelve blocks of bits index
   the items: a fingerprint within 23 bits of an item's must come within one bit
   of it in some block, so each item is entered under every such value and a
   plain equality join finds all fingerprints within the radius.
3. The shingles themselves decide: exact weighted similarity of both texts.

Documents are read once, without a shuffle, for each ``PART_BYTES`` of look-up
tables; a larger benchmark takes more readings, not a larger broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import stored
from eventlens.sources.tables import read_table

SHINGLE = 5
RADIUS = 23
BLOCKS = (RADIUS + 1) // 2
CUTS = [64 * b // BLOCKS for b in range(BLOCKS + 1)]
PART_BYTES = 128 << 20
# What an item and each of its words take in the look-up tables, by estimate.
ITEM_BYTES, WORD_BYTES = 6000, 50


def words(text: str) -> Column:
    """Runs of letters and digits in lower case; case and punctuation don't hide a leak."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(of: str, length: int = SHINGLE) -> Column:
    """Hashes of every ``length`` words in a row; null where there are fewer words."""
    return F.when(F.size(of) >= length, F.transform(
        F.sequence(F.lit(0), F.size(of) - length),
        lambda at: F.xxhash64(*[F.get(F.col(of), at + i) for i in range(length)])))


def simhash(of: str) -> Column:
    """A long with the bits that more than half of the hashes have.

    A sum counts two bits at once, 32 places apart, in the halves of a long."""
    return F.expr(f"""
        get(transform(array(transform(sequence(0, 31), i ->
                aggregate({of}, 0L, (n, h) -> n + (shiftrightunsigned(h, i) & {1 << 32 | 1}L)))),
            sums -> aggregate(sequence(0, 63), 0L, (bits, i) -> bits | if(
                2 * (shiftrightunsigned(sums[i % 32], i div 32 * 32) & {(1 << 32) - 1}L) > size({of}),
                shiftleft(1L, i), 0L))), 0)""")


def block_entries(bits: str, flipped: bool = False) -> Column:
    """The fingerprint's blocks as (block, value); ``flipped`` adds all values one bit away."""
    entries = []
    for block, (low, high) in enumerate(zip(CUTS, CUTS[1:])):
        value = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << high - low) - 1))
        for flip in [0, *[1 << i for i in range(high - low)]] if flipped else [0]:
            entries.append(F.struct(F.lit(block).cast("tinyint").alias("block"),
                                    value.bitwiseXOR(F.lit(flip)).cast("tinyint").alias("value")))
    return F.array(*entries)


def first_near_block(differing: Column) -> Column:
    """The first block with at most one differing bit, where a pair is reported."""
    return F.coalesce(*[
        F.when(F.bit_count(F.shiftrightunsigned(differing, low).bitwiseAND(F.lit((1 << high - low) - 1))) <= 1, F.lit(block))
        for block, (low, high) in enumerate(zip(CUTS, CUTS[1:]))])


def weighted_similarity(a: str, b: str) -> Column:
    """Sum of the smaller counts of each value over the sum of the larger ones."""
    return F.expr(f"""
        get(transform(array(if(
            size(array_distinct({a})) = size({a}) or size(array_distinct({b})) = size({b}),
            size(array_intersect({a}, {b})),
            aggregate(array_intersect({a}, {b}), 0, (n, s) ->
                n + least(size(filter({a}, x -> x = s)), size(filter({b}, x -> x = s)))))),
            common -> common / (size({a}) + size({b}) - common)), 0)""")


def indexed_items(benchmark: DataFrame, similarity: float) -> DataFrame:
    """The items with their shingles, fingerprint, the shingles they are entered
    under (``rare``), how many a similar window shares at least (``needed``)
    and the part of the benchmark they are looked up with."""
    split = benchmark.select("item_id", words("text").alias("item_words")).where(F.size("item_words") > 0)
    length = F.least(F.size("item_words"), F.lit(SHINGLE))
    items = stored(split.select(
        "item_id", F.monotonically_increasing_id().alias("item"), F.size("item_words").alias("n_words"),
        F.coalesce(*[F.when(length == n, shingles("item_words", n)) for n in range(1, SHINGLE + 1)])
        .alias("item_shingles")), "benchmark-shingles")
    needed = F.ceil(F.size("item_shingles") * similarity - 1e-9).cast("int")
    each = items.select("item", F.size("item_shingles").alias("size"), needed.alias("needed"),
                        F.explode("item_shingles").alias("shingle"))
    rarest_first = Window.partitionBy("item").orderBy("uses", "shingle")
    rare = (each.join(each.groupBy("shingle").agg(F.count("*").alias("uses")), "shingle")
            .withColumn("place", F.row_number().over(rarest_first)).where(F.col("place") <= F.col("size") - F.col("needed") + 1)
            .groupBy("item", "needed").agg(F.collect_set("shingle").alias("rare")))
    size = items.agg(F.count("*") * ITEM_BYTES + F.sum("n_words") * WORD_BYTES).first()[0] or 0
    return stored(items.join(rare, "item").withColumn("item_bits", simhash("item_shingles"))
                  .withColumn("part", F.pmod(F.xxhash64("item"), F.lit(1 + size // PART_BYTES))), "benchmark-items")


def similar_windows(docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Every window that shares enough shingles with an item to be similar to it:
    ``doc_id``, ``start`` (in words), ``n_words`` of the item and ``window`` (shingles).

    ``docs`` has ``doc_id`` and ``doc_shingles``. Places in a document are
    dealt into cells as long as the item; the first hit in a cell stands for
    all hits there and takes all windows that reach into the cell.
    """
    entries = items.select("item", F.explode("rare").alias("shingle"))
    targets = items.select("item", "n_words", "needed", "rare", "item_shingles", F.size("item_shingles").alias("k"))
    cell = F.col("pos") - F.col("pos") % F.col("k")
    hits = (docs.select("doc_id", "doc_shingles", F.posexplode("doc_shingles").alias("pos", "shingle"))
            .join(F.broadcast(entries), "shingle").join(F.broadcast(targets), "item")
            .where(~F.arrays_overlap(F.slice("doc_shingles", cell + 1, F.col("pos") % F.col("k")), "rare"))
            .withColumn("cell", cell)
            .withColumn("shared", F.expr("""
                filter(sequence(greatest(cell - k + 1, 0), least(cell + 2 * k - 2, size(doc_shingles) - 1)),
                       i -> array_contains(item_shingles, doc_shingles[i]))""")))
    # A window with enough shared places begins at or before one of them and ends at or after the
    # (needed - 1)th from there; each start is taken with the first such place.
    starts = F.expr("""
        flatten(transform(
            if(size(shared) >= needed, sequence(0, size(shared) - needed), cast(array() as array<int>)),
            j -> filter(sequence(least(shared[j], greatest(shared[j + needed - 1] - k, if(j = 0, -k, shared[j - 1])) + 1),
                                 shared[j]),
                        s -> s + k > shared[j + needed - 1])))""")
    inside = F.expr("size(filter(shared, i -> i >= at and i < at + k))")
    size = F.expr("least(at + k, size(doc_shingles)) - greatest(at, 0)")
    return (hits.select("*", F.explode(starts).alias("at"))
            .where(inside / (F.col("k") + size - inside) >= similarity)
            .select("doc_id", F.greatest("at", F.lit(0)).alias("start"), "n_words",
                    F.slice("doc_shingles", F.greatest("at", F.lit(0)) + 1, size).alias("window")))


def items_within_radius(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a window and an item of its length whose fingerprints differ in ``RADIUS`` bits or fewer."""
    entries = (items.select("item", "n_words", "item_bits", F.explode(block_entries("item_bits", flipped=True)).alias("key"))
               .select("item", "n_words", "item_bits", "key.*"))
    differing = F.col("bits").bitwiseXOR(F.col("item_bits"))
    return (windows.withColumn("bits", simhash("window")).select("*", F.inline(block_entries("bits")))
            .join(F.broadcast(entries), ["n_words", "block", "value"])
            .where((F.bit_count(differing) <= RADIUS) & (first_near_block(differing) == F.col("block")))
            .join(F.broadcast(items.select("item", "item_id", "item_shingles")), "item"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``,
    ``start_word`` and ``similarity`` of the best window (the first of equals).

    Null and empty texts match nothing; an item of fewer than five words must
    occur whole. Rows that repeat a document or an item give one row per pair
    of ids. Other columns are ignored.
    """
    items = indexed_items(benchmark, similarity)
    shape = items.select("part", F.least("n_words", F.lit(SHINGLE)).alias("length")).distinct().collect()
    if not shape:
        kinds = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
        return docs.sparkSession.createDataFrame(
            [], "doc_id {}, item_id {}, start_word int, similarity double".format(*kinds))
    worded = docs.select("doc_id", words("text").alias("doc_words"))
    near = []
    for part in sorted({row.part for row in shape}):
        lengths = sorted(row.length for row in shape if row.part == part)
        cut = worded.select("doc_id", F.explode(F.array(*[shingles("doc_words", n) for n in lengths])).alias("doc_shingles"))
        chosen = items.where(F.col("part") == part)
        near.append(items_within_radius(similar_windows(cut, chosen, similarity), chosen))
    return (reduce(DataFrame.unionByName, near)
            .withColumn("similarity", weighted_similarity("window", "item_shingles"))
            .where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.col2")).alias("start_word"), "best.similarity"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Leaks of the ``benchmark`` table's items in the whole ``documents`` table."""
    return find_leaks(read_table(spark, folder, "documents", "doc_id", "text"),
                      read_table(spark, folder, "benchmark", "item_id", "text"))
