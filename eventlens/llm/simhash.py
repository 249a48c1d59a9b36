"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits: each word shingle is hashed, and a bit
is set where more than half of the hashes have it set. Documents whose
fingerprints differ in at most ``radius`` bits are linked, and linked
documents form groups.

Finding the links takes three steps, none of which compares all documents:

1. Equal fingerprints are merged first, so thousands of exact copies cost one.
2. The 64 bits are cut into ``radius + 2`` blocks. Two fingerprints within the
   radius agree in at least two whole blocks, so every link shows up in the
   bucket of some pair of blocks.
3. Buckets are compared bit-sliced: bit *i* of 64 fingerprints is one machine
   word, and carry-save counters add up the differing bits of 64 comparisons
   at a time; a word of comparisons is left as soon as all of its counts
   exceed the radius. A bucket reports a spanning set of its links, not all
   pairs, and large buckets are cut into chunks compared in separate tasks.

Groups are the connected components of those links, found by repeated joins on
tables in the shared work folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import partitions_for, stored
from eventlens.llm.components import component_roots
from eventlens.sources.tables import read_table
from eventlens.session import ship_package

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
CHUNK = 4096
ROWS_AT_ONCE = 1 << 17


def shingle_hashes(text: str, width: int) -> Iterator[np.ndarray]:
    """XXH64 of every ``width``-word shingle of a text, in bounded pieces.

    Words are runs of anything but ASCII white space, A-Z in lower case. A
    text of fewer words has one shingle, the whole sequence; one without words
    has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(width, len(words)) - 1
    ends = ends[span:]
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), HASHES_AT_ONCE):
        pairs = zip(starts[at:at + HASHES_AT_ONCE].tolist(), ends[at:at + HASHES_AT_ONCE].tolist())
        yield np.array([digest(joined[a:b], HASH_SEED) for a, b in pairs], dtype=np.uint64)


def fingerprint(text: str | None, width: int) -> int:
    """The SimHash of a text as an unsigned number; 0 for a text without words."""
    total, ones = 0, np.zeros(64, dtype=np.int64)
    for hashes in shingle_hashes(text or "", width):
        total += len(hashes)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(ones * 2 > total).tolist())


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """One row per document: its ``doc_id`` and ``simhash`` (the 64 bits as a long)."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), width) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "simhash"])

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, simhash bigint")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 planes: word *j* of plane *i* holds bit *i* of values 64*j to 64*j+63."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype="<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def packed(flags: np.ndarray) -> np.ndarray:
    """Flags as words of 64 bits, padded with zeros."""
    room = np.zeros(-(-len(flags) // 64) * 64, dtype=bool)
    room[:len(flags)] = flags
    return np.packbits(room, bitorder="little").view("<u8")


def shifted(plane: np.ndarray, words: np.ndarray, by: int) -> np.ndarray:
    """The chosen words of a plane after moving its bits ``by`` places down."""
    at = words + by // 64
    low = plane[np.minimum(at, len(plane) - 1)] * (at < len(plane))
    if by % 64 == 0:
        return low
    high = plane[np.minimum(at + 1, len(plane) - 1)] * (at + 1 < len(plane))
    return low >> np.uint64(by % 64) | high << np.uint64(64 - by % 64)


def exceeds(counters: np.ndarray, limit: int) -> np.ndarray:
    """Bit-sliced ``count > limit``, from the highest counter bit down."""
    more = np.zeros(counters.shape[1], dtype=np.uint64)
    same = ~more
    for k in range(len(counters) - 1, -1, -1):
        if limit >> k & 1:
            same &= counters[k]
        else:
            more |= same & counters[k]
            same &= ~counters[k]
    return more


def near_pairs(planes: np.ndarray, wanted: np.ndarray, by: int, radius: int) -> np.ndarray:
    """Positions *p* flagged in ``wanted`` (packed) where value *p* and value
    *p + by* differ in at most ``radius`` bits.

    Counter *k* holds bit *k* of 64 distances; a plane is added as a ripple of
    carries. Every eight planes, words whose wanted distances all exceed the
    radius are dropped.
    """
    words = np.flatnonzero(wanted)
    open_ = wanted[words]
    counters = np.zeros((7, len(words)), dtype=np.uint64)
    for i in range(64):
        carry = planes[i, words] ^ shifted(planes[i], words, by)
        for k in range((i + 1).bit_length()):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        if i % 8 == 7:
            open_ = open_ & ~exceeds(counters, radius)
            keep = open_ != 0
            if not keep.all():
                words, open_, counters = words[keep], open_[keep], counters[:, keep]
            if not len(words):
                break
    word, bit = np.nonzero(np.unpackbits(open_.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                         bitorder="little"))
    return words[word] * 64 + bit


def spanning_links(buckets: np.ndarray, sides: np.ndarray, values: np.ndarray,
                   radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values within the radius that share a bucket.

    Rows come sorted by bucket. Side 0 and 1 are two chunks of a large bucket,
    compared only with each other; side -1 is compared with its whole bucket.
    Row *p* meets row *p + by* for growing ``by``, all buckets at once. Pairs
    already connected are not compared: another link would add nothing.
    """
    planes = bit_planes(values)
    starts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
    sizes = np.diff(np.append(starts, len(buckets)))
    first, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    group = np.arange(len(values))
    left, right = [], []
    for by in range(1, int(sizes.max(initial=1))):
        low = np.flatnonzero(size > by)
        low = low[low + by < first[low] + size[low]]
        low = low[(group[low] != group[low + by]) & ((sides[low] < 0) | (sides[low] != sides[low + by]))]
        if not len(low):
            continue
        flags = np.zeros(len(values), dtype=bool)
        flags[low] = True
        for p in near_pairs(planes, packed(flags), by, radius).tolist():
            a, b = group[p], group[p + by]
            if a != b:
                own = group[first[p]:first[p] + size[p]]
                own[own == b] = a
                left.append(p)
                right.append(p + by)
    return values[left], values[right]


def block_pairs(simhash: Column, radius: int) -> Column:
    """An array of (pair number, bits): the values of every pair of blocks."""
    n = radius + 2
    cuts = [64 * i // n for i in range(n + 1)]
    blocks = [F.shiftrightunsigned(simhash, a).bitwiseAND(F.lit((1 << b - a) - 1))
              for a, b in zip(cuts, cuts[1:])]
    return F.array(*[F.struct(F.lit(k).alias("pair"),
                              F.shiftleft(blocks[i], 64 // n + 1).bitwiseOR(blocks[j]).alias("bits"))
                     for k, (i, j) in enumerate(combinations(range(n), 2))])


def links(distinct: DataFrame, radius: int, chunk: int = CHUNK) -> DataFrame:
    """Pairs ``(a, b)`` of fingerprints within the radius that connect every
    group of such fingerprints, from a table of distinct ``simhash`` values."""
    spark = distinct.sparkSession
    ship_package(spark)
    keyed = (distinct.select("simhash", F.explode(block_pairs(F.col("simhash"), radius)).alias("key"))
             .select("key.pair", "key.bits", "simhash"))
    large = (keyed.groupBy("pair", "bits").count().where(F.col("count") > chunk)
             .select("pair", "bits", F.ceil(F.col("count") / chunk).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("simhash"), F.col("chunks")).cast("int")
    met = (keyed.join(large, ["pair", "bits"], "left")
           .withColumn("chunks", F.coalesce("chunks", F.lit(1))).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
           .select(F.xxhash64("pair", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
                   F.when(F.col("own") == F.col("other"), -1)
                   .otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
                   "simhash"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            buckets, sides, values = (table.column(c).to_numpy() for c in ("bucket", "side", "simhash"))
            a, b = spanning_links(buckets, sides, values.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                             names=["a", "b"])

    return (met.repartition(partitions_for(spark), "bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "a bigint, b bigint").distinct())


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by bucket, regrouped so that none ends within a bucket."""
    kept, rows = [], 0
    for batch in batches:
        kept.append(batch)
        rows += batch.num_rows
        if rows >= ROWS_AT_ONCE:
            table = pa.Table.from_batches(kept)
            bucket = table.column("bucket").to_numpy()
            cut = int(np.argmax(bucket == bucket[-1]))
            if cut:
                yield table.slice(0, cut)
            kept, rows = table.slice(cut).to_batches(), table.num_rows - cut
    if rows:
        yield pa.Table.from_batches(kept)


def near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` that can be reached over links.

    A null text counts as empty; texts without words have fingerprint zero and
    are linked like any other. Repeated rows are returned as often as given.
    Null ids are returned too, but no group is named after one unless all of
    its ids are null. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, width), "simhash")
    firsts = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(links(firsts.select("simhash"), radius))
    named = (firsts.join(roots, firsts.simhash == roots.node, "left")
             .select("simhash", "first_id", F.coalesce("root", "simhash").alias("root")))
    groups = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    owners = stored(named.join(groups, "root").select("simhash", "component_id"), "simhash-groups")
    return prints.join(owners, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))
