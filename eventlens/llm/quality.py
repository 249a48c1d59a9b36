"""Text quality by the perplexity of a Kneser-Ney model.

The model is an interpolated, modified Kneser-Ney model over characters,
counted on trusted documents. A document whose perplexity exceeds what nearly
all trusted documents of its language stay below is rejected; a language with
few of those is judged by all of its documents.

Counts and probabilities are tables sharded by n-gram, never gathered in one
place. Documents are dealt into blocks of a few megabytes. Each block sends the
distinct n-grams it holds, with their counts in trusted documents; joins on
n-grams turn these into probabilities, and each block gets back those of its
own n-grams, so a document is scored without a row per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import release, stored, uniform
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

ORDER = 5
FEWEST = 20
BLOCK_BYTES = 12_000_000
CHARS_AT_ONCE = 1 << 20
START = "\x02"
FACTORS = np.random.default_rng(4).integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def gram_keys(codes: np.ndarray, order: int) -> np.ndarray:
    """A 64-bit key for each ``order`` code points in a row."""
    n = len(codes) - order + 1
    keys = np.zeros(max(n, 0), np.uint64)
    for j in range(order if n > 0 else 0):
        keys += codes[j:j + n] * FACTORS[j]
    return keys ^ keys >> np.uint64(31)


def pieces(texts: Iterator[str | None], order: int) -> Iterator[str]:
    """Texts joined into strings of bounded length, each text behind enough
    start marks, so that every character has a full history of its own text."""
    kept, size = [], 0
    for text in texts:
        text = START * (order - 1) + (text or "").replace("\0", " ")
        for at in range(0, len(text) - order + 1, CHARS_AT_ONCE):
            kept.append(text[at:at + CHARS_AT_ONCE + order - 1])
            size += len(kept[-1])
            if size >= CHARS_AT_ONCE:
                yield "\0".join(kept)
                kept, size = [], 0
    yield "\0".join(kept)


def distinct_grams(texts: Iterator[str | None], order: int) -> dict[str, int]:
    """Each n-gram of the texts and how often it occurs. Those over a boundary
    between texts, marked by a NUL, do not count."""
    found: dict[str, int] = {}
    for piece in pieces(texts, order):
        keys = gram_keys(code_points(piece), order)
        sort = np.argsort(keys)
        starts = np.flatnonzero(np.diff(keys[sort], prepend=~keys[sort[:1]]))
        times = np.diff(starts, append=len(keys))
        for at, n in zip(sort[starts].tolist(), times.tolist()):
            gram = piece[at:at + order]
            if "\0" not in gram:
                found[gram] = found.get(gram, 0) + n
    return found


def packed(docs: DataFrame) -> DataFrame:
    """The documents with ``text`` compressed: whole texts are sent to their
    blocks twice, and that is most of the disk the model needs."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = [None if t is None else press.compress(t) for t in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))

    binary = docs.withColumn("text", F.col("text").cast("binary"))
    return binary.mapInArrow(pack, binary.schema)


def unpacked(text: pa.BinaryScalar) -> str | None:
    return zstandard.decompress(text.as_py()).decode("utf-8", "replace") if text.is_valid else None


def block_grams(docs: DataFrame, trusted: DataFrame, order: int) -> DataFrame:
    """``block``, ``gram`` and ``seen``: how often the block's trusted documents hold it."""

    def count(texts: pa.Table, known: pa.Table) -> pa.Table:
        ids = set(known.column("doc_id").to_pylist())
        column, doc_ids = texts.column("text"), texts.column("doc_id").to_pylist()
        good = distinct_grams((unpacked(column[i]) for i, d in enumerate(doc_ids) if d in ids), order)
        rest = distinct_grams((unpacked(column[i]) for i, d in enumerate(doc_ids) if d not in ids), order)
        grams = [*good, *(g for g in rest if g not in good)]
        block = texts.column("block")[0].as_py() if len(doc_ids) else 0
        return pa.table({"block": pa.array([block] * len(grams), pa.int64()), "gram": pa.array(grams, pa.string()),
                         "seen": pa.array([good.get(g, 0) for g in grams], pa.int64())})

    return docs.groupBy("block").cogroup(trusted.groupBy("block")).applyInArrow(
        count, "block bigint, gram string, seen bigint")


def discounts(counts: DataFrame) -> list[float]:
    """The modified Kneser-Ney discounts of counts 1, 2 and 3 or more, from how
    many n-grams occur once to four times."""
    n = [0.0, *(float(x or 0) for x in counts.agg(*[F.sum((F.col("n") == k).cast("int")) for k in range(1, 5)]).first())]
    if not all(n[1:]):
        return [0.5, 0.75, 0.9]
    y = n[1] / (n[1] + 2 * n[2])
    return [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.05), k - 0.05) for k in (1, 2, 3)]


def discount(n: Column, by: list[float]) -> Column:
    return F.when(n == 1, by[0]).when(n == 2, by[1]).when(n > 2, by[2]).otherwise(0.0)


def probabilities(grams: DataFrame, order: int) -> DataFrame:
    """``gram`` and ``log_p``, the log-probability of its last character after
    the others, for every n-gram of the corpus."""
    levels = {order: stored(grams.where("seen > 0").groupBy("gram").agg(F.sum("seen").alias("n")), "gram-counts")}
    for k in range(order - 1, 0, -1):
        levels[k] = stored(levels[k + 1].groupBy(F.substring("gram", 2, k).alias("gram"))
                           .agg(F.count(F.lit(1)).alias("n")), "gram-counts")
    wanted = stored(grams.select("gram").distinct(), "grams")
    characters = wanted.select(F.substring("gram", order, 1)).distinct().count() + 1
    lower = None
    for k in range(1, order + 1):
        by = discounts(levels[k])
        history = F.substring("gram", 1, k - 1)
        after = levels[k].groupBy(history.alias("history")).agg(
            F.sum("n").alias("total"), F.sum(discount(F.col("n"), by)).alias("saved"))
        level = (wanted.select(F.substring("gram", order - k + 1, k).alias("gram")).distinct()
                 .join(levels[k], "gram", "left").withColumn("history", history).join(after, "history", "left"))
        if lower is None:
            level = level.withColumn("lower_p", F.lit(1 / characters))
        else:
            level = (level.withColumn("rest", F.substring("gram", 2, k - 1))
                     .join(lower.select(F.col("gram").alias("rest"), F.col("p").alias("lower_p")), "rest"))
        own = F.coalesce("n", F.lit(0)) - discount(F.coalesce("n", F.lit(0)), by)
        p = F.coalesce((own + F.col("saved") * F.col("lower_p")) / F.col("total"), "lower_p")
        higher = stored(level.select("gram", p.alias("p")), "gram-probabilities")
        release(levels[k], *([lower] if lower else []))
        lower = higher
    release(wanted)
    return lower.select("gram", F.log("p").cast("float").alias("log_p"))


def perplexities(docs: DataFrame, scored: DataFrame, order: int) -> DataFrame:
    """``doc_id``, ``lang`` and ``perplexity`` from the blocks and their n-grams' ``log_p``."""

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        codes = code_points("".join(known.column("gram").to_pylist())).reshape(-1, order)
        keys = np.zeros(len(codes), np.uint64)
        for j in range(order):
            keys += codes[:, j] * FACTORS[j]
        keys ^= keys >> np.uint64(31)
        sort = np.argsort(keys)
        keys, log_p = keys[sort], known.column("log_p").to_numpy()[sort].astype(np.float64)
        # Most keys are found by their leading bits; those that share them, by search.
        places = np.zeros(1 << 20, np.int32)
        places[keys >> np.uint64(44)] = np.arange(len(keys))

        def perplexity(text: str | None) -> float | None:
            total, count = 0.0, len(text or "")
            for piece in pieces(iter([text]), order):
                wanted = gram_keys(code_points(piece), order)
                at = places[wanted >> np.uint64(44)]
                lost = np.flatnonzero(keys[at] != wanted) if count else at[:0]
                at[lost] = np.searchsorted(keys, wanted[lost])
                total += float(log_p[at].sum()) if count else 0.0
            return float(np.exp(-total / count)) if count else None

        return pa.table({"doc_id": texts.column("doc_id"), "lang": texts.column("lang"),
                         "perplexity": pa.array([perplexity(unpacked(t)) for t in texts.column("text")], pa.float64())})

    types = dict(docs.dtypes)
    return docs.groupBy("block").cogroup(scored.groupBy("block")).applyInArrow(
        score, f"doc_id {types['doc_id']}, lang {types['lang']}, perplexity double")


def assess(docs: DataFrame, trusted: DataFrame, quantile: float = 0.995, slack: float = 1.1,
           order: int = ORDER) -> DataFrame:
    """One row per document: ``doc_id``, ``lang``, ``perplexity``, its language's
    ``threshold`` and ``accepted``.

    ``trusted`` names the ids of documents known to be good. Four fifths of them
    are learned from. The threshold is the ``quantile`` of the perplexities of
    the rest in the language, times ``slack``.

    Fewer than ``FEWEST`` of the rest say little about what is usual in their
    language, and the model may not know its letters. Such a language is judged
    by all of its own documents: only those far outside the others are rejected,
    whose log-perplexity is over the upper quartile by more than three times the
    distance between the quartiles. With fewer than ``FEWEST`` documents in all,
    it has no threshold and they are accepted.

    Null and empty texts have no perplexity and are rejected. Without trusted
    documents all others are accepted. A null language is a group of its own.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = F.lit(1 + size // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("doc_id"), blocks).alias("block")
    # Documents without an id are never trusted, so their block may follow from the text.
    spread = F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), blocks)).otherwise(block).alias("block")
    placed = packed(docs.select(spread, "doc_id", "lang", "text"))
    ids = trusted.select("doc_id", (uniform("doc_id", seed=8) < 0.2).alias("kept")).distinct()
    grams = stored(block_grams(placed, ids.where("not kept").select(block, "doc_id"), order), "block-grams")
    scored = stored(grams.select("block", "gram").join(probabilities(grams, order), "gram"), "scored-grams")
    release(grams)
    found = stored(perplexities(placed, scored, order), "perplexities")
    release(scored)
    held_out = ids.where("kept").select("doc_id", F.lit(True).alias("held_out"))
    good = F.when(F.col("held_out"), F.col("perplexity"))
    low, high = (F.percentile_approx("perplexity", q, 10000) for q in (0.25, 0.75))
    limit = (F.when(F.count(good) >= FEWEST, F.percentile_approx(good, quantile, 10000))
             .when(F.count("perplexity") >= FEWEST, high * F.pow(high / low, F.lit(3.0))))
    limits = (found.join(held_out, "doc_id", "left").groupBy(F.coalesce("lang", F.lit("(none)")).alias("group"))
              .agg((limit * slack).alias("threshold")))
    # One row a language: read back, its size is known, so Spark sends it to every task
    # while it is small, and a common language's documents stay where they are.
    limits = stored(limits, "thresholds")
    return (found.join(limits, F.coalesce(found.lang, F.lit("(none)")) == limits.group, "left")
            .select("doc_id", "lang", "perplexity", "threshold")
            .withColumn("accepted", F.col("perplexity").isNotNull()
                        & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))))


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that people have marked as good text."""
    return read_table(spark, folder, "labels", "doc_id", "quality").where("quality = 1")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict for all of ``documents``."""
    return assess(read_table(spark, folder, "documents", "doc_id", "lang", "text"), trusted_ids(spark, folder))
