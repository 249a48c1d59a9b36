"""Document fingerprints by I-Match.

A document is known by its terms of middling inverse document frequency: very
common terms say nothing about it and very rare ones are often misspellings.
Its distinct terms inside the band are sorted and hashed, once as a whole and
once for each of several random subsets of the lexicon. An edit changes the
whole hash and those of the subsets that hold a changed term; the share of
subset hashes two documents have in common tells how alike they are.

A subset has to catch a term or two of a document to be useful, so subsets come
in levels, each half as dense as the one before. A fingerprint holds the
hashes of the two levels that suit its number of terms.

The lexicon holds terms found in at least a fixed share of all documents, which
bounds it: with 300 distinct terms in a mean document and a share of 1/1000, at
most 300,000 terms, however many documents there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import partitions_for, plain_words, stored
from eventlens.operators.scan import order_buckets
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

SUBSETS = 32
FEW_TERMS = 5
SALTS = np.random.default_rng(9).integers(1, 1 << 63, SUBSETS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def term_hashes(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct terms."""
    found = set(plain_words(text))
    return np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)))


def lexicon(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.3) -> np.ndarray:
    """Sorted hashes of the terms that occur in at least ``rarest`` and at most
    ``commonest`` of all documents."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [term_hashes(t.as_py()) for t in batch.column("text")]
            terms, rows = np.unique(np.concatenate([*each, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(rows)], names=["term", "rows"])

    total = docs.count()
    counts = docs.select("text").mapInArrow(count, "term bigint, rows bigint").groupBy("term").agg(F.sum("rows").alias("rows"))
    kept = stored(counts.where(F.col("rows").between(rarest * total, commonest * total)).select("term"), "lexicon")
    return np.sort(kept.toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def fingerprint(text: str | None, band: np.ndarray) -> str:
    """Level, hash of all terms and hashes of both levels' subsets, in hex.

    A text with fewer than five terms in the band is known by all its terms.
    A subset without terms is written ``0000``.
    """
    every = term_hashes(text)
    at = np.minimum(np.searchsorted(band, every), max(len(band) - 1, 0))
    terms = every[band[at] == every] if len(band) else every[:0]
    if len(terms) < FEW_TERMS:
        terms = every
    level = max(0, round(log2(len(terms) / 1.5))) if len(terms) else 0
    draws = terms[:, None] * SALTS >> np.uint64(32)
    parts = []
    for dense in (level, level + 1):
        inside = draws < np.uint64(1 << 32 - dense)
        parts += [f"{xxhash.xxh3_64_intdigest(terms[chosen].tobytes()) % 65535 + 1:04x}" if chosen.any() else "0000"
                  for chosen in inside.T]
    return f"{level:02x}{xxhash.xxh3_64_hexdigest(terms.tobytes())}{''.join(parts)}"


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints; else the share of equal hashes among the
    subsets that hold a term of either, on the densest level both have."""
    if a == b:
        return 1.0
    levels = int(a[:2], 16), int(b[:2], 16)
    dense = max(levels)
    if dense - min(levels) > 1:
        return 0.0
    one, two = ([f[18 + 4 * (k + SUBSETS * (dense - own)):][:4] for k in range(SUBSETS)]
                for f, own in zip((a, b), levels))
    used = [(x, y) for x, y in zip(one, two) if x != "0000" or y != "0000"]
    return sum(x == y for x, y in used) / len(used) if used else 0.0


def beside_next(docs: DataFrame) -> DataFrame:
    """Documents in stretches of ascending ``doc_id``, ready to be read in
    order: ``stretch``, ``borrowed``, ``doc_id``, ``text``.

    Each stretch ends with a borrowed copy of the document that follows it (the
    last with the first), so every document has its successor in its own task.
    Null ids come first.
    """
    n = partitions_for(docs.sparkSession)
    placed = docs.select(order_buckets(docs, ["doc_id"], 4 * n).cast("int").alias("stretch"), "doc_id", "text")
    place = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    firsts = sorted(placed.groupBy("stretch").agg(F.min(place).alias("first")).collect(), key=lambda r: r.stretch)
    lent = [(*b.first, a.stretch) for a, b in zip(firsts, firsts[1:] + firsts[:1])]
    kind = dict(docs.dtypes)["doc_id"]
    lent = F.broadcast(docs.sparkSession.createDataFrame(lent, f"first_id {kind}, hash bigint, to bigint"))
    borrowed = (docs.join(lent, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("hash")))
                .select(F.col("to").cast("int").alias("stretch"), "doc_id", "text", F.lit(True).alias("borrowed")))
    both = placed.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
    return both.repartition(n, "stretch").sortWithinPartitions("stretch", "borrowed", "doc_id", F.xxhash64("text"))


def compare_edits(docs: DataFrame, band: np.ndarray) -> DataFrame:
    """How the fingerprint of each document takes to an edit.

    The edit replaces the last quarter of the text by the beginning of the next
    document's, by ascending ``doc_id``. Returned are ``doc_id``, ``n_chars``,
    ``edited_sha256``, both fingerprints, and ``near_edited`` and ``near_next``,
    the likeness to the edited text and to the next document.

    A null text counts as empty. A document alone is its own successor; rows
    that share an id follow one another in a fixed order.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for stretch, borrowed, doc_id, text in zip(*(batch.column(c).to_pylist() for c in
                                                         ("stretch", "borrowed", "doc_id", "text"))):
                row = stretch, borrowed, doc_id, text or "", fingerprint(text, band)
                if last and last[0] == stretch and not last[1]:
                    out.append(compared(last, row))
                last = row
            yield pa.RecordBatch.from_pylist(out, schema)

    def compared(own: tuple, following: tuple) -> dict:
        text, quarter = own[3], len(own[3]) // 4
        edited = text[:len(text) - quarter] + following[3][:quarter]
        after = fingerprint(edited, band)
        return {"doc_id": own[2], "n_chars": len(text), "fingerprint": own[4], "edited_fingerprint": after,
                "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                "near_edited": likeness(own[4], after), "near_next": likeness(own[4], following[4])}

    kind = docs.select("doc_id").schema[0].dataType
    columns = ("doc_id {}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
               "near_edited double, near_next double").format(kind.simpleString())
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], columns).schema)
    return beside_next(docs.select("doc_id", "text")).mapInArrow(run, columns)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all of ``documents`` and of their edited texts."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return compare_edits(docs, lexicon(docs))
