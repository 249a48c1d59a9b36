"""Token totals by source, language and tokenizer version, kept up by deltas.

Changes to a corpus arrive in numbered batches of new, revised and deleted
documents. A batch is tokenized and compared with what is on record, which
gives signed entries: a new document adds its tokens, a deleted one takes them
back, a revised one does both. Totals are sums of signed entries, so a batch
costs as much as it changes, not as much as the corpus holds.

The store is a folder with one part per batch. A part counts once its totals
are complete; a batch delivered again is ignored, and one that was cut short is
written anew.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import shuffle_files_freed
from eventlens.session import ship_package

# The published split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARS_AT_ONCE = 1 << 20
TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
KEYS = ["source", "lang", "tokenizer"]


@lru_cache(2)
def tokenizer(path: str):
    """The tokenizer of a rank file; each worker loads it once."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def version(path: str) -> str:
    """Name and content digest of a rank file: counts of different versions are never mixed."""
    with open(path, "rb") as file:
        return f"{os.path.basename(path)}@{hashlib.sha256(file.read()).hexdigest()[:8]}"


def count_tokens(text: str | None, path: str) -> int:
    """A text's tokens; longer texts are cut before a space, where tokens end anyway."""
    text, total, at = text or "", 0, 0
    while at < len(text):
        end = at + CHARS_AT_ONCE
        if end < len(text):
            end = max(text.rfind(" ", at + 1, end), at) if " " in text[at + 1:end] else end
        total += len(tokenizer(path).encode_ordinary(text[at:end]))
        at = end
    return total


def part_path(store: str, kind: str, batch: str) -> str:
    return f"{store.rstrip('/')}/{kind}/batch={batch}"


def committed(spark: SparkSession, store: str) -> list[str]:
    """The batches whose totals are complete."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(part_path(store, "totals", "*") + "/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getParent().getName().removeprefix("batch=") for f in found or [])


def commit(changes: DataFrame, store: str, batch: str, tokenizer_path: str) -> None:
    """Apply one batch of ``changes``: ``doc_id``, ``source``, ``lang``, ``text``
    and ``deleted``.

    Rows with a new ``doc_id`` insert, rows with a known one revise, and
    ``deleted`` rows delete; deleting an unknown document does nothing. Null
    texts have no tokens; null ids, sources and languages are values like any
    other. Of rows that share an id within a batch, one counts: a deletion
    first, then the one with most tokens. Further columns are ignored.
    """
    spark = changes.sparkSession
    done = committed(spark, store)
    if batch in done:
        return
    ship_package(spark)
    spark.sparkContext.addFile(tokenizer_path)
    rank_file = os.path.basename(tokenizer_path)

    @F.pandas_udf("bigint")
    def tokens(text):
        return text.map(lambda t: count_tokens(t, SparkFiles.get(rank_file)), na_action=None).astype("int64")

    id_type = dict(changes.dtypes)["doc_id"]
    entry = f"doc_id {id_type}, source string, lang string, tokenizer string, tokens bigint, sign int"
    state = ["tokens", "source", "lang", "tokenizer"]
    new = changes.select("doc_id", F.lit(1).alias("turn"), F.struct(
        F.coalesce("deleted", F.lit(False)).alias("deleted"), tokens("text").alias("tokens"), "source", "lang",
        F.lit(version(tokenizer_path)).alias("tokenizer")).alias("state"))
    paths = [part_path(store, "entries", b) for b in done]
    record = spark.read.schema(entry).parquet(*paths) if paths else spark.createDataFrame([], entry)
    named = changes.select(F.col("doc_id").alias("named")).distinct()
    record = record.join(named, F.col("doc_id").eqNullSafe(F.col("named")), "left_semi")
    old = (record.groupBy("doc_id", *state).agg(F.sum("sign").alias("balance")).where("balance > 0")
           .select("doc_id", F.lit(0).alias("turn"), F.struct(F.lit(False).alias("deleted"), *state).alias("state")))
    both = old.unionByName(new).groupBy("doc_id").agg(
        *[F.max(F.when(F.col("turn") == turn, F.col("state"))).alias(name) for turn, name in ((0, "old"), (1, "new"))])
    changed = both.where(F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old")))
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("state")),
                     F.struct(F.lit(1).alias("sign"), F.when(~F.col("new.deleted"), F.col("new")).alias("state")))
    entries = (changed.select("doc_id", F.explode(signed).alias("part")).where("part.state is not null")
               .select("doc_id", "part.state.source", "part.state.lang", "part.state.tokenizer", "part.state.tokens",
                       "part.sign"))
    with shuffle_files_freed(spark):
        entries.write.mode("overwrite").parquet(part_path(store, "entries", batch))
        (spark.read.schema(entry).parquet(part_path(store, "entries", batch)).groupBy(*KEYS)
         .agg(F.sum("sign").cast("bigint").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
         .write.mode("overwrite").parquet(part_path(store, "totals", batch)))


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` after all complete batches."""
    paths = [part_path(store, "totals", b) for b in committed(spark, store)]
    parts = spark.read.schema(TOTALS).parquet(*paths) if paths else spark.createDataFrame([], TOTALS)
    return (parts.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents > 0"))
