"""A training corpus from raw documents, in five stages.

Every stage takes the documents its predecessor kept and works on all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import decontamination, language, mixing, quality, simhash
from eventlens.llm.common import stored
from eventlens.sources.tables import read_table


def row_key() -> Column:
    """128 bits that tell a document from all others, as hex.

    ``doc_id`` may be null or shared by different documents, so stages decide by
    this key. It follows from the row's id, language and text alone: recomputed
    tasks agree, and only exact copies, which fare alike, have the same key.
    """
    parts = [c for name in ("doc_id", "lang", "text") for c in (F.col(name).isNull(), F.col(name))]
    return F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(seed), *parts)), 16, "0") for seed in (1, 2)])


def by_key(docs: DataFrame) -> DataFrame:
    """The documents with their key in place of ``doc_id``."""
    return docs.withColumn("doc_id", row_key())


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose perplexity is beyond their language's threshold."""
    good = quality.trusted_ids(spark, folder).select("doc_id").distinct()
    trusted = stored(docs.select("doc_id", row_key().alias("key")).join(good, "doc_id", "left_semi")
                     .select(F.col("key").alias("doc_id")), "trusted")
    verdicts = quality.assess(by_key(docs), trusted)
    return with_keys(docs, verdicts.where("accepted").select("doc_id")).drop("row_key")


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that can be told."""
    found = language.identify(docs, language.fit_languages(by_key(docs)))
    return found.where("not ambiguous").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the
    smallest ``doc_id``, or any if none has an id."""
    ranked = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_key().alias("key"))
    groups = simhash.near_duplicates(docs.withColumn("doc_id", ranked))
    first = groups.where("doc_id.key = component_id.key").select("doc_id.key")
    return with_keys(docs, first).dropDuplicates(["row_key"]).drop("row_key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(by_key(docs), read_table(spark, folder, "benchmark", "item_id", "text"))
    return with_keys(docs, leaks.select("doc_id"), "left_anti").drop("row_key")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents to the target shares of sources, languages and topics."""
    return mixing.mix(mixing.with_topic(docs))


STAGES = [
    ("quality classifier", keep_good_text),
    ("language ID", keep_known_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
]


def with_keys(docs: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents whose key is (or, by ``left_anti``, is not) among the
    chosen, with ``row_key``."""
    keys = stored(chosen.toDF("row_key").distinct(), "chosen")
    return docs.withColumn("row_key", row_key()).join(keys, "row_key", how)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one starts."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
