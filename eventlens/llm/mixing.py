"""Mix sources, languages and topics to target token shares, with DataFrame functions only.

Token totals per (source, language, topic) cell are raked: the cells are scaled
to match each margin's target in turn until all three fit (iterative
proportional fitting). Each document is then drawn by its cell's calibrated
rate: a rate of 0.3 keeps it with probability 0.3, a rate of 2.3 gives two
copies and a third one with probability 0.3, so expected tokens meet the targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import stored, uniform
from eventlens.sources.tables import read_table

MARGINS = ("source", "lang", "topic")


def with_topic(docs: DataFrame) -> DataFrame:
    """Add ``topic``, told from a text's form: ``licensed`` (names its licence),
    ``contact`` (holds an address), ``table`` (columns set with bars) or ``prose``."""
    text = F.col("text")
    return docs.withColumn("topic", F.when(text.contains("icense"), "licensed").when(text.contains("@"), "contact")
                           .when(text.contains(" | "), "table").otherwise("prose"))


def token_weight(text: str = "text") -> Column:
    """A text's weight in tokens: its bytes over four, rounded up; 0 for null."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)


def tempered(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares of one margin: its token shares raised to ``power`` (below
    1 lifts small groups), which sum to 1."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("lifted"))
    total = sums.agg(F.sum("lifted")).first()[0]
    return sums.select(margin, (F.col("lifted") / F.lit(total)).alias("share"))


def weighted(cells: DataFrame, margin: str, weights: dict[str, float]) -> DataFrame:
    """Target shares of one margin by given weights: the named groups deal the
    tokens they have together among themselves, the others keep theirs."""
    given = cells.sparkSession.createDataFrame([(g, float(w)) for g, w in weights.items()], f"{margin} string, weight double")
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens")).join(given, margin, "left")
    named = F.col("weight").isNotNull()
    total, dealt, weight = sums.agg(F.sum("tokens"), F.sum(F.when(named, F.col("tokens"))), F.sum("weight")).first()
    if dealt is not None and not weight > 0:
        raise ValueError(f"the groups named for {margin} need a weight above zero between them")
    return sums.select(margin, (F.when(named, F.col("weight") * F.lit((dealt or 0) / (weight or 1)))
                                .otherwise(F.col("tokens")) / F.lit(total or 1)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4, turns: int = 30) -> DataFrame:
    """Add ``rate`` to cells of ``tokens``: factors by which every margin's
    token shares meet its targets.

    Only the largest deviation of a turn reaches the driver. Groups without a
    target keep their share of what they have; targets that no cells can meet
    are met as closely as the last turn does.
    """
    keys = list(targets)
    total = F.lit(float(cells.agg(F.sum("tokens")).first()[0] or 0))
    fitted = cells.withColumn("fit", F.col("tokens").cast("double"))
    for margin, target in targets.items():
        fitted = fitted.join(target.withColumnRenamed("share", f"{margin}_share"), margin, "left")
    fitted = stored(fitted, "raked")
    for _ in range(turns):
        off = []
        for margin in keys:
            have = fitted.groupBy(margin).agg(F.sum("fit").alias("have"))
            want = F.coalesce(F.col(f"{margin}_share") * total, F.col("have"))
            fitted = fitted.join(have, margin).withColumn(f"{margin}_off", F.abs(F.try_divide("have", want) - 1))
            fitted = fitted.withColumn("fit", F.coalesce(F.try_divide(F.col("fit") * want, "have"), F.lit(0.0))).drop("have")
            off.append(f"{margin}_off")
        fitted = stored(fitted, "raked")
        largest = fitted.agg(F.max(F.greatest(*off, F.lit(0.0)))).first()[0]
        fitted = fitted.drop(*off)
        if largest is None or largest <= tolerance:
            break
    return fitted.select(*cells.columns, (F.col("fit") / F.col("tokens")).alias("rate"))


def mix(docs: DataFrame, powers: dict[str, float] | None = None, seed: int = 11,
        weights: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Draw documents so that token shares meet their targets.

    ``weights`` sets targets by hand, as ``{"lang": {"en": 3, "de": 1}}``: the
    groups named share their tokens in that proportion, 0 leaves a group out.
    Margins without weights get tempered shares, by ``powers``.

    ``docs`` needs ``doc_id``, ``text`` and the three margin columns; other
    columns are kept. Added are ``tokens``, ``rate`` (expected copies) and
    ``copies`` (1 or more; documents drawn 0 times are left out), in place of
    columns that had these names. Nulls in a
    margin form a group ``(none)`` of their own. Empty and null texts have no
    tokens, carry no weight in the mix and are left out. A row's draw depends
    on its id, text and the seed only, so repeated rows are drawn alike.
    """
    powers = {"source": 0.7, "lang": 0.7, "topic": 0.85} | (powers or {})
    groups = [F.coalesce(F.col(m).cast("string"), F.lit("(none)")).alias(f"mix_{m}") for m in MARGINS]
    weights = weights or {}
    weighed = docs.drop("rate", "copies").withColumn("tokens", token_weight()).where("tokens > 0")
    cells = stored(weighed.select(*groups, "tokens").groupBy(*[f"mix_{m}" for m in MARGINS])
                   .agg(F.sum("tokens").alias("tokens")), "mix-cells")
    rates = rake(cells, {f"mix_{m}": weighted(cells, f"mix_{m}", weights[m]) if m in weights
                         else tempered(cells, f"mix_{m}", powers[m]) for m in MARGINS})
    drawn = weighed.select("*", *groups).join(rates.drop("tokens"), [f"mix_{m}" for m in MARGINS])
    extra = uniform("doc_id", "text", seed=seed) < F.col("rate") - F.floor("rate")
    return (drawn.withColumn("copies", (F.floor("rate") + extra.cast("int")).cast("int"))
            .where("copies > 0").drop(*[f"mix_{m}" for m in MARGINS]))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table drawn to the target mix: ids and counts, no texts."""
    return mix(with_topic(read_table(spark, folder, "documents"))).select(
        "doc_id", "source", "lang", "topic", "tokens", "rate", "copies")
