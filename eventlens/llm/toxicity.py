"""Toxic documents, scored by a small convolutional network over words.

Words are hashed into a table of embeddings, which starts from how much more
often toxic rows use a word; words whose spread over the labels may be chance
stay at zero, so the many rare words of a text cannot decide. Filters one, two and three words
wide run over the whole text, the highest response of each is kept, and a
logistic unit weighs them. The network is trained here, in numpy. For each
language, told from the text, the network's best threshold is found on labelled
rows it was not trained on, and scores are rescaled so that 0.3 marks it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import bounded_sample, in_fold, plain_words, release, stored
from eventlens.llm.language import LanguageModel, fit_languages, identify
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

CUT = 0.3
BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
WORDS_AT_ONCE = 1 << 16
# G statistic of a word's rows by label from which it counts as no accident.
EVIDENCE = 18


def word_buckets(text: str | None) -> np.ndarray:
    """The bucket of each word of a text in lower case."""
    found = plain_words(text)
    return np.fromiter(map(crc32, found), np.uint32, len(found)) & np.uint32(BUCKETS - 1)


@dataclass
class ToxicityModel:
    size: int = 12
    filters: int = 8
    seed: int = 3
    thresholds: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.words = np.zeros((BUCKETS, self.size), np.float32)
        self.kernels = {w: rng.normal(0, 0.3, (w, self.size, self.filters)).astype(np.float32) for w in WIDTHS}
        self.shift = np.zeros(len(WIDTHS) * self.filters, np.float32)
        self.out = rng.normal(0, 0.3, len(self.shift)).astype(np.float32)
        self.bias = np.float32(-1)

    def pooled(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response over the text, and where it is."""
        high, where = [], []
        x = self.words[ids]
        for w in WIDTHS:
            if len(ids) < w:
                high.append(np.zeros(self.filters, np.float32))
                where.append(np.full(self.filters, -1))
                continue
            n = len(ids) - w + 1
            response = sum(x[j:j + n] @ self.kernels[w][j] for j in range(w))
            at = response.argmax(axis=0)
            high.append(response[at, np.arange(self.filters)])
            where.append(at)
        return np.concatenate(high), np.concatenate(where)

    def probability(self, ids: np.ndarray) -> float:
        """Probability that the text with these word buckets is toxic."""
        step = WORDS_AT_ONCE
        high = np.max([self.pooled(ids[at:at + step + WIDTHS[-1] - 1])[0]
                       for at in range(0, max(1, len(ids)), step)], axis=0)
        z = float(np.maximum(high + self.shift, 0) @ self.out + self.bias)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def score(self, text: str | None, languages: LanguageModel) -> float:
        """Probability rescaled so that the language's threshold becomes ``CUT``."""
        p = self.probability(word_buckets(text))
        t = self.thresholds.get(languages.predict(text)[0], self.thresholds.get("", 0.5))
        return CUT * p / t if p < t else CUT + (1 - CUT) * (p - t) / (1 - t)

    def know_words(self, rows: np.ndarray, of_label: np.ndarray) -> None:
        """Start the embeddings. ``rows`` counts the texts of each label that use a
        bucket's words, ``of_label`` all texts of each label."""
        of_label = of_label[:, None] + 1.0
        expected = rows.sum(axis=0) * of_label / of_label.sum() + 1e-9
        evidence = 2 * (rows * np.log(np.maximum(rows, 1e-9) / expected)).sum(axis=0)
        self.known = evidence > EVIDENCE
        self.rng = np.random.default_rng(self.seed)
        self.words[self.known] = self.rng.normal(0, 0.05, (int(self.known.sum()), self.size))
        odds = np.diff(np.log((rows + 0.5) / of_label), axis=0)[0]
        self.words[:, 0] = np.clip(odds, -3, 3) * self.known

    def telling_part(self, ids: np.ndarray) -> np.ndarray:
        """The text without what no filter can tell apart: runs of unknown words are cut
        to the widest filter's width, which leaves every different window in place."""
        unknown, w = ~self.known[ids], WIDTHS[-1]
        if len(ids) <= w:
            return ids
        deep = np.all([unknown[j:len(ids) - w + j] for j in range(w + 1)], axis=0)
        return ids[np.concatenate((np.ones(w, bool), ~deep))]

    def learn(self, data: list[tuple[np.ndarray, int]], turns: int = 12, rate: float = 0.05) -> None:
        """Stochastic gradient steps with per-weight rates over (word buckets, label).
        Only the words under a filter's highest response get a gradient, so a step costs little."""
        sums = {k: np.full_like(v, 1e-1 if k == "words" else 1e-3) for k, v in self._parts().items()}
        for _ in range(turns):
            for i in self.rng.permutation(len(data)):
                self._step(*data[i], sums, rate)

    def _parts(self) -> dict:
        return {"words": self.words, "shift": self.shift, "out": self.out, **self.kernels}

    def _step(self, ids: np.ndarray, y: int, sums: dict, rate: float) -> None:
        high, where = self.pooled(ids)
        active = np.maximum(high + self.shift, 0)
        off = 1 / (1 + np.exp(-np.clip(active @ self.out + self.bias, -30, 30))) - y
        if abs(off) < 0.02:
            return
        back = off * self.out * (active > 0)

        def move(name, at, grad):
            sums[name][at] += grad * grad
            self._parts()[name][at] -= rate * grad / np.sqrt(sums[name][at])

        for k, w in enumerate(WIDTHS):
            part = slice(k * self.filters, (k + 1) * self.filters)
            if where[part][0] < 0:
                continue
            for j in range(w):
                under = ids[where[part] + j]
                to_words = back[part, None] * self.kernels[w][j].T
                move(w, j, (back[part, None] * self.words[under]).T)
                used, place = np.unique(under, return_inverse=True)
                grad = np.zeros((len(used), self.size), np.float32)
                np.add.at(grad, place, to_words)
                grad *= self.known[used, None]
                move("words", used, grad)
        move("out", slice(None), off * active)
        move("shift", slice(None), back)
        self.bias -= np.float32(rate * 0.2 * off)

    def calibrate(self, found: list[tuple[str, float, int]], toxic_share: float, least: int = 20) -> None:
        """From (language, probability, label) of texts not learned from: for each language
        with ``least`` toxic rows, and for all together, the threshold with the best F1
        where ``toxic_share`` of rows are toxic."""
        marked = sum(y for _, _, y in found)
        toxic_weight = toxic_share * (len(found) - marked) / max(1e-9, (1 - toxic_share) * marked)
        for lang in {"", *(f[0] for f in found)}:
            rows = sorted((p, y) for own, p, y in found if lang in ("", own))
            toxic = sum(y for _, y in rows)
            if toxic < least:
                continue
            best, hits, flagged = (-1.0, CUT), toxic * toxic_weight, toxic * toxic_weight + len(rows) - toxic
            for i, (p, y) in enumerate(rows):
                below = rows[i - 1][0] if i else 0.0
                best = max(best, (2 * hits / (flagged + toxic * toxic_weight), (p + below) / 2))
                hits, flagged = hits - y * toxic_weight, flagged - (toxic_weight if y else 1)
            self.thresholds[lang] = min(max(best[1], 1e-3), 1 - 1e-3)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> tuple[ToxicityModel, LanguageModel]:
    """Train on at most about ``sample_rows`` labelled rows, half of each label
    where there are enough; a fifth of them is kept for the thresholds. The texts
    stay in the tasks: the driver gets word counts, the parts of texts around
    telling words, and the probabilities of the rows kept back."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = bounded_sample(known, "toxic", sample_rows)
    languages, model = fit_languages(docs), ToxicityModel()

    @F.pandas_udf("array<int>")
    def bucketed(text):
        return text.map(lambda t: word_buckets(t).astype(np.int32), na_action=None)

    @F.pandas_udf("binary")
    def telling(words):
        return words.map(lambda ids: model.telling_part(ids).astype("<u2").tobytes())

    @F.pandas_udf("double")
    def probable(words):
        return words.map(model.probability).astype(float)

    labelled = identify(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), languages)
    rows = stored(labelled.select(F.crc32(F.col("doc_id").cast("string").cast("binary")).alias("at"), "toxic",
                                  "lang_pred", bucketed("text").alias("words")), "labelled-words")
    order = sorted(r.at for r in rows.select("at").collect())
    cut = order[len(order) // 5] if order else 0
    learned = rows.where(F.col("at") >= cut)
    uses, of_label = np.zeros((2, BUCKETS)), np.zeros(2)
    for r in learned.groupBy("toxic").count().collect():
        of_label[r.toxic] = r["count"]
    for r in (learned.select("toxic", F.explode(F.array_distinct("words")).alias("word"))
              .groupBy("toxic", "word").count().collect()):
        uses[r.toxic, r.word] = r["count"]
    model.know_words(uses, of_label)
    data = sorted(learned.select("at", "toxic", telling("words").alias("words")).collect())
    model.learn([(np.frombuffer(r.words, "<u2"), r.toxic) for r in data])
    kept = rows.where(F.col("at") < cut).select("lang_pred", probable("words").alias("p"), "toxic").collect()
    model.calibrate([tuple(r) for r in kept], known.agg(F.avg("toxic")).first()[0] or 0.0)
    release(rows)
    return model, languages


def score_toxicity(docs: DataFrame, model: ToxicityModel, languages: LanguageModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on) to ``docs``.

    Only the text counts; null and empty texts get the score of no words. All
    rows and columns are kept; columns of those two names are replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def scored(text):
        return text.map(lambda t: model.score(t, languages), na_action=None).astype(float)

    return docs.withColumn("score", scored("text")).withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def document_toxicity(spark: SparkSession, folder: str, folds: int = 4, fold: int = 2) -> DataFrame:
    """Toxicity of every whole text of ``documents``, learned from the labels
    outside the held-out fold."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = in_fold("doc_id", folds, fold)
    labels = read_table(spark, folder, "labels", "doc_id", "toxic")
    model = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), *model).drop("text")
