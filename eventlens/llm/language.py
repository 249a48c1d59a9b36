"""Language identification with error-correcting output codes.

Each language has a codeword, and one binary classifier over hashed character
pairs and triples predicts each bit. A text gets the language whose codeword is
nearest, counting for each bit the classifier's loss times its reliability; if
the runner-up is almost as near, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import bounded_sample, in_fold
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 13
CHARS_AT_ONCE = 1 << 20


@lru_cache(1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of a text's character pairs and triples, in bounded
    pieces. Letters are in lower case and all else counts as one space."""
    for at in range(0, len(text), CHARS_AT_ONCE):
        piece = f" {text[at:at + CHARS_AT_ONCE].lower()} ".encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(piece, "<u4")
        known = letters()[codes]
        if not known.any():
            continue
        codes = np.where(known, codes, 32)[known | np.concatenate(([True], known[:-1]))].astype(np.uint32)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
        triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
        yield np.concatenate((pairs >> np.uint32(19), triples >> np.uint32(19)))


def codewords(classes: int, seed: int = 1) -> np.ndarray:
    """A row of +1 and -1 per class. Up to six classes take every way to split
    them in two; more take the random code, of 200, whose words are farthest apart."""
    if classes <= 6:
        splits = [[1 if c == 0 or n >> c - 1 & 1 else -1 for c in range(classes)]
                  for n in range((1 << max(classes - 1, 0)) - 1)]
        return np.array(splits, dtype=np.float32).reshape(len(splits), classes).T
    rng, width = np.random.default_rng(seed), int(np.ceil(10 * np.log2(classes)))
    codes = rng.choice(np.float32([-1, 1]), (200, classes, width))
    agree = codes @ codes.transpose(0, 2, 1) - width * np.eye(classes)
    return codes[np.argmin(agree.max(axis=(1, 2)))]


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def shares(self, text: str | None) -> np.ndarray | None:
        """Each language's share of belief; None without letters or languages."""
        total, count = np.zeros(len(self.bias)), 0
        for ids in grams(text or ""):
            total += self.weights[ids].sum(axis=0, dtype=np.float64)
            count += len(ids)
        if not count or not self.languages:
            return None
        margins = total / count + self.bias
        loss = (np.logaddexp(0, -self.codes * margins) * self.trust).sum(axis=1)
        belief = np.exp(loss.min() - loss)
        return belief / belief.sum()

    def predict(self, text: str | None, margin: float = 0.1) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the runner-up is within ``margin``."""
        shares = self.shares(text)
        if shares is None:
            return UNDETERMINED, 0.0, True
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best]), bool(
            len(shares) > 1 and shares[best] - np.sort(shares)[-2] < margin)


def gram_shares(text: str | None) -> bytes | None:
    """The buckets that a text's pairs and triples fall into, then each one's share:
    at most six bytes a bucket, however long the text. None without letters."""
    counts = np.zeros(BUCKETS, np.float32)
    for ids in grams(text or ""):
        counts += np.bincount(ids, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used.astype("<u2").tobytes() + (counts[used] / counts.sum()).astype("<f4").tobytes() if len(used) else None


def train(shares: list[bytes | None], langs: list[str], turns: int = 300) -> LanguageModel:
    """Fit one logistic classifier per code bit by gradient descent."""
    x, use = np.zeros((len(shares), BUCKETS), dtype=np.float32), []
    for packed, lang in zip(shares, langs):
        if packed:
            n = len(packed) // 6
            x[len(use), np.frombuffer(packed, "<u2", n)] = np.frombuffer(packed, "<f4", n, 2 * n)
            use.append(lang)
    x, languages = x[:len(use)], sorted(set(use))
    codes = codewords(len(languages))
    spread = np.einsum("ij,ij->j", x, x) / max(1, len(use)) - (x.sum(axis=0) / max(1, len(use))) ** 2
    scale = 1 / (np.sqrt(np.maximum(spread, 0)) + np.float32(1e-4))
    x *= scale
    target = codes[[languages.index(lang) for lang in use]] if use else codes
    weights, bias = np.zeros((BUCKETS, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    rate = 4 / max(1.0, float(np.einsum("ij,ij->i", x, x).mean())) if use else 0
    for _ in range(turns if codes.shape[1] else 0):
        pull = target / (1 + np.exp(np.clip(target * (x @ weights + bias), -30, 30))) / len(use)
        weights += rate * (x.T @ pull) - rate * 1e-5 * weights
        bias += rate * pull.sum(axis=0)
    right = ((x @ weights + bias) * target > 0).mean(axis=0) if use else bias
    return LanguageModel(languages, codes, (weights * scale[:, None]).astype(np.float32), bias, right)


def fit_languages(docs: DataFrame, sample_rows: int = 4000) -> LanguageModel:
    """Learn from at most about ``sample_rows`` rows with a text and a ``lang``,
    as evenly spread over the languages as they allow. Texts are turned into
    shares of bounded size where they are read; only those come to the driver."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("binary")
    def shared(text):
        return text.map(gram_shares, na_action=None)

    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", shared("text").alias("shares"))
    rows = bounded_sample(known, "lang", sample_rows).select("lang", "shares").collect()
    return train([r.shares for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to ``docs``.

    Only the text decides. A null text or one without letters is ``und`` with
    score 0 and counts as ambiguous. All rows and columns are kept; columns of
    those three names are replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predicted(text):
        import pandas as pd

        return pd.DataFrame([model.predict(t) for t in text], columns=["lang_pred", "score", "ambiguous"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    return docs.withColumn("_found", predicted("text")).select(*kept, "_found.*")


def document_languages(spark: SparkSession, folder: str, folds: int = 4, fold: int = 2) -> DataFrame:
    """The language of every whole text of ``documents``, learned from the rows
    outside the held-out fold."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = in_fold("doc_id", folds, fold)
    model = fit_languages(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
