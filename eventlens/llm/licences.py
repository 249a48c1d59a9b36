"""Licences of files, from their own text or from the folders above them.

A file's own licence is, in this order, what an SPDX tag says, the licence whose
full text it holds, or the one that a notice in it names. Texts and notices are
compared by the cosine of their TF-IDF vectors; rare words, such as a licence's
name, weigh most. Word frequencies are counted over all files. Licences of one
family differ in few words, so the version and variant must agree as well. A
file without a licence of its own inherits the licence file of the nearest
folder above it, found by joins on folder paths.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from math import log, sqrt
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import plain_words, stored
from eventlens.session import ship_package

GNU = {"GPL": ("General Public License", ("1.0", "2.0", "3.0")), "AGPL": ("Affero General Public License", ("3.0",)),
       "LGPL": ("Lesser General Public License", ("2.1", "3.0")), "GFDL": ("Free Documentation License", ("1.1", "1.2", "1.3"))}
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
           "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
           "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def gnu_notices(name: str, version: str) -> str:
    number = version.removesuffix(".0")
    return (f"This work is licensed under the GNU {name}, version {number}.\n"
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"as published by the Free Software Foundation, either version {number} of the License, or (at your option) "
            f"any later version.\nGNU {name} Version {number}")


# The usual notices, by SPDX identifier; each line is one wording.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.\n"
                  "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License.",
    "MIT": "Released under the MIT License.",
    "BSD-2-Clause": "Released under the 2-Clause BSD License.",
    "BSD-3-Clause": "Released under the 3-Clause BSD License.",
    "ISC": "Released under the ISC License.",
    "MPL-1.1": "Subject to the terms of the Mozilla Public License, version 1.1.",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0.\n"
               "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "EPL-1.0": "Made available under the terms of the Eclipse Public License, version 1.0.",
    "EPL-2.0": "Made available under the terms of the Eclipse Public License, version 2.0.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC0-1.0": "Licensed under CC0 1.0.\nDedicated to the public domain under CC0 1.0.",
    "GPL-1.0-or-later": "This work is licensed under the GNU General Public License.",
    "LGPL-2.0": gnu_notices("Library General Public License", "2.0"),
    **{f"{short}-{v}": gnu_notices(name, v) for short, (name, versions) in GNU.items() for v in versions},
    **{f"CC-{short}-{v}": f"Licensed under CC {short} {v}.\nLicensed under a Creative Commons {name} {v} International License."
                          f"\n{name} {v} International"
       for short, name in COMMONS.items() for v in ("2.0", "2.5", "3.0", "4.0")},
}
TEXTS = Path(__file__).parent / "licence_texts"
TELLING = re.compile(r"licen[cs]e|copyright|spdx|public domain", re.I)
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
SPDX_NAME = r"\(*[A-Za-z0-9][\w.+:-]*\)*"
SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_NAME})*)", re.I)
# Where the terms of short licences begin, which are often copied into other files.
GRANT = re.compile(r"permission is hereby granted|permission to use, copy|redistribution and use in source", re.I)
SHORT = 400
# A short line that ends in the name of a licence, as a title does, with the two lines below it.
TITLE = re.compile(r"^[^\w\n]*(?:[\w'/,.()-]+[ \t]+){0,8}licen[cs]e\b[^\n;:]{0,60}(?:\n[^\n]*){0,2}", re.I | re.M)
OPENING_CHARS = 300
BY = r"\bby(?:[ -](?:nc|nd|sa))*[ -]"
VARIANTS = {
    "affero": r"affero|\bagpl", "lesser": r"\b(?:lesser|library)\s+general|\blgpl", "documentation": r"free\s+documentation|\bg?fdl",
    "nc": rf"non-?commercial|{BY}nc\b", "nd": rf"no-?deriv|{BY}nd\b", "sa": rf"share-?alike|{BY}sa\b",
    "2-clause": r"\b(?:2|two)[ -]clause", "3-clause": r"\b(?:3|three)[ -]clause", "4-clause": r"\b(?:4|four)[ -]clause",
}
VARIANTS = {name: re.compile(pattern) for name, pattern in VARIANTS.items()}
VERSION = re.compile(r"(?:version|\bv|licen[cs]e|[gme]pl|fdl|ofl|bsl|apache|artistic|cc0|cc[ -]by(?:[ -](?:nc|nd|sa))*|attribution|commercial"
                     r"|alike|derivatives|derivs)[^\w]*(?:version|v)?[^\w]*(\d{1,2}(?:\.\d{1,2})?)\b(?![ -]clause)")


def marks(text: str) -> frozenset[str]:
    """The versions and variants that a notice, a title or an identifier names."""
    text = text.lower()
    return frozenset([name for name, pattern in VARIANTS.items() if pattern.search(text)]
                     + [v.removesuffix(".0") for v in VERSION.findall(text)])


def title_of(text: str) -> str:
    """The first title in a licence file that names a version or variant, wherever
    it stands; copyright notices may come before it. Else the opening."""
    titles = (match[0] for match in TITLE.finditer(text))
    return next((title for title in titles if marks(title)), text[:OPENING_CHARS])


def full_texts() -> dict[str, str]:
    return {path.stem: path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}


def notice_parts(text: str) -> list[str]:
    """Lines, sentences and paragraphs that may name a licence. Lines without
    words, such as a bare comment sign, part paragraphs."""
    lines = text.splitlines()
    parts = [line for line in lines if TELLING.search(line)]
    for worded, block in groupby(lines, lambda line: bool(re.search(r"\w", line))):
        paragraph = " ".join(re.sub(r"^\W+", "", line) for line in block) if worded else ""
        if TELLING.search(paragraph):
            parts += [paragraph, *(s for s in re.split(r"(?<=\.)\s+(?=[A-Z])", paragraph) if TELLING.search(s))]
    return list(dict.fromkeys(parts))


def word_rows(files: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many files each word of the notices occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(vocabulary.intersection(plain_words(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.binary()), "rows": pa.array(found.values(), pa.int64())})

    counts = files.select("text").mapInArrow(count, "word binary, rows bigint").groupBy("word").agg(F.sum("rows"))
    return {bytes(word): rows for word, rows in counts.collect()}


def vector(words: list[bytes], idf: dict[bytes, float], unknown: float) -> dict[bytes, float]:
    """Sparse TF-IDF weights of length one."""
    weights = {w: n * idf.get(w, unknown) for w, n in Counter(words).items()}
    size = sqrt(sum(x * x for x in weights.values())) or 1.0
    return {w: x / size for w, x in weights.items()}


class Templates:
    """Known wordings, each with its licence's name, and the likeness of texts to them."""

    def __init__(self, wordings: list[tuple[str, str]], idf: dict[bytes, float], unknown: float):
        self.names, self.idf, self.unknown = [name for name, _ in wordings], idf, unknown
        self.marks = [marks(wording) for _, wording in wordings]
        self.sizes = [len(plain_words(wording)) for _, wording in wordings]
        self.holders: dict[bytes, list[tuple[int, float]]] = {}
        for k, (_, wording) in enumerate(wordings):
            for word, weight in vector(plain_words(wording), idf, unknown).items():
                self.holders.setdefault(word, []).append((k, weight))

    def likeness(self, words: list[bytes]) -> dict[int, float]:
        """The cosine to each wording that shares a word."""
        found: dict[int, float] = {}
        for word, weight in vector(words, self.idf, self.unknown).items():
            for k, own in self.holders.get(word, ()):
                found[k] = found.get(k, 0.0) + weight * own
        return found


def own_licence(text: str, whole: bool, notices: Templates, texts: Templates, grants: Templates,
                similarity: float) -> tuple[str | None, float]:
    """The licence a text states and how near it comes to the known wording."""
    for tag in SPDX.findall(text):
        if tag.upper() not in ("NONE", "NOASSERTION"):
            return tag.rstrip("-"), 1.0
    if not (TELLING.search(text) or GRANT.search(text)):
        return None, 0.0
    found, parts = [], notice_parts(text)
    if whole:
        title = title_of(text)
        told = marks(title)
        alike = [(c, texts.names[k]) for k, c in texts.likeness(plain_words(text)).items() if c >= similarity]
        found = [(c, name) for c, name in alike if not told or not marks(name) or told == marks(name)]
        if alike and not found:  # a relative of a known text: its title names it, not what it says of others
            lines = [line for line in title.splitlines() if re.search(r"\w", line)]
            parts = [" ".join(lines[:n]).partition(",")[0] for n in (1, 2, 3)]
    if not found and (start := GRANT.search(text)):
        words = plain_words(text[start.start():start.start() + 20 * SHORT])
        for k, size in enumerate(grants.sizes):
            found.append((grants.likeness(words[:size]).get(k, 0.0), grants.names[k]))
        found = [f for f in found if f[0] >= similarity]
    if not found:
        for part in parts:
            near = [(c, k) for k, c in notices.likeness(plain_words(part)).items() if c >= similarity]
            told = marks(part) if near else None
            found += [(c, notices.names[k]) for c, k in near if told == notices.marks[k] or not marks(notices.names[k])]
    cosine, name = max(found, default=(0.0, None))
    return name, min(cosine, 1.0)


def own_licences(files: DataFrame, notices: dict[str, str], similarity: float) -> DataFrame:
    """``path``, ``licence`` and ``similarity`` for files that state a licence."""
    ship_package(files.sparkSession)
    short = [(name, line) for name, notice in notices.items() for line in notice.splitlines()]
    full = list(full_texts().items())
    grants = [(name, text[start.start():]) for name, text in full
              if (start := GRANT.search(text)) and len(plain_words(text)) < SHORT]
    vocabulary = frozenset(w for _, text in short + full for w in plain_words(text))
    rows, total = word_rows(files, vocabulary), files.count()
    idf = {w: log((1 + total) / (1 + rows.get(w, 0))) + 1 for w in vocabulary}
    known = [Templates(wordings, idf, log(1 + total) + 1) for wordings in (short, full, grants)]

    @F.pandas_udf("licence string, similarity double")
    def scan(text, whole):
        import pandas as pd

        return pd.DataFrame([own_licence(t or "", w, *known, similarity) for t, w in zip(text, whole)],
                            columns=["licence", "similarity"])

    named = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    return files.select("path", scan("text", named).alias("found")).select("path", "found.*")


def folder_parts(path: str) -> Column:
    """The folders that lead to a file, from the root on: ``/`` or a URI's
    scheme or, for relative paths, an empty part. Repeated slashes and ``.``
    count for nothing."""
    root = F.regexp_extract(path, r"^([A-Za-z][A-Za-z0-9+.-]*:/|/)?", 0)
    folders = F.split(F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:/|[^/]*$", ""), "/")
    return F.concat(F.array(root), F.filter(folders, lambda p: ~p.isin("", ".")))


def scan_licences(files: DataFrame, notices: dict[str, str] | None = None, similarity: float = 0.75) -> DataFrame:
    """One row per file: ``path``, ``licence`` (null if none applies),
    ``similarity`` to the known wording, and ``licence_from``, the file that states it.

    ``files`` has ``path`` and ``text``; other columns are ignored. An SPDX tag
    is returned as it stands, with similarity 1. ``notices`` replaces the short
    notices, one wording a line; full texts are always known. A null text
    has no notice and a null path inherits none. Of several licence files in one
    folder, the most similar to its notice counts, then the last by name.
    Repeated rows are returned as often as given.
    """
    own = stored(own_licences(files, notices or NOTICES, similarity), "licences")
    stated = (own.where(F.col("licence").isNotNull() & F.col("path").rlike(LICENCE_FILE))
              .groupBy(folder_parts("path").alias("above"))
              .agg(F.max_by(F.struct("licence", "similarity", F.col("path").alias("licence_from")),
                            F.struct("similarity", "path")).alias("stated")))
    folders = own.where("licence is null and path is not null").select(folder_parts("path").alias("folder")).distinct()
    above = folders.select("folder", F.explode(
        F.expr("transform(sequence(1, size(folder)), n -> struct(n as depth, slice(folder, 1, n) as above))")
    ).alias("at")).select("folder", "at.*")
    nearest = (above.join(stated, "above").groupBy("folder")
               .agg(F.max_by("stated", "depth").alias("inherited")))
    return (own.withColumn("folder", F.when(F.col("licence").isNull(), folder_parts("path")))
            .join(nearest, "folder", "left")
            .select("path", F.coalesce("licence", "inherited.licence").alias("licence"),
                    F.when(F.col("licence").isNotNull(), F.col("similarity"))
                    .otherwise(F.coalesce("inherited.similarity", F.lit(0.0))).alias("similarity"),
                    F.when(F.col("licence").isNotNull(), F.col("path"))
                    .otherwise(F.col("inherited.licence_from")).alias("licence_from")))
