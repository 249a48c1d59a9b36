import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm import decontamination, html_text, licences, mixing, token_counts
from eventlens.session import new_work_dir

PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards quietly brew a strange green potion tonight"


def test_leaks_found_whatever_case_and_place(spark, documents):
    words = " ".join(f"w{i}" for i in range(300))
    near = PASSAGE.replace("tonight", "today")
    docs = documents((1, f"{words} {PASSAGE.upper()}! {words}", "", ""), (2, words, "", ""), (3, PASSAGE, "", ""),
                     (4, f"{words} {near}", "", ""), (5, PASSAGE[:60], "", ""), (6, None, "", ""),
                     (7, "say hello world again", "", ""))
    items = spark.createDataFrame([(10, PASSAGE), (11, "hello world"), (12, None), (13, "")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): (r.start_word, r.similarity) for r in decontamination.find_leaks(docs, items).collect()}
    assert found[1, 10] == (300, 1.0) and found[3, 10] == (0, 1.0) and found[7, 11] == (1, 1.0)
    assert found[4, 10][1] > 0.8 and len(found) == 4
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0


def leaks_by_trying_every_window(docs, items, similarity=0.8):
    """The best window of each document and item, by comparing all of them."""
    best = {}
    for item_id, item in items:
        item = item.split()
        length = min(len(item), decontamination.SHINGLE)
        cut = lambda words: Counter(tuple(words[i:i + length]) for i in range(len(words) - length + 1))
        for doc_id, text in docs:
            text = text.split()
            for at in range(-len(item) + 1, len(text)):
                a, b = cut(text[max(at, 0):max(at + len(item), 0)]), cut(item)
                alike = (a & b).total() / (a | b).total()
                if alike >= similarity and (alike, -max(at, 0)) > best.get((doc_id, item_id), (0, 0)):
                    best[doc_id, item_id] = alike, -max(at, 0)
    return {pair: (-start, pytest.approx(alike)) for pair, (alike, start) in best.items()}


def test_leaks_equal_a_search_of_every_window(spark, monkeypatch):
    draw = random.Random(4)
    text = lambda n, kinds: [f"w{draw.randrange(kinds)}" for _ in range(n)]
    items = [text(n, kinds) for n, kinds in ((100, 999), (60, 999), (60, 3), (30, 999), (9, 999), (5, 99), (3, 99), (1, 9))]
    docs = [text(80, 3), text(40, 9)]
    for item in items:
        half = len(item) // 2
        changed = [w if draw.random() > 0.02 else "new" for w in item]
        for copy in (item, item[half:] + item[:half], changed, item[:-half // 5 or None], item[half // 6:], item + item):
            docs += [copy, text(50, 999) + copy + text(30, 999), copy + text(20, 999)]
    docs, items = ([(i, " ".join(words)) for i, words in enumerate(rows)] for rows in (docs, items))
    expected = leaks_by_trying_every_window(docs, items)
    halves_swapped = [(2 + 18 * i + 4, i) for i in (0, 1)]
    assert set(halves_swapped) <= set(expected)
    for part_bytes in (decontamination.PART_BYTES, 20_000):
        monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
        found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id int, text string"),
                                           spark.createDataFrame(items, "item_id int, text string"))
        assert {(r.doc_id, r.item_id): (r.start_word, r.similarity) for r in found.collect()} == expected


def test_raking_meets_all_margins(spark):
    cells = spark.createDataFrame([(s, l, 10 * (i + 1) * (j + 2)) for i, s in enumerate("abc") for j, l in enumerate("xy")],
                                  "source string, lang string, tokens bigint")
    targets = {"source": spark.createDataFrame([("a", .5), ("b", .3), ("c", .2)], "source string, share double"),
               "lang": spark.createDataFrame([("x", .9), ("y", .1)], "lang string, share double")}
    fitted = mixing.rake(cells, targets).withColumn("fit", F.col("rate") * F.col("tokens")).toPandas()
    for margin, target in targets.items():
        got = fitted.groupby(margin).fit.sum() / fitted.fit.sum()
        assert got.to_dict() == pytest.approx({r[0]: r.share for r in target.collect()}, abs=1e-3)


def test_mix_keeps_expected_tokens(odd_documents, documents):
    many = documents(*[(i, "word " * 20, "en" if i % 4 else "de", "a") for i in range(2000)])
    mixed = mixing.mix(mixing.with_topic(many)).toPandas()
    assert mixed.copies.sum() == pytest.approx(2000, rel=0.05)
    assert mixed[mixed.lang == "de"].copies.sum() > 520
    assert set(odd_documents.columns) < set(mixing.mix(mixing.with_topic(odd_documents)).columns)
    assert mixing.mix(mixing.with_topic(odd_documents.limit(0))).count() == 0


def test_mix_meets_given_weights_whatever_other_columns_hold(documents):
    docs = documents(*[(i, "word " * 20, ("en", "de", "fr", None)[i % 4], "ab"[i % 3 == 0]) for i in range(4000)])
    clashing = mixing.with_topic(docs.withColumns({name: F.lit("x") for name in ("rate", "copies", "tokens", "fit", "have")}))
    mixed = mixing.mix(clashing, weights={"lang": {"en": 3, "de": 1, "fr": 0}, "source": {"a": 1, "b": 1}}).toPandas()
    copies = mixed.fillna({"lang": "none"}).groupby("lang").copies.sum()
    assert copies.to_dict() == pytest.approx({"en": 2250, "de": 750, "none": 1000}, rel=0.1)
    assert mixed.groupby("source").copies.sum().to_dict() == pytest.approx({"a": 2000, "b": 2000}, rel=0.1)
    with pytest.raises(ValueError):
        mixing.mix(clashing, weights={"lang": {"en": 0}})


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_totals_follow_changes_and_ignore_redelivery(spark):
    schema = "doc_id bigint, source string, lang string, text string, deleted boolean, tokens string"
    store = new_work_dir(spark, "totals-test")
    first = [(1, "a", "en", "one two three", False, ""), (2, "a", None, None, None, ""), (3, "b", "en", "gone soon", False, ""),
             (3, "b", "en", "gone soon", False, ""), (None, "b", "en", "no id", False, "")]
    second = [(1, "b", "en", "one two", False, ""), (3, "b", "en", None, True, ""), (9, "b", "en", "x", True, "")]
    token_counts.commit(spark.createDataFrame(first, schema), store, "1", ranks())
    for _ in range(2):
        token_counts.commit(spark.createDataFrame(second, schema), store, "2", ranks())
    count = lambda text: token_counts.count_tokens(text, ranks())
    got = {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.totals(spark, store).collect()}
    assert got == {("a", None): (1, 0), ("b", "en"): (2, count("one two") + count("no id"))}


def test_totals_equal_a_count_of_what_is_left(spark):
    draw, store, left = random.Random(2), new_work_dir(spark, "totals-test"), {}
    for batch in range(4):
        ids = draw.sample([None, *range(30)], 12)
        rows = [(i, draw.choice("ab"), draw.choice(["en", None]), "word " * draw.randrange(9), draw.random() < 0.3) for i in ids]
        token_counts.commit(spark.createDataFrame(rows, "doc_id int, source string, lang string, text string, deleted boolean"),
                            store, str(batch), ranks())
        left |= {row[0]: row for row in rows}
        documents, tokens = Counter(), Counter()
        for _, source, lang, text, deleted in left.values():
            if not deleted:
                documents[source, lang] += 1
                tokens[source, lang] += token_counts.count_tokens(text, ranks())
        found = token_counts.totals(spark, store).collect()
        assert {(r.source, r.lang): (r.documents, r.tokens) for r in found} == {k: (n, tokens[k]) for k, n in documents.items()}


def test_long_texts_are_counted_whole():
    text = "some words here " * 100_000
    assert token_counts.count_tokens(text, ranks()) == len(token_counts.tokenizer(ranks()).encode_ordinary(text))


def test_licences_and_inheritance(spark):
    mit, gpl = licences.NOTICES["MIT"], licences.NOTICES["GPL-3.0"]
    files = [("repo/LICENSE", f"Some project\n{mit}\n"), ("repo/src/a.py", "code only"), ("repo/src/deep/er/b.py", None),
             ("repo/vendor/COPYING", gpl), ("repo/vendor/x/c.c", "int main"), ("repo/src/own.py", f"x\n{gpl}\ny"),
             ("other/d.py", "nothing"), (None, "lost"), ("top.txt", "this sentence mentions a driving licence for trucks")]
    found = {r.path: (r.licence, r.licence_from) for r in
             licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["repo/src/a.py"] == found["repo/src/deep/er/b.py"] == ("MIT", "repo/LICENSE")
    assert found["repo/vendor/x/c.c"] == ("GPL-3.0", "repo/vendor/COPYING")
    assert found["repo/src/own.py"] == ("GPL-3.0", "repo/src/own.py")
    assert found["other/d.py"] == found[None] == found["top.txt"] == (None, None)
    assert licences.scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_full_texts_tags_and_variants_name_the_right_licence(spark):
    """The holders and projects are made up."""
    full = licences.full_texts()
    texts = {"MIT": full["MIT"].replace("<year> <copyright holders>", "2021 Jane Doe"), "BSD-3-Clause": full["BSD-3-Clause"],
             "GPL-2.0": full["GPL-2.0"], "GPL-3.0": "Some project\n\n" + full["GPL-3.0"],
             "AGPL-3.0": "Copyright 2021 Jane Doe and the other authors of this project.\n" * 9 + full["GPL-3.0"].replace("GENERAL PUBLIC", "AFFERO GENERAL PUBLIC", 1).replace("29 June", "19 November")}
    lines = {"MIT": "// SPDX-License-Identifier: MIT", "MIT OR Apache-2.0": "# SPDX-License-Identifier: MIT OR Apache-2.0",
             "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
             "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
             "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
             "LGPL-2.1": "# it under the terms of the GNU Lesser General Public License as published by\n# the Free Software "
                         "Foundation; either version 2.1 of the License, or\n# (at your option) any later version.\n#\n# It is"}
    files = [(f"{name}/LICENSE", text) for name, text in texts.items()] + [(f"{name}/a.c", text) for name, text in lines.items()]
    found = licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.licence for r in found} == {path: path.rpartition("/")[0] for path, _ in files}


def test_licences_are_inherited_below_absolute_paths_and_uris(spark):
    mit, gpl = licences.NOTICES["MIT"], licences.NOTICES["GPL-3.0"]
    files = [("/srv/repo/LICENSE", mit), ("/srv/repo//src/a.py", ""), ("srv/repo/b.py", ""), ("s3://b/x/LICENSE", gpl),
             ("s3://b/x/y/c.py", ""), ("s3://other/x/d.py", ""), ("file:///LICENSE", mit), ("file:///e/f.py", ""),
             ("LICENSE", gpl), ("./g.py", ""), ("/h.py", "")]
    found = {r.path: r.licence_from for r in
             licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect() if r.path != r.licence_from}
    assert found == {"/srv/repo//src/a.py": "/srv/repo/LICENSE", "srv/repo/b.py": "LICENSE", "s3://b/x/y/c.py": "s3://b/x/LICENSE",
                     "s3://other/x/d.py": None, "file:///e/f.py": "file:///LICENSE", "./g.py": "LICENSE", "/h.py": None}


@pytest.mark.parametrize("page, text", [
    ("<p>One<p>Two <b>bold</b> &amp; more", "One\n\nTwo bold & more"),
    ("<head><title>t</title></head><body>a<script>var x='</p>'</script><div hidden>b</div><i style='display:none'>c</i>d", "ad"),
    ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>", "- a\n- b\n  3. c\n  4. d"),
    ("<table><tr><th>Name<th>N<tr><td>Longer<td>1<br>2</table>", "Name    N\nLonger  1\n        2"),
    ("x<pre>  a\n b</pre>", "x\n\n  a\n b"),
    ("a < b <!-- c", "a < b"), ("", ""), (None, None), ("<div>" * 5000 + "deep", "deep"),
    ("<div>" * 160 + "a<p hidden>b<i>c</i></p>d<div>e</div>" + "</div>" * 160 + "f", "ad\ne\nf"),
    ("<table><tr><td rowspan=2>A<td>B<td>C<tr><td>D<td>E<tr><td>F<td>G</table>", "A  B  C\n   D  E\nF  G"),
    ("<table><tr><td colspan=60>A<td>B<tr>" + "<td>x" * 61 + "</table>", "A" + " " * 179 + "B\n" + "  ".join("x" * 61)),
])
def test_visible_text(page, text):
    assert html_text.visible_text(page) == text


def test_extract_keeps_rows(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>x", "old")], "page_id int, html string, text string")
    assert [tuple(r) for r in html_text.extract(pages).orderBy("page_id").collect()] == [(1, None), (2, "x")]


def test_pipeline_stages_keep_columns_and_clean_text(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, small), "stage-test")
        assert kept.columns == docs.columns, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
        docs = kept


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_pipeline_stages_take_odd_and_empty_tables(spark, small, odd_documents, stage):
    stage(spark, odd_documents, small).collect()
    assert stage(spark, odd_documents.limit(0), small).count() == 0


def test_pipeline_stages_tell_rows_without_an_id_apart(spark, small, documents):
    """Made-up texts: without an id or with a shared one, each row is judged by itself."""
    item = spark.read.parquet(f"{small}/benchmark.parquet").where("length(text) > 200").first().text
    texts = [" ".join(f"{word}{i * j}" for j in range(1, 60)) for i, word in enumerate(["oak", "elm", "ash", "fir"], 1)]
    docs = documents(*[(None, t, "en", "a") for t in texts[:2]], *[(7, t, "en", "a") for t in texts[2:]],
                     (None, texts[0], "en", "a"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    leaked = docs.union(documents((None, item, "en", "a"), (7, f"{item} {texts[0]}", "en", "a")))
    assert corpus_pipeline.drop_benchmark_leaks(spark, leaked, small).count() == 5
    judged = corpus_pipeline.keep_good_text(spark, docs.union(documents((None, "", "en", "a"), (7, None, "en", "a"))), small)
    assert all(r.text for r in judged.collect())
