import numpy as np

from eventlens.llm import imatch, language, quality, toxicity
from eventlens.llm.common import in_fold
from eventlens.sources.tables import read_table



def test_language_held_out_accuracy(spark, medium):
    found = language.document_languages(spark, medium).join(read_table(spark, medium, "documents", "doc_id", "lang"), "doc_id")
    held_out = found.where("held_out").toPandas()
    assert (held_out.lang == held_out.lang_pred).mean() > 0.97


def test_codewords_differ():
    for classes in (2, 3, 4, 6, 9, 30):
        codes = language.codewords(classes)
        assert len({tuple(c) for c in codes}) == classes
    assert language.codewords(1).shape == (1, 0)


def test_language_of_odd_rows(odd_documents):
    model = language.fit_languages(odd_documents)
    rows = language.identify(odd_documents, model).collect()
    assert len(rows) == 8 and set(rows[0].asDict()) >= {"n_words", "lang_pred", "score", "ambiguous"}
    assert {r.lang_pred for r in rows if r.doc_id in (1, 2, 3, 4)} == {"und"}
    empty = odd_documents.limit(0)
    assert language.identify(odd_documents, language.fit_languages(empty)).where("lang_pred = 'und'").count() == 8


def test_toxicity_ranks_held_out_rows(spark, medium):
    docs, labels = read_table(spark, medium, "documents"), read_table(spark, medium, "labels")
    held_out = in_fold("doc_id", 4, 2)
    model = toxicity.fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    found = toxicity.score_toxicity(docs.where(held_out & (docs.lang == "en")), *model).join(labels, "doc_id").toPandas()
    assert found[found.toxic == 1].predicted.mean() > 0.6
    assert found[found.toxic == 0].predicted.mean() < 0.1
    assert found.score.between(0, 1).all()


def test_toxicity_of_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(5, 1), (6, 0), (1, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(odd_documents, labels)
    rows = toxicity.score_toxicity(odd_documents, *model).collect()
    assert len(rows) == 8 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    toxicity.fit_toxicity(odd_documents.limit(0), labels.limit(0))


def test_kneser_ney_probabilities_sum_to_one(spark):
    """For any history, the probabilities of all characters add up to 1."""
    text = "abracadabra alakazam abba cab dab\n" * 3 + "bad cabal"
    seen = quality.distinct_grams(iter([text]), 3)
    letters = sorted({g[-1] for g in seen})
    wanted = {h + c for h in {g[:-1] for g in seen} for c in letters}
    grams = spark.createDataFrame([(0, g, seen.get(g, 0)) for g in wanted], "block bigint, gram string, seen bigint")
    found = {r.gram: float(np.exp(r.log_p)) for r in quality.probabilities(grams, 3).collect()}
    sums = [sum(found[h + c] for c in letters) for h in {g[:-1] for g in seen}]
    assert len(found) == len(wanted) and all(0.9 < s < 1.0001 for s in sums)


def test_quality_separates_held_out_labels(spark, medium):
    found = quality.document_quality(spark, medium).join(read_table(spark, medium, "labels"), "doc_id").toPandas()
    assert found[found.quality == 1].accepted.mean() > 0.97
    assert found[found.quality == 0].accepted.mean() < 0.3


def test_quality_of_odd_rows(spark, odd_documents):
    nobody = spark.createDataFrame([], "doc_id bigint")
    rows = quality.assess(odd_documents, nobody).collect()
    assert len(rows) == 8
    assert {r.doc_id for r in rows if not r.accepted} == {1, 2}
    assert quality.assess(odd_documents.limit(0), nobody).count() == 0


def test_fingerprints_tell_edits_from_strangers(spark, medium):
    found = imatch.document_fingerprints(spark, medium).toPandas()
    texts = read_table(spark, medium, "documents", "doc_id", "text").toPandas().set_index("doc_id").text
    assert len(found) == len(texts)
    assert found.near_edited.mean() > 0.3 and found.near_next.mean() < 0.02
    prints = found.set_index("doc_id").fingerprint
    assert prints.groupby(texts).nunique().max() == 1


def test_edited_texts_follow_id_order(documents):
    rows = imatch.compare_edits(documents((3, "cccccccc", "", ""), (1, "aaaa", "", ""), (2, None, "", "")),
                                np.zeros(0, np.uint64)).collect()
    import hashlib
    want = {1: "aaa", 2: "", 3: "cccccc" + "aa"}
    assert {r.doc_id: r.edited_sha256 for r in rows} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in want.items()}


def test_null_ids_come_before_the_others(documents):
    rows = imatch.compare_edits(documents((2, "bbbb", "", ""), (None, "nnnn", "", ""), (1, "aaaa", "", "")),
                                np.zeros(0, np.uint64)).collect()
    import hashlib
    want = {None: "nnna", 1: "aaab", 2: "bbbn"}
    assert {r.doc_id: r.edited_sha256 for r in rows} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in want.items()}


def test_fingerprints_of_odd_rows(odd_documents):
    band = imatch.lexicon(odd_documents)
    assert imatch.compare_edits(odd_documents, band).count() == 8
    assert imatch.compare_edits(odd_documents.limit(0), imatch.lexicon(odd_documents.limit(0))).count() == 0


def test_languages_with_few_trusted_documents_keep_clean_text(documents):
    """Made-up sentences: only the English ones, and two of the Italian ones, are marked as good."""
    rng = np.random.default_rng(3)
    words = {"en": "the house stands near a river and we walk there every day with our old dog",
             "ru": "дом стоит у реки и мы ходим туда каждый день с нашей старой собакой",
             "it": "la casa si trova vicino al fiume e ogni giorno andiamo con il nostro cane"}
    rows = [(i, " ".join(rng.choice(words[lang].split(), 40)), lang, "a")
            for i, lang in enumerate(["en"] * 200 + ["ru"] * 40 + ["it"] * 40)]
    docs = documents(*rows)
    found = quality.assess(docs, docs.where("doc_id < 200 or doc_id >= 278").select("doc_id")).toPandas()
    assert found[found.lang != "en"].accepted.all()
    assert found[found.lang == "en"].accepted.mean() > 0.95
