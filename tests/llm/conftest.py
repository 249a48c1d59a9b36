import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string"


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text, lang, source); two further
    columns clash with names the operators use themselves."""
    def build(*rows):
        return spark.createDataFrame([(*r, None, "x") for r in rows], DOCS)
    return build


# Made-up texts for the tests: odd rows every operator must take.
ODD = [(1, None, "en", "a"), (2, "", None, "a"), (3, " \n\t ", "en", None), (4, "...!!", "de", "b"),
       (5, "one two", "en", "a"), (5, "one two", "en", "a"), (None, "one two three four five six", None, None),
       (6, "x" * 50_000 + " " + "word " * 20_000, "en", "b")]


@pytest.fixture
def odd_documents(documents):
    return documents(*ODD)
