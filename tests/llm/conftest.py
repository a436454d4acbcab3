"""Small document tables, made up for the tests, with the odd rows that real corpora hold."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes documents of texts, or of (text, source); ids count from 0. Columns with clashing names are added."""

    def make(texts):
        rows = [(i, *(t if isinstance(t, tuple) else (t, "web")), i) for i, t in enumerate(texts)]
        docs = spark.createDataFrame([(i, t, "en", s, n) for i, t, s, n in rows], SCHEMA)
        clashing = ["size", "copies", "score", "fp", "key", "hash", "row", "block", "matches", "weight", "target", "component_id", "row_key", "labels"]
        return docs.selectExpr("*", *(f"'x' AS `{c}`" for c in clashing))

    return make


@pytest.fixture(scope="session")
def odd_texts():
    return [None, "", " \n\t ", "a", "A a", "a b c", "a b c", "word " * 30_000, "é" * 500, "\x00 \x01", "line\n" * 50, "plain words that stand here once"]
