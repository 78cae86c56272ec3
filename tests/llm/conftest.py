import os

import pytest

from tests.conftest import data_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, count string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from (doc_id, text, lang, source), with extra columns named like results."""
    def make(rows):
        return spark.createDataFrame([(*r, None, 7, "x") for r in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null, empty, repeated, tied and very long texts, made up for the tests."""
    long_text = " ".join(f"word{i % 9973}x{i // 7}" for i in range(60_000))
    return make_docs([
        (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", "a"), (4, "one", "en", None),
        (5, "the same words of a text that has copies", "en", "b"), (5, "the same words of a text that has copies", "en", "b"),
        (6, "the same  words of a text\nthat has copies", None, "b"), (7, long_text, "en", "c"),
        (None, "no id here but some words", "en", "c"), (8, "12345 67890 !!! ???", "en", "é")])


@pytest.fixture(scope="session")
def documents(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
