"""Documents that the corpus tests share."""

from __future__ import annotations

import os

import pytest

from starling.session import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size string, shard int"


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def documents(spark, tables):
    return read_table(spark, tables, "documents")


@pytest.fixture(scope="session")
def texts(documents):
    return {r.doc_id: r.text or "" for r in documents.select("doc_id", "text").collect()}


@pytest.fixture(scope="session")
def odd(spark):
    """Made-up rows: NULLs, empty, blank, very long and repeated texts, and clashing column names."""
    long_text = " ".join(f"word{i % 5000}" for i in range(200_000))
    rows = [
        (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", None), (4, "one", None, "a"), (5, long_text, "en", "b"),
        (6, "one", "en", "b"), (7, "é" * 5000, "fr", "a"), (8, "a b c d e f g h " * 40, "en", "a"), (9, "one", "en", "a"),
    ]
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), 0.5, "x", 1) for i, t, lang, s in rows], SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
