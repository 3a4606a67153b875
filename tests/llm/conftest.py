"""Tables for the training-data jobs: the smallest generated set, and odd rows."""

from __future__ import annotations

import os

import pytest

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_tables(spark) -> str:
    return SMALL


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Invented texts for the tests: null, empty and very long ones, repeated rows,
    one text under several ids, null ids and columns named like outputs."""
    long_word, long_text = "x" * 200_000, "one two three four. " * 20_000
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "A short text, twice."), (4, "A short text, twice."),
            (5, "A short text, twice."), (None, "no id"), (None, None), (6, long_word), (7, long_text),
            (8, "\u00c9t\u00e9 \u6f22\u5b57 \U0001f600 \u0130stanbul K"), (9, "9" * 5_000 + "." * 50 + "+" * 50)]
    return spark.createDataFrame(
        [(i, t, None if i == 5 else "s1", "kept", 0) for i, t in rows],
        "doc_id long, text string, source string, labels string, n_words int")
