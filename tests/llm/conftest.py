"""Small documents made up for the tests, with every oddity the operators must handle."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, words string, score double, row_key string, node long"


def rows_of(documents):
    """Full rows from (doc_id, text, source); the last columns clash with names that operators use."""
    return [(doc_id, text, "en", source, None if text is None else len(text), 1, "w", 0.5, "k", 7) for doc_id, text, source in documents]


@pytest.fixture(scope="session")
def documents_of(spark):
    return lambda documents: spark.createDataFrame(rows_of(documents), SCHEMA)


@pytest.fixture(scope="session")
def odd_documents() -> list[tuple]:
    sentence = "the quick brown fox jumps over the lazy dog near a quiet river bank today "
    return [
        (1, sentence * 3, "b"),
        (1, sentence * 3, "b"),
        (2, sentence * 3 + "again", "a"),
        (3, None, "a"),
        (4, "", None),
        (5, " \n\t ", "c"),
        (6, "über größe " * 4000 + "naïve", "a"),
        (7, "one", None),
        (8, "!!! ???", "b"),
        (None, "a text without an id that is long enough to be compared with others by its words", "b"),
        (9, "\U0001f600 emoji and \x00 zero bytes", "d"),
    ]


@pytest.fixture()
def odd(documents_of, odd_documents):
    return documents_of(odd_documents)


@pytest.fixture()
def empty(documents_of):
    return documents_of([])
