"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import os

import pytest

LONG = "wide river bends past the old mill. " * 3000
TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "The quick  brown fox\njumps over the lazy dog. ",
    None,
    "",
    " \t\r\n",
    "café ﬁne 漢字 😀 ▁ <s> </s> <0x41> \x00 end",
    "a",
    LONG,
    LONG + "!",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "123 456 -- ...",
]


@pytest.fixture(scope="session")
def documents(spark):
    """The columns of documents, and extra ones whose names clash with those used inside operators."""
    rows = [(i, text, f"s{i % 3}" if i % 4 else None, "en", i) for i, text in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, n int").repartition(3)


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]
