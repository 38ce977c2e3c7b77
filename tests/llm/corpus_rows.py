"""Texts for the corpus operators' tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_tokens string"


@pytest.fixture()
def odd_docs(spark):
    """Made-up rows with every odd case: nulls in each column, empty and very long
    texts, repeated rows, and an extra column whose name the operators also use."""
    long = " ".join(f"w{i % 977}x{i % 13}" for i in range(60_000))
    rows = [
        (1, "one two three four five six", "en", "a", "own"),
        (1, "one two three four five six", "en", "a", "own"),
        (2, None, None, None, None),
        (3, "", "en", "b", ""),
        (4, " \n\t\n ", "en", "b", None),
        (5, long, "en", "a", "x"),
        (6, "É　naïve \x1c text with odd spaces <|endoftext|> 𝒳", "fr", None, "x"),
        (None, "one two three four five six", None, "a", "x"),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
