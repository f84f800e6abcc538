"""Small document tables for the corpus operators."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string, rank int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text[, source]) rows; two more columns have names that operators use too."""

    def make(*rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or ""), "own", 7) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return make


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
