"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import os

import pytest

from ledgerlens.llm.bpe import load_vocabulary

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string, secrets string, shard int"
LONG = "the same words again and again " * 4000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and extra columns with clashing names."""
    texts = [(1, "one two three four"), (2, None), (3, ""), (4, " \t\n"), (5, LONG), (5, LONG), (None, "no id here"), (6, "Naïve 😀 façade 数据"), (7, "one two three four"), (8, "x")]
    rows = [(i, t, None if i == 3 else "en", None if i == 4 else "web", len(t) if t else None, "x", "y", 99) for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
