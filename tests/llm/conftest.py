from __future__ import annotations

import os

import pytest

from omnisales.llm.byte_pairs import default_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> bytes:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return default_vocabulary()


@pytest.fixture(scope="session")
def documents(spark):
    """Rows from (doc_id, text) pairs, with a column that clashes with names the operators use."""

    def make(rows):
        full = [(d, t, "en", "s", len(t or ""), "x") for d, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, kept string")

    return make
