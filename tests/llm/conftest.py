"""Small made-up documents with the odd rows that every text operator must take."""

from __future__ import annotations

import pytest

from tests.llm.rows import prose

ODD_TEXTS = [None, "", " \n\t", "one", "two words", "é 中文 😀\n", "a" * 3000, prose(1), prose(1)]


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from (doc_id, text) pairs, with columns whose names the operators use themselves."""

    def make(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, score double, bucket string, shard int"
        return spark.createDataFrame([(i, t, "en", None, None, None, "b", 7) for i, t in rows], schema)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null and repeated ids, null, empty, long and repeated texts."""
    return [(None, None), (None, "x")] + [(i // 2, text) for i, text in enumerate(ODD_TEXTS * 2)]
