"""The five stages one after the other, over small made-up documents."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

import corpus_pipeline
from shopflow.llm.byte_bpe import decode_ids, read_ranks
from tests.llm.rows import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def run(spark):
    """Write documents and benchmark items to a folder and run all stages on them."""

    def run_on(documents, items):
        folder = tempfile.mkdtemp()
        rows = [(i, text, "en", "web", None if text is None else len(text)) for i, text in documents]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        return corpus_pipeline.run(spark, folder)

    return run_on


def test_each_stage_takes_effect_and_clean_documents_stay(spark, run, odd_rows):
    item = prose(900, 40)
    key = np.random.default_rng(3).bytes(20).hex()  # made up
    clean = [(i, prose(i, 200)) for i in range(30)]
    documents = [
        *clean,
        (100, prose(3, 200)), (101, prose(4, 200) + " end"), (5, prose(5, 200)),  # an exact copy, a near one and a repeated row
        (200, f"{prose(50, 100)} {item} {prose(51, 100)}"),
        (300, f"{prose(60, 100)} the key {key} opens it {prose(61, 100)}"),
        (400, "again and again " * 100),
        *((None if i is None else 1000 + i, text) for i, text in odd_rows if text is None or len(text) < 100),
    ]
    found = run(documents, [(1, item), (2, None)])
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "token_ids", "decodes"]
    rows = {row.doc_id: row for row in found.collect()}
    assert found.count() == len(rows) and all(row.decodes for row in rows.values())
    assert set(rows) == {i for i, _ in clean} | {300}
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = {row.doc_id: bytes(row.text).decode() for row in found.select("doc_id", decode_ids(ranks)("token_ids").alias("text")).collect()}
    assert key not in decoded[300] and "the key [secret] opens it" in decoded[300]
    assert all(decoded[i] == text for i, text in clean)


def test_no_documents_and_no_usable_ones(run):
    assert run([], []).count() == 0
    assert run([(1, None), (2, ""), (2, "")], [(1, "an item")]).count() == 0
