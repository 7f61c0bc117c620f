"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shopflow.llm import ranked_search
from shopflow.llm.lexical_index import build_index, index_texts, terms_of
from shopflow.llm.ranked_search import Corpus, PostingList, Shard, search, term_weight
from shopflow.session import run_folder
from tests.llm.rows import prose


def _terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(documents: list[tuple], query: str | None, k: int) -> list[tuple]:
    """The best (doc_id, score) by scoring everything."""
    counts = [Counter(_terms(text)) for _, text in documents]
    n, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    scores = Counter()
    for term in set(_terms(query)):
        holders = [i for i, c in enumerate(counts) if term in c]
        for i in holders:
            penalty = 20 * (50 + 50 * counts[i].total() * n // total)
            scores[i] += term_weight(n, len(holders)) * (10**9 * counts[i][term] // (1000 * counts[i][term] + penalty))
    found = [(documents[i][0], score) for i, score in scores.items() if score > 0]
    return sorted(found, key=lambda row: (-row[1], row[0] is None, row[0]))[:k]


def test_search_equals_scoring_every_document(spark, make_documents, odd_rows):
    rows = [(i, prose(i, 10 + i % 90)) for i in range(700)] + odd_rows + [(900 + i, prose(5, 15)) for i in range(40)]
    queries = [(1, prose(1, 30)), (2, prose(5, 15)), (3, None), (4, " \n.,"), (5, "É é 中文 OF"), (5, "É é 中文 OF"), (None, "stone, WINDOW")]
    items = spark.createDataFrame([(i, t, 0, 0) for i, t in queries], "item_id int, text string, doc_id int, score int")
    # Several shards in each task, so that bounds from one serve the next.
    index = build_index(make_documents(rows).coalesce(2), run_folder(spark, "index"), shard_bytes=20_000)
    assert index.count() > 8
    found = search(index, items, 10).collect()
    got = Counter((row.item_id, row.rank, row.doc_id, row.score) for row in found)
    expected = Counter((i, place, *best) for i, text in queries for place, best in enumerate(_ranked(rows, text, 10), 1))
    assert got == expected


def test_search_without_documents_or_queries(spark, make_documents):
    items = spark.createDataFrame([(1, "stone")], "item_id int, text string")
    index = build_index(make_documents([]), run_folder(spark, "index"))
    assert search(index, items, 3).collect() == []
    index = build_index(make_documents([(1, None), (2, "stone"), (3, "a stone")]), run_folder(spark, "index"))
    assert search(index, items.limit(0), 3).collect() == []
    assert [row.doc_id for row in search(index, items, 3).collect()] == [2, 3]


def test_blocks_that_cannot_win_stay_compressed(monkeypatch):
    monkeypatch.setattr(ranked_search, "WINDOW", 256)
    rng = np.random.default_rng(1)
    # Made up: a common word in every text, and a rare one in the first texts.
    texts = [b"common " * int(rng.integers(1, 4)) + b"other " * int(rng.integers(1, 30)) + b"rare" * (i < 60) for i in range(5000)]
    fields = index_texts(texts)
    corpus = Corpus(len(texts), sum(len(terms_of(text)) for text in texts))
    shard = Shard({name: pa.scalar(value, pa.binary()) for name, value in fields.items()}, corpus)
    terms = fields["terms"].split(b"\n")
    lists = [PostingList(shard, terms.index(term), weight) for term, weight in ((b"common", 5), (b"rare", 4000))]
    documents, scores = shard.best(lists, 20, 0)
    every = np.zeros(len(texts), np.int64)
    for postings in lists:
        postings.add_window(0, every)
    order = np.lexsort((np.arange(len(texts)), -every))[:20]
    assert documents.tolist() == order.tolist() and scores.tolist() == every[order].tolist()
    fresh = PostingList(shard, terms.index(b"common"), 5)
    shard.best([fresh, lists[1]], 20, 0)
    assert len(fresh._read) < len(fresh.lasts) / 4


def test_readers_hold_one_shard_at_a_time(spark, tmp_path):
    rows = [(number, f"word{number} " * 50) for number in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    index = build_index(documents, str(tmp_path / "index"), shard_bytes=1000)
    files = [pq.ParquetFile(path) for path in (tmp_path / "index").glob("*.parquet")]
    groups = [file.metadata.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert len(groups) == index.count() > 10
    assert set(groups) == {1}
