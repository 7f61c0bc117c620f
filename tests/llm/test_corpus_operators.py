"""Operators that compare documents with each other, against brute force over small tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.external_shuffle import fisher_yates, shuffle_to_shards
from shopflow.llm.language_model import deal_to_blocks, language_model_scores
from shopflow.llm.quality_classifier import document_statistics, fit_quality_model, isotonic, quality_score
from shopflow.llm.simhash import near_duplicates, near_links, one_of_each_group, plan_pigeonhole, simhash
from shopflow.session import run_folder
from tests.llm.rows import prose


def _groups(values: list[int], max_distance: int) -> list[int]:
    """For each value the smallest position that links lead to."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= max_distance and group[j] > group[i]:
                    group[j], changed = group[i], True
    return group


def test_near_links_join_everything_within_the_distance(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(160):  # chains of small changes, so that groups reach beyond one link
        values.append(rng.choice(values) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values = list(dict.fromkeys(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    marks = spark.createDataFrame([(v,) for v in signed], "mark long")
    for n_rows in (len(values), 10**12):  # few rows and many lead to different plans
        plan = plan_pigeonhole(np.array(values, np.uint64), n_rows)
        links = near_links(marks, plan).collect()
        assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 2 for a, b in links)
        roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links or [(0, 0)], "a long, b long")).collect()}
        expected = _groups(values, 2)
        named = [roots.get(v, v) for v in signed]
        assert [named.index(name) for name in named] == [expected.index(name) for name in expected]


def test_near_duplicates_and_their_removal(make_documents, odd_rows):
    rows = [(i, prose(i, 300)) for i in range(20)] + [(50 + i, prose(i, 300) + " end") for i in range(5)] + odd_rows
    documents = make_documents(rows)
    found = near_duplicates(documents).collect()
    assert len(found) == len(rows)
    prints = [simhash((text or "").encode()) for _, text in rows]
    group = _groups(prints, 2)
    smallest = {}
    for (doc_id, _), g in zip(rows, group):
        smallest[g] = min((x for x in (smallest.get(g), doc_id) if x is not None), default=None)
    expected = Counter((i, f"{p:016x}", smallest[g]) for (i, _), p, g in zip(rows, prints, group))
    assert Counter(map(tuple, found)) == expected
    kept = one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert Counter(simhash((r.text or "").encode()) for r in kept.collect()).total() == len(smallest)
    assert near_duplicates(documents.limit(0)).count() == 0


def test_shards_are_a_permutation_of_equal_size(spark, make_documents, odd_rows):
    rows = [(i, prose(i, 20)) for i in range(500)] + odd_rows
    documents = make_documents(rows)
    shards = shuffle_to_shards(documents, "coalesce(octet_length(text), 0)", run_folder(spark, "shards"), 7, bucket_bytes=9000)
    got = shards.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(slot == list(range(len(slot))) for slot in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(fisher_yates(100, [1, 2])) == list(range(100)) and fisher_yates(1, [0]).tolist() == [0]
    empty = shuffle_to_shards(documents.limit(0), "1", run_folder(spark, "shards"), 7)
    assert empty.count() == 0


def test_language_model_equals_a_direct_computation(make_documents, odd_rows):
    rows = [(i, prose(i % 30, 80)) for i in range(60)] + odd_rows
    documents = make_documents(rows).select("doc_id", "text", (F.coalesce("doc_id", F.lit(0)) % 5 == 0).alias("held_out"))
    got = language_model_scores(documents).collect()
    texts = [[None, *(text or "").encode().lower().split(), None] for _, text in rows]
    trains = [(doc_id or 0) % 5 != 0 for doc_id, _ in rows]
    words, pairs, triples = Counter(), Counter(), Counter()
    for tokens, train in zip(texts, trains):
        if train:
            words.update(tokens[1:])
            pairs.update(zip(tokens, tokens[1:]))
            triples.update(zip(tokens, tokens[1:], tokens[2:]))
    n, v = words.total(), len(words)
    once, twice = (sum(c == k for c in words.values()) for k in (1, 2))
    discount = once / (once + 2 * twice) if once and twice else 0.5
    expected = Counter()
    for (doc_id, _), tokens in zip(rows, texts):
        base = score = 0.0
        for at, (before, word) in enumerate(zip(tokens, tokens[1:])):
            p = (words[word] - discount) / n if word in words else discount * v / n
            if before in words:
                p = 0.4 * pairs[before, word] / words[before] + 0.6 * p
            if at and (tokens[at - 1], before) in pairs:
                p = 0.4 * triples[tokens[at - 1], before, word] / pairs[tokens[at - 1], before] + 0.6 * p
            score += math.log10(p)
            base += math.log10((words[word] + 0.1) / (n + 0.1 * (v + 1)))
        expected[doc_id, len(tokens) - 1, n, round(base, 4), round(score, 4)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.train_tokens, round(r.base_score, 4), round(r.score, 4)) for r in got) == expected
    assert language_model_scores(documents.limit(0)).count() == 0


def test_equal_rows_spread_over_the_blocks_of_the_language_model():
    rows = pa.record_batch({"doc_id": [7] * 900 + [8], "text": ["the same text"] * 900 + [None]})
    dealt = list(deal_to_blocks(iter([rows.slice(0, 500), rows.slice(500)]), 2900))
    runs = [pa.ipc.open_stream(block["documents"][0].as_buffer()).read_all() for block in dealt]
    assert [run.num_rows for run in runs] == [100] * 9 + [1]
    assert pa.concat_tables(runs).to_pylist() == rows.to_pylist()
    assert len({block["block"][0].as_py() for block in dealt}) == len(dealt)


def test_quality_scores_separate_held_out_documents(make_documents, odd_rows):
    # Made-up labels: prose is good, shouted text is not.
    rows = [(i, prose(i) if i % 3 else prose(i).upper()) for i in range(600)]
    statistics = make_documents(rows).select("doc_id", document_statistics("text").alias("statistics"))
    labelled = statistics.where("doc_id < 400").select(
        "statistics", (F.col("doc_id") % 3 > 0).cast("double").alias("label"), (F.col("doc_id") % 4 == 0).alias("calibrates")
    )
    model = fit_quality_model(labelled)
    scores = statistics.where("doc_id >= 400").select("doc_id", quality_score(model)("statistics").alias("s")).collect()
    assert all((r.s >= 0.7) == (r.doc_id % 3 > 0) for r in scores)
    odd = make_documents(odd_rows).select(document_statistics("text").alias("statistics"))
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(model)("statistics")).collect())
    assert fit_quality_model(labelled.limit(0)) is None
    assert isotonic(np.arange(4.0), np.array([0, 1, 0, 1.0]), np.ones(4))[1].tolist() == [0, 0.5, 1]
