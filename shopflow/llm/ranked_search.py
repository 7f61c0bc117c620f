"""The highest-scoring documents for each of many queries, by Block-Max MaxScore.

A document's score adds up, over the distinct terms of the query, the term's
weight (rare terms weigh more) times a saturating function of its count in the
document, less for long documents.  All of it is integer arithmetic, so
results don't depend on the order of additions.

Each task searches its shards of the index one after another.  The greatest
score that a posting list can give bounds every document in it; the lists that
together can't beat the worst of the best documents so far are not essential.
Only documents of the other lists are candidates.  The greatest scores of the
blocks of the non-essential lists then reject most candidates before any such
block is decompressed.  The best documents of all shards are merged at the end.

Queries are taken in blocks of ``QUERY_BYTES`` of text, each of which travels to
the tasks; the documents stay where they are.  Queries without a term, null
ones among them, find nothing.  A repeated query has results for each row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.lexical_index import BLOCK, FIELDS, find_terms, terms_of

QUERY_BYTES = 4 << 20
# Documents of a shard that are scored together; the bounds are tightened after each such window.
WINDOW = 4096
COUNT_SCALE = 1_000_000_000


def term_weight(n_documents: int, holders: int) -> int:
    """A term's weight from the number of documents with terms and of those that hold this one."""
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders + 1)))


@dataclass(frozen=True)
class Corpus:
    """Documents that have terms, and all their terms."""

    n_documents: int
    n_terms: int

    def length_penalty(self, lengths: np.ndarray) -> np.ndarray:
        """20 for a document without terms up to 20 more for each average length of one."""
        return 20 * (50 + 50 * lengths * self.n_documents // self.n_terms)


def _saturated(counts: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    return COUNT_SCALE * counts // (1000 * counts + penalty)


class PostingList:
    """One term's postings in a shard; blocks are decompressed when first asked for."""

    def __init__(self, shard: Shard, term: int, weight: int):
        self.shard, self.weight = shard, weight
        self.start, self.end = shard.first_blocks[term : term + 2].tolist()
        self.holders = int(shard.holders[term])
        firsts, lasts = shard.spans.reshape(2, -1)
        self.firsts, self.lasts = firsts[self.start : self.end], lasts[self.start : self.end]
        starts = shard.best_starts[self.start : self.end + 1]
        best = slice(starts[0], starts[-1])
        greatest = _saturated(shard.best_counts[best], shard.corpus.length_penalty(shard.best_lengths[best]))
        self.block_bounds = weight * np.maximum.reduceat(greatest, starts[:-1] - starts[0])
        self.bound = int(self.block_bounds.max())
        self._read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what the term adds to their scores."""
        if number not in self._read:
            at = self.start + number
            size = min(BLOCK, self.holders - number * BLOCK)
            columns = []
            for data, widths, starts in zip(
                (self.shard.documents, self.shard.counts), self.shard.widths.reshape(2, -1), self.shard.data_starts.reshape(2, -1)
            ):
                columns.append(np.frombuffer(data, f"<u{widths[at]}", size, starts[at]).astype(np.int64))
            documents = columns[0] + self.firsts[number]
            self._read[number] = documents, self.weight * _saturated(columns[1], self.shard.penalty[documents])
        return self._read[number]

    def add_window(self, low: int, scores: np.ndarray) -> None:
        """Add this term's part to the scores of the documents from ``low`` on."""
        first, last = np.searchsorted(self.lasts, low), np.searchsorted(self.firsts, low + len(scores))
        for number in range(first, last):
            documents, parts = self.block(number)
            if self.firsts[number] < low or self.lasts[number] >= low + len(scores):
                inside = (documents >= low) & (documents < low + len(scores))
                documents, parts = documents[inside], parts[inside]
            scores[documents - low] += parts

    def bounds_at(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each document the block that could hold it and the most that this term can add; 0 if no block can."""
        blocks = np.minimum(np.searchsorted(self.lasts, documents), len(self.lasts) - 1)
        held = (self.firsts[blocks] <= documents) & (documents <= self.lasts[blocks])
        return blocks, np.where(held, self.block_bounds[blocks], 0)

    def parts_of(self, documents: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """What this term adds to each of some rising documents, given their blocks."""
        parts = np.zeros(len(documents), np.int64)
        edges = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            held, values = self.block(int(blocks[start]))
            at = np.minimum(np.searchsorted(held, documents[start:end]), len(held) - 1)
            parts[start:end] = np.where(held[at] == documents[start:end], values[at], 0)
        return parts


class Shard:
    """The fields of one index row as arrays."""

    def __init__(self, fields: dict[str, pa.BinaryScalar], corpus: Corpus):
        self.corpus = corpus
        for name, kind in FIELDS.items():
            data = fields[name].as_buffer()
            setattr(self, name, data if kind is None else np.frombuffer(data, kind))
        self.penalty = corpus.length_penalty(self.lengths)

    def best(self, lists: list[PostingList], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents with a score above ``floor``; of equal scores the first documents."""
        lists = sorted(lists, key=lambda postings: postings.bound)
        bounds = np.cumsum([postings.bound for postings in lists])
        documents, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for low in range(0, len(self.lengths), WINDOW):
            # A later document must beat the worst of k: at equal scores the earlier one stays.
            least = max(floor, int(scores[-1])) if len(scores) == k else floor
            essential = int(np.searchsorted(bounds, least, side="right"))
            if essential == len(lists):
                break
            window = np.zeros(min(WINDOW, len(self.lengths) - low), np.int64)
            for postings in lists[essential:]:
                postings.add_window(low, window)
            found = np.flatnonzero(window)
            totals = window[found]
            found = found + low
            places = [postings.bounds_at(found) for postings in lists[:essential]]
            possible = totals + sum(most for _, most in places)
            for postings, (blocks, most) in zip(reversed(lists[:essential]), reversed(places)):
                # Only documents that can still win have the block decompressed.
                live = np.flatnonzero((possible > least) & (most > 0))
                parts = postings.parts_of(found[live], blocks[live])
                totals[live] += parts
                possible[live] += parts - most[live]
            won = possible > least
            documents, scores = np.concatenate([documents, found[won]]), np.concatenate([scores, totals[won]])
            order = np.lexsort((documents, -scores))[:k]
            documents, scores = documents[order], scores[order]
        return documents, scores


def _weights(index: DataFrame, wanted: list[bytes], corpus: Corpus) -> dict[bytes, int]:
    """Weights of the wanted terms that any document holds, without those that weigh nothing."""

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, counts in zip(batch["terms"].to_pylist(), batch["holders"].to_pylist()):
                found = dict(find_terms(wanted, terms))
                numbers = np.frombuffer(counts, np.int64)[list(found.values())]
                yield pa.record_batch({"term": pa.array(found, pa.binary()), "holders": pa.array(numbers, pa.int64())})

    counted = index.select("terms", "holders").mapInArrow(holders, "term binary, holders long")
    # One row for each term of a block of queries, so its size is bounded.
    rows = counted.groupBy("term").agg(F.sum("holders").alias("holders")).collect()
    weights = {bytes(row.term): term_weight(corpus.n_documents, row.holders) for row in rows}
    return {term: weight for term, weight in weights.items() if weight > 0}


def _search_block(index: DataFrame, texts: list[bytes], k: int, corpus: Corpus) -> DataFrame:
    """``query`` (place in ``texts``), ``doc_id`` and ``score`` of the best documents of every shard."""
    queries = [sorted(set(terms_of(text))) for text in texts]
    weights = _weights(index, sorted(set().union(*queries)), corpus)
    wanted = sorted(weights)
    queries = [[term for term in query if term in weights] for query in queries]
    id_type = index.schema["ids"].dataType.elementType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The best scores of each query in this task's shards so far.
        best = [np.zeros(0, np.int64)] * len(queries)
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard({name: batch[name][row] for name in FIELDS}, corpus)
                lists = {t: PostingList(shard, at, weights[t]) for t, at in find_terms(wanted, shard.terms.to_pybytes())}
                numbers, documents, scores = [], [], []
                for number, query in enumerate(queries):
                    # Documents of another shard may have a smaller id, so those that equal the k-th score count too.
                    floor = int(best[number][0]) - 1 if len(best[number]) == k else 0
                    held = [lists[term] for term in query if term in lists]
                    found, totals = shard.best(held, k, floor)
                    best[number] = np.sort(np.concatenate([best[number], totals]))[-k:]
                    numbers.append(np.full(len(found), number))
                    documents.append(found)
                    scores.append(totals)
                ids = batch["ids"][row].values.take(pa.array(np.concatenate(documents)))
                yield pa.record_batch({"query": pa.array(np.concatenate(numbers), pa.int32()), "doc_id": ids,
                                       "score": pa.array(np.concatenate(scores), pa.int64())})

    return index.mapInArrow(search, f"query int, doc_id {id_type.simpleString()}, score long")


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of an index for each row of ``item_id`` and ``text``.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.  Documents with
    equal scores rank by their id, null last.  Fewer than ``k`` are returned if
    fewer hold a term that weighs anything.
    """
    spark = index.sparkSession
    totals = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    corpus = Corpus(totals[0] or 0, totals[1] or 0)
    item_type = queries.schema["item_id"].dataType.simpleString()
    schema = f"item_id {item_type}, rank int, doc_id {index.schema['ids'].dataType.elementType.simpleString()}, score long"
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = int(size // QUERY_BYTES) + 1
    blocks = []
    for number in range(n_blocks if corpus.n_terms else 0):
        part = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number)
        rows = part.select("item_id", "text").collect()
        if not rows:
            continue
        found = _search_block(index, [(row.text or "").encode() for row in rows], k, corpus)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"query int, item_id {item_type}")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        # As many rows as this block has queries.
        blocks.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, blocks) if blocks else spark.createDataFrame([], schema)
