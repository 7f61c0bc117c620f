"""Benchmark passages inside documents, exact or slightly changed.

For a benchmark item of n words, every window of n words of a document that
holds one of the item's rarest shingles is a candidate: no other can be similar.
A document of fewer words is compared as a whole.  The SimHash of a window comes
from running sums over the document.  Multi-index blocks pass the windows whose
fingerprint may lie within ``MAX_DISTANCE`` bits: eight blocks of eight bits, of
which one must then agree up to two bits.  What remains is verified by the exact
weighted Jaccard similarity of the shingles, where a shingle weighs as often as
it occurs.

The benchmark is the query set.  It is sent to the tasks in groups of at most
``GROUP_BYTES``, so its size is bounded, and each group is one pass over the
documents.  Null and empty texts contain nothing, items without words match
nothing, and an item shorter than a shingle is one shingle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.texts import utf8

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BITS = 64
BLOCKS = 8
MAX_BLOCK_DISTANCE = 2
MAX_DISTANCE = BLOCKS * (MAX_BLOCK_DISTANCE + 1) - 1  # one bit more could leave three in every block
GROUP_BYTES = 8 << 20

HITS = pa.list_(
    pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())])
)


def _votes(shingles: list[bytes]) -> np.ndarray:
    """+1 or -1 for each bit of each shingle's hash."""
    hashes = b"".join(map(xxhash.xxh64_digest, shingles))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8), axis=1)
    return 2 * bits.astype(np.int32) - 1


def _shingles(words: list[bytes], size: int) -> list[bytes]:
    return [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Jaccard similarity of two multisets."""
    shared = sum(min(n, b[key]) for key, n in a.items() if key in b)
    return shared / (a.total() + b.total() - shared)


class BenchmarkIndex:
    """Benchmark items by the shingles of which a similar text must hold one, and by the blocks of their fingerprints.

    A text that is similar to an item of m shingles lacks at most a fifth of
    them, so it holds at least one of any m/5 + 1.  Each item is filed under
    those that the fewest items have: a question stem that many items share
    then leads to none of them.
    """

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids, self.lengths, self.shingles, self.prints = [], [], [], []
        for item_id, text in items:
            words = text.lower().split()
            if not words:
                continue
            shingles = _shingles(words, min(SHINGLE_WORDS, len(words)))
            self.ids.append(item_id)
            self.lengths.append(len(words))
            self.shingles.append(Counter(shingles))
            self.prints.append(np.packbits(_votes(shingles).sum(axis=0) > 0))
        usage = Counter(shingle for shingles in self.shingles for shingle in shingles)
        self.holders: dict[bytes, list[int]] = defaultdict(list)
        for item, shingles in enumerate(self.shingles):
            rarest_first = sorted(shingles.elements(), key=lambda shingle: (usage[shingle], shingle))
            needed = math.ceil(MIN_SIMILARITY * len(rarest_first) - 1e-9)
            for shingle in set(rarest_first[: len(rarest_first) - needed + 1]):
                self.holders[shingle].append(item)
        values = np.arange(256, dtype=np.uint8)
        self.alike = np.bitwise_count(values[:, None] ^ values) <= MAX_BLOCK_DISTANCE  # [value, value] of a block
        self.sizes = sorted({min(SHINGLE_WORDS, n) for n in self.lengths})
        self.words = {word for shingle in self.holders for word in shingle.split(b" ")}

    def near(self, item: int, windows: np.ndarray) -> np.ndarray:
        """Which of the windows' fingerprints lie within ``MAX_DISTANCE`` bits of the item's."""
        own = self.prints[item]
        found = np.flatnonzero(self.alike[own, windows].any(axis=1))
        return found[np.bitwise_count(windows[found] ^ own).sum(axis=1) <= MAX_DISTANCE]

    def search(self, text: bytes) -> list[dict]:
        """The most similar window of each item that the text contains, leftmost among equals."""
        words = text.lower().split()
        starts: dict[int, set[int]] = defaultdict(set)  # of the windows in which an item may lie
        longer: set[int] = set()  # items that the text is too short to hold in full
        marks = bytes(map(self.words.__contains__, words))
        for size in self.sizes:
            at = marks.find(b"\1" * size)
            while at >= 0:
                for item in self.holders.get(b" ".join(words[at : at + size]), ()):
                    n = self.lengths[item]
                    if n > len(words):
                        longer.add(item)
                    else:
                        starts[item].update(range(max(0, at + size - n), min(at, len(words) - n) + 1))
                at = marks.find(b"\1" * size, at + 1)
        best = {item: (similarity, 0, len(words)) for item, similarity in self._near_whole(words, longer)}
        by_length: dict[int, list[int]] = defaultdict(list)
        for item in starts:
            by_length[self.lengths[item]].append(item)
        for n, items in by_length.items():
            for item, start, similarity in self._near_windows(words, n, {item: starts[item] for item in items}):
                best[item] = max(best.get(item, (0.0, 0, 0)), (similarity, -start, n))
        return [
            {"item_id": self.ids[item], "first_word": -start, "n_words": n, "similarity": similarity}
            for item, (similarity, start, n) in sorted(best.items())
        ]

    def _near_whole(self, words: list[bytes], items: set[int]) -> Iterator[tuple[int, float]]:
        """Those of the items, all longer than the text, that the whole text is similar to."""
        own = Counter(_shingles(words, SHINGLE_WORDS)) if items else Counter()
        for item in items:
            similarity = weighted_similarity(own, self.shingles[item])
            if similarity >= MIN_SIMILARITY:
                yield item, similarity

    def _near_windows(self, words: list[bytes], n: int, starts: dict[int, set[int]]) -> Iterator[tuple[int, int, float]]:
        """(item, start, similarity) of the windows of n words that are similar to an item for which they are tried."""
        size = min(SHINGLE_WORDS, n)
        tried = np.array(sorted(set().union(*starts.values())))
        prints = np.empty((len(tried), BLOCKS), np.uint8)
        for run in np.split(np.arange(len(tried)), np.flatnonzero(np.diff(tried) > n) + 1):
            first, last = tried[run[0]], tried[run[-1]]
            sums = np.vstack([np.zeros((1, BITS), np.int32), _votes(_shingles(words[first : last + n], size)).cumsum(axis=0)])
            offsets = tried[run] - first
            prints[run] = np.packbits(sums[offsets + n - size + 1] - sums[offsets] > 0, axis=1)
        counted: dict[int, Counter] = {}
        for item, own in starts.items():
            places = np.array(sorted(own))
            for start in places[self.near(item, prints[np.searchsorted(tried, places)])].tolist():
                if start not in counted:
                    counted[start] = Counter(_shingles(words[start : start + n], size))
                similarity = weighted_similarity(counted[start], self.shingles[item])
                if similarity >= MIN_SIMILARITY:
                    yield item, start, similarity


def passages_of(benchmark: list[tuple[int, bytes]]):
    """A function of a text column that returns the benchmark items each text contains."""

    @F.arrow_udf("array<struct<item_id:long,first_word:long,n_words:long,similarity:double>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = BenchmarkIndex(benchmark)
        for texts in batches:
            yield pa.array([index.search(text) for text in utf8(texts)], HITS)

    return search


def benchmark_groups(benchmark: DataFrame, group_bytes: int = GROUP_BYTES) -> Iterator[list[tuple[int, bytes]]]:
    """The distinct items (``item_id``, ``text``) in groups of about ``group_bytes``, one at a time."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = int(size // group_bytes) + 1
    for group in range(n_groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_groups)) == group).orderBy("item_id", "text")
        yield [(row.item_id, row.text.encode()) for row in rows.collect()]


def contaminated_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document (``doc_id``, ``text``) and benchmark item that it contains."""
    return reduce(
        DataFrame.unionByName,
        [
            documents.select("doc_id", F.explode(passages_of(group)("text")).alias("hit")).select("doc_id", "hit.*")
            for group in benchmark_groups(benchmark)
        ],
    )


def without_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    for group in benchmark_groups(benchmark):
        documents = documents.where(F.size(passages_of(group)(text)) == 0)
    return documents
