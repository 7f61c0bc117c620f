"""A trigram language model of the corpus, as a weighted backoff automaton.

A state is a pair of words or a word seen in training, or no context at all.  An
arc carries the smoothed probability of the next word after it, and a failure
arc leads to the state with one word of context less at a fixed cost.  A text is scored in one traversal from left to right that carries
the state and adds up log-probabilities.

The model grows with the corpus, so no machine holds it whole.  Documents are
dealt to blocks that fit in memory.  Each block asks for the training counts of
just the n-grams that occur in it, and so can build the part of the automaton
that its own texts reach; the scores equal those of the whole model.  Counts
are summed by n-gram, not by word or context, so frequent words cause no large
groups.  N-grams are told apart by 64-bit hashes.

Words are cut at ASCII white space after lower-casing A-Z, and every text ends
with an end token; a null text has just that.  A block is a run of rows as the
input returns them, so equal rows spread over the blocks like any others.  The
blocks are written once, and both passes read them from there: it does not
matter if the input returns its rows in another order the next time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.texts import utf8
from shopflow.session import run_folder

# Share of a word's probability that comes from all of a state's context; the rest is that of the next shorter one.
CONTEXT_SHARE = 0.4
BASE_PSEUDO_COUNT = 0.1
BLOCK_BYTES = 10 << 20
ROW_OVERHEAD = 16
BUCKET_BYTES = 16 << 20


def _packed_rows(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as stream:
        for batch in batches:
            stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked_rows(packed: pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


BLOCKS = pa.schema([("block", pa.int64()), ("documents", pa.binary())])


def deal_to_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows that reach ``block_bytes`` with their last one, each packed into one row with a number of its own."""
    task = TaskContext.get()
    block, size, rows = (task.partitionId() if task else 0) << 32, 0, []

    def packed() -> pa.RecordBatch:
        return pa.record_batch([pa.array([block], pa.int64()), pa.array([_packed_rows(rows)], pa.binary())], schema=BLOCKS)

    for batch in batches:
        start = 0
        for at, length in enumerate(pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist(), 1):
            size += length + ROW_OVERHEAD
            if size >= block_bytes:
                rows.append(batch.slice(start, at - start))
                yield packed()
                block, size, rows, start = block + 1, 0, [], at
        if start < batch.num_rows:
            rows.append(batch.slice(start))
    if rows:
        yield packed()


class _Codes(dict):
    """Codes of words in order of appearance, from 1."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self) + 1
        return code


def _joined(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those of all their words but the last and of the last one."""
    return (before ^ (before >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + tokens


class TokenBlock:
    """The tokens of some texts and the hashes of the n-grams that end there, by position.

    The end token is also the context of a text's first word.  That word ends no
    triple; its pair stands in for it.
    """

    def __init__(self, texts: list[bytes]):
        codes, sequence, lengths = _Codes(), [], []
        for text in texts:
            words = text.lower().split()
            sequence.extend(map(codes.__getitem__, words))
            sequence.append(0)
            lengths.append(len(words) + 1)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, (b"", *codes)), dtype=np.uint64, count=len(codes) + 1)
        self.tokens = hashes[np.array(sequence, dtype=np.int64)]
        self.lengths = np.array(lengths, dtype=np.int64)
        self.ends = self.lengths.cumsum()
        self.first = np.zeros(len(self.tokens), dtype=bool)
        self.first[self.ends - self.lengths] = True

    def orders(self) -> Iterator[np.ndarray]:
        """Hashes of words, pairs and triples, one kind after the other, so that only one is held at a time."""
        yield self.tokens
        # The last token of a text is its end token, and so is the one before its first word.
        pairs = _joined(np.roll(self.tokens, 1), self.tokens)
        yield pairs
        yield np.where(self.first, pairs, _joined(np.roll(pairs, 1), self.tokens))


def _squeeze(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes())


def _restore(squeezed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(squeezed), kind)


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, with the bytes of equal weight together, which compresses well."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return _squeeze(steps.astype(">u8").view(np.uint8).reshape(-1, 8).T)


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(_restore(packed, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64))


def _bucket_edges(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Where each bucket, an equal range of hashes, starts and ends among sorted keys."""
    inner = np.array([(i << 64) // n_buckets for i in range(1, n_buckets)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, inner), [len(keys)]])


@dataclass(frozen=True)
class TokenTotals:
    """Tokens, distinct tokens and tokens seen once and twice in the training texts."""

    tokens: int
    distinct: int
    once: int
    twice: int

    @property
    def discount(self) -> float:
        return self.once / (self.once + 2 * self.twice) if self.once and self.twice else 0.5


class BackoffAutomaton:
    """The states and arcs that the texts of a block reach, by the position of the token they read."""

    def __init__(self, words: np.ndarray, pairs: np.ndarray, triples: np.ndarray, first: np.ndarray, totals: TokenTotals):
        n = max(totals.tokens, 1)
        unseen = totals.discount * totals.distinct / n if totals.distinct else 1.0
        self.known = words > 0
        plain = np.where(self.known, (words - totals.discount) / n, unseen)
        # The end token closes every text, so the count before a first word is that of the end token too.
        after_word = CONTEXT_SHARE * pairs / np.maximum(np.roll(words, 1), 1) + (1 - CONTEXT_SHARE) * plain
        after_pair = CONTEXT_SHARE * triples / np.maximum(np.roll(pairs, 1), 1) + (1 - CONTEXT_SHARE) * after_word
        # By the number of words in the state; NaN where it has no arc for the token.
        self.arcs = [
            np.log10(plain).tolist(),
            np.where(pairs > 0, np.log10(after_word), np.nan).tolist(),
            np.where((triples > 0) & ~first, np.log10(after_pair), np.nan).tolist(),
        ]
        # The words in the state after each token: the longest context that training has seen.
        self.reached = np.where(pairs > 0, 2, self.known).tolist()
        self.failure = float(np.log10(1 - CONTEXT_SHARE))

    def score(self, start: int, end: int) -> float:
        """log10 probability of the tokens from start to end, read from left to right."""
        arcs, reached, failure = self.arcs, self.reached, self.failure
        total, state = 0.0, min(reached[end - 1], 1)  # the end token alone
        for at in range(start, end):
            arc = arcs[state][at]
            while arc != arc:
                total += failure
                state -= 1
                arc = arcs[state][at]
            total += arc
            state = reached[at]
        return total


def _count_block(number: int, documents: pa.Table, n_buckets: int) -> Iterator[tuple]:
    """Training counts of a block's n-grams, with a zero for those that only held-out texts have.

    Words go to the first ``n_buckets`` buckets, pairs to the next and triples to the last.
    """
    held_out = np.array(documents["held_out"].to_pylist(), dtype=bool)
    block = TokenBlock(utf8(documents["text"]))
    trains = np.repeat(~held_out, block.lengths)
    for order, hashes in enumerate(block.orders()):
        keys, where = np.unique(hashes, return_inverse=True)
        weights = trains & ~block.first if order == 2 else trains
        counts = np.bincount(where, weights=weights, minlength=len(keys)).astype(np.uint32)
        edges = _bucket_edges(keys, n_buckets)
        for bucket, (start, end) in enumerate(zip(edges[:-1], edges[1:]), order * n_buckets):
            if end > start:
                yield bucket, number, _pack(keys[start:end]), _squeeze(counts[start:end])


COUNTS = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
TOTALS = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("counts", pa.binary())])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _add_up(parts: pa.Table, n_buckets: int) -> pa.Table:
    """The total counts of a bucket's n-grams, for each block in the order in which it sent them.

    A row without a block has the totals of a bucket's distinct words.
    """
    keys = [_unpack(packed) for packed in parts["keys"].to_pylist()]
    ends = np.cumsum([len(k) for k in keys])
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    del keys
    counts = np.concatenate([_restore(c, np.uint32) for c in parts["counts"].to_pylist()])
    total = np.bincount(where, weights=counts, minlength=len(distinct)).astype(np.uint64)
    bucket = parts["bucket"][0].as_py()
    rows = []
    if bucket < n_buckets:
        summary = np.array([total.sum(), (total > 0).sum(), (total == 1).sum(), (total == 2).sum()], dtype=np.uint64)
        rows.append((bucket, None, summary.tobytes()))
    for block, places in zip(parts["block"].to_pylist(), np.split(where, ends[:-1])):
        rows.append((bucket, block, _squeeze(total[places])))
    return _table(rows, TOTALS)


def _score_block(documents: pa.Table, totals: pa.Table, corpus: TokenTotals, n_buckets: int) -> pa.Table:
    ids, held_out = documents["doc_id"], documents["held_out"]
    block = TokenBlock(utf8(documents["text"]))
    answers = sorted(zip(totals["bucket"].to_pylist(), totals["counts"].to_pylist()))
    counts = []
    for order, hashes in enumerate(block.orders()):
        _, where = np.unique(hashes, return_inverse=True)
        sent = [_restore(answer, np.uint64) for bucket, answer in answers if bucket // n_buckets == order]
        counts.append(np.concatenate(sent)[where].astype(np.float64))
    words, pairs, triples = counts
    automaton = BackoffAutomaton(words, pairs, triples, block.first, corpus)
    starts = block.ends - block.lengths
    denominator = corpus.tokens + BASE_PSEUDO_COUNT * (corpus.distinct + 1)
    base = np.add.reduceat(np.log10((words + BASE_PSEUDO_COUNT) / denominator), starts)
    scores = [automaton.score(start, end) for start, end in zip(starts.tolist(), block.ends.tolist())]
    return pa.table(
        {
            "doc_id": ids,
            "held_out": held_out,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(automaton.known.astype(np.int64), starts),
            "train_tokens": np.full(len(starts), corpus.tokens),
            "base_score": base,
            "score": np.array(scores),
        }
    )


def language_model_scores(documents: DataFrame) -> DataFrame:
    """Score every row of ``doc_id``, ``text`` and ``held_out`` by a model of the rows that are not held out.

    ``score`` is the log10 probability of the text, ``base_score`` that of a
    smoothed model without context, ``n_known`` the tokens seen in training and
    ``train_tokens`` the size of the training texts.  If all rows are held out,
    every token is unseen.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = int(size // BUCKET_BYTES) + 1
    id_type = documents.schema["doc_id"].dataType.simpleString()
    dealt = run_folder(spark, "language-model-blocks")
    documents.select("doc_id", "text", "held_out").mapInArrow(deal_to_blocks, "block long, documents binary").write.option(
        "compression", "none"
    ).parquet(dealt)
    blocks = spark.read.schema("block long, documents binary").parquet(dealt)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch["block"], batch["documents"]):
                for row in _count_block(number.as_py(), _unpacked_rows(packed.as_buffer()), n_buckets):
                    yield from _table([row], COUNTS).to_batches()

    def add_up(parts: pa.Table) -> pa.Table:
        return _add_up(parts, n_buckets)

    counts = blocks.mapInArrow(count, "bucket int, block long, keys binary, counts binary")
    path = run_folder(spark, "language-model")
    counts.groupBy("bucket").applyInArrow(add_up, "bucket int, block long, counts binary").write.option(
        "compression", "none"
    ).parquet(path)
    totals = spark.read.parquet(path)
    summaries = [np.frombuffer(bytes(row.counts), np.uint64) for row in totals.where("block is null").collect()]
    corpus = TokenTotals(*(int(x) for x in np.sum(summaries, axis=0))) if summaries else TokenTotals(0, 0, 0, 0)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _score_block(_unpacked_rows(block["documents"][0].as_buffer()), answers, corpus, n_buckets)

    return (
        blocks.groupBy("block")
        .cogroup(totals.where("block is not null").groupBy("block"))
        .applyInArrow(
            score,
            f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )
    )
