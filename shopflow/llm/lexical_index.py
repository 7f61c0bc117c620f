"""An inverted index of documents, in shards that fit in memory.

A shard is a run of rows as a task reads them, so building the index moves no
text between machines.  Each shard is one row: its documents in order of their
ids, its terms in order of their bytes, and for every term a posting list cut
into blocks of ``BLOCK`` postings.  A block stores its document numbers and
term counts in as few bytes as its largest value needs.  Beside it stand, in
columns that are read without it, the best pairs of (short text, high count)
that occur in the block, from which its greatest score follows for any corpus
statistics.

Terms are runs of ASCII letters and digits and all other characters beyond
ASCII; A-Z are lower-cased.  Null and empty texts have no terms; they are
indexed like others and never found.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopflow.llm.texts import runs_of_rows, utf8

SHARD_BYTES = 16 << 20
BLOCK = 128

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def terms_of(text: bytes) -> list[bytes]:
    return text.lower().translate(_TO_SPACES).split()


class _Codes(dict):
    """Codes of terms in order of appearance, from 0."""

    def __missing__(self, term: bytes) -> int:
        self[term] = code = len(self)
        return code


def _narrow(values: np.ndarray, blocks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Little-endian values cut to one, two or four bytes, as the largest of their block needs; and those widths."""
    largest = np.maximum.reduceat(values, starts)
    widths = np.select([largest < 1 << 8, largest < 1 << 16], [1, 2], 4)
    kept = np.arange(4) < widths[blocks][:, None]
    return values.astype("<u4").view(np.uint8).reshape(-1, 4)[kept], widths


# One value for each shard and field; binary fields hold arrays of the type given here.
FIELDS = {
    "lengths": "<i8",  # terms of each document
    "terms": None,  # all terms, each followed by a line feed
    "holders": "<i8",  # documents that hold each term
    "first_blocks": "<i8",  # where each term's blocks start, and their number at the end
    "spans": "<i8",  # first documents of all blocks, then their last documents
    "best_starts": "<i8",  # where each block's best pairs start, and their number at the end
    "best_lengths": "<i8",
    "best_counts": "<i8",
    "widths": "u1",  # bytes of a document number for each block, then those of a count
    "data_starts": "<i8",  # where each block's document numbers start, then where its counts do
    "documents": None,
    "counts": None,
}


def index_texts(texts: list[bytes]) -> dict[str, bytes]:
    """The fields of a shard that holds these texts, numbered from 0."""
    codes, sequence, lengths = _Codes(), [], np.zeros(len(texts), np.int64)
    for number, text in enumerate(texts):
        found = terms_of(text)
        sequence.extend(map(codes.__getitem__, found))
        lengths[number] = len(found)
    terms = sorted(codes)
    if not terms:
        return {field: b"" for field in FIELDS} | {"lengths": lengths.tobytes(), "first_blocks": bytes(8), "best_starts": bytes(8)}
    places = np.empty(len(terms), np.int64)
    places[[codes[term] for term in terms]] = np.arange(len(terms))
    occurrences = places[np.array(sequence, np.int64)] * len(texts) + np.repeat(np.arange(len(texts)), lengths)
    del sequence, codes
    postings, counts = np.unique(occurrences, return_counts=True)
    term, document = np.divmod(postings, len(texts))
    holders = np.bincount(term, minlength=len(terms))
    n_blocks = -(-holders // BLOCK)
    first_blocks = np.concatenate([[0], n_blocks.cumsum()])
    in_term = np.arange(len(term)) - np.repeat(holders.cumsum() - holders, holders)
    block = first_blocks[term] + in_term // BLOCK
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    first = document[starts]
    packed_documents, document_widths = _narrow(document - first[block], block, starts)
    packed_counts, count_widths = _narrow(counts, block, starts)
    sizes = np.diff(starts, append=len(term))
    # Of a block's postings by rising length, those with a higher count than all before are its best pairs.
    order = np.lexsort((-counts, lengths[document], block))
    highest = block[order] << 32 | counts[order]
    best = order[highest > np.concatenate([[-1], np.maximum.accumulate(highest)[:-1]])]
    return {
        "lengths": lengths.tobytes(),
        "terms": b"".join(term + b"\n" for term in terms),
        "holders": holders.tobytes(),
        "first_blocks": first_blocks.tobytes(),
        "spans": np.stack([first, document[starts + sizes - 1]]).tobytes(),
        "best_starts": np.searchsorted(block[best], np.arange(len(starts) + 1)).tobytes(),
        "best_lengths": lengths[document[best]].tobytes(),
        "best_counts": counts[best].tobytes(),
        "widths": np.stack([document_widths, count_widths]).astype(np.uint8).tobytes(),
        "data_starts": np.stack([np.cumsum(w * sizes) - w * sizes for w in (document_widths, count_widths)]).tobytes(),
        "documents": packed_documents.tobytes(),
        "counts": packed_counts.tobytes(),
    }


def build_index(documents: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write the index of all rows of ``doc_id`` and ``text`` to ``path`` and read it back.

    One row for each shard: ``ids``, ``n_documents`` with a term, ``n_terms`` with repeats, and the ``FIELDS``.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"ids array<{id_type}>, n_documents long, n_terms long, " + ", ".join(f"{name} binary" for name in FIELDS)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of_rows(batches, shard_bytes):
            rows = rows.take(pc.sort_indices(rows["doc_id"])).combine_chunks()
            ids = rows["doc_id"].combine_chunks()
            fields = index_texts(utf8(rows["text"]))
            lengths = np.frombuffer(fields["lengths"], np.int64)
            columns = {
                "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                "n_documents": pa.array([np.count_nonzero(lengths)], pa.int64()),
                "n_terms": pa.array([lengths.sum()], pa.int64()),
            }
            yield pa.record_batch(columns | {name: pa.array([value], pa.binary()) for name, value in fields.items()})

    # Readers hold a whole row group, so each has one shard; a task's memory doesn't grow with its number of shards.
    writer = documents.select("doc_id", "text").mapInArrow(index, schema).write.option("parquet.block.row.count.limit", 1)
    writer.option("compression", "zstd").parquet(path)
    return documents.sparkSession.read.schema(schema).parquet(path)


def find_terms(wanted: list[bytes], terms: bytes) -> Iterator[tuple[bytes, int]]:
    """Those of the wanted terms that a shard's ``terms`` hold, with their numbers."""
    known = terms.split(b"\n")[:-1]
    for term in wanted:
        at = bisect_left(known, term)
        if at < len(known) and known[at] == term:
            yield term, at
