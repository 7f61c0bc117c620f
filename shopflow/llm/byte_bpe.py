"""Byte-level BPE: texts to token ids and back.

A text is cut by the vocabulary's split pattern, and the bytes of each piece
are merged pair by pair, always the leftmost pair of lowest rank.  A segment
tree over the byte positions holds the rank of the pair that starts at each
position; its root names the next merge, and a merge updates three leaves, so
a piece of n bytes costs O(n log n) however long it is.  Pieces repeat a lot,
so each task remembers the ids of those it has met.

Ids are stored as little-endian unsigned 32-bit integers in one binary value
per text.  A null text has no ids, and an empty value decodes to no bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F

# How the 50k vocabularies cut a text into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 400_000
NO_PAIR = 1 << 62
FAN = 16


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token and rank on each line) with their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _LeftmostMinimum:
    """A segment tree over positions: the smallest rank, and among equals the leftmost.

    A leaf holds rank and position in one number, the rank in front.  A node has
    ``FAN`` children, so that most words need one node only.
    """

    def __init__(self, leaves: list[int]):
        self.levels = [leaves]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([min(below[i : i + FAN]) for i in range(0, len(below), FAN)])

    def refresh(self, *positions: int) -> int:
        """Bring the nodes above some changed leaves up to date; returns the smallest leaf."""
        nodes = {position // FAN for position in positions}
        for below, level in pairwise(self.levels):
            for node in nodes:
                level[node] = min(below[node * FAN : node * FAN + FAN])
            nodes = {node // FAN for node in nodes}
        return self.levels[-1][0]


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    end = list(range(1, n + 1))  # where the token that starts at a position ends
    before = list(range(-1, n - 1))  # where the token to the left of it starts
    rank_of = ranks.get
    leaves = [NO_PAIR] * (n - 1)
    for i in range(n - 1):
        rank = rank_of(piece[i : i + 2])
        if rank is not None:
            leaves[i] = rank * n + i
    short = n - 1 <= FAN
    pairs = None if short else _LeftmostMinimum(leaves)
    low = min(leaves) if short else pairs.levels[-1][0]
    while low != NO_PAIR:
        at = left = low % n
        joined = end[at]
        end[at] = after = end[joined]
        leaves[at] = NO_PAIR
        if joined < n - 1:
            leaves[joined] = NO_PAIR
        if after < n:
            before[after] = at
            rank = rank_of(piece[at : end[after]])
            if rank is not None:
                leaves[at] = rank * n + at
        if at:
            left = before[at]
            rank = rank_of(piece[left:after])
            leaves[left] = NO_PAIR if rank is None else rank * n + left
        low = min(leaves) if short else pairs.refresh(left, at, min(joined, n - 2))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class Encoder(dict):
    """Packed token ids by piece of text, worked out when a piece is first asked for."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        super().__init__()
        self.ranks = ranks
        self.pieces = regex.compile(pattern)

    def __missing__(self, piece: str) -> bytes:
        ids = merge_piece(piece.encode(), self.ranks)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, self.pieces.findall(text)))


def encode_text(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """A function of a text column that returns its packed token ids."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks, pattern)
        for texts in batches:
            yield pa.array([encoder.encode(text.as_py() or "") for text in texts], pa.binary())

    return encode


def _decoded(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_and_decode(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """A function of a text column that returns its packed token ids (``ids``) and what they stand for (``decoded``)."""

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks, pattern)
        tokens = {rank: token for token, rank in ranks.items()}
        for texts in batches:
            ids = [encoder.encode(text.as_py() or "") for text in texts]
            columns = [pa.array(ids, pa.binary()), pa.array((_decoded(packed, tokens) for packed in ids), pa.binary())]
            yield pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    return encode


def decode_ids(ranks: dict[bytes, int]):
    """A function of a column of packed token ids that returns the bytes they stand for."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in ranks.items()}
        for packed in batches:
            yield pa.array([_decoded(ids.as_py() or b"", tokens) for ids in packed], pa.binary())

    return decode
