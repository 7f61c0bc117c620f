r"""Conversations as training text with a loss mask over its tokens.

A turn is rendered as ``<turn role>``, a line break, its text and ``</turn>``
with another line break.  In texts a backslash is doubled and one is put after
the ``<`` of anything that looks like a marker, so a text can neither close its
turn nor open another, and reading the output back returns it unchanged.

A conversation is encoded once, and the tokens' offsets are laid over the
sorted spans of the assistant's texts by binary search: a token that overlaps
one counts for the loss.  The mask is exact to the character, also where a
token reaches over the end of a text.

A conversation of more than ``PART_CHARS`` characters comes in several parts,
so that its length is not bounded by memory.  Parts are cut between turns,
where the tokenizer cuts too, and so have the tokens of the whole.

Turns are ordered by their number, equal ones by role and text.  A null role or
text is empty, and rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.processors import ByteLevel

LEARNED_ROLE = "assistant"
PART_CHARS = 4 << 20
TURN = re.compile(r"<turn ([^\n]*)>\n(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(?=/?turn)", r"<\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn with its markers, and where its text starts and ends."""
    name = escape(role).replace("\n", "<\\n")
    head = f"<turn {name}>\n"
    body = escape(text)
    return f"{head}{body}</turn>\n", len(head), len(head) + len(body)


def read_turns(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text and the span of the escaped text, of each turn."""
    for turn in TURN.finditer(formatted):
        yield unescape(turn[1].replace("<\\n", "\n")), unescape(turn[2]), turn.start(2), turn.end(2)


def loss_spans(offsets: list[tuple[int, int]], learned: list[tuple[int, int]]) -> tuple[list[bool], list[list[int]]]:
    """Which tokens overlap one of the sorted learned spans, and the characters they share, as joined spans."""
    ends = [end for _, end in learned]
    mask, covered = [], []
    for start, end in offsets:
        at = bisect_right(ends, start)  # the first span that ends after the token's start
        counts = at < len(learned) and learned[at][0] < end
        mask.append(counts)
        while at < len(learned) and learned[at][0] < end:
            low, high = max(start, learned[at][0]), min(end, learned[at][1])
            if covered and covered[-1][0] >= learned[at][0] and covered[-1][1] >= low:
                covered[-1][1] = max(covered[-1][1], high)
            elif high > low:
                covered.append([low, high])
            at += 1
    return mask, covered


def chat_tokenizer(description: str) -> Tokenizer:
    """A tokenizer from its JSON description, with offsets that leave out no blanks and texts free of special tokens."""
    tokenizer = Tokenizer.from_str(description)
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = ByteLevel(trim_offsets=False)
    return tokenizer


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


PARTS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int64()),
        ("formatted", pa.string()),
        ("token_ids", pa.list_(pa.int32())),
        ("token_counts", pa.list_(pa.bool_())),
        ("learned", pa.list_(pa.list_(pa.int64()))),
    ]
)


def format_conversations(turns: DataFrame, tokenizer: str, part_chars: int = PART_CHARS) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` and encode them.

    ``tokenizer`` is the JSON description of a byte-level tokenizer.  Returns
    each part's ``formatted`` text, its ``token_ids``, whether each of them
    counts for the loss (``token_counts``) and the character spans that do
    (``learned``).
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = chat_tokenizer(tokenizer)

        def part(conv_id: int | None, number: int, pieces: list[str], learned: list[tuple[int, int]]) -> tuple:
            text = "".join(pieces)
            encoding = encoder.encode(text, add_special_tokens=False)
            mask, covered = loss_spans(encoding.offsets, learned)
            return conv_id, number, text, encoding.ids, mask, covered

        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            number, length, pieces, learned = 0, 0, [], []
            for _, role, text in rows:
                if length > part_chars:
                    yield part(conv_id, number, pieces, learned)
                    number, length, pieces, learned = number + 1, 0, [], []
                piece, start, end = render_turn(role or "", text or "")
                if role == LEARNED_ROLE and end > start:
                    learned.append((length + start, length + end))
                pieces.append(piece)
                length += len(piece)
            yield part(conv_id, number, pieces, learned)

    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select(F.col("conv_id").cast("long"), "role", "text")
        .mapInArrow(
            lambda batches: _batches(parts(batches), PARTS),
            "conv_id long, part long, formatted string, token_ids array<int>, token_counts array<boolean>, "
            "learned array<array<long>>",
        )
    )


DIGESTS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def read_back(parts: DataFrame) -> DataFrame:
    """What formatted conversations say: their turns and the text under the loss mask, as counts and digests."""

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, formatted, learned in rows:
                formatted_chars += len(formatted)
                for role, text, _, _ in read_turns(formatted):
                    n_turns += 1
                    turns.update(f"{role}\n{text}\n".encode())
                for start, end in learned:
                    text = unescape(formatted[start:end])
                    loss_chars += len(text)
                    loss.update(text.encode())
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    return (
        parts.select("conv_id", "part", "formatted", "learned")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .select("conv_id", "formatted", "learned")
        .mapInArrow(
            lambda batches: _batches(conversations(batches), DIGESTS),
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
