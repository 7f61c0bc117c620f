"""Rules that reject text which does not look like prose.

Two fixed rules catch very short texts and texts that repeat themselves.  The
rest are judged by how far they diverge from their language: the shares of
character classes and of common words are compared with references by
Jensen-Shannon distance.  The references are gathered from the corpus itself:
for character classes the median share, which a minority of junk cannot move,
for common words the mean share.

A null text is the empty text.  It has no words, so the length rule rejects it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.measures import (
    COMMON_WORDS,
    N_CLASSES,
    SYMBOLS,
    WHITE_SPACE,
    WORD_INDEX,
    byte_histogram,
    class_shares,
    code_points,
    common_word_shares,
    repeated_lines,
    repeated_words,
)
from shopflow.llm.texts import utf8

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CHARS_FOR_CLASSES = 200
MIN_WORDS_FOR_COMMON = 100
MAX_CLASS_DISTANCE = 0.15
MAX_WORD_DISTANCE = 0.40
SHARE_BINS = 500

def fails_fixed_rules(n_words: int, n_repeated: int) -> bool:
    return n_words < MIN_WORDS or 100 * n_repeated > MAX_REPEATED_PERCENT * n_words


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2, so 0 to 1) between two distributions."""
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> float:
        seen = x > 0
        return float(np.sum(x[seen] * np.log2(x[seen] / middle[seen])))

    return max(0.0, (divergence(p) + divergence(q)) / 2) ** 0.5


@dataclass(frozen=True)
class LanguageReference:
    classes: np.ndarray
    words: np.ndarray


def language_references(documents: DataFrame, text: str = "text", lang: str = "lang") -> list[LanguageReference]:
    """Character-class and common-word shares of each known language, over all documents that pass the fixed rules.

    Every partition sums its documents, and only sums per language and share
    bin leave it.  A language without such documents gets no reference.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()
        for batch in batches:
            for language, body in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = body.split()
                if fails_fixed_rules(len(words), repeated_words(words)):
                    continue
                for i, share in enumerate(class_shares(byte_histogram(body))):
                    sums[language, i, round(share * SHARE_BINS)] += 1
                shares = common_word_shares(body)
                for i in np.flatnonzero(shares):
                    sums[language, N_CLASSES + int(i), 0] += float(shares[i])
        rows = [(*key, float(amount)) for key, amount in sums.items()]
        columns = list(zip(*rows)) if rows else [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int32(), pa.float64()))],
            ["language", "part", "bin", "amount"],
        )

    known = documents.where(F.col(lang).isin(*COMMON_WORDS)).select(F.col(lang), F.col(text))
    sums = (
        known.mapInArrow(gather, "language string, part int, bin int, amount double")
        .groupBy("language", "part", "bin")
        .agg(F.sum("amount").alias("amount"))
        .collect()
    )
    references = []
    for language in COMMON_WORDS:
        classes = np.zeros((N_CLASSES, SHARE_BINS + 1))
        words = np.zeros(len(WORD_INDEX) + 1)
        for row in sums:
            if row.language == language and row.part < N_CLASSES:
                classes[row.part, row.bin] = row.amount
            elif row.language == language:
                words[row.part - N_CLASSES] = row.amount
        if words.sum():
            half = classes.sum(axis=1, keepdims=True) / 2
            medians = (classes.cumsum(axis=1) >= half).argmax(axis=1) / SHARE_BINS
            references.append(LanguageReference(medians / medians.sum(), words / words.sum()))
    return references


def _like_a_language(text: bytes, histogram: np.ndarray, n_words: int, references: list[LanguageReference]) -> bool:
    """Whether the text is near its closest reference; texts too short for a comparison pass it."""
    if not references:
        return True
    if code_points(histogram) >= MIN_CHARS_FOR_CLASSES:
        shares = class_shares(histogram)
        if min(jensen_shannon(shares, r.classes) for r in references) > MAX_CLASS_DISTANCE:
            return False
    if n_words >= MIN_WORDS_FOR_COMMON:
        shares = common_word_shares(text)
        if min(jensen_shannon(shares, r.words) for r in references) > MAX_WORD_DISTANCE:
            return False
    return True


VERDICT = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
}


def quality_verdict(references: list[LanguageReference]):
    """A function of a text column that returns its measures and whether the text is kept."""

    def judge(text: bytes) -> tuple:
        histogram = byte_histogram(text)
        words = text.split()
        n_repeated = repeated_words(words)
        failed = fails_fixed_rules(len(words), n_repeated)
        return (
            len(words),
            code_points(histogram) - int(sum(histogram[b] for b in WHITE_SPACE)),
            int(sum(histogram[b] for b in SYMBOLS)),
            repeated_lines(text),
            n_repeated,
            failed,
            not failed and _like_a_language(text, histogram, len(words), references),
        )

    @F.arrow_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean"
    )
    def verdict(text: pa.Array) -> pa.Array:
        rows = [judge(body) for body in utf8(text)]
        return pa.StructArray.from_arrays(
            [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(VERDICT.values())], list(VERDICT)
        )

    return verdict
