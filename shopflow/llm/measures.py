"""What can be measured on one text: histograms of characters and common words, and repetition."""

from __future__ import annotations

from collections import Counter

import numpy as np

# The twenty most common words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on are this from at",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par au sur pas plus",
    "es": "de la que el en y a los se del las un por con no una su para es al",
}
SYMBOLS = b"[#*$%&|<>]"[1:-1]
WHITE_SPACE = b"\t\n\x0b\x0c\r "
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())

WORD_INDEX = {w.encode(): i for i, w in enumerate(sorted({w for ws in COMMON_WORDS.values() for w in ws.split()}))}


def _character_classes() -> np.ndarray:
    """Class of each UTF-8 byte.

    Digits count with the letters, so that a long number or key in good prose
    does not condemn it.  Continuation bytes go to a last class that is dropped.
    """
    classes = np.full(256, 6)
    for byte in range(0xC0):
        char = chr(byte)
        if byte >= 0x80:
            classes[byte] = 7
        elif char.islower() or char.isdigit():
            classes[byte] = 0
        elif char.isupper():
            classes[byte] = 1
        elif byte in WHITE_SPACE:
            classes[byte] = 2
        elif char in ".,;:?'\"()-":
            classes[byte] = 3
        elif byte in SYMBOLS:
            classes[byte] = 4
        else:
            classes[byte] = 5
    return classes


_CLASSES = _character_classes()
N_CLASSES = 7


def byte_histogram(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256)


def code_points(histogram: np.ndarray) -> int:
    """Characters of a text with this byte histogram: all bytes but the continuation bytes."""
    return int(histogram.sum() - histogram[0x80:0xC0].sum())


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a 3-word window found twice or more in the text, its first place included."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total = covered = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + 3 - max(start, covered)
            covered = start + 3
    return total


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def class_shares(histogram: np.ndarray) -> np.ndarray:
    counts = np.bincount(_CLASSES, weights=histogram, minlength=N_CLASSES + 1)[:N_CLASSES]
    return counts / max(counts.sum(), 1)


def common_word_shares(text: bytes) -> np.ndarray:
    """Shares of each common word and, last, of all other words; case and punctuation are ignored."""
    words = text.lower().translate(None, PUNCTUATION).split()
    counts = Counter(words)
    shares = np.zeros(len(WORD_INDEX) + 1)
    for word, i in WORD_INDEX.items():
        shares[i] = counts.get(word, 0)
    shares[-1] = len(words) - shares.sum()
    return shares / max(len(words), 1)
