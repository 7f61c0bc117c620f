"""Codes for unit vectors: the nearest coarse centre, and the rest by the nearest word of each subspace.

A quantiser is fitted on a sample.  A vector's code also knows how far the
decoded vector is from the original, so a test on codes can be made to miss
nothing: by the triangle inequality, two vectors within a distance can't have
their decoded ones further apart than that distance and the error.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SUBSPACES = 16
CODE_WORDS = 256
ROUNDS = 8
CHUNK = 4096


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The place of the nearest centre of each point."""
    half_squares = np.square(centres).sum(axis=1) / 2
    chunks = [points[i : i + CHUNK] @ centres.T - half_squares for i in range(0, len(points), CHUNK)]
    return np.concatenate([chunk.argmax(axis=1) for chunk in chunks])


def k_means(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` centres; points are taken repeatedly if there are fewer."""
    rng = np.random.default_rng(seed)
    centres = points[rng.permutation(max(k, len(points)))[:k] % len(points)].copy()
    for _ in range(ROUNDS):
        half_squares = np.square(centres).sum(axis=1) / 2
        sums, counts = np.zeros_like(centres), np.zeros(k)
        for start in range(0, len(points), CHUNK):
            chunk = points[start : start + CHUNK]
            own = (chunk @ centres.T - half_squares).argmax(axis=1)
            np.add.at(sums, own, chunk)
            counts += np.bincount(own, minlength=k)
        used = counts > 0
        centres[used] = sums[used] / counts[used, None]
    return centres


@dataclass(frozen=True)
class ProductQuantiser:
    """Coarse centres (rows) and the words of each subspace."""

    centres: np.ndarray
    words: np.ndarray  # subspace, word, dimensions of the subspace

    def _split(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors cut into subspaces: (subspace, vector, dimension); missing last dimensions are zero."""
        n_parts, _, width = self.words.shape
        padded = np.zeros((len(vectors), n_parts * width), np.float32)
        padded[:, : vectors.shape[1]] = vectors
        return padded.reshape(len(vectors), n_parts, width).transpose(1, 0, 2)

    def encode(self, vectors: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the vectors after their own centres are taken away, and the vectors that they decode to."""
        codes = np.stack([nearest(part, words) for part, words in zip(self._split(vectors - self.centres[own]), self.words)], axis=1)
        rest = np.concatenate([words[code] for words, code in zip(self.words, codes.T)], axis=1)
        return codes.astype(np.uint8), self.centres[own] + rest[:, : vectors.shape[1]]

    def products(self, vectors: np.ndarray, own: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Inner products of coded vectors (rows) with whole ones (columns), from one table for each subspace."""
        total = (self.centres @ vectors.T)[own]
        for part, words, code in zip(self._split(vectors), self.words, codes.T):
            total += (words @ part.T)[code]
        return total


def fit_quantiser(sample: np.ndarray, n_lists: int, seed: int = 11) -> ProductQuantiser:
    sample = sample.astype(np.float32)
    centres = k_means(sample, n_lists, seed)
    width = -(-sample.shape[1] // SUBSPACES)
    plain = ProductQuantiser(centres, np.zeros((SUBSPACES, 1, width), np.float32))
    rest = plain._split(sample - centres[nearest(sample, centres)])
    return ProductQuantiser(centres, np.stack([k_means(part, CODE_WORDS, seed) for part in rest]))
