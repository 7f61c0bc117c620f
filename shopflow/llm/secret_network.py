"""A small character-level convolutional network in numpy that tells secrets from other long tokens."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CONTEXT = 16
HALF = 24
WIDTH = 2 * (CONTEXT + HALF)
SYMBOLS = 97  # padding, any character beyond ASCII, and the 95 printable ones
KERNEL = 5
FILTERS = 24
# Positions of the convolution that see the text before, the candidate, and the text after it.
REGIONS = ((0, CONTEXT), (CONTEXT, CONTEXT + 2 * HALF - KERNEL + 1), (CONTEXT + 2 * HALF - KERNEL + 1, WIDTH - KERNEL + 1))
EPOCHS = 12
BATCH = 64
RATE = 0.02
MIN_RECALL = 0.97
STEPS = 100  # levels of the output for each unit of it, when findings are counted by output
SEED = 41


def windows(start: int, end: int) -> list[tuple[int, int]]:
    """Stretches that the network sees whole and that cover a candidate; each overlaps the next by half or more."""
    last = max(start, end - 2 * HALF)
    return [(at, min(at + 2 * HALF, end)) for at in (*range(start, last, HALF), last)]


def symbols(text: str, start: int, end: int) -> np.ndarray:
    """A window's first and last characters between its surroundings, as symbol numbers."""
    candidate = text[start:end]
    parts = (
        text[max(0, start - CONTEXT) : start].rjust(CONTEXT, "\0"),
        candidate[:HALF].ljust(HALF, "\0"),
        candidate[-HALF:].rjust(HALF, "\0"),
        text[end : end + CONTEXT].ljust(CONTEXT, "\0"),
    )
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), np.uint32)
    plain = (codes >= 32) & (codes < 127)
    return np.where(plain, codes.astype(np.int64) - 30, np.where(codes == 0, 0, 1)).astype(np.uint8)


@dataclass
class SecretNetwork:
    """One convolution, the maximum of each filter in each region, and a logistic unit.

    ``slope`` and ``offset`` calibrate its output to a probability.  ``thresholds``
    has the probability from which a candidate without and with digits counts as a secret.
    """

    kernel: np.ndarray  # [place in the kernel, symbol, filter]
    bias: np.ndarray
    weights: np.ndarray  # [region, filter]
    constant: float = 0.0
    slope: float = 1.0
    offset: float = 0.0
    thresholds: tuple[float, float] = (1.1, 1.1)

    def _pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The maxima [row, region, filter] and where they stand."""
        steps = WIDTH - KERNEL + 1
        maps = self.bias + sum(self.kernel[k][x[:, k : k + steps]] for k in range(KERNEL))
        places = np.stack([a + maps[:, a:b].argmax(axis=1) for a, b in REGIONS], axis=1)
        tops = np.take_along_axis(maps, places, axis=1)
        return np.maximum(tops, 0), places

    def raw(self, x: np.ndarray) -> np.ndarray:
        return (self._pooled(x)[0] * self.weights).sum(axis=(1, 2)) + self.constant

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * self.raw(x) + self.offset)

    def is_secret(self, x: np.ndarray) -> np.ndarray:
        digits = np.array([2 + ord("0") - 32, 2 + ord("9") - 32])
        inner = x[:, CONTEXT : CONTEXT + 2 * HALF]
        has_digit = ((inner >= digits[0]) & (inner <= digits[1])).any(axis=1)
        return self.probability(x) >= np.where(has_digit, self.thresholds[1], self.thresholds[0])

    def parameters(self) -> np.ndarray:
        """Everything that passes over the findings change, in one vector."""
        return np.concatenate([self.kernel.ravel(), self.bias, self.weights.ravel(), [self.constant]])

    def with_parameters(self, values: np.ndarray) -> SecretNetwork:
        """A network of this one's shape with its own copy of the parameters."""
        kernel, bias, weights, constant = np.split(values.copy(), np.cumsum([self.kernel.size, self.bias.size, self.weights.size]))
        return SecretNetwork(kernel.reshape(self.kernel.shape), bias, weights.reshape(self.weights.shape), float(constant[0]))

    def learn(self, x: np.ndarray, wrong: np.ndarray, pooled: np.ndarray, places: np.ndarray) -> None:
        """One gradient step; only the characters under each maximum share in it."""
        n = len(x)
        back = wrong[:, None, None] * self.weights * (pooled > 0) / n
        self.weights -= RATE * (wrong[:, None, None] * pooled).mean(axis=0) * 10
        self.constant -= RATE * wrong.mean() * 10
        self.bias -= RATE * back.sum(axis=(0, 1)) * 10
        rows = np.arange(n)[:, None, None]
        filters = np.broadcast_to(np.arange(FILTERS), places.shape)
        for k in range(KERNEL):
            np.add.at(self.kernel[k], (x[rows, places + k], filters), -RATE * 10 * back)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def untrained_network() -> SecretNetwork:
    rng = np.random.default_rng(SEED)
    return SecretNetwork(
        rng.normal(0, 0.1, (KERNEL, SYMBOLS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, (len(REGIONS), FILTERS))
    )


def held_back(tokens: np.ndarray) -> np.ndarray:
    """Which findings are kept from learning; they set the calibration and the thresholds.

    ``tokens`` numbers the long token that each finding comes from.  All of one
    token stay together, as they share their surroundings, unless there are very few.
    """
    groups = tokens if len(np.unique(tokens)) >= 8 else np.arange(len(tokens))
    numbers = np.unique(groups)
    return np.isin(groups, np.random.default_rng(SEED).permutation(numbers)[: len(numbers) // 4])


def learn_once(network: SecretNetwork, x: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> None:
    """One pass over some findings in random order; none change nothing."""
    if not len(x):
        return
    for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // BATCH)):
        pooled, places = network._pooled(x[rows])
        p = _logistic((pooled * network.weights).sum(axis=(1, 2)) + network.constant)
        network.learn(x[rows], p - labels[rows], pooled, places)


def levels(network: SecretNetwork, x: np.ndarray) -> np.ndarray:
    """The network's output in steps of 1 / ``STEPS``, rounded down."""
    raw = [network.raw(part) for part in np.array_split(x, len(x) // 512 + 1)]
    return np.floor(np.clip(np.concatenate(raw), -30, 30) * STEPS).astype(np.int64)


def _calibrate(raw: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Platt's slope and offset, by Newton steps on smoothed labels."""
    n_yes, n_no = counts @ labels, counts @ (1 - labels)
    target = np.where(labels > 0, (n_yes + 1) / (n_yes + 2), 1 / (n_no + 2))
    design, beta = np.column_stack([raw, np.ones(len(raw))]), np.array([1.0, 0.0])
    for _ in range(20):
        p = _logistic(design @ beta)
        hessian = (design * (counts * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta = beta - np.linalg.solve(hessian, design.T @ (counts * (p - target)) + 1e-3 * (beta - [1.0, 0.0]))
    return float(beta[0]), float(beta[1])


def set_thresholds(
    network: SecretNetwork, level: np.ndarray, labels: np.ndarray, forms: np.ndarray, has_digit: np.ndarray, counts: np.ndarray
) -> None:
    """Calibrate on how many findings that were held back reach each level.

    Each threshold is the highest level that still finds ``MIN_RECALL`` of the
    secrets of its kind in every form.  A kind without secrets to learn from is
    never reported.
    """
    if not labels.any() or labels.all():
        return
    network.slope, network.offset = _calibrate((level + 0.5) / STEPS, labels, counts)
    thresholds = []
    for kind in (False, True):
        secret = (labels > 0) & (has_digit == kind)
        lowest = []
        for form in np.unique(forms[secret]):
            mine = np.flatnonzero(secret & (forms == form))
            mine = mine[np.argsort(level[mine])]
            so_far = np.cumsum(counts[mine])
            lowest.append(level[mine[np.searchsorted(so_far, int((1 - MIN_RECALL) * so_far[-1]), side="right")]] / STEPS)
        thresholds.append(min((float(_logistic(network.slope * raw + network.offset)) for raw in lowest), default=1.1))
    network.thresholds = (thresholds[0], thresholds[1])
