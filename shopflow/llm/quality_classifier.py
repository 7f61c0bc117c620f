"""A learned quality score for documents.

Random Fourier features approximate a Gaussian kernel over a dozen statistics
of a text.  Each partition sums its share of the normal equations, so that a
ridge regression over any number of labelled documents ends with one small
matrix.  Isotonic regression on labelled documents kept out of the fit turns
the raw scores into probabilities.

Null and empty texts have all-zero statistics and are scored like any other
text.  Without labelled documents every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shopflow.llm.measures import (
    byte_histogram,
    class_shares,
    code_points,
    common_word_shares,
    repeated_lines,
    repeated_words,
)
from shopflow.llm.texts import utf8

N_FOURIER = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
SCORE_BINS = 2000
SEED = 17


def text_statistics(text: bytes) -> list[float]:
    """Size, character classes, common words and repetition of a text."""
    words = text.split()
    if not words:
        return [0.0] * 14
    histogram = byte_histogram(text)
    n = len(words)
    top = Counter(words).most_common(1)[0][1]
    n_lines = text.count(b"\n") + 1
    return [
        np.log1p(n),
        *class_shares(histogram).tolist(),
        1.0 - float(common_word_shares(text)[-1]),
        repeated_words(words) / n,
        top / n,
        code_points(histogram) / n,
        repeated_lines(text) / n_lines,
        1.0 / n,
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def document_statistics(text: pa.Array) -> pa.Array:
    """The statistics of each text of a column."""
    return pa.array([text_statistics(body) for body in utf8(text)], pa.list_(pa.float64()))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64).reshape(len(column), -1)


@dataclass(frozen=True)
class FourierFeatures:
    """cos(x W + b) for standardised statistics x; inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, centre: np.ndarray, scale: np.ndarray) -> FourierFeatures:
        rng = np.random.default_rng(SEED)
        return cls(
            centre,
            scale,
            rng.normal(0, 1 / KERNEL_WIDTH, (len(centre), N_FOURIER)),
            rng.uniform(0, 2 * np.pi, N_FOURIER),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.centre) / self.scale, -8, 8)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / N_FOURIER)
        return np.hstack([waves, np.ones((len(x), 1))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray  # rising raw scores and the probabilities that isotonic regression gives them
    probabilities: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.raw_scores, self.probabilities)


def isotonic(positions: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: non-decreasing mean labels and the mean position of each pool."""
    pools: list[list[float]] = []  # weight, mean label, mean position
    for position, label, weight in zip(positions, labels, weights):
        pools.append([weight, label, position])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            w, y, x = pools.pop()
            v, z, u = pools.pop()
            pools.append([v + w, (v * z + w * y) / (v + w), (v * u + w * x) / (v + w)])
    return np.array([p[2] for p in pools]), np.array([p[1] for p in pools])


def _solve(labelled: DataFrame, features: FourierFeatures) -> np.ndarray | None:
    """Ridge weights from the summed normal equations: one message per partition and matrix row."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((N_FOURIER + 1, N_FOURIER + 2))
        for batch in batches:
            z = features(_matrix(batch.column(0)))
            sums[:, :-1] += z.T @ z
            sums[:, -1] += z.T @ np.array(batch.column(1).to_pylist())
        rows = [row.tobytes() for row in sums] if sums.any() else []
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())], ["i", "sums"])

    def total(rows: pa.Table) -> pa.Table:
        added = sum(np.frombuffer(row) for row in rows["sums"].to_pylist())
        return pa.table({"i": rows["i"][:1], "sums": pa.array([added.tobytes()], pa.binary())})

    parts = labelled.mapInArrow(partial, "i int, sums binary").groupBy("i").applyInArrow(total, "i int, sums binary")
    rows = sorted((row.i, row.sums) for row in parts.collect())
    if not rows:
        return None
    equations = np.stack([np.frombuffer(bytes(sums)) for _, sums in rows])
    gram, right = equations[:, :-1], equations[:, -1]
    n = gram[-1, -1]  # the constant feature squared, summed over the rows
    penalty = np.eye(len(gram)) * RIDGE * n
    penalty[-1, -1] = 0
    return np.linalg.solve(gram + penalty + np.eye(len(gram)) * 1e-9, right)


def fit_quality_model(labelled: DataFrame) -> QualityModel | None:
    """Fit on rows of ``statistics``, ``label`` (0 to 1) and ``calibrates`` (kept for the isotonic step).

    Uses every row; returns None when there is none to fit on.
    """
    fit = labelled.where(~F.col("calibrates")).select("statistics", "label")
    moments = (
        fit.select(F.posexplode("statistics").alias("i", "x"))
        .groupBy("i")
        .agg(F.avg("x").alias("centre"), F.stddev_pop("x").alias("scale"))
        .orderBy("i")
        .collect()
    )
    if not moments:
        return None
    scale = np.array([m.scale for m in moments])
    features = FourierFeatures.draw(np.array([m.centre for m in moments]), np.where(scale > 1e-9, scale, 1.0))
    model = QualityModel(features, _solve(fit, features), np.zeros(1), np.full(1, 0.5))

    @F.arrow_udf("double")
    def raw(statistics: pa.Array) -> pa.Array:
        return pa.array(model.raw(_matrix(statistics)))

    position = F.greatest(F.lit(-1.0), F.least(F.lit(2.0), raw("statistics")))
    bins = (
        labelled.where("calibrates")
        .select(F.round(position * SCORE_BINS).alias("bin"), "label")
        .groupBy("bin")
        .agg(F.count("*").alias("n"), F.avg("label").alias("label"))
        .orderBy("bin")
        .collect()
    )
    if not bins:
        return QualityModel(features, model.weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    columns = (np.array([b[name] for b in bins], dtype=float) for name in ("bin", "label", "n"))
    positions, labels, counts = columns
    return QualityModel(features, model.weights, *isotonic(positions / SCORE_BINS, labels, counts))


def quality_score(model: QualityModel | None):
    """A function of a statistics column that returns the probability of good quality."""

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.full(len(statistics), 0.5))
        return pa.array(model.score(_matrix(statistics)))

    return score
