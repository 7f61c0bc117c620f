"""Whitening: vectors projected on the main axes of their covariance and scaled to variance one.

The axes are found by Chebyshev-filtered subspace iteration.  The covariance is
never formed: each pass over the table multiplies it with a narrow matrix, as
centred XᵀXQ summed over the tasks.  A polynomial recurrence of such passes
damps the spectrum below the subspace; then QR makes the basis orthonormal and
Rayleigh-Ritz turns it to the axes.  This repeats until the residual of every
wanted axis certifies it.

Only matrices of (dimensions x ``SUBSPACE``) numbers reach the driver, however
many vectors there are.  The vectors are written once, in blocks, and every
pass reads them from there; a lost executor costs its share of one pass.

Vectors are expected to be finite and of one length (see
:func:`shopflow.llm.vectors.usable_vectors`).  Repeated rows count as often as
they occur.  Axes along which the vectors do not vary have nothing to scale and
are left out, so equal vectors, a single one or an empty table have no axes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.vectors import as_matrix
from shopflow.session import run_folder

# Columns of the iterated basis: more of them separate a flat spectrum in fewer passes.
SUBSPACE = 48
MAX_DEGREE = 10
# The filter may favour the first axis over the damped ones by this factor, which QR still resolves.
MAX_GAIN = 1e10
# A residual, relative to the greatest variance, near what rounding leaves.
CERTIFIED = 1e-13
# Variances below this share of the greatest are rounding.
NO_VARIANCE = 1e-12
MAX_CYCLES = 100
SEED = 17
SUM_TASKS = 8


@dataclass(frozen=True)
class Whitening:
    """Count and sums of the fitted vectors, their main axes (columns) with variances, and their total variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def projection(self) -> np.ndarray:
        return self.axes / np.sqrt(self.variances)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.sums / self.n


def _sum_over(blocks: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of a measure over all blocks, added up in each task, then in a few tasks, then here."""

    def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for width, matrix in zip(batch["width"].to_pylist(), batch["matrix"]):
                part = measure(np.frombuffer(matrix.as_buffer(), np.float64).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            part = TaskContext.get().partitionId() % SUM_TASKS
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "sums": pa.array([total.tobytes()], pa.binary())})

    def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for sums in batch["sums"]:
                part = np.frombuffer(sums.as_buffer(), np.float64)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"sums": pa.array([total.tobytes()], pa.binary())})

    partial = blocks.mapInArrow(add_blocks, "part int, sums binary")
    rows = partial.repartition(SUM_TASKS, "part").mapInArrow(add_sums, "sums binary").collect()
    return np.sum([np.frombuffer(bytes(row.sums), np.float64) for row in rows], axis=0) if rows else None


def _write_blocks(vectors: DataFrame, column: str) -> DataFrame:
    """The vectors as matrices of doubles, one for each batch that a task reads."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = as_matrix(batch.column(0))
                yield pa.record_batch({"width": pa.array([matrix.shape[1]], pa.int32()),
                                       "matrix": pa.array([matrix.tobytes()], pa.binary())})

    path = run_folder(vectors.sparkSession, "whitening")
    schema = "width int, matrix binary"
    vectors.select(column).mapInArrow(pack, schema).write.option("compression", "zstd").parquet(path)
    return vectors.sparkSession.read.schema(schema).parquet(path)


def main_axes(
    multiply: Callable[[np.ndarray], np.ndarray], dimensions: int, n_axes: int, subspace: int = SUBSPACE
) -> tuple[np.ndarray, np.ndarray]:
    """The ``n_axes`` greatest eigenvalues of a covariance and their unit eigenvectors, by its products alone.

    Fewer are returned if fewer exceed rounding.  Raises if they can't be certified.
    """
    width = min(dimensions, max(subspace, n_axes))
    start = np.random.default_rng(SEED).standard_normal((dimensions, width))
    basis = np.linalg.qr(start)[0]
    image = multiply(basis)
    for _ in range(MAX_CYCLES):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        greatest = values[0]
        if greatest <= 0:
            return values[:0], basis[:, :0]
        wanted = values[:n_axes] > NO_VARIANCE * greatest
        residuals = np.linalg.norm(image - basis * values, axis=0)[:n_axes]
        if residuals[wanted].max() <= CERTIFIED * greatest:
            return values[:n_axes][wanted], basis[:, :n_axes][:, wanted]
        # Damp everything from zero to the smallest value of the subspace.
        half = max(values[-1], NO_VARIANCE * greatest) / 2
        growth = np.arccosh(max(greatest / half - 1, 1 + 1e-9))
        degree = int(np.clip(np.log(2 * MAX_GAIN) / growth, 2, MAX_DEGREE))
        before, current = basis, image / half - basis
        for _ in range(degree - 1):
            before, current = current, 2 * (multiply(current) / half - current) - before
        basis = np.linalg.qr(current / np.linalg.norm(current, axis=0))[0]
        image = multiply(basis)
    raise ArithmeticError(f"the {n_axes} main axes are not certified after {MAX_CYCLES} cycles")


def fit_whitening(vectors: DataFrame, column: str, n_axes: int) -> tuple[Whitening | None, float]:
    """The whitening of the vectors in ``column``, and how far their whitened covariance is from the identity.

    That error is the largest absolute entry of the difference, measured in a pass of its own.
    None for an empty table.
    """
    blocks = _write_blocks(vectors, column)
    sums = _sum_over(blocks, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]))
    if sums is None:
        return None, 0.0
    n, sums = int(sums[0]), sums[1:]
    mean = sums / n

    def multiply(basis: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ basis)).ravel()

        return _sum_over(blocks, product).reshape(basis.shape) / n

    total = float(_sum_over(blocks, lambda x: np.array([np.square(x - mean).sum()]))[0]) / n
    variances, axes = main_axes(multiply, len(sums), n_axes)
    fitted = Whitening(n, sums, axes, variances, total)
    if not len(variances):
        return fitted, 0.0
    projection = fitted.projection

    def whitened_product(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ projection
        return (white.T @ white).ravel()

    covariance = _sum_over(blocks, whitened_product).reshape(len(variances), -1) / n
    return fitted, float(np.abs(covariance - np.eye(len(variances))).max())


def whiten(fitted: Whitening):
    """A function of a vector column that returns the coordinates on the fitted axes, each with variance one."""
    projection = fitted.projection

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.float64()))
        white = fitted.centred(as_matrix(vectors)) @ projection
        return pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), white.shape[1]).cast(pa.list_(pa.float64()))

    return project
