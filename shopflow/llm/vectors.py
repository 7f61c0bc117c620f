"""What the embedding operators share: which vectors count, and how they travel as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector has entries, and each is a finite number; false for null."""
    finite = F.forall(vector, lambda entry: F.coalesce(F.abs(entry.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def common_length(vectors: DataFrame, column: str) -> int:
    """The length that most finite vectors have, the greatest such length if several do; 0 without any."""
    lengths = vectors.where(is_finite(F.col(column))).groupBy(F.size(column).alias("length")).count()
    top = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return top["length"] if top else 0


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is finite and as long as most are."""
    length = common_length(vectors, column)
    return vectors.where(is_finite(F.col(column)) & (F.size(column) == length))


def as_matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
