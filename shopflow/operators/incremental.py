"""Incremental refresh primitives: high-water mark, strict new-row filter, upsert.

Plain Parquet has no MERGE, so an upsert is a transformation: the rows of the
target whose key the delta does not carry, plus the delta.  A job writes the
result to a new folder; on a table format that supports it the same delta can
be handed to ``DataFrame.mergeInto``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water_mark(df: DataFrame, ts: str = "loaded_at") -> int | None:
    """Greatest load stamp of a table in microseconds since the epoch; None for an empty table.

    Only this scalar reaches the driver.
    """
    return df.agg(F.max(F.unix_micros(F.col(ts))).alias("m")).first()["m"]


def mark_literal(mark: int) -> Column:
    """A timestamp literal for a mark, folded to a constant so the scan can push the filter down."""
    return F.timestamp_micros(F.lit(mark))


def incremental_filter(df: DataFrame, mark: int | None, ts: str = "loaded_at") -> DataFrame:
    """Rows loaded strictly after the mark; every row when there is no mark (first build or empty target)."""
    if mark is None:
        return df
    return df.filter(F.col(ts) > mark_literal(mark))


def null_safe_on(left_alias: str, right_alias: str, keys: Sequence[str]) -> Column:
    """Join condition on keys of two aliased frames where NULL matches NULL.

    The models treat a NULL key as one key value.
    """
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left_alias}.{k}").eqNullSafe(F.col(f"{right_alias}.{k}")) for k in keys],
    )


def semi_join_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (NULL-safe)."""
    probe = other.select(*keys).distinct().alias("_probe")
    base = df.alias("_base")
    return base.join(probe, null_safe_on("_base", "_probe", keys), "left_semi")


def anti_join_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other`` (NULL-safe)."""
    probe = other.select(*keys).distinct().alias("_probe")
    base = df.alias("_base")
    return base.join(probe, null_safe_on("_base", "_probe", keys), "left_anti")


def merge_upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str], check_keys: bool = False) -> DataFrame:
    """Replace target rows whose key the delta carries, insert the rest; never delete.

    With ``check_keys`` the delta is first checked to carry each key once
    (one aggregate over the delta), since a repeated key would make the
    upsert ambiguous.
    """
    if check_keys:
        assert_unique_keys(delta, keys)
    return anti_join_keys(target, delta, keys).unionByName(delta.select(*target.columns))


def duplicate_keys(delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that a delta carries more than once; an upsert needs this to be empty."""
    return delta.groupBy(*keys).count().filter(F.col("count") > 1)


def assert_unique_keys(delta: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a delta repeats a key, since the upsert would then be ambiguous."""
    bad = duplicate_keys(delta, keys).limit(1).collect()
    if bad:
        raise ValueError(f"delta repeats key {bad[0].asDict()} on {list(keys)}")
