"""Data checks: each finds the rows (or values) that break one expectation.

The ``check_*`` functions return a DataFrame of violations, empty when the
check passes, for a user who wants to see offending rows.  For reporting, a
:class:`Check` only needs a failure count: all row-level checks of one
relation are counted in a single aggregate pass (one ``count_if`` each), and
the grouped checks (uniqueness, distinct values, parents, minimum) each add
one small aggregate.  No check collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _where(df: DataFrame, where: str | Column | None) -> DataFrame:
    """Restrict a check to the rows meeting a condition (a SQL text or a Column)."""
    if where is None:
        return df
    return df.filter(F.expr(where) if isinstance(where, str) else where)


def full_match(pattern: str) -> str:
    """A pattern that must match the whole value: a final ``$`` becomes an absolute end."""
    if pattern.endswith("$") and not pattern.endswith("\\$"):
        pattern = pattern[:-1] + "\\z"
    return pattern


def in_bounds(value: Column, lo=None, hi=None, strictly: bool = False) -> Column:
    """Whether a value lies within optional bounds; NULL bounds are open, a NULL value is NULL."""
    conds = []
    if lo is not None:
        conds.append(value > F.lit(lo) if strictly else value >= F.lit(lo))
    if hi is not None:
        conds.append(value < F.lit(hi) if strictly else value <= F.lit(hi))
    if not conds:
        return F.lit(True)
    return reduce(lambda a, b: a & b, conds)


# Row predicates (True marks an offending row).

def is_null(col: str | Column) -> Column:
    return _c(col).isNull()


def not_in_set(col: str | Column, values: Sequence, allow_null: bool = False) -> Column:
    member = _c(col).isin(list(values))
    return ~F.coalesce(member, F.lit(allow_null))


def outside(col: str | Column, lo=None, hi=None, strictly: bool = False) -> Column:
    """Outside the bounds; NULL passes."""
    return F.coalesce(~in_bounds(_c(col), lo, hi, strictly), F.lit(False))


def no_regex_match(col: str | Column, pattern: str) -> Column:
    """A non-NULL value that does not wholly match; NULL passes."""
    return F.coalesce(~_c(col).rlike(full_match(pattern)), F.lit(False))


def length_outside(col: str | Column, lo=None, hi=None) -> Column:
    return outside(F.length(_c(col)), lo, hi)


def pair_not_greater(a: str | Column, b: str | Column, or_equal: bool = False) -> Column:
    cmp = _c(a) >= _c(b) if or_equal else _c(a) > _c(b)
    return F.coalesce(~cmp, F.lit(False))


# Violation finders.

def check_not_null(df: DataFrame, col: str, where=None) -> DataFrame:
    return _where(df, where).filter(is_null(col))


def check_unique(df: DataFrame, col: str, where=None) -> DataFrame:
    """Non-NULL values that occur more than once, each reported once with its count."""
    return _where(df, where).filter(F.col(col).isNotNull()).groupBy(col).count().filter(F.col("count") > 1)


def check_compound_unique(df: DataFrame, cols: Sequence[str], where=None) -> DataFrame:
    """Repeated tuples of ``cols``; tuples that are entirely NULL are ignored."""
    return (
        _where(df, where).dropna(how="all", subset=list(cols)).groupBy(*cols).count().filter(F.col("count") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence, where=None) -> DataFrame:
    """Distinct non-NULL values outside the accepted list."""
    return _where(df, where).filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).groupBy(col).count()


def check_in_set(df: DataFrame, col: str, values: Sequence, where=None, allow_null: bool = False) -> DataFrame:
    """Rows whose value matches no member; NULL fails unless ``allow_null``."""
    return _where(df, where).filter(not_in_set(col, values, allow_null))


def check_relationships(df: DataFrame, col: str, parent: DataFrame, field: str, where=None) -> DataFrame:
    """Rows with a non-NULL key that the parent does not have (the parent key may repeat)."""
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    return (
        _where(df, where)
        .filter(F.col(col).isNotNull())
        .join(keys, F.col(col) == F.col("_parent_key"), "left_anti")
    )


def check_between(df: DataFrame, col: str, lo=None, hi=None, strictly: bool = False, where=None) -> DataFrame:
    return _where(df, where).filter(outside(col, lo, hi, strictly))


def check_min_between(df: DataFrame, col: str, lo=None, hi=None, where=None) -> DataFrame:
    """One row holding the column minimum when it is out of bounds; empty input passes."""
    m = _where(df, where).agg(F.min(col).alias("min_value"))
    return m.filter(outside("min_value", lo, hi))


def check_not_null_where(df: DataFrame, col: str, where) -> DataFrame:
    return _where(df, where).filter(is_null(col))


def check_regex(df: DataFrame, col: str, pattern: str, where=None) -> DataFrame:
    return _where(df, where).filter(no_regex_match(col, pattern))


def check_length_between(df: DataFrame, col: str, lo=None, hi=None, where=None) -> DataFrame:
    return _where(df, where).filter(length_outside(col, lo, hi))


def check_pair_greater(df: DataFrame, a: str, b: str, or_equal: bool = False, where=None) -> DataFrame:
    return _where(df, where).filter(pair_not_greater(a, b, or_equal))


def is_of_type(df: DataFrame, col: str, type_name: str) -> bool:
    """Whether a column has a type; ``number`` means any decimal or integral type."""
    dtype = df.schema[col].dataType
    if type_name == "number":
        return isinstance(dtype, (T.DecimalType, T.IntegralType, T.FractionalType))
    return dtype.simpleString() == type_name


def check_column_type(df: DataFrame, col: str, type_name: str) -> DataFrame:
    """One row naming the column when its type differs; a schema check, no data is read."""
    spark = df.sparkSession
    schema = "column string, actual string"
    if is_of_type(df, col, type_name):
        return spark.createDataFrame([], schema)
    return spark.createDataFrame([(col, df.schema[col].dataType.simpleString())], schema)


def check_value_by_tier(
    model: DataFrame,
    column_name: str,
    tier_column: str,
    tier_value: str,
    min_val=None,
    max_val=None,
) -> DataFrame:
    """Rows of one tier whose value lies outside inclusive bounds; NULL passes.

    Returns ``(tier_column, column_name)`` of each offending row.  At least one
    bound is required.
    """
    if min_val is None and max_val is None:
        raise ValueError("check_value_by_tier needs min_val, max_val or both")
    return model.filter((F.col(tier_column) == F.lit(tier_value)) & outside(column_name, min_val, max_val)).select(
        tier_column, column_name
    )


# Failure counting for reports.

@dataclass(frozen=True)
class Check:
    """One named expectation.

    Exactly one of ``offending`` (a row predicate counted with ``count_if``)
    or ``failures`` (a function returning a one-row DataFrame with a
    ``failures`` column) is given.  ``severity`` ``error`` blocks downstream
    tables when the check fails.
    """

    name: str
    offending: Column | None = None
    failures: Callable[[DataFrame], DataFrame] | None = None
    severity: str = "error"


def count_groups(violations: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Failures = number of violation rows the function returns."""
    return lambda df: violations(df).agg(F.count(F.lit(1)).alias("failures"))


def flag(violations: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Failures = 1 when the function returns any row, else 0."""
    return lambda df: violations(df).agg((F.count(F.lit(1)) > 0).cast("bigint").alias("failures"))


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """``(check, failures, passed, severity)`` for every check, row checks in one pass."""
    row_checks = [c for c in checks if c.offending is not None]
    frames = []
    if row_checks:
        counts = df.agg(*[F.count_if(c.offending).alias(f"_c{i}") for i, c in enumerate(row_checks)])
        pairs = F.array(
            *[
                F.struct(F.lit(c.name).alias("check"), F.col(f"_c{i}").alias("failures"), F.lit(c.severity).alias("severity"))
                for i, c in enumerate(row_checks)
            ]
        )
        frames.append(counts.select(F.explode(pairs).alias("r")).select("r.*"))
    for c in checks:
        if c.failures is not None:
            frames.append(
                c.failures(df).select(
                    F.lit(c.name).alias("check"),
                    F.col("failures").cast("bigint").alias("failures"),
                    F.lit(c.severity).alias("severity"),
                )
            )
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.select(
        "check",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
        "severity",
    )
