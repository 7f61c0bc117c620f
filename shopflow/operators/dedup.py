"""Keep one row per key.

The newest row is chosen with a grouped ``max`` over a struct of the ordering
columns.  Struct comparison is field by field with NULL lowest, which is exactly
the tie rule of the staged tables.  The rows are dealt out by key before they are
grouped: nearly every key of a feed is new, so grouping each input split first
would hold the whole split in memory and send on as many rows as it read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], together: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a value): the row greatest in ``order``.

    ``order`` lists the columns compared first, most significant first; every
    other non-key column follows in table order, so ties are broken by the
    remaining columns greatest first, NULL lowest.  Exact copies collapse.
    ``together`` names those of the keys whose equal values are to lie side by side
    in one partition, so that a join or window on them needs no further shuffle.
    ``partitions`` fixes how many partitions the result has; Spark chooses without it.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranking = list(order) + rest
    best = F.max(F.struct(*[F.col(c) for c in ranking])).alias("_best")
    sorted_by = [*together, *[c for c in keys if c not in together]]
    dealt = df.repartition(*([partitions] if partitions else []), *(together or keys))
    return dealt.groupBy(*sorted_by).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in ranking]).select(*df.columns)


def one_per_stamp(df: DataFrame, keys: Sequence[str], ts: str = "loaded_at") -> DataFrame:
    """One row per (key, load stamp); rows of one load that conflict resolve by their other columns."""
    return latest_per_key(df, list(keys) + [ts], [])
