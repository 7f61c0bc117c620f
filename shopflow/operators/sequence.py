"""The next row's value within an ordered group, without one task per hot group.

``lead`` over ``Window.partitionBy(user)`` puts every order of a user into a
single task; a reseller with a third of all orders would make one task sort a
third of the data.  Here each group is cut into chunks by a key that never
decreases along the order (the calendar day of the order date, say), so a
hot group is spread over as many tasks as it has chunks.  ``lead`` runs inside
each (group, chunk), and the last row of a chunk takes the first value of the
group's next non-empty chunk: only these last rows, one per group and chunk,
are then brought together by group.  The chunk key is computed from the row
itself, so it is the same in every branch of the plan and on every retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_chunk(ts: str) -> Column:
    """Chunk key for a timestamp ordered ascending with NULLs last: its day number, NULL last."""
    day = F.datediff(F.to_date(F.col(ts)), F.lit("1970-01-01").cast("date")).cast("long")
    return F.coalesce(day, F.lit(2**62))


def next_value(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[tuple[str, bool]],
    value: str,
    out: str,
    chunk: Column,
) -> DataFrame:
    """Add ``out`` = ``value`` of the next row in ``order`` within ``groups`` (NULL for the last row).

    ``order`` is a list of (column, nulls_last) pairs, all ascending, and must
    be total within a group.  ``chunk`` must never decrease along ``order``
    within a group.
    """
    groups = list(groups)
    sort_exprs = [F.col(c).asc_nulls_last() if nl else F.col(c).asc_nulls_first() for c, nl in order]
    chunked = df.withColumn("_chunk", chunk)

    # The chunk's first value is a running one, so a chunk's last row knows it too.
    w = Window.partitionBy(*groups, "_chunk").orderBy(*sort_exprs)
    placed = chunked.select(
        "*",
        F.lead(F.col(value)).over(w).alias(out),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        F.first(F.col(value)).over(w).alias("_first"),
    )
    inner = placed.where(~F.col("_last"))
    following = F.lead("_first").over(Window.partitionBy(*groups).orderBy("_chunk"))
    ends = placed.where("_last").withColumn(out, following)
    return inner.select(*df.columns, out).unionByName(ends.select(*df.columns, out))
