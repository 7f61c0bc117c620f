"""Type-2 history: one row per version, valid from its load until the key's next load.

History runs on load time.  After one row is kept per (key, load stamp), a
key has at most one row per load, so the window that finds each version's end
holds a bounded number of rows per key (the number of loads), however many raw
rows a hot key receives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.incremental import semi_join_keys


def validity_intervals(df: DataFrame, keys: Sequence[str], ts: str = "loaded_at") -> DataFrame:
    """Add ``valid_from`` (the row's stamp), ``valid_to`` (the key's next greater stamp) and ``is_current``."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).asc_nulls_last())
    return (
        df.withColumn("valid_from", F.col(ts))
        .withColumn("valid_to", F.lead(F.col(ts)).over(w))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions of a history table."""
    return history.filter(F.col("valid_to").isNull())


def scd2_delta(
    new_versions: DataFrame,
    history: DataFrame | None,
    keys: Sequence[str],
    ts: str = "loaded_at",
) -> DataFrame:
    """Versions to merge into a history on (keys, valid_from).

    ``new_versions`` hold at most one row per (key, stamp), normalised to the
    history's columns without the validity columns (see
    :func:`shopflow.operators.dedup.one_per_stamp`).  The current versions of
    touched keys are re-windowed together with the new rows so that the old
    version closes where the new one opens; untouched history is not read
    again.  Without a history this is a full build.
    """
    keys = list(keys)
    rows = new_versions
    if history is not None:
        touched = semi_join_keys(current_versions(history), new_versions, keys).select(*new_versions.columns)
        rows = rows.unionByName(touched)
    return validity_intervals(rows, keys, ts)
