"""Point-in-time (as-of) join of events to the version of a key in force at the event.

Joining events to versions on the key alone would pair every event with every
version of its key (forty versions of a best seller times all its sales).
Instead the versions of a key are put in order and cut into runs, about as many
runs as there are versions in each.  A run is one row that holds its versions as
an array, so an event is compared with the runs of its key and then with the
versions of one run: for a key with ten thousand versions that is two hundred
comparisons, and no version is stored more than once, however long it is valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it holds at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def version_runs(versions: DataFrame, key: str, valid_from: str, valid_to: str) -> DataFrame:
    """Runs of successive versions of a key: ``_key``, ``_from``, ``_to`` (NULL: still open) and the array ``_versions``."""
    of_key = Window.partitionBy(key)
    place = F.row_number().over(of_key.orderBy(valid_from)) - 1
    length = F.ceil(F.sqrt(F.count("*").over(of_key)))
    still_open = F.count_if(F.col(valid_to).isNull()) > 0
    return (
        versions.where(F.col(key).isNotNull())
        .withColumn("_run", F.floor(place / length))
        .groupBy(F.col(key).alias("_key"), "_run")
        .agg(
            F.min(valid_from).alias("_from"),
            F.when(~still_open, F.max(valid_to)).alias("_to"),
            F.collect_list(F.struct(*[c for c in versions.columns if c != key])).alias("_versions"),
        )
        .drop("_run")
    )


def point_in_time_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    payload: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    broadcast_rows: int | None = None,
    few_versions: bool = False,
) -> DataFrame:
    """Every event row with ``payload`` of the version where ``valid_from <= at < valid_to``.

    ``valid_to`` NULL means the version is still open.  Payload columns are
    NULL when no version matches or the event's key is NULL; ``payload`` may
    include ``valid_from``.  Versions of one key must not overlap.

    With ``few_versions`` each task holds its share of the versions in memory and
    lets the events pass by unsorted, so that a key with very many events needs no
    more memory than others; this is for versions that are far fewer than the
    events.  ``broadcast_rows`` broadcasts the runs if they are at most so many.
    """
    keep = [c for c in payload if c != key]
    runs = version_runs(versions.select(*dict.fromkeys([key, valid_from, valid_to, *keep])), key, valid_from, valid_to)
    if few_versions:
        runs = runs.hint("shuffle_hash")
    if broadcast_rows is not None:
        runs = broadcast_if_small(runs, broadcast_rows)
    t = F.col(at)
    in_run = (F.col(key) == F.col("_key")) & (F.col("_from") <= t) & (F.col("_to").isNull() | (t < F.col("_to")))
    in_force = F.filter("_versions", lambda v: (v[valid_from] <= t) & (v[valid_to].isNull() | (t < v[valid_to])))
    found = events.join(runs, in_run, "left").select(*events.columns, F.get(in_force, F.lit(0)).alias("_version"))
    return found.select(*events.columns, *[F.col("_version")[c].alias(c) for c in keep])
