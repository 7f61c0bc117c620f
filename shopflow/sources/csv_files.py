"""Landing files read straight from storage.

Files are read as lines, which splits large ones across tasks, and cut into
fields as in :mod:`shopflow.sources.landing`: the first line of every file is
its header, even when it is blank, fields bind by position, quotes are data,
empty lines are skipped, and an empty field or ``\\N`` is NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schemas import FEED_PREFIXES
from shopflow.sources.landing import load_fields, split_fields


def read_positional_csv(
    spark: SparkSession,
    path: str | list[str],
    object_id: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Text fields ``f1``..``f7`` of every data line, with ``object_id`` derived from the file path.

    Only a line feed ends a line.  The header is the line at the start of its
    file: its split starts at byte 0 and it is the first row of that split.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    headers = lines.where("block = 0").groupBy("file").agg(F.min("place").alias("header"))
    named = lines.join(headers, "file")
    oid = object_id(F.col("file")) if object_id else F.col("file")
    data = named.select(
        oid.alias("object_id"),
        F.when(F.col("place") == F.col("header"), 1).otherwise(2).alias("line_no"),
        F.col("value").alias("line"),
    )
    return split_fields(data).drop("line_no", "n_fields")


def load_feed_files(
    spark: SparkSession,
    path: str | list[str],
    feed: str,
    stamp: Column,
    object_id: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Typed raw rows of the feed's files under ``path``; a file with any bad value yields nothing.

    ``object_id`` names each file; by default it is the path from the feed's
    folder on, such as ``products/2026/03/a.csv``.  Only files whose name starts
    with the feed's prefix are loaded.
    """
    if object_id is None:
        from_folder = f"(?:^|/)({FEED_PREFIXES[feed]}.*)\\z"

        def object_id(file: Column) -> Column:
            return F.regexp_extract(file, from_folder, 1)

    fields = read_positional_csv(spark, path, object_id)
    fields = fields.filter(F.col("object_id").startswith(FEED_PREFIXES[feed]))
    return load_fields(fields, feed, stamp).drop("object_id")
