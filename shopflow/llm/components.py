"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (columns ``a`` and ``b``), as ``node`` and ``root``.

    Alternates two steps until nothing changes: hang each node's larger
    neighbours on its smallest neighbour, then do the same with its smaller
    neighbours.  Both keep the components and use no more rows than the links
    had, and the links become stars after a number of rounds that grows with
    the logarithm of the nodes.  Each round is written to the shared folder, so
    a lost executor costs at most one round.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")

    def written(table: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}"
        table.write.parquet(path)
        return spark.read.parquet(path)

    def summary(table: DataFrame) -> tuple:
        # A sum of hashes tells whether two tables hold the same links.
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def hang(pairs: DataFrame, keep: str) -> DataFrame:
        """From (node, near): the nears selected by ``keep`` hang on the smallest of the node and its nears."""
        roots = pairs.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        hung = pairs.where(keep).join(roots, "node").select(F.col("near").alias("a"), F.col("root").alias("b"))
        if keep == "near < node":
            hung = hung.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
        return hung.where("a != b").distinct()

    current = written(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before, round_number = summary(current), 0
    while before[0]:
        both = current.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
            current.select(F.col("b").alias("node"), F.col("a").alias("near"))
        )
        larger = hang(both, "near > node")
        smaller = hang(larger.select(F.col("a").alias("node"), F.col("b").alias("near")), "near < node")
        round_number += 1
        current = written(smaller, f"round-{round_number}")
        after = summary(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
