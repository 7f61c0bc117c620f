"""Splits checked tables into rows that pass every declared row check and a quarantine of those that don't."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from shopflow.operators.quality import Check
from shopflow.plans import checks

# Each table with the columns that tell a reader which row failed.
TABLE_KEYS = {
    "orders_staged": ("order_id", None),
    "products_staged": ("product_id", None),
    "users_staged": ("user_id", None),
    "order_items_fact": ("order_id", "order_item_id"),
}


def with_parent_flag(df: DataFrame, col: str, parent: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: the row has a key that the parent lacks; a NULL key needs no parent."""
    keys = parent.select(F.col(col).alias("_parent_key"), F.lit(True).alias("_found")).where("_parent_key is not null").distinct()
    orphan = F.col(col).isNotNull() & F.col("_found").isNull()
    return df.join(keys, F.col(col) == F.col("_parent_key"), "left").withColumn(flag, orphan).drop("_parent_key", "_found")


def with_failed_checks(df: DataFrame, row_checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``failed_checks``: the names of all checks whose condition marks the row, in binary order."""
    names = F.array(*[F.when(offending, F.lit(name)) for name, offending in row_checks])
    return df.withColumn("failed_checks", F.array_sort(F.array_compact(names)))


def _row_checks(suite: Sequence[Check]) -> list[tuple[str, Column]]:
    """Checks that count offending rows; those of whole columns and of groups have no row to name."""
    return [(check.name, check.offending) for check in suite if check.offending is not None]


def checked_tables(wh) -> dict[str, DataFrame]:
    """The staged tables and the fact, each row with the checks it fails."""
    fact = with_parent_flag(wh.order_items_fact, "order_id", wh.orders_staged, "_orphan")
    fact_checks = [*_row_checks(checks.order_items_fact_checks(wh.orders_staged)), ("parent:order_id", F.col("_orphan"))]
    return {
        "orders_staged": with_failed_checks(wh.orders_staged, _row_checks(checks.orders_staged_checks())),
        "products_staged": with_failed_checks(wh.products_staged, _row_checks(checks.products_staged_checks())),
        "users_staged": with_failed_checks(wh.users_staged, _row_checks(checks.users_staged_checks())),
        "order_items_fact": with_failed_checks(fact, fact_checks).drop("_orphan"),
    }


def split_by_checks(name: str, checked: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write a table's passing and failing rows in one pass; returns both, the failing ones with their reasons.

    They lie under ``<root>/<name>/quarantined=false`` and ``.../quarantined=true``.
    """
    path = f"{root.rstrip('/')}/{name}"
    checked.withColumn("quarantined", F.size("failed_checks") > 0).write.mode("overwrite").partitionBy("quarantined").parquet(path)
    # The schema is given, as a table without rows leaves no file to take it from.
    schema = StructType([*checked.schema.fields, StructField("quarantined", BooleanType())])
    written = checked.sparkSession.read.schema(schema).parquet(path)
    clean = written.where(~F.col("quarantined")).drop("quarantined", "failed_checks")
    return clean, written.where("quarantined").drop("quarantined")


def quarantine_failed_rows(wh, root: str) -> DataFrame:
    """Split every checked table under ``root``; one row for each quarantined row, with its key and reasons."""
    out = None
    for name, checked in checked_tables(wh).items():
        _, failed = split_by_checks(name, checked, root)
        first, second = TABLE_KEYS[name]
        rows = failed.select(
            F.lit(name).alias("table_name"),
            F.col(first).alias("key_1"),
            (F.col(second) if second else F.lit(None).cast("string")).alias("key_2"),
            "loaded_at",
            "failed_checks",
        )
        out = rows if out is None else out.unionByName(rows)
    return out
