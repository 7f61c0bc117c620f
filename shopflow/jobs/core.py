"""Jobs over a folder of raw feeds: full builds and incremental runs of the nine models.

Every job takes the Spark session and the folder holding the raw tables and
returns a lazy DataFrame; nothing is collected except the scalar high-water
marks of incremental runs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import incremental
from shopflow.plans import marts, reporting, staging
from shopflow.plans.warehouse import Warehouse, run_concurrently
from shopflow.session import run_folder

# Cut between the target built earlier and the rows of the incremental run.
DEFAULT_CUT = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _upto(df: DataFrame, cut: datetime) -> DataFrame:
    return df.filter(F.col("loaded_at") <= F.lit(cut))


def orders_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed order table: latest row per order with upper-cased status."""
    return Warehouse(spark, folder).orders_staged


def order_items_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed item table: latest row per (item, order), without the raw total."""
    return Warehouse(spark, folder).order_items_staged


def products_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Product history with validity intervals."""
    return Warehouse(spark, folder).products_staged


def users_staged(spark: SparkSession, folder: str) -> DataFrame:
    """User history, newest row per user, open-ended."""
    return Warehouse(spark, folder).users_staged


def order_items_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line fact: items with their order's date and status and the line total."""
    return Warehouse(spark, folder).order_items_fact


def products_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: every version with its hashed surrogate key."""
    return Warehouse(spark, folder).products_dim


def users_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Current users with lifetime spend and loyalty tier."""
    return Warehouse(spark, folder).users_dim


def time_between_orders_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user's order: lines, next order date and calendar days until it."""
    return marts.sort_orders(Warehouse(spark, folder).time_between_orders_per_user)


def top_users_items_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Line items bought by the five highest distinct spends of each tier.

    The mart reads both its inputs in several branches of its plan, so the job
    writes them to its run folder first.  Of the fact it needs only who bought
    what in which order, which the staged items hold already.
    """
    wh = Warehouse(spark, folder)
    root = run_folder(spark, "top_users_items_by_tier")
    bought = wh.order_items_staged.select("user_id", "order_id", "product_id")
    run_concurrently([lambda: bought.write.parquet(f"{root}/bought"), lambda: wh.users_dim.write.parquet(f"{root}/users_dim")])
    return marts.top_users_items_by_tier(spark.read.parquet(f"{root}/bought"), spark.read.parquet(f"{root}/users_dim"))


def orders_staged_incremental(spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Delta of an incremental order run against the table built from rows loaded up to ``cut``."""
    raw = Warehouse(spark, folder).raw("raw_orders")
    target = staging.orders_staged(_upto(raw, cut))
    return staging.orders_staged(raw, target)


def order_items_staged_incremental(spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Delta of an incremental item run against the table built from rows loaded up to ``cut``."""
    raw = Warehouse(spark, folder).raw("raw_order_items")
    target = staging.order_items_staged(_upto(raw, cut))
    return staging.order_items_staged(raw, target)


def products_staged_incremental(spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """New product versions plus the re-closed current versions of touched products."""
    raw = Warehouse(spark, folder).raw("raw_products")
    target = staging.products_staged(_upto(raw, cut))
    return staging.products_staged(raw, target)


def users_staged_incremental(spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Newest new row per user plus the closed former current row."""
    raw = Warehouse(spark, folder).raw("raw_users")
    target = staging.users_staged(_upto(raw, cut))
    return staging.users_staged(raw, target)


def order_items_fact_incremental(spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Fact delta: items loaded after the fact's mark, joined to the refreshed order table.

    The fact target was built from both feeds up to ``cut``; the staged
    tables have since been refreshed with every raw row.
    """
    wh = Warehouse(spark, folder)
    target = reporting.order_items_fact(
        staging.order_items_staged(_upto(wh.raw("raw_order_items"), cut)),
        staging.orders_staged(_upto(wh.raw("raw_orders"), cut)),
    )
    return reporting.order_items_fact(wh.order_items_staged, wh.orders_staged, target)


def merge_upsert(spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """The order table built up to ``cut`` with the next run's delta upserted: equal to a full build."""
    raw = Warehouse(spark, folder).raw("raw_orders")
    target = staging.orders_staged(_upto(raw, cut))
    return incremental.merge_upsert(target, staging.orders_staged(raw, target), staging.ORDERS_KEY)


def scd2_history(spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Product history built up to ``cut`` with the next run's delta merged on (product, valid_from)."""
    raw = Warehouse(spark, folder).raw("raw_products")
    target = staging.products_staged(_upto(raw, cut))
    return incremental.merge_upsert(target, staging.products_staged(raw, target), ["product_id", "valid_from"])
