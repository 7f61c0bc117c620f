"""Jobs about the past state of the warehouse, and approximate counts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shopflow.jobs.core import DEFAULT_CUT
from shopflow.plans import approx, history
from shopflow.plans.warehouse import Warehouse

# Instant at which the as-of jobs look at the catalogue and the users.
DEFAULT_INSTANT = datetime(2026, 2, 15, tzinfo=timezone.utc)


def products_as_of(spark: SparkSession, folder: str, instant: datetime = DEFAULT_INSTANT) -> DataFrame:
    """The product catalogue as it stood at an instant."""
    return history.products_as_of(Warehouse(spark, folder).raw("raw_products"), instant)


def users_as_of(spark: SparkSession, folder: str, instant: datetime = DEFAULT_INSTANT) -> DataFrame:
    """Each user's record as known at an instant."""
    return history.users_as_of(Warehouse(spark, folder).raw("raw_users"), instant)


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Price history per product: each version beside the previous version's price."""
    return history.product_price_changes(Warehouse(spark, folder).products_staged)


def items_with_product_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact line with the product version in force when it was loaded."""
    wh = Warehouse(spark, folder)
    return history.items_with_product_version(wh.order_items_fact, wh.products_staged)


def users_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """User history as if every load had been refreshed on its own."""
    return history.users_history_replay(Warehouse(spark, folder).raw("raw_users"))


def fact_batch_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after refreshing every load in arrival order."""
    wh = Warehouse(spark, folder)
    return history.fact_batch_replay(wh.raw("raw_order_items"), wh.raw("raw_orders"))


def fact_status_drift(spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Fact lines left stale by an incremental refresh after ``cut``, against a full rebuild."""
    wh = Warehouse(spark, folder)
    stale = history.incrementally_refreshed_fact(wh.raw("raw_order_items"), wh.raw("raw_orders"), cut)
    return history.fact_status_drift(stale, wh.order_items_fact)


def approx_distinct_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per product and month."""
    return approx.approx_distinct_buyers_per_product(Warehouse(spark, folder).order_items_fact)


def approx_spend_quantiles_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate spend percentiles per tier."""
    return approx.approx_spend_quantiles_by_tier(Warehouse(spark, folder).users_dim)


def approx_daily_active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per order day."""
    return approx.approx_daily_active_buyers(Warehouse(spark, folder).orders_staged)
