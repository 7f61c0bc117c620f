"""Reporting layer: the order-line fact and the product and user dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import line_total, spend_tier, surrogate_key
from shopflow.operators.incremental import high_water_mark, incremental_filter
from shopflow.plans.staging import ITEMS_COLUMNS

FACT_COLUMNS = ["order_date", "order_status"] + ITEMS_COLUMNS + ["item_total"]
FACT_KEY = ["order_id", "order_item_id"]


def order_items_fact(
    items_staged: DataFrame, orders_staged: DataFrame, target: DataFrame | None = None
) -> DataFrame:
    """Each staged item with its order's date and status and the exact line total.

    Items without a matching order keep NULL date and status; the buyer is
    the item's own.  With a target only items loaded after its mark enter the
    delta, so a later change of an order does not reach fact rows already
    built; a full rebuild repairs such rows.
    """
    mark = None if target is None else high_water_mark(target)
    items = incremental_filter(items_staged, mark)
    headers = orders_staged.select("order_id", "order_date", "order_status")
    return (
        items.join(headers, "order_id", "left")
        .withColumn("item_total", line_total("item_price", "quantity"))
        .select(*FACT_COLUMNS)
    )


def products_dim(products_staged: DataFrame) -> DataFrame:
    """Every product version with a hashed surrogate key; drops loaded_at and is_current."""
    return products_staged.select(
        surrogate_key("product_id", "valid_from").alias("product_hash_id"),
        "product_id",
        "product_name",
        "product_category",
        "product_brand",
        "price",
        "rating",
        "valid_from",
        "valid_to",
    )


def lifetime_spend(orders_staged: DataFrame) -> DataFrame:
    """Sum of order totals per buyer over every status; NULL amounts are ignored."""
    return (
        orders_staged.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("total_amount").alias("total_amount"))
    )


def users_dim(users_staged: DataFrame, orders_staged: DataFrame) -> DataFrame:
    """Current users with lifetime spend and loyalty tier.

    Users without orders keep a NULL spend and are new members, like users
    whose spend is zero or negative.
    """
    current = users_staged.filter(F.col("valid_to").isNull())
    spend = lifetime_spend(orders_staged)
    return current.join(spend, "user_id", "left").select(
        *users_staged.columns,
        spend_tier("total_amount").alias("tier"),
        "total_amount",
    )
