"""Questions about the past: catalogue and users as of an instant, price history,
point-in-time joins, replays of per-load refreshes, and stale fact rows.

Replays are closed forms: refreshing every load in turn is the same as one
pass that keeps one row per (key, load) and joins each item to the order
version in force at its own load, so twelve thousand loads cost one job, not
twelve thousand.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.dedup import latest_per_key
from shopflow.operators.incremental import merge_upsert, null_safe_on
from shopflow.operators.scd2 import validity_intervals
from shopflow.operators.temporal import point_in_time_join
from shopflow.plans import reporting, staging
from shopflow.plans.reporting import FACT_COLUMNS, FACT_KEY


def products_as_of(raw_products: DataFrame, instant: datetime) -> DataFrame:
    """The product versions in force at ``instant``; products first loaded later are absent.

    The version in force is the product's newest row loaded by ``instant``
    (its successor, if any, was loaded later), so only history up to the
    instant is read: the stamp filter reaches the scan and no window is
    needed.
    """
    known = raw_products.filter(F.col("loaded_at") <= F.lit(instant))
    latest = latest_per_key(
        known.select("product_id", "product_name", "category", "brand", "price", "rating", "loaded_at"),
        ["product_id"],
        ["loaded_at"],
    )
    return latest.select(
        "product_id",
        "product_name",
        F.upper("category").alias("product_category"),
        F.col("brand").alias("product_brand"),
        "price",
        F.floor("rating").alias("rating"),
        F.col("loaded_at").alias("valid_from"),
    )


def users_as_of(raw_users: DataFrame, instant: datetime) -> DataFrame:
    """Each user's record as known at ``instant``: the user history built from rows loaded by then."""
    known = staging.users_staged(raw_users.filter(F.col("loaded_at") <= F.lit(instant)))
    return known.select(
        "user_id", "first_name", "last_name", "email", "gender", "city", "signup_date", "valid_from"
    )


def product_price_changes(products_staged: DataFrame) -> DataFrame:
    """Each product version beside the previous version's price and its number in the sequence.

    A product has at most one version per load, so its window stays small.
    """
    w = Window.partitionBy("product_id").orderBy("valid_from")
    prev = F.lag("price").over(w)
    return products_staged.select(
        "product_id",
        "valid_from",
        F.row_number().over(w).cast("int").alias("version_no"),
        "price",
        prev.alias("previous_price"),
        (F.col("price") - prev).cast("decimal(11,2)").alias("price_change"),
    )


def items_with_product_version(fact: DataFrame, products_staged: DataFrame) -> DataFrame:
    """Each fact line with the product version in force when the line was loaded."""
    versions = products_staged.select(
        "product_id",
        "valid_from",
        "valid_to",
        F.col("price").alias("list_price"),
        "product_category",
    )
    lines = fact.select("order_id", "order_item_id", "product_id", "item_price", "loaded_at")
    joined = point_in_time_join(
        lines, versions, "product_id", "loaded_at", ["valid_from", "list_price", "product_category"], few_versions=True
    )
    return joined.select(
        "order_id",
        "order_item_id",
        "product_id",
        "item_price",
        F.col("valid_from").alias("version_from"),
        "list_price",
        "product_category",
        (F.col("item_price") - F.col("list_price")).cast("decimal(11,2)").alias("price_gap"),
    )


def users_history_replay(raw_users: DataFrame) -> DataFrame:
    """User history as if every load had been its own incremental run: one version per (user, load)."""
    return staging.users_staged(raw_users, keep="all")


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """One row per (order, load) with the staged tie rule and status, valid until the order's next load."""
    one = latest_per_key(raw_orders.select(*staging.ORDERS_COLUMNS), ["order_id", "loaded_at"], [])
    return validity_intervals(one.withColumn("order_status", F.upper("order_status")), ["order_id"])


def fact_batch_replay(raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """The fact after refreshing every load in arrival order, stale order fields kept.

    Each item takes the order version in force at the item's own newest load.
    """
    items = staging.order_items_staged(raw_items)
    versions = order_versions(raw_orders).select("order_id", "valid_from", "valid_to", "order_date", "order_status")
    joined = point_in_time_join(items, versions, key="order_id", at="loaded_at", payload=["order_date", "order_status"])
    return joined.withColumn("item_total", F.col("item_price") * F.col("quantity")).select(*FACT_COLUMNS)


def fact_status_drift(stale_fact: DataFrame, fresh_fact: DataFrame) -> DataFrame:
    """Fact lines whose order date or status differs from a full rebuild (NULL compared as a value)."""
    s = stale_fact.select(*FACT_KEY, "order_status", "order_date").alias("s")
    f = fresh_fact.select(*FACT_KEY, "order_status", "order_date").alias("f")
    return (
        s.join(f, null_safe_on("s", "f", FACT_KEY))
        .filter(
            ~F.col("s.order_status").eqNullSafe(F.col("f.order_status"))
            | ~F.col("s.order_date").eqNullSafe(F.col("f.order_date"))
        )
        .select(
            F.col("s.order_id").alias("order_id"),
            F.col("s.order_item_id").alias("order_item_id"),
            F.col("s.order_status").alias("stale_status"),
            F.col("f.order_status").alias("fresh_status"),
            F.col("s.order_date").alias("stale_order_date"),
            F.col("f.order_date").alias("fresh_order_date"),
        )
    )


def incrementally_refreshed_fact(raw_items: DataFrame, raw_orders: DataFrame, cut: datetime) -> DataFrame:
    """The fact built up to ``cut`` and then refreshed once incrementally with every later row."""
    upto_items = raw_items.filter(F.col("loaded_at") <= F.lit(cut))
    upto_orders = raw_orders.filter(F.col("loaded_at") <= F.lit(cut))
    target = reporting.order_items_fact(staging.order_items_staged(upto_items), staging.orders_staged(upto_orders))
    delta = reporting.order_items_fact(staging.order_items_staged(raw_items), staging.orders_staged(raw_orders), target)
    return merge_upsert(target, delta, FACT_KEY)
