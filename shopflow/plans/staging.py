"""Staged tables: keyed orders and items, and type-2 product and user history.

Each model has a full build (``target=None``) and an incremental run that
returns only the delta of rows loaded strictly after the target's
high-water mark; :func:`shopflow.operators.incremental.merge_upsert` (or a
table format's MERGE) then applies the delta.  Keeping the two steps apart
lets a job inspect or check a delta before it is applied.

``partitions`` fixes how many partitions a model's rows are dealt out to by key,
for a job that writes them as they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import first_name, floor_rating, last_name, normalize_upper, recode_gender
from shopflow.operators.dedup import latest_per_key
from shopflow.operators.incremental import high_water_mark, incremental_filter
from shopflow.operators.scd2 import scd2_delta

ORDERS_KEY = ["order_id"]
ITEMS_KEY = ["order_item_id", "order_id"]
PRODUCTS_KEY = ["product_id"]
USERS_KEY = ["user_id"]

ORDERS_COLUMNS = ["order_id", "user_id", "order_date", "order_status", "total_amount", "loaded_at"]
ITEMS_COLUMNS = ["order_item_id", "order_id", "product_id", "user_id", "quantity", "item_price", "loaded_at"]
PRODUCTS_COLUMNS = [
    "product_id",
    "product_name",
    "product_category",
    "product_brand",
    "price",
    "rating",
    "loaded_at",
    "valid_from",
    "valid_to",
    "is_current",
]
USERS_COLUMNS = [
    "user_id",
    "first_name",
    "last_name",
    "email",
    "gender",
    "city",
    "signup_date",
    "loaded_at",
    "valid_from",
    "valid_to",
    "is_current",
]


def _new_rows(raw: DataFrame, target: DataFrame | None) -> DataFrame:
    mark = None if target is None else high_water_mark(target)
    return incremental_filter(raw, mark)


def orders_staged(raw_orders: DataFrame, target: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Latest row per order with the status upper-cased (untrimmed; unknown statuses kept).

    Ties at one load go to the greatest remaining columns, NULL lowest.
    With a target, only rows loaded after its mark are considered and the
    result is the delta to upsert on ``order_id``.
    """
    rows = _new_rows(raw_orders, target)
    latest = latest_per_key(rows.select(*ORDERS_COLUMNS), ORDERS_KEY, ["loaded_at"], partitions=partitions)
    return latest.withColumn("order_status", normalize_upper("order_status")).select(*ORDERS_COLUMNS)


def order_items_staged(raw_items: DataFrame, target: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Latest row per (order_item_id, order_id), without the raw item total.

    The tie rule still compares the raw total, as it is part of the raw row.
    """
    rows = _new_rows(raw_items, target)
    cols = ITEMS_COLUMNS[:-1] + ["item_total", "loaded_at"]
    latest = latest_per_key(rows.select(*cols), ITEMS_KEY, ["loaded_at"], together=["order_id"], partitions=partitions)
    return latest.select(*ITEMS_COLUMNS)


def _normalise_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        "product_id",
        "product_name",
        normalize_upper("category").alias("product_category"),
        F.col("brand").alias("product_brand"),
        "price",
        floor_rating("rating").alias("rating"),
        "loaded_at",
    )


def products_staged(raw_products: DataFrame, target: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Product history: every loaded version (one per product and stamp) with its validity interval.

    Conflicting rows of one load resolve by their raw columns before the
    category is upper-cased and the rating floored.  With a target the
    result is the delta to merge on (product_id, valid_from): the new versions
    plus the re-closed former current versions of touched products.
    """
    rows = _new_rows(raw_products, target)
    raw_cols = ["product_id", "product_name", "category", "brand", "price", "rating", "loaded_at"]
    one = latest_per_key(rows.select(*raw_cols), ["product_id", "loaded_at"], [], together=["product_id"], partitions=partitions)
    delta = scd2_delta(_normalise_products(one), target, PRODUCTS_KEY)
    return delta.select(*PRODUCTS_COLUMNS)


def _normalise_users(raw: DataFrame) -> DataFrame:
    return raw.select(
        "user_id",
        first_name("name").alias("first_name"),
        last_name("name").alias("last_name"),
        "email",
        recode_gender("gender").alias("gender"),
        "city",
        "signup_date",
        "loaded_at",
    )


def user_versions(raw_users: DataFrame) -> DataFrame:
    """One normalised row per (user, load stamp), the version a refresh of that load would add."""
    raw_cols = ["user_id", "name", "email", "gender", "city", "signup_date", "loaded_at"]
    return _normalise_users(latest_per_key(raw_users.select(*raw_cols), ["user_id", "loaded_at"], []))


def users_staged(
    raw_users: DataFrame, target: DataFrame | None = None, keep: str = "latest", partitions: int | None = None
) -> DataFrame:
    """User history: the newest new row per user, with split name and recoded gender.

    A full build yields one open version per user.  With a target the result
    is the delta to merge on (user_id, valid_from): each touched user's newest
    new row plus its former current row, now closed.  ``keep="all"`` keeps
    every load's row instead, as when each load is refreshed on its own.
    """
    rows = _new_rows(raw_users, target)
    raw_cols = ["user_id", "name", "email", "gender", "city", "signup_date", "loaded_at"]
    rows = rows.select(*raw_cols)
    if keep == "latest":
        one = latest_per_key(rows, USERS_KEY, ["loaded_at"], partitions=partitions)
        if target is None:
            # One row per user: every version is open, no window needed.
            return _normalise_users(one).select(
                *USERS_COLUMNS[:8],
                F.col("loaded_at").alias("valid_from"),
                F.lit(None).cast("timestamp").alias("valid_to"),
                F.lit(True).alias("is_current"),
            )
    else:
        one = latest_per_key(rows, ["user_id", "loaded_at"], [], together=USERS_KEY, partitions=partitions)
    delta = scd2_delta(_normalise_users(one), target, USERS_KEY)
    return delta.select(*USERS_COLUMNS)
