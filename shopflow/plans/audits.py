"""Audits of the raw feeds: load sizes, copies, conflicts, orphans, late lines, totals.

These answer the questions a data team asks when the staged tables look
wrong: which load brought what, how dirty a feed is, which references point
nowhere.  All are grouped aggregates or anti-joins over whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import utc_date
from shopflow.operators.dedup import latest_per_key
from shopflow.schemas import RAW_KEYS


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_batch_stats(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and load stamp: rows, distinct complete keys, rows with a NULL key part."""
    frames = []
    for name, df in raw.items():
        keys = RAW_KEYS[name]
        key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
        complete = ~_any_null(keys)
        frames.append(
            df.groupBy("loaded_at").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.when(complete, key)).alias("distinct_keys"),
                F.count_if(_any_null(keys)).alias("null_keys"),
            ).select(F.lit(name).alias("table_name"), "loaded_at", "rows", "distinct_keys", "null_keys")
        )
    return _union(frames)


def load_watermarks(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: the latest load stamp, the number of loads and of rows."""
    frames = [
        df.agg(
            F.max("loaded_at").alias("max_loaded_at"),
            F.count_distinct("loaded_at").alias("loads"),
            F.count(F.lit(1)).alias("row_count"),
        ).select(F.lit(name).alias("table_name"), "max_loaded_at", "loads", "row_count")
        for name, df in raw.items()
    ]
    return _union(frames)


def raw_duplicate_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: all rows, distinct rows over every column, and the difference.

    One grouping over all columns gives both counts (NULLs group together).
    """
    frames = []
    for name, df in raw.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            copies.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
            )
        )
    return _union(frames)


def same_stamp_key_conflicts(raw: dict[str, DataFrame]) -> DataFrame:
    """Keys sent more than once in one load with different values (exact copies count once)."""
    frames = []
    for name, df in raw.items():
        keys = RAW_KEYS[name]
        key_2 = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        frames.append(
            df.distinct()
            .groupBy(*keys, "loaded_at")
            .agg(F.count(F.lit(1)).alias("variants"))
            .filter(F.col("variants") >= 2)
            .select(
                F.lit(name).alias("table_name"),
                F.col(keys[0]).alias("key_1"),
                key_2.alias("key_2"),
                "loaded_at",
                "variants",
            )
        )
    return _union(frames)


def status_transition_counts(raw_orders: DataFrame) -> DataFrame:
    """How often an order moves from one status to the next between its successive loads.

    A status is trimmed and upper-cased; NULL is a status of its own.  One row
    is kept per (order, load) with the staged tie rule, so an order's rows
    number at most its loads and the window over an order stays small.
    """
    rows = raw_orders.filter(F.col("order_id").isNotNull()).select(
        "order_id", "user_id", "order_date", "order_status", "total_amount", "loaded_at"
    )
    one = latest_per_key(rows, ["order_id", "loaded_at"], [])
    w = Window.partitionBy("order_id").orderBy("loaded_at")
    status = F.upper(F.trim(F.col("order_status")))
    return (
        one.select("order_id", "loaded_at", status.alias("to_status"))
        .withColumn("from_status", F.lag("to_status").over(w))
        .withColumn("_first", F.row_number().over(w) == 1)
        .filter(~F.col("_first"))
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def duplicate_accounts_by_email(users_staged: DataFrame) -> DataFrame:
    """Email addresses (case and surrounding blanks ignored) held by two or more current users."""
    key = F.lower(F.trim(F.col("email")))
    return (
        users_staged.filter(F.col("valid_to").isNull() & F.col("user_id").isNotNull())
        .select(key.alias("email_key"), "user_id")
        .filter(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
        .distinct()
        .groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("user_count"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
        .filter(F.col("user_count") >= 2)
    )


def orphan_keys_report(
    items_staged: DataFrame,
    orders_staged: DataFrame,
    fact: DataFrame,
    raw_products: DataFrame,
    raw_users: DataFrame,
) -> DataFrame:
    """Counts of references that point nowhere across the four feeds."""
    def count(df: DataFrame, issue: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(issue).alias("issue"), "row_count")

    orders = orders_staged.select("order_id").filter(F.col("order_id").isNotNull())
    products = raw_products.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    users = raw_users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    buyer = orders_staged.select("order_id", F.col("user_id").alias("_order_user"))
    mismatch = fact.filter(F.col("user_id").isNotNull()).join(buyer, "order_id").filter(
        F.col("_order_user").isNotNull() & (F.col("_order_user") != F.col("user_id"))
    )
    return _union(
        [
            count(items_staged.filter(F.col("order_id").isNotNull()).join(orders, "order_id", "left_anti"),
                  "item_without_order"),
            count(items_staged.filter(F.col("product_id").isNotNull()).join(products, "product_id", "left_anti"),
                  "item_without_product"),
            count(orders_staged.filter(F.col("user_id").isNotNull()).join(users, "user_id", "left_anti"),
                  "order_without_user"),
            count(mismatch, "item_user_mismatch"),
        ]
    )


def late_arriving_items(raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Order lines first loaded before their order header, or whose header never arrived."""
    items = (
        raw_items.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "order_item_id")
        .agg(F.min("loaded_at").alias("item_loaded_at"))
    )
    headers = (
        raw_orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("loaded_at").alias("order_loaded_at"))
    )
    wait = F.floor((F.unix_micros("order_loaded_at") - F.unix_micros("item_loaded_at")) / 60_000_000)
    return (
        items.join(headers, "order_id", "left")
        .filter(F.col("order_loaded_at").isNull() | (F.col("order_loaded_at") > F.col("item_loaded_at")))
        .select("order_id", "order_item_id", "item_loaded_at", "order_loaded_at", wait.cast("bigint").alias("wait_minutes"))
    )


def order_total_reconciliation(orders_staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Each order header's total beside the sum of its line totals."""
    lines = (
        fact.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("item_total").cast("decimal(38,2)").alias("items_total"))
    )
    diff = (F.col("header_total") - F.col("items_total")).cast("decimal(38,2)")
    return (
        orders_staged.filter(F.col("order_id").isNotNull())
        .select("order_id", F.col("total_amount").alias("header_total"))
        .join(lines, "order_id")
        .select(
            "order_id",
            "header_total",
            "items_total",
            diff.alias("difference"),
            F.coalesce(diff == 0, F.lit(False)).alias("matches"),
        )
    )


def load_latency_by_feed(manifest: DataFrame, load_history: DataFrame) -> DataFrame:
    """Minutes from a file's first notice to its first successful load, per feed and load day (UTC)."""
    loaded = (
        load_history.filter(F.col("status").isin("LOADED", "PARTIALLY_LOADED"))
        .groupBy(F.col("file_name").alias("object_id"))
        .agg(F.min("last_load_time").alias("first_loaded"))
    )
    minutes = (F.unix_micros("first_loaded") - F.unix_micros("first_published")) / 60_000_000
    return (
        manifest.join(loaded, "object_id")
        .withColumn("latency_minutes", minutes)
        .groupBy("feed", utc_date("first_loaded").alias("load_day"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.avg("latency_minutes").alias("avg_latency_minutes"),
            F.max("latency_minutes").alias("max_latency_minutes"),
        )
    )


def product_version_churn(products_staged: DataFrame) -> DataFrame:
    """Per product and month of change: versions, price changes and resends with nothing changed.

    A product has at most one version per load, so the window over its
    versions stays small however often it sells.
    """
    w = Window.partitionBy("product_id").orderBy("valid_from")
    attrs = ["product_name", "product_category", "product_brand", "price", "rating"]
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in attrs])
    price_changed = ~F.col("price").eqNullSafe(F.lag("price").over(w))
    return (
        products_staged.select(
            "product_id",
            F.trunc(utc_date("valid_from"), "month").alias("month"),
            (has_prev & price_changed).alias("_price_change"),
            (has_prev & same).alias("_resend"),
        )
        .groupBy("month", "product_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if("_price_change").alias("price_changes"),
            F.count_if("_resend").alias("unchanged_resends"),
        )
    )
