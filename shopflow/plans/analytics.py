"""Business marts over the warehouse: tiers, revenue, customer value, cohorts, baskets.

Each mart aggregates the large side down to its grouping key before joining
the small side (current categories, user tiers), so the join never sees raw
line items and a best-selling product or a reseller arrives at the join as a
single pre-summed row per key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import month_start

RFM_AS_OF = date(2026, 4, 1)


def tier_summary(users_dim: DataFrame) -> DataFrame:
    """Users, users with spend, total and average spend per loyalty tier."""
    return users_dim.groupBy("tier").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("total_amount").alias("users_with_spend"),
        F.sum("total_amount").alias("total_spend"),
    ).select(
        "tier",
        "users",
        "users_with_spend",
        "total_spend",
        F.when(F.col("users_with_spend") > 0, F.col("total_spend").cast("double") / F.col("users_with_spend")).alias(
            "avg_spend"
        ),
    )


def category_revenue_monthly(fact: DataFrame, products_staged: DataFrame) -> DataFrame:
    """Revenue, units and lines per calendar month and current product category."""
    by_product = (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"), "product_id")
        .agg(
            F.sum("item_total").alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    categories = products_staged.filter(F.col("is_current")).select("product_id", "product_category")
    return (
        by_product.join(categories, "product_id", "left")
        .groupBy("month", "product_category")
        .agg(
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.sum("units").alias("units"),
            F.sum("lines").alias("lines"),
        )
    )


def user_rfm(users_dim: DataFrame, orders_staged: DataFrame, as_of: date = RFM_AS_OF) -> DataFrame:
    """Recency (days to ``as_of``), frequency (orders) and monetary value per current user."""
    per_user = (
        orders_staged.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("frequency"))
    )
    return users_dim.select("user_id", "total_amount").join(per_user, "user_id", "left").select(
        "user_id",
        "last_order_date",
        F.datediff(F.lit(as_of), F.to_date("last_order_date")).alias("recency_days"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency"),
        F.col("total_amount").alias("monetary"),
    )


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def signup_cohort_retention(users_dim: DataFrame, orders_staged: DataFrame) -> DataFrame:
    """Distinct active buyers per signup-month cohort and months since signup."""
    users = users_dim.filter(F.col("signup_date").isNotNull()).select(
        "user_id", month_start("signup_date").alias("cohort_month")
    )
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        orders_staged.filter(F.col("order_date").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", month_start("order_date").alias("order_month"))
        .distinct()
    )
    offsets = (
        active.join(users.filter(F.col("user_id").isNotNull()), "user_id")
        .withColumn("month_offset", (_month_index("order_month") - _month_index("cohort_month")).cast("int"))
        .filter(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    return offsets.join(sizes, "cohort_month").select("cohort_month", "month_offset", "cohort_size", "active_users")


def basket_product_pairs(fact: DataFrame, min_orders: int = 5, work_folder: str | None = None) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    Only products that are themselves in ``min_orders`` orders can form such
    a pair, so baskets are first pruned to those products.  The pair counts
    are combined on the map side, so a best seller's many pairs are summed
    before they are shuffled.  With ``work_folder`` (a shared folder) the
    distinct baskets are written once and read by every branch of the plan
    instead of being rebuilt from the fact for each.
    """
    baskets = (
        fact.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    if work_folder is not None:
        path = f"{work_folder.rstrip('/')}/baskets"
        baskets.write.mode("overwrite").parquet(path)
        baskets = fact.sparkSession.read.parquet(path)
    frequent = baskets.groupBy("product_id").count().filter(F.col("count") >= min_orders).select("product_id")
    pruned = baskets.join(frequent, "product_id", "left_semi")
    a, b = pruned.alias("a"), pruned.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") < F.col("b.product_id")))
    return (
        pairs.groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )


def top_products_per_tier(fact: DataFrame, users_dim: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most units per buyer tier (ties by product id)."""
    per_user = (
        fact.filter(F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    tiers = users_dim.filter(F.col("user_id").isNotNull()).select("user_id", "tier")
    per_tier = (
        per_user.join(tiers, "user_id", "left")
        .groupBy("tier", "product_id")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
    )
    w = Window.partitionBy("tier").orderBy(F.col("units").desc(), F.col("product_id").asc())
    return (
        per_tier.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= k)
        .select("tier", "position", "product_id", "units")
    )


def order_gap_stats_by_tier(time_between: DataFrame, users_dim: DataFrame) -> DataFrame:
    """Number of gaps, mean and longest gap in days and the share of same-day reorders per tier."""
    gaps = time_between.filter(F.col("next_order_date").isNotNull() & F.col("days_between_orders").isNotNull())
    per_user = gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.sum("days_between_orders").alias("days"),
        F.max("days_between_orders").alias("max_days"),
        F.count_if(F.col("days_between_orders") == 0).alias("same_day"),
    )
    tiers = users_dim.filter(F.col("user_id").isNotNull()).select("user_id", "tier")
    return (
        per_user.join(tiers, "user_id", "left")
        .groupBy("tier")
        .agg(
            F.sum("gaps").alias("gaps"),
            F.sum("days").alias("days"),
            F.max("max_days").alias("max_days"),
            F.sum("same_day").alias("same_day"),
        )
        .select(
            "tier",
            F.col("gaps").cast("bigint").alias("gaps"),
            (F.col("days").cast("double") / F.col("gaps")).alias("avg_days"),
            F.col("max_days").cast("int").alias("max_days"),
            (F.col("same_day").cast("double") / F.col("gaps")).alias("same_day_share"),
        )
    )



def repeat_purchase_rate_by_tier(users_dim: DataFrame, orders_staged: DataFrame, window_days: int = 30) -> DataFrame:
    """Share of each tier's buyers who placed a second order within ``window_days`` of their first.

    A buyer is a user with at least one dated order; buyers unknown to the
    user dimension form a NULL tier.  The first order date per buyer is an
    aggregate, joined back to the buyer's orders (one row per buyer on the
    small side), so no buyer's orders are gathered into one group.
    """
    dated = orders_staged.filter(F.col("user_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "user_id", "order_date"
    )
    first = dated.groupBy("user_id").agg(F.min("order_date").alias("first_order"))
    in_window = (
        dated.join(first, "user_id")
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("order_date") <= F.col("first_order") + F.expr(f"INTERVAL {int(window_days)} DAYS")).alias(
                "early_orders"
            )
        )
    )
    tiers = users_dim.filter(F.col("user_id").isNotNull()).select("user_id", "tier")
    return (
        in_window.join(tiers, "user_id", "left")
        .groupBy("tier")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("early_orders") >= 2).alias("repeat_buyers"))
        .select("tier", "buyers", "repeat_buyers", (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_rate"))
    )
