"""Mart layer: time between a user's orders, and what the top spenders of each tier bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import days_between
from shopflow.operators.sequence import next_value, day_chunk

TOP_K = 5


def order_summary(fact: DataFrame) -> DataFrame:
    """Per (user, order): the number of lines (not units) and the latest order date."""
    return fact.groupBy("user_id", "order_id").agg(
        F.count(F.lit(1)).alias("orders_items_count"),
        F.max("order_date").alias("order_date"),
    )


def time_between_orders_per_user(fact: DataFrame) -> DataFrame:
    """For each user's order with items: line count, next order date and calendar days until it.

    Orders of a user are ordered by date (NULL last), ties by order id; the
    last order's gap is 0 and an undated order's gap is NULL.  The next-order
    lookup works on (user, order day) chunks, so a user with a huge share of
    all orders is spread over many tasks.
    """
    with_next = next_value(
        order_summary(fact),
        groups=["user_id"],
        order=[("order_date", True), ("order_id", True)],
        value="order_date",
        out="next_order_date",
        chunk=day_chunk("order_date"),
    )
    return with_next.select(
        "user_id",
        "order_id",
        "orders_items_count",
        "order_date",
        "next_order_date",
        days_between("order_date", F.coalesce(F.col("next_order_date"), F.col("order_date"))).alias(
            "days_between_orders"
        ),
    )


def sort_orders(gaps: DataFrame) -> DataFrame:
    """The mart in its reading order: by order, then date, NULL last."""
    return gaps.orderBy(F.col("order_id").asc_nulls_last(), F.col("order_date").asc_nulls_last())


def rank_in_tier(pairs_with_spend: DataFrame, k: int = TOP_K) -> DataFrame:
    """Dense rank by descending spend within each tier (NULL spend first), keeping ranks up to ``k``.

    The rank filter is planned as a window group limit, so each map task
    forwards only its own top ``k`` distinct spends per tier before the
    shuffle; a tier holding most users costs no more than a small one.
    """
    w = Window.partitionBy("tier").orderBy(F.col("total_amount").desc_nulls_first())
    return pairs_with_spend.withColumn("ranked", F.dense_rank().over(w).cast("int")).filter(F.col("ranked") <= k)


def top_users_items_by_tier(fact: DataFrame, users_dim: DataFrame, k: int = TOP_K) -> DataFrame:
    """Every line item of the orders of the ``k`` highest distinct spends in each tier.

    Only users with items are ranked; users unknown to the dimension form a
    NULL tier.  Ranking happens on one row per distinct spend in a tier, so it
    never sees more rows than there are distinct spends, and the winners -- at
    most ``k`` spends for each of the four tiers and the NULL tier -- are
    broadcast to pick the buyers, whose orders are then expanded to items.
    """
    pairs = fact.select("user_id", "order_id").distinct()
    dim = users_dim.filter(F.col("user_id").isNotNull()).select("user_id", "tier", "total_amount")
    buyers = pairs.select("user_id").distinct().join(dim, "user_id", "left")
    winners = rank_in_tier(buyers.select("tier", "total_amount").distinct(), k)
    top_buyers = buyers.alias("b").join(
        F.broadcast(winners).alias("w"),
        F.col("b.tier").eqNullSafe(F.col("w.tier")) & F.col("b.total_amount").eqNullSafe(F.col("w.total_amount")),
        "inner",
    ).select("b.user_id", "b.tier", "b.total_amount", "w.ranked")
    top_pairs = pairs.alias("p").join(top_buyers.alias("t"), F.col("p.user_id").eqNullSafe(F.col("t.user_id"))).select(
        "p.user_id", "p.order_id", "t.tier", "t.total_amount", "t.ranked"
    )
    lines = fact.select("order_id", "product_id").filter(F.col("order_id").isNotNull())
    return top_pairs.join(lines, "order_id", "inner").select(
        "user_id", "order_id", "tier", "total_amount", "ranked", "product_id"
    )
