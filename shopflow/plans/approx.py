"""Approximate aggregates: sketches that merge on the map side and never hold a group whole.

``hll_sketch_agg`` keeps a HyperLogLog sketch per group, exact and tiny while the group is small, and
``percentile_approx`` a quantile summary; both are combined partially before
the shuffle, so a tier or a day with most of the rows costs one sketch per
map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import month_start

# Base-2 logarithm of the buckets of a full distinct-count sketch; the standard error is below 1 %.
DISTINCT_LOG_BUCKETS = 14
# Accuracy of the quantile summaries (relative rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def _distinct(column: str, log_buckets: int) -> Column:
    """Estimated distinct non-NULL values; 0 for a group without any."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, log_buckets)), F.lit(0)).cast("double")


def approx_distinct_buyers_per_product(fact: DataFrame, log_buckets: int = DISTINCT_LOG_BUCKETS) -> DataFrame:
    """Estimated distinct buyers per product and order month."""
    return (
        fact.filter(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_id", month_start("order_date").alias("month"))
        .agg(_distinct("user_id", log_buckets).alias("buyers"))
    )


def approx_daily_active_buyers(orders_staged: DataFrame, log_buckets: int = DISTINCT_LOG_BUCKETS) -> DataFrame:
    """Estimated distinct buyers per order day."""
    return (
        orders_staged.filter(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("day"))
        .agg(_distinct("user_id", log_buckets).alias("buyers"))
    )


def approx_spend_quantiles_by_tier(users_dim: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lifetime spend per tier."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        users_dim.filter(F.col("total_amount").isNotNull())
        .groupBy("tier")
        .agg(q.alias("q"))
        .select(
            "tier",
            F.col("q")[0].cast("decimal(20,2)").alias("p50"),
            F.col("q")[1].cast("decimal(20,2)").alias("p90"),
            F.col("q")[2].cast("decimal(20,2)").alias("p99"),
        )
    )
