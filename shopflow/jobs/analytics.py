"""Jobs for the business marts, each over a folder of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans import analytics
from shopflow.plans.warehouse import Warehouse
from shopflow.session import run_folder


def tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Users and lifetime spend per loyalty tier."""
    return analytics.tier_summary(Warehouse(spark, folder).users_dim)


def category_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and lines per calendar month and current product category."""
    wh = Warehouse(spark, folder)
    return analytics.category_revenue_monthly(wh.order_items_fact, wh.products_staged)


def user_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per current user."""
    wh = Warehouse(spark, folder)
    return analytics.user_rfm(wh.users_dim, wh.orders_staged)


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active buyers per signup-month cohort and month since signup."""
    wh = Warehouse(spark, folder)
    return analytics.signup_cohort_retention(wh.users_dim, wh.orders_staged)


def basket_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together in at least five orders."""
    work = run_folder(spark, "basket_product_pairs")
    return analytics.basket_product_pairs(Warehouse(spark, folder).order_items_fact, work_folder=work)


def top_products_per_tier(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with most units bought by each loyalty tier."""
    wh = Warehouse(spark, folder)
    return analytics.top_products_per_tier(wh.order_items_fact, wh.users_dim)


def order_gap_stats_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """How long users of each tier wait between orders."""
    wh = Warehouse(spark, folder)
    return analytics.order_gap_stats_by_tier(wh.time_between_orders_per_user, wh.users_dim)


def repeat_purchase_rate_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each tier's buyers who ordered again within 30 days of their first order."""
    wh = Warehouse(spark, folder)
    return analytics.repeat_purchase_rate_by_tier(wh.users_dim, wh.orders_staged)
