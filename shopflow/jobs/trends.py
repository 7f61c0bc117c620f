"""Jobs for the reports over time, each over a folder of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans import trends
from shopflow.plans.warehouse import Warehouse


def order_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """When each order reached each status, and how long shipping and completion took."""
    return trends.order_milestones(Warehouse(spark, folder).raw("raw_orders"))


def tier_moves_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers that rose, stayed or fell between loyalty tiers in each month."""
    wh = Warehouse(spark, folder)
    return trends.tier_moves_monthly(wh.orders_staged, wh.users_dim)


def monthly_sales_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How the sales of each month changed after it closed."""
    return trends.monthly_sales_restatement(Warehouse(spark, folder).raw("raw_orders"))


def price_period_sales(spark: SparkSession, folder: str) -> DataFrame:
    """What each product sold at every list price it has had."""
    wh = Warehouse(spark, folder)
    return trends.price_period_sales(wh.products_staged, wh.order_items_fact, wh.raw("raw_order_items"))


def product_margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue against list price per month and category."""
    wh = Warehouse(spark, folder)
    return trends.product_margin_by_category(wh.order_items_fact, wh.products_staged)


def basket_size_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and units per order by month and loyalty tier."""
    wh = Warehouse(spark, folder)
    return trends.basket_size_trend(wh.order_items_fact, wh.orders_staged, wh.users_dim)
