"""Jobs auditing the raw feeds, each over a folder of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans import audits
from shopflow.plans.warehouse import Warehouse
from shopflow.schemas import RAW_SCHEMAS
from shopflow.sources.notices import file_manifest


def _raw(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.raw(name) for name in RAW_SCHEMAS}


def load_batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size and key spread of every load batch of every raw feed."""
    return audits.load_batch_stats(_raw(Warehouse(spark, folder)))


def load_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """High-water mark, number of loads and rows of each raw table."""
    return audits.load_watermarks(_raw(Warehouse(spark, folder)))


def raw_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw rows are exact copies of another row, per feed."""
    return audits.raw_duplicate_rows(_raw(Warehouse(spark, folder)))


def same_stamp_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys sent more than once in one load with different values."""
    return audits.same_stamp_key_conflicts(_raw(Warehouse(spark, folder)))


def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How orders move between statuses across their successive loads."""
    return audits.status_transition_counts(Warehouse(spark, folder).raw("raw_orders"))


def duplicate_accounts_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """Current users sharing one email address, case and surrounding blanks ignored."""
    return audits.duplicate_accounts_by_email(Warehouse(spark, folder).users_staged)


def orphan_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of references that point nowhere across the four feeds."""
    wh = Warehouse(spark, folder)
    return audits.orphan_keys_report(
        wh.order_items_staged, wh.orders_staged, wh.order_items_fact, wh.raw("raw_products"), wh.raw("raw_users")
    )


def late_arriving_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines loaded before their order header, or whose header never arrived."""
    wh = Warehouse(spark, folder)
    return audits.late_arriving_items(wh.raw("raw_order_items"), wh.raw("raw_orders"))


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each order header's total beside the sum of its line totals."""
    wh = Warehouse(spark, folder)
    return audits.order_total_reconciliation(wh.orders_staged, wh.order_items_fact)


def load_latency_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes from first notice to first successful load, per feed and load day."""
    wh = Warehouse(spark, folder)
    return audits.load_latency_by_feed(file_manifest(wh.table("file_notices")), wh.table("load_history"))


def product_version_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Versions, price changes and unchanged resends per product and month."""
    return audits.product_version_churn(Warehouse(spark, folder).products_staged)
