"""Jobs running the declared data checks over a full build of the warehouse.

The relations a report checks are persisted once, in dependency order, and
every check reads them from the cache; without that, column pruning gives
each check its own copy of the plan and the fact would be rebuilt from the
raw feeds once per check.  The small report is written to the run folder
before the cache is released.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.quality import run_checks
from shopflow.plans import checks, quarantine
from shopflow.plans.warehouse import Warehouse
from shopflow.session import run_folder

# Relations each suite reads: the checked one and the parents its key checks look up.
SUITE_INPUTS = {
    "orders_staged": ["orders_staged"],
    "products_staged": ["products_staged"],
    "users_staged": ["users_staged"],
    "order_items_fact": ["orders_staged", "order_items_fact"],
    "products_dim": ["products_dim"],
    "users_dim": ["users_dim"],
    "time_between_orders_per_user": ["users_dim", "time_between_orders_per_user"],
    "top_users_items_by_tier": ["products_dim", "top_users_items_by_tier"],
}


def _report(spark: SparkSession, wh: Warehouse, names: list[str], build: Callable[[], DataFrame], job: str) -> DataFrame:
    wh.persist(names)
    path = run_folder(spark, job) + "/report"
    try:
        build().write.mode("overwrite").parquet(path)
    finally:
        wh.unpersist()
    return spark.read.parquet(path)


def _suite(spark: SparkSession, folder: str, name: str) -> DataFrame:
    wh = Warehouse(spark, folder)

    def build() -> DataFrame:
        df, suite = checks.suites(wh)[name]
        return run_checks(df, suite)

    report = _report(spark, wh, SUITE_INPUTS[name], build, f"checks_{name}")
    return report.select("check", "failures", "passed")


def checks_orders_staged(spark: SparkSession, folder: str) -> DataFrame:
    """The six declared checks of the order table with their failure counts."""
    return _suite(spark, folder, "orders_staged")


def checks_products_staged(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve declared checks of product history."""
    return _suite(spark, folder, "products_staged")


def checks_users_staged(spark: SparkSession, folder: str) -> DataFrame:
    """The nine declared checks of user history."""
    return _suite(spark, folder, "users_staged")


def checks_order_items_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The four declared checks of the order-line fact."""
    return _suite(spark, folder, "order_items_fact")


def checks_products_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The four declared checks of the product dimension."""
    return _suite(spark, folder, "products_dim")


def checks_users_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The eight declared checks of the user dimension, spend bounds per tier included."""
    return _suite(spark, folder, "users_dim")


def checks_time_between_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The seven declared checks of the time-between-orders mart."""
    return _suite(spark, folder, "time_between_orders_per_user")


def checks_top_users_items(spark: SparkSession, folder: str) -> DataFrame:
    """The six declared checks of the top-spenders mart."""
    return _suite(spark, folder, "top_users_items_by_tier")


def check_value_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose spend lies outside their tier's bounds, for the four tiers."""
    return checks.value_by_tier_violations(Warehouse(spark, folder).users_dim)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 56 declared checks over the eight relations in one report."""
    wh = Warehouse(spark, folder)
    report = _report(spark, wh, list(SUITE_INPUTS), lambda: checks.quality_report(checks.suites(wh)), "quality_report")
    return report.select("table_name", "check", "failures", "passed")


def quarantine_failed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean copies of the staged tables and the fact, and a quarantine of failing rows, which is returned."""
    return quarantine.quarantine_failed_rows(Warehouse(spark, folder), run_folder(spark, "quarantine_failed_rows"))
