"""The declared check suites of the eight built relations (56 checks) and the quality report.

Each suite is a list of :class:`~shopflow.operators.quality.Check`; the
report runs a relation's suite after its load and tags every row with the
relation it checks.  A failed check is reported, never raised, so one report
shows every problem; :func:`blocking_failures` tells a job whether an
error-level failure should hold back downstream tables.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators import quality as q
from shopflow.schemas import GENDER_CODES, ORDER_STATUSES, PRODUCT_CATEGORIES, TIER_SPEND_BOUNDS, TIERS


def _distinct_other_values(col: str, allowed: list) -> q.Check:
    return q.Check(
        f"values:{col}",
        failures=q.count_groups(
            lambda df: df.select(col).filter(F.col(col).isNotNull() & ~F.col(col).isin(allowed)).distinct()
        ),
    )


def _unique_current(col: str) -> q.Check:
    return q.Check(
        f"unique_current:{col}",
        failures=q.count_groups(lambda df: q.check_unique(df, col, where=F.col("is_current"))),
    )


def _min_at_least_zero(col: str) -> q.Check:
    return q.Check(f"min0:{col}", failures=q.flag(lambda df: q.check_min_between(df, col, lo=0)))


def _parent(col: str, parent: DataFrame, field: str) -> q.Check:
    return q.Check(
        f"parent:{col}",
        failures=q.count_groups(lambda df: q.check_relationships(df, col, parent, field)),
    )


def orders_staged_checks() -> list[q.Check]:
    status = F.col("order_status")
    return [
        q.Check("not_null:order_id", q.is_null("order_id")),
        q.Check("not_null:loaded_at", q.is_null("loaded_at")),
        q.Check("unique:order_id", failures=q.count_groups(lambda df: q.check_unique(df, "order_id"))),
        q.Check("in_set:order_status", q.not_in_set("order_status", ORDER_STATUSES)),
        q.Check("regex:order_status", q.no_regex_match("order_status", "^[A-Z_]+$")),
        q.Check(
            "min0:total_amount",
            F.coalesce(status.isNotNull() & (status != "CANCELLED"), F.lit(False)) & q.outside("total_amount", lo=0),
        ),
    ]


def products_staged_checks() -> list[q.Check]:
    return [
        q.Check("not_null:product_id", q.is_null("product_id")),
        q.Check("not_null:product_category", q.is_null("product_category")),
        q.Check("not_null:rating", q.is_null("rating")),
        q.Check("not_null:valid_from", q.is_null("valid_from")),
        q.Check("not_null:is_current", q.is_null("is_current")),
        _unique_current("product_id"),
        q.Check(
            "after:valid_to",
            F.col("valid_to").isNotNull() & q.pair_not_greater("valid_to", "valid_from"),
        ),
        q.Check("in_set:product_category", q.not_in_set("product_category", PRODUCT_CATEGORIES)),
        q.Check("positive:price", F.col("product_id").isNotNull() & q.outside("price", lo=0, strictly=True)),
        q.Check("range:rating", q.outside("rating", 0, 5)),
        q.Check(
            "type:rating",
            failures=lambda df: df.sparkSession.range(1).select(
                F.lit(0 if q.is_of_type(df, "rating", "number") else 1).cast("bigint").alias("failures")
            ),
        ),
        _distinct_other_values("is_current", [True, False]),
    ]


def users_staged_checks() -> list[q.Check]:
    return [
        q.Check("not_null:user_id", q.is_null("user_id")),
        q.Check("not_null:first_name", q.is_null("first_name")),
        q.Check("not_null:last_name", q.is_null("last_name")),
        q.Check("not_null:valid_from", q.is_null("valid_from")),
        q.Check("not_null:is_current", q.is_null("is_current")),
        _unique_current("user_id"),
        q.Check("min_length:first_name", q.length_outside("first_name", lo=1)),
        q.Check("in_set:gender", q.not_in_set("gender", GENDER_CODES)),
        _distinct_other_values("is_current", [True, False]),
    ]


def order_items_fact_checks(orders_staged: DataFrame) -> list[q.Check]:
    return [
        q.Check("not_null:order_item_id", q.is_null("order_item_id")),
        q.Check("not_null:order_id", q.is_null("order_id")),
        q.Check(
            "unique:order_id,order_item_id",
            failures=q.count_groups(lambda df: q.check_compound_unique(df, ["order_id", "order_item_id"])),
        ),
        _parent("order_id", orders_staged, "order_id"),
    ]


def products_dim_checks() -> list[q.Check]:
    return [
        q.Check("not_null:product_hash_id", q.is_null("product_hash_id")),
        q.Check("not_null:product_id", q.is_null("product_id")),
        q.Check("not_null:valid_from", q.is_null("valid_from")),
        q.Check("unique:product_hash_id", failures=q.count_groups(lambda df: q.check_unique(df, "product_hash_id"))),
    ]


def users_dim_checks() -> list[q.Check]:
    checks = [
        q.Check("not_null:user_id", q.is_null("user_id")),
        q.Check("unique:user_id", failures=q.count_groups(lambda df: q.check_unique(df, "user_id"))),
        q.Check("in_set:tier", q.not_in_set("tier", TIERS)),
        _min_at_least_zero("total_amount"),
    ]
    for tier, (lo, hi) in TIER_SPEND_BOUNDS.items():
        checks.append(q.Check(f"tier:{tier}", (F.col("tier") == tier) & q.outside("total_amount", lo, hi)))
    return checks


def time_between_orders_checks(users_dim: DataFrame) -> list[q.Check]:
    gap = F.col("days_between_orders")
    return [
        q.Check("not_null:user_id", q.is_null("user_id")),
        q.Check("not_null:order_id", q.is_null("order_id")),
        q.Check("unique:order_id", failures=q.count_groups(lambda df: q.check_unique(df, "order_id"))),
        _parent("user_id", users_dim, "user_id"),
        _min_at_least_zero("days_between_orders"),
        q.Check("gap_set:days_between_orders", F.col("next_order_date").isNotNull() & gap.isNull()),
        q.Check("next_set:next_order_date", F.coalesce(gap > 0, F.lit(False)) & F.col("next_order_date").isNull()),
    ]


def top_users_items_checks(products_dim: DataFrame) -> list[q.Check]:
    return [
        q.Check("not_null:user_id", q.is_null("user_id")),
        q.Check("not_null:order_id", q.is_null("order_id")),
        q.Check("not_null:ranked", q.is_null("ranked")),
        q.Check("range:ranked", q.outside("ranked", 1, 5)),
        _distinct_other_values("tier", TIERS),
        _parent("product_id", products_dim, "product_id"),
    ]


def value_by_tier_violations(users_dim: DataFrame) -> DataFrame:
    """The project's parameterised tier check, run for the four tiers and unioned."""
    runs = [
        q.check_value_by_tier(users_dim, "total_amount", "tier", tier, lo, hi)
        for tier, (lo, hi) in TIER_SPEND_BOUNDS.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), runs)


def suites(wh, names: Collection[str] | None = None) -> dict[str, tuple[DataFrame, list[q.Check]]]:
    """The relations of a warehouse (all, or those named) with their declared checks, in load order."""
    declared = {
        "orders_staged": orders_staged_checks,
        "products_staged": products_staged_checks,
        "users_staged": users_staged_checks,
        "order_items_fact": lambda: order_items_fact_checks(wh.orders_staged),
        "products_dim": products_dim_checks,
        "users_dim": users_dim_checks,
        "time_between_orders_per_user": lambda: time_between_orders_checks(wh.users_dim),
        "top_users_items_by_tier": lambda: top_users_items_checks(wh.products_dim),
    }
    return {name: (getattr(wh, name), checks()) for name, checks in declared.items() if names is None or name in names}


def quality_report(relations: dict[str, tuple[DataFrame, list[q.Check]]]) -> DataFrame:
    """``(table_name, check, failures, passed, severity)`` for every check of every relation."""
    frames = [
        q.run_checks(df, checks).select(F.lit(name).alias("table_name"), "*")
        for name, (df, checks) in relations.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def blocking_failures(report: DataFrame) -> int:
    """Number of failed error-level checks; a job holds back downstream tables when it is above 0."""
    return report.filter(~F.col("passed") & (F.col("severity") == "error")).count()
