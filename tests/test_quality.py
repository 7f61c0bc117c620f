"""Every check passes clean rows and counts planted violations."""

from __future__ import annotations

import pytest

from rows import dec, orders, ts, users
from shopflow.operators import quality as q
from shopflow.plans import checks, reporting, staging


def _counts(df, suite):
    return {r.check: r.failures for r in q.run_checks(df, suite).collect()}


def test_orders_checks_clean_and_dirty(spark):
    clean = staging.orders_staged(orders(spark, [
        {"order_id": "1", "order_status": "shipped", "total_amount": dec(5), "loaded_at": ts("2026-01-01 10:00")},
        {"order_id": "2", "order_status": "CANCELLED", "total_amount": dec(-5), "loaded_at": ts("2026-01-01 10:00")},
    ]))
    assert set(_counts(clean, checks.orders_staged_checks()).values()) == {0}
    dirty = staging.orders_staged(orders(spark, [
        {"order_id": None, "order_status": "shipped ", "total_amount": dec(-1), "loaded_at": ts("2026-01-01 10:00")},
        {"order_id": "3", "order_status": None, "total_amount": dec(-1), "loaded_at": ts("2026-01-01 10:00")},
        {"order_id": "4", "order_status": "Pending", "loaded_at": ts("2026-01-01 10:00")},
    ]))
    got = _counts(dirty, checks.orders_staged_checks())
    assert got == {"not_null:order_id": 1, "not_null:loaded_at": 0, "unique:order_id": 0,
                   "in_set:order_status": 3, "regex:order_status": 1, "min0:total_amount": 1}


def test_users_dim_tier_bounds(spark):
    hist = staging.users_staged(users(spark, [
        {"user_id": f"U{i}", "name": "A B", "loaded_at": ts("2026-01-01 10:00")} for i in range(3)
    ]))
    o = staging.orders_staged(orders(spark, [
        {"order_id": f"O{i}", "user_id": f"U{i}", "total_amount": dec(a), "loaded_at": ts("2026-01-01 10:00")}
        for i, a in enumerate(["0.50", "199.99", "499.99"])
    ]))
    dim = reporting.users_dim(hist, o)
    assert {(r.user_id, r.tier) for r in dim.collect()} == {("U0", "BRONZE"), ("U1", "BRONZE"), ("U2", "SILVER")}
    got = _counts(dim, checks.users_dim_checks())
    assert got["tier:BRONZE"] == 1 and got["tier:SILVER"] == 0
    assert [tuple(r) for r in checks.value_by_tier_violations(dim).collect()] == [("BRONZE", dec("0.50"))]


def test_value_by_tier_needs_a_bound(spark):
    with pytest.raises(ValueError):
        q.check_value_by_tier(spark.range(1), "id", "id", "x")


def test_regex_check_wants_a_whole_match(spark):
    df = spark.createDataFrame([("SHIPPED",), ("SHIPPED\n",), ("shipped",), (None,)], "s string")
    assert q.check_regex(df, "s", "^[A-Z_]+$").count() == 2


def test_quality_report_has_all_declared_checks(spark, sf0001):
    from shopflow.jobs import checks as jobs

    report = jobs.quality_report(spark, sf0001)
    rows = report.collect()
    assert len(rows) == 56
    assert len({(r.table_name, r.check) for r in rows}) == 56
