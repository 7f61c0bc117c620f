"""Rows that fail checks are named with their reasons, and the rest is kept clean."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from rows import dec, items, orders, products, ts, users
from shopflow.plans import checks, quarantine
from shopflow.plans.warehouse import Warehouse


def test_planted_faults_name_their_checks(spark):
    at = ts("2026-01-01 00:00")
    raw = {
        "raw_orders": orders(spark, [
            {"order_id": "O1", "order_status": "SHIPPED", "total_amount": dec(1), "loaded_at": at},
            {"order_id": "O2", "order_status": "on hold", "total_amount": dec(-1), "loaded_at": at},
            {"order_id": None, "order_status": None, "loaded_at": at},
        ]),
        "raw_products": products(spark, [{"product_id": "P1", "category": "Toys", "price": dec(0), "rating": dec(9), "loaded_at": at}]),
        "raw_users": users(spark, [{"user_id": "U1", "name": "Ann Lee", "loaded_at": at}, {"user_id": "U2", "loaded_at": at}]),
        "raw_order_items": items(spark, [{"order_item_id": "I1", "order_id": o, "loaded_at": at} for o in ("O1", "O9", None)]),
    }
    found = quarantine.quarantine_failed_rows(Warehouse(spark, raw=raw), tempfile.mkdtemp()).collect()
    assert {(r.table_name, r.key_1, r.key_2): r.failed_checks for r in found} == {
        ("orders_staged", "O2", None): ["in_set:order_status", "min0:total_amount", "regex:order_status"],
        ("orders_staged", None, None): ["in_set:order_status", "not_null:order_id"],
        ("products_staged", "P1", None): ["positive:price", "range:rating"],
        ("users_staged", "U2", None): ["not_null:first_name", "not_null:last_name"],
        ("order_items_fact", "O9", "I1"): ["parent:order_id"],
        ("order_items_fact", None, "I1"): ["not_null:order_id"],
    }


def test_quarantine_agrees_with_the_quality_report(spark, odd):
    wh = Warehouse(spark, odd)
    root = tempfile.mkdtemp()
    found = quarantine.quarantine_failed_rows(wh, root).select("table_name", F.explode("failed_checks").alias("check"))
    counted = Counter((r.table_name, r.check) for r in found.collect())
    suites = {name: suite for name, suite in checks.suites(wh).items() if name in quarantine.TABLE_KEYS}
    whole = ("unique", "type:rating", "values:is_current")
    expected = {(r.table_name, r.check): r.failures for r in checks.quality_report(suites).collect() if not r.check.startswith(whole)}
    assert counted == Counter(expected)
    for name in quarantine.TABLE_KEYS:
        clean, failed = (spark.read.parquet(f"{root}/{name}/quarantined={part}").select(*getattr(wh, name).columns) for part in ("false", "true"))
        assert clean.unionByName(failed).exceptAll(getattr(wh, name)).isEmpty()
        assert clean.count() + failed.count() == getattr(wh, name).count()
