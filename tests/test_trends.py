"""Reports over time on small made-up orders, with every expected row written out."""

from __future__ import annotations

from datetime import date

from rows import dec, items, ntz, orders, products, ts, users
from shopflow.plans import trends
from shopflow.plans.warehouse import Warehouse


def _warehouse(spark, **raw):
    makers = {"raw_users": users, "raw_products": products, "raw_orders": orders, "raw_order_items": items}
    return Warehouse(spark, raw={name: make(spark, raw.get(name, [])) for name, make in makers.items()})


def _order(order_id, day, total, loaded="2026-03-31 00:00", status="COMPLETED", user_id="U1"):
    return {"order_id": order_id, "user_id": user_id, "order_date": day and ntz(f"{day} 12:00"), "order_status": status,
            "total_amount": None if total is None else dec(total), "loaded_at": ts(loaded)}


def test_tier_moves_count_idle_months_too(spark):
    wh = _warehouse(
        spark,
        raw_users=[{"user_id": u, "name": "A", "loaded_at": ts("2026-01-01 00:00")} for u in ("U1", "U2", None)],
        raw_orders=[
            _order("O1", "2026-01-05", 150), _order("O2", "2026-04-05", 400), _order("O3", "2026-05-01", -540),
            _order("O4", "2026-02-01", None, user_id="U2"), _order("O5", "2026-01-01", 900, user_id="U9"), _order("O6", None, 900),
        ],
    )
    got = {(str(r.month)[:7], r.from_tier, r.to_tier): r.users for r in trends.tier_moves_monthly(wh.orders_staged, wh.users_dim).collect()}
    assert got == {
        ("2026-01", "NEW MEMBER", "BRONZE"): 1,
        ("2026-02", "BRONZE", "BRONZE"): 1, ("2026-02", "NEW MEMBER", "NEW MEMBER"): 1,
        # No order in March, so it has no rows.
        ("2026-04", "BRONZE", "GOLD"): 1, ("2026-04", "NEW MEMBER", "NEW MEMBER"): 1,
        ("2026-05", "GOLD", "BRONZE"): 1, ("2026-05", "NEW MEMBER", "NEW MEMBER"): 1,
    }


def test_restated_sales_follow_corrections_and_moved_orders(spark):
    raw = orders(spark, [
        _order("O1", "2026-01-05", 100, "2026-01-06 00:00"), _order("O1", "2026-01-05", 80, "2026-02-01 00:00", "returned "),
        _order("O2", "2026-01-07", None, "2026-01-08 00:00"), _order("O2", "2026-02-07", 5, "2026-03-01 00:00"),
        _order("O3", None, 50, "2026-01-08 00:00"),
    ])
    got = {(r.known_month.month, r.order_month.month): tuple(r)[2:] for r in trends.monthly_sales_restatement(raw).collect()}
    assert got == {
        (1, 1): (2, dec("100.00"), None, None),
        (2, 1): (2, dec("80.00"), dec("80.00"), dec("-20.00")),
        (3, 1): (1, dec("80.00"), dec("80.00"), dec("0.00")),
        (3, 2): (1, dec("5.00"), None, None),
    }
    assert trends.monthly_sales_restatement(raw.limit(0)).collect() == []


def test_a_price_that_returns_starts_a_new_period(spark):
    def version(day, price, brand="B"):
        return {"product_id": "P1", "price": price and dec(price), "brand": brand, "loaded_at": ts(f"2026-01-{day} 00:00")}

    def line(order_id, quantity):
        return {"order_item_id": "I1", "order_id": order_id, "product_id": "P1", "quantity": quantity, "item_price": dec(2), "loaded_at": ts("2026-01-31 00:00")}

    wh = _warehouse(
        spark,
        raw_products=[version("01", 3), version("05", 3, "C"), version("11", None), version("12", None, "C"), version("21", 3)],
        raw_orders=[_order("O1", "2026-01-06", 1), _order("O2", "2026-01-25", 1), _order("O3", "2025-12-31", 1), _order("O4", "2026-02-25", 1)],
        raw_order_items=[line("O1", 5), line("O2", None), line("O3", 9), line("O4", 9)],
    )
    rows = trends.price_period_sales(wh.products_staged, wh.order_items_fact, wh.raw("raw_order_items")).collect()
    got = {r.period_from.day: (r.period_to and r.period_to.day, r.price, r.lines, r.units, r.revenue, r.units_per_day) for r in rows}
    assert got == {
        1: (11, dec("3.00"), 1, 5, dec("10.00"), 0.5),
        11: (21, None, 0, 0, None, 0.0),
        21: (None, dec("3.00"), 1, 0, None, 0.0),
    }


def test_milestones_take_the_first_report_of_each_status(spark):
    raw = orders(spark, [
        _order("O1", "2026-01-05", 1, "2026-01-06 00:00:30", " shipped"), _order("O1", "2026-01-05", 1, "2026-01-06 00:01", "Processing"),
        _order("O1", "2026-01-05", 1, "2026-01-08 00:00", "Shipped"), _order("O1", "2026-01-09", 2, "2026-01-08 00:00", "on_hold"), _order(None, None, 1),
    ])
    row, = trends.order_milestones(raw).collect()
    assert (row.order_id, row.order_date, row.minutes_to_ship, row.minutes_to_complete) == ("O1", ntz("2026-01-09 12:00"), -1, None)
    assert row.completed_at is None and row.cancelled_at is None


def test_margin_and_basket_shares(spark):
    wh = _warehouse(
        spark,
        raw_users=[{"user_id": "U1", "name": "A", "loaded_at": ts("2026-01-01 00:00")}],
        raw_products=[{"product_id": "P1", "category": "Toys", "price": dec(4), "loaded_at": ts("2026-01-01 00:00")}],
        raw_orders=[_order("O1", "2026-01-05", 300), _order("O2", "2026-01-06", 1, user_id=None)],
        raw_order_items=[
            {"order_item_id": f"I{i}", "order_id": order, "product_id": product, "quantity": quantity, "item_price": dec(3), "loaded_at": ts("2026-01-09 00:00")}
            for i, (order, product, quantity) in enumerate([("O1", "P1", 2), ("O1", "P1", None), ("O2", "P9", 1), ("O9", "P1", 1)])
        ],
    )
    report = trends.product_margin_by_category(wh.order_items_fact, wh.products_staged)
    # A version isn't copied for each day that it is valid, and a best seller's lines aren't sorted in one task.
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "explode" not in plan and "ShuffledHashJoin" in plan
    margin = {r.product_category: tuple(r)[2:] for r in report.collect()}
    assert margin == {"TOYS": (2, 1, dec("6.00"), dec("8.00"), dec("-2.00"), -0.25), None: (1, 0, None, None, None, None)}
    trend = {r.tier: tuple(r) for r in trends.basket_size_trend(wh.order_items_fact, wh.orders_staged, wh.users_dim).collect()}
    month = date(2026, 1, 1)
    assert trend == {"SILVER": (month, "SILVER", 1, 2, 2, 2.0, 2.0, 0.5), None: (month, None, 1, 1, 1, 1.0, 1.0, 0.5)}
