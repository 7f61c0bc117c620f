"""Unit cases for the models, plus hand-written edge cases; all rows are made up."""

from __future__ import annotations

from datetime import datetime

from rows import dec, items, ntz, orders, products, ts, users
from shopflow.operators.incremental import merge_upsert
from shopflow.plans import marts, reporting, staging


def test_order_status_is_uppercased_and_unknown_kept(spark):
    raw = orders(spark, [
        {"order_id": "1", "order_status": "completed", "loaded_at": ts("2026-02-01 10:00")},
        {"order_id": "2", "order_status": "Pending", "loaded_at": ts("2026-02-01 10:00")},
    ])
    got = {(r.order_id, r.order_status) for r in staging.orders_staged(raw).collect()}
    assert got == {("1", "COMPLETED"), ("2", "PENDING")}


def test_incremental_filter_excludes_rows_at_the_mark(spark):
    target = staging.orders_staged(orders(spark, [
        {"order_id": "1", "order_status": "completed", "loaded_at": ts("2026-02-01 10:00")},
    ]))
    raw = orders(spark, [
        {"order_id": "1", "order_status": "completed", "loaded_at": ts("2026-02-01 10:00")},
        {"order_id": "2", "order_status": "shipped", "loaded_at": ts("2026-02-01 11:00")},
    ])
    got = [(r.order_id, r.order_status, r.loaded_at) for r in staging.orders_staged(raw, target).collect()]
    assert got == [("2", "SHIPPED", datetime(2026, 2, 1, 11, 0))]


def test_scd2_initial_load_chains_versions(spark):
    raw = products(spark, [
        {"product_id": "1", "product_name": "Phone", "category": "tech", "price": dec(500), "loaded_at": ts("2026-01-01 10:00")},
        {"product_id": "1", "product_name": "Phone", "category": "tech", "price": dec(450), "loaded_at": ts("2026-01-01 11:00")},
        {"product_id": "2", "product_name": "Laptop", "category": "tech", "price": dec(1000), "loaded_at": ts("2026-01-01 10:00")},
    ])
    got = {(r.product_id, float(r.price), r.valid_from.hour, r.valid_to and r.valid_to.hour, r.is_current)
           for r in staging.products_staged(raw).collect()}
    assert got == {("1", 500.0, 10, 11, False), ("1", 450.0, 11, None, True), ("2", 1000.0, 10, None, True)}


def test_scd2_incremental_update_stitches(spark):
    target = staging.products_staged(products(spark, [
        {"product_id": "101", "price": dec(100), "category": "x", "loaded_at": ts("2026-01-01 10:00")},
    ]))
    raw = products(spark, [
        {"product_id": "101", "price": dec(100), "category": "x", "loaded_at": ts("2026-01-01 10:00")},
        {"product_id": "101", "price": dec(120), "category": "x", "loaded_at": ts("2026-01-01 15:00")},
    ])
    delta = staging.products_staged(raw, target)
    got = {(float(r.price), r.valid_from.hour, r.valid_to and r.valid_to.hour, r.is_current) for r in delta.collect()}
    assert got == {(100.0, 10, 15, False), (120.0, 15, None, True)}
    merged = merge_upsert(target, delta, ["product_id", "valid_from"])
    assert merged.count() == 2


def test_users_fresh_run_splits_names_and_codes_gender(spark):
    raw = users(spark, [
        {"user_id": "1", "name": "John Doe", "gender": "Male", "loaded_at": ts("2026-01-01 10:00")},
        {"user_id": "2", "name": "Jane Smith", "gender": "Female", "loaded_at": ts("2026-01-01 10:00")},
    ])
    got = {(r.user_id, r.first_name, r.last_name, r.gender, r.valid_to, r.is_current)
           for r in staging.users_staged(raw).collect()}
    assert got == {("1", "John", "DOE", "M", None, True), ("2", "Jane", "SMITH", "F", None, True)}


def test_users_incremental_stitch_and_other_gender(spark):
    target = staging.users_staged(users(spark, [
        {"user_id": "1", "name": "A B", "city": "New York", "gender": "Male", "loaded_at": ts("2026-01-01 10:00")},
    ]))
    raw = users(spark, [
        {"user_id": "1", "name": "A B", "city": "Miami", "gender": "Other", "loaded_at": ts("2026-01-02 12:00")},
    ])
    got = {(r.city, r.gender, r.valid_to, r.is_current) for r in staging.users_staged(raw, target).collect()}
    assert got == {("New York", "M", datetime(2026, 1, 2, 12, 0), False), ("Miami", "U", None, True)}


def test_user_tiering(spark):
    hist = staging.users_staged(users(spark, [
        {"user_id": str(i), "name": "A B", "loaded_at": ts("2026-01-01 10:00")} for i in range(1, 5)
    ]))
    closed = hist.limit(1).selectExpr("'5' AS user_id", "first_name", "last_name", "email", "gender", "city",
                                      "signup_date", "loaded_at", "valid_from",
                                      "timestamp'2025-01-01 00:00:00' AS valid_to", "false AS is_current")
    spend = orders(spark, [
        {"order_id": f"O{i}", "user_id": str(i), "total_amount": dec(a), "loaded_at": ts("2026-01-01 10:00")}
        for i, a in [(1, 500), (2, 200), (3, 50), (4, 0), (5, 900)]
    ])
    got = {(r.user_id, r.tier) for r in reporting.users_dim(hist.unionByName(closed), staging.orders_staged(spend)).collect()}
    assert got == {("1", "GOLD"), ("2", "SILVER"), ("3", "BRONZE"), ("4", "NEW MEMBER")}


def test_item_total_is_price_times_quantity(spark):
    raw = items(spark, [{"order_item_id": "I001", "order_id": "O1", "quantity": 3, "item_price": dec("2.50"),
                         "item_total": dec("2.50"), "loaded_at": ts("2026-01-01 10:00")}])
    fact = reporting.order_items_fact(staging.order_items_staged(raw), staging.orders_staged(orders(spark, [])))
    row = fact.collect()[0]
    assert row.item_total == dec("7.50") and row.order_date is None


def test_repeated_order_latest_row_wins(spark):
    raw = orders(spark, [
        {"order_id": "1", "order_status": "shipped", "loaded_at": ts("2026-01-01 10:00")},
        {"order_id": "1", "order_status": "completed", "loaded_at": ts("2026-01-01 11:00")},
    ])
    assert [r.order_status for r in staging.orders_staged(raw).collect()] == ["COMPLETED"]


def test_user_history_depends_on_run_boundaries(spark):
    rows = [
        {"user_id": "1", "name": "A B", "city": "X", "loaded_at": ts("2026-01-01 10:00")},
        {"user_id": "1", "name": "A B", "city": "Y", "loaded_at": ts("2026-01-02 10:00")},
    ]
    assert staging.users_staged(users(spark, rows)).count() == 1
    first = staging.users_staged(users(spark, rows[:1]))
    delta = staging.users_staged(users(spark, rows), first)
    assert merge_upsert(first, delta, ["user_id", "valid_from"]).count() == 2


def test_identical_product_row_later_is_a_new_version(spark):
    row = {"product_id": "1", "price": dec(5), "loaded_at": ts("2026-01-01 10:00")}
    raw = products(spark, [row, {**row, "loaded_at": ts("2026-01-02 10:00")}])
    assert staging.products_staged(raw).count() == 2


def test_same_stamp_conflict_resolves_whatever_the_order(spark):
    a = {"product_id": "1", "product_name": "a", "price": dec(5), "loaded_at": ts("2026-01-01 10:00")}
    b = {**a, "product_name": "b"}
    one = staging.products_staged(products(spark, [a, b])).collect()
    two = staging.products_staged(products(spark, [b, a])).collect()
    assert len(one) == 1 and one == two and one[0].product_name == "b"


def test_cancelled_order_still_counts_towards_spend(spark):
    hist = staging.users_staged(users(spark, [{"user_id": "1", "name": "A B", "loaded_at": ts("2026-01-01 10:00")}]))
    o = orders(spark, [{"order_id": "O1", "user_id": "1", "order_status": "CANCELLED", "total_amount": dec(500),
                        "loaded_at": ts("2026-01-01 10:00")}])
    assert reporting.users_dim(hist, staging.orders_staged(o)).collect()[0].tier == "GOLD"


def test_ties_and_null_spend_in_rank(spark):
    # Made-up buyers: six tied on spend, plus NULL and zero spend.
    hist = staging.users_staged(users(spark, [
        {"user_id": f"U{i}", "name": "A B", "loaded_at": ts("2026-01-01 10:00")} for i in range(8)
    ]))
    o_rows = [{"order_id": f"O{i}", "user_id": f"U{i}", "total_amount": dec(300), "loaded_at": ts("2026-01-01 10:00")}
              for i in range(6)]
    o_rows += [{"order_id": "O6", "user_id": "U6", "total_amount": None, "loaded_at": ts("2026-01-01 10:00")},
               {"order_id": "O7", "user_id": "U7", "total_amount": dec(0), "loaded_at": ts("2026-01-01 10:00")}]
    o = staging.orders_staged(orders(spark, o_rows))
    it = items(spark, [{"order_item_id": "I001", "order_id": f"O{i}", "product_id": "P1", "user_id": f"U{i}",
                        "quantity": 1, "item_price": dec(1), "loaded_at": ts("2026-01-01 10:00")} for i in range(8)])
    fact = reporting.order_items_fact(staging.order_items_staged(it), o)
    top = marts.top_users_items_by_tier(fact, reporting.users_dim(hist, o))
    got = {(r.user_id, r.tier, r.ranked) for r in top.collect()}
    assert {(u, t, k) for u, t, k in got if t == "SILVER"} == {(f"U{i}", "SILVER", 1) for i in range(6)}
    assert ("U6", "NEW MEMBER", 1) in got and ("U7", "NEW MEMBER", 2) in got


def test_calendar_day_gaps_and_ties(spark):
    o = staging.orders_staged(orders(spark, [
        {"order_id": "O1", "user_id": "U1", "order_date": ntz("2026-01-01 23:59"), "loaded_at": ts("2026-01-05 10:00")},
        {"order_id": "O2", "user_id": "U1", "order_date": ntz("2026-01-02 00:01"), "loaded_at": ts("2026-01-05 10:00")},
        {"order_id": "O3", "user_id": "U2", "order_date": ntz("2026-01-03 08:00"), "loaded_at": ts("2026-01-05 10:00")},
        {"order_id": "O4", "user_id": "U2", "order_date": ntz("2026-01-03 08:00"), "loaded_at": ts("2026-01-05 10:00")},
        {"order_id": "O5", "user_id": "U2", "order_date": ntz("2026-01-09 08:00"), "loaded_at": ts("2026-01-05 10:00")},
    ]))
    it = items(spark, [{"order_item_id": "I001", "order_id": f"O{i}", "user_id": "U1" if i < 3 else "U2",
                        "quantity": 1, "item_price": dec(1), "loaded_at": ts("2026-01-05 10:00")} for i in range(1, 6)])
    fact = reporting.order_items_fact(staging.order_items_staged(it), o)
    gaps = {r.order_id: r.days_between_orders for r in marts.time_between_orders_per_user(fact).collect()}
    assert gaps == {"O1": 1, "O2": 0, "O3": 0, "O4": 6, "O5": 0}


def test_time_between_orders_is_sorted(spark, sf001):
    from shopflow.jobs import core
    rows = core.time_between_orders_per_user(spark, sf001).select("order_id").collect()
    ids = [r.order_id for r in rows]
    assert ids == sorted(ids, key=lambda x: (x is None, x))


def test_name_edge_cases(spark):
    raw = users(spark, [
        {"user_id": "1", "name": "Cher", "loaded_at": ts("2026-01-01 10:00")},
        {"user_id": "2", "name": "Mary Ann Lee", "loaded_at": ts("2026-01-01 10:00")},
        {"user_id": "3", "name": None, "loaded_at": ts("2026-01-01 10:00")},
    ])
    got = {r.user_id: (r.first_name, r.last_name) for r in staging.users_staged(raw).collect()}
    assert got == {"1": ("", "CHER"), "2": ("Mary", "ANN LEE"), "3": (None, None)}


def test_surrogate_key_matches_published_example(spark):
    raw = products(spark, [{"product_id": "P000001", "loaded_at": ts("2026-01-01 10:00")}])
    dim = reporting.products_dim(staging.products_staged(raw))
    assert dim.collect()[0].product_hash_id == "6de7f89bde3c588f888a8b722227b0f1"


def test_empty_target_loads_everything(spark):
    raw = orders(spark, [{"order_id": "1", "loaded_at": ts("2026-01-01 10:00")}])
    assert staging.orders_staged(raw, orders(spark, []).select(*staging.ORDERS_COLUMNS)).count() == 1


def test_users_before_any_orders_are_new_members(spark):
    hist = staging.users_staged(users(spark, [{"user_id": "1", "name": "A B", "loaded_at": ts("2026-01-01 10:00")}]))
    row = reporting.users_dim(hist, staging.orders_staged(orders(spark, []))).collect()[0]
    assert row.tier == "NEW MEMBER" and row.total_amount is None


def test_upsert_rejects_a_delta_with_repeated_keys(spark):
    import pytest

    target = orders(spark, [{"order_id": "1", "loaded_at": ts("2026-01-01 10:00")}])
    delta = orders(spark, [{"order_id": "2", "loaded_at": ts("2026-01-02 10:00")},
                           {"order_id": "2", "loaded_at": ts("2026-01-03 10:00")}])
    with pytest.raises(ValueError):
        merge_upsert(target, delta, ["order_id"], check_keys=True)
    assert merge_upsert(target, delta.limit(1), ["order_id"], check_keys=True).count() == 2
