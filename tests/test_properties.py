"""Properties over small random feeds: replaying in two runs equals one full build, history is contiguous."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rows import items, orders, products
from shopflow.operators.incremental import merge_upsert
from shopflow.plans import staging

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
PROPERTY_SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["k1", "k2", "k3", None])
stamps = st.integers(min_value=0, max_value=5).map(lambda h: T0 + timedelta(hours=h))
statuses = st.sampled_from(["shipped", "Completed", "returned ", None])
money = st.sampled_from([None, Decimal("0.00"), Decimal("-1.50"), Decimal("12.34")])


def _same(a, b) -> bool:
    key = lambda r: tuple(str(v) for v in r)
    return sorted(map(key, a.collect())) == sorted(map(key, b.collect()))


def _split(df, cut_hour):
    cut = T0 + timedelta(hours=cut_hour)
    return df.filter(F.col("loaded_at") <= F.lit(cut))


order_rows = st.lists(
    st.fixed_dictionaries({"order_id": keys, "user_id": keys, "order_status": statuses,
                           "total_amount": money, "loaded_at": stamps}),
    min_size=1, max_size=12,
)


@PROPERTY_SETTINGS
@given(rows=order_rows, cut=st.integers(min_value=0, max_value=5))
def test_orders_two_runs_equal_one(spark, rows, cut):
    raw = orders(spark, rows)
    target = staging.orders_staged(_split(raw, cut))
    merged = merge_upsert(target, staging.orders_staged(raw, target), staging.ORDERS_KEY, check_keys=True)
    assert _same(merged, staging.orders_staged(raw))


item_rows = st.lists(
    st.fixed_dictionaries({"order_item_id": st.sampled_from(["I001", "I002", None]), "order_id": keys,
                           "quantity": st.sampled_from([None, 0, 3]), "item_price": money, "loaded_at": stamps}),
    min_size=1, max_size=12,
)


@PROPERTY_SETTINGS
@given(rows=item_rows, cut=st.integers(min_value=0, max_value=5))
def test_items_two_runs_equal_one(spark, rows, cut):
    raw = items(spark, rows)
    target = staging.order_items_staged(_split(raw, cut))
    merged = merge_upsert(target, staging.order_items_staged(raw, target), staging.ITEMS_KEY, check_keys=True)
    assert _same(merged, staging.order_items_staged(raw))


product_rows = st.lists(
    st.fixed_dictionaries({"product_id": keys, "product_name": st.sampled_from(["a", "b", None]),
                           "category": st.sampled_from(["toys", "Toys ", None]), "price": money,
                           "rating": st.sampled_from([None, Decimal("3.97"), Decimal("-0.50")]), "loaded_at": stamps}),
    min_size=1, max_size=12,
)


@PROPERTY_SETTINGS
@given(rows=product_rows, cut=st.integers(min_value=0, max_value=5))
def test_products_two_runs_equal_one_and_history_is_contiguous(spark, rows, cut):
    raw = products(spark, rows)
    full = staging.products_staged(raw)
    target = staging.products_staged(_split(raw, cut))
    merged = merge_upsert(target, staging.products_staged(raw, target), ["product_id", "valid_from"], check_keys=True)
    assert _same(merged, full)
    versions = {}
    for r in full.collect():
        versions.setdefault(r.product_id, []).append(r)
    for chain in versions.values():
        chain.sort(key=lambda r: r.valid_from)
        assert [r.is_current for r in chain].count(True) == 1 and chain[-1].is_current
        assert all(a.valid_to == b.valid_from for a, b in zip(chain, chain[1:]))


user_rows = st.lists(
    st.fixed_dictionaries({"user_id": keys, "name": st.sampled_from(["A B", "Cher", None]),
                           "city": st.sampled_from(["X", "Y", None]), "loaded_at": stamps}),
    min_size=1, max_size=10,
)


def _stamps(df):
    return [r.loaded_at for r in df.select("loaded_at").distinct().orderBy("loaded_at").collect()]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=user_rows)
def test_user_replay_equals_one_refresh_per_load(spark, rows):
    from shopflow.plans import history
    from rows import users

    raw = users(spark, rows)
    loads = _stamps(raw)
    hist = staging.users_staged(raw.filter(F.col("loaded_at") == F.lit(loads[0])))
    for stamp in loads[1:]:
        upto = raw.filter(F.col("loaded_at") <= F.lit(stamp))
        hist = merge_upsert(hist, staging.users_staged(upto, hist), ["user_id", "valid_from"], check_keys=True)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    assert _same(hist, history.users_history_replay(raw))


fact_order_rows = st.lists(
    st.fixed_dictionaries({"order_id": st.sampled_from(["O1", "O2", None]), "order_status": statuses,
                           "loaded_at": stamps}),
    min_size=1, max_size=8,
)
fact_item_rows = st.lists(
    st.fixed_dictionaries({"order_item_id": st.sampled_from(["I001", "I002"]),
                           "order_id": st.sampled_from(["O1", "O2", None]),
                           "quantity": st.sampled_from([1, 2]), "item_price": money, "loaded_at": stamps}),
    min_size=1, max_size=8,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(o_rows=fact_order_rows, i_rows=fact_item_rows)
def test_fact_replay_equals_one_refresh_per_load(spark, o_rows, i_rows):
    from shopflow.plans import history, reporting
    from shopflow.plans.reporting import FACT_KEY

    o, i = orders(spark, o_rows), items(spark, i_rows)
    loads = _stamps(o.select("loaded_at").unionByName(i.select("loaded_at")))
    o_state = i_state = fact = None
    for stamp in loads:
        o_upto = o.filter(F.col("loaded_at") <= F.lit(stamp))
        i_upto = i.filter(F.col("loaded_at") <= F.lit(stamp))
        if o_state is None:
            o_state, i_state = staging.orders_staged(o_upto), staging.order_items_staged(i_upto)
            fact = reporting.order_items_fact(i_state, o_state)
        else:
            o_state = merge_upsert(o_state, staging.orders_staged(o_upto, o_state), ["order_id"])
            i_state = merge_upsert(i_state, staging.order_items_staged(i_upto, i_state), staging.ITEMS_KEY)
            fact = merge_upsert(fact, reporting.order_items_fact(i_state, o_state, fact), FACT_KEY)
        o_state, i_state, fact = (spark.createDataFrame(d.collect(), d.schema) for d in (o_state, i_state, fact))
    assert _same(fact, history.fact_batch_replay(i, o))
