"""Approximate aggregates stay within their promised error; the churn model beats chance on held-out users."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shopflow.functions.columns import month_start
from shopflow.plans import approx, churn
from shopflow.plans.warehouse import Warehouse


def test_distinct_buyers_within_five_percent(spark, sf001):
    wh = Warehouse(spark, sf001)
    est = approx.approx_distinct_buyers_per_product(wh.order_items_fact)
    exact = (
        wh.order_items_fact.filter(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_id", month_start("order_date").alias("month"))
        .agg(F.count_distinct("user_id").alias("exact"))
    )
    joined = est.join(exact, ["product_id", "month"], "full")
    bad = joined.filter(F.col("buyers").isNull() | F.col("exact").isNull()
                        | (F.abs(F.col("buyers") - F.col("exact")) > 0.05 * F.col("exact")))
    assert bad.count() == 0


def test_daily_buyers_within_five_percent(spark, sf001):
    wh = Warehouse(spark, sf001)
    est = approx.approx_daily_active_buyers(wh.orders_staged)
    exact = (wh.orders_staged.filter(F.col("order_date").isNotNull())
             .groupBy(F.to_date("order_date").alias("day")).agg(F.count_distinct("user_id").alias("exact")))
    bad = est.join(exact, "day", "full").filter(F.abs(F.col("buyers") - F.col("exact")) > 0.05 * F.col("exact"))
    assert bad.count() == 0


def test_spend_quantiles_rank_error_within_one_percent(spark, sf001):
    wh = Warehouse(spark, sf001)
    got = {r.tier: r for r in approx.approx_spend_quantiles_by_tier(wh.users_dim).collect()}
    values = {}
    for r in wh.users_dim.filter(F.col("total_amount").isNotNull()).select("tier", "total_amount").collect():
        values.setdefault(r.tier, []).append(r.total_amount)
    assert set(got) == set(values)
    for tier, vals in values.items():
        vals.sort()
        n = len(vals)
        for qv, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[tier], col)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (tier, col)
            assert min(abs(k - qv * n) for k in ranks) <= max(0.01 * n, 1), (tier, col)


def test_churn_model_beats_chance_on_held_out_buyers(spark, sf001):
    wh = Warehouse(spark, sf001)
    today = churn.reference_day(wh.orders_staged)
    data = churn.labelled_history(wh.orders_staged, today)
    train, test = data.randomSplit([0.7, 0.3], seed=11)
    model = churn.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(churn._fill(test))
    )
    assert auc > 0.6


def test_churn_scores_every_current_user(spark, sf001):
    wh = Warehouse(spark, sf001)
    scored = churn.churn_risk(wh.users_dim, wh.orders_staged)
    assert scored.count() == wh.users_dim.filter(F.col("user_id").isNotNull()).count()
    assert scored.filter((F.col("churn_risk") < 0) | (F.col("churn_risk") > 1)).count() == 0
