"""Churn risk: how likely a current user is to place no further order.

The model learns from the shop's own history.  At a cutoff some weeks before
the newest load, every buyer's recency, frequency, spend and typical gap
between orders are measured from the orders placed up to the cutoff, and the
label says whether that buyer then ordered again within the horizon.  A
logistic regression (Spark MLlib, trained with distributed aggregation) maps
the features to that probability; scoring applies it to the same features
measured at the newest load.  Order dates after the newest load are treated
as wrong and ignored.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import utc_date

FEATURES = ["recency_days", "frequency", "monetary", "avg_gap_days", "tenure_days"]
HORIZON_DAYS = 30


def reference_day(orders_staged: DataFrame) -> date:
    """The day of the newest load: the model's notion of today."""
    return orders_staged.agg(F.max(utc_date("loaded_at")).alias("d")).first()["d"]


def buyer_features(orders_staged: DataFrame, as_of: date) -> DataFrame:
    """Per buyer, from orders placed up to ``as_of``: recency, frequency, spend, mean gap and tenure in days."""
    day = F.to_date("order_date")
    placed = orders_staged.filter(F.col("user_id").isNotNull() & F.col("order_date").isNotNull() & (day <= F.lit(as_of)))
    per_user = placed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("monetary"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    span = F.datediff("last_day", "first_day")
    return per_user.select(
        "user_id",
        F.datediff(F.lit(as_of), F.col("last_day")).cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        "monetary",
        F.when(F.col("frequency") > 1, span / (F.col("frequency") - 1)).otherwise(F.lit(None)).cast("double").alias(
            "avg_gap_days"
        ),
        F.datediff(F.lit(as_of), F.col("first_day")).cast("double").alias("tenure_days"),
    )


def _fill(features: DataFrame) -> DataFrame:
    """A buyer with one order has no gap yet; use the tenure as the gap observed so far."""
    return features.withColumn("avg_gap_days", F.coalesce("avg_gap_days", "tenure_days"))


def labelled_history(orders_staged: DataFrame, today: date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Features at ``today - horizon`` with label 1 when the buyer placed no order in the following horizon."""
    cutoff = today - timedelta(days=horizon_days)
    feats = _fill(buyer_features(orders_staged, cutoff))
    day = F.to_date("order_date")
    later = (
        orders_staged.filter((day > F.lit(cutoff)) & (day <= F.lit(today)) & F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .withColumn("_again", F.lit(True))
    )
    return feats.join(later, "user_id", "left").withColumn(
        "label", F.when(F.col("_again"), 0.0).otherwise(1.0)
    ).drop("_again")


def fit(training: DataFrame) -> PipelineModel:
    """Scaled features into a regularised logistic regression."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(training)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of no further order within the horizon, per row of ``features``."""
    scored = model.transform(_fill(features))
    return scored.withColumn("churn_risk", vector_to_array("probability")[1])


def churn_risk(users_dim: DataFrame, orders_staged: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Score every current user; users who never ordered get no features and the highest band."""
    today = reference_day(orders_staged)
    model = fit(labelled_history(orders_staged, today, horizon_days))
    now = buyer_features(orders_staged, today)
    scored = score(model, now).select("user_id", *FEATURES, "churn_risk")
    band = (
        F.when(F.col("churn_risk").isNull(), "NO ORDERS")
        .when(F.col("churn_risk") >= 0.7, "HIGH")
        .when(F.col("churn_risk") >= 0.4, "MEDIUM")
        .otherwise("LOW")
    )
    return (
        users_dim.filter(F.col("user_id").isNotNull())
        .select("user_id", "tier")
        .join(scored, "user_id", "left")
        .select("user_id", "tier", *FEATURES, "churn_risk", band.alias("risk_band"))
    )
