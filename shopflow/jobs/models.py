"""Jobs that learn from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans import churn
from shopflow.plans.warehouse import Warehouse


def churn_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each current user's risk of placing no further order, learned from past order gaps."""
    wh = Warehouse(spark, folder)
    return churn.churn_risk(wh.users_dim, wh.orders_staged)
