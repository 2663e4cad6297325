"""Jobs that fit statistical models as an alternative to hand-tuned rules and thresholds."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, ln

from starmill.functions.money import total
from starmill.models import customers, returns
from starmill.operators.clustering import fit_clusters
from starmill.operators.rates import score, train_rates
from starmill.operators.trend import fit_weekday_trends
from starmill.plans.project import Project
from starmill.session import materialize
from starmill.sources.tables import Warehouse


def customer_tier_clusters(
    spark: SparkSession,
    source_dir: str,
    start_values: Sequence[float] = (100_000, 600_000, 1_500_000, 3_000_000),
    max_steps: int = 20,
) -> DataFrame:
    """Cluster customers with a positive lifetime value into tiers by k-means on its logarithm."""
    ltv_df = customers.lifetime_values(Project(spark, source_dir)["stg_orders"])
    features_df = materialize(
        ltv_df.where("lifetime_value > 0").withColumn("x", ln("lifetime_value"))
    )
    clusters = fit_clusters(
        features_df, "x", [math.log(value) for value in start_values], max_steps
    )
    return features_df.select(
        "customer_key",
        "lifetime_value",
        clusters.number("x").alias("cluster"),
        exp(clusters.centre("x")).alias("centre_value"),
    )


def return_risk_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_scored_day: date = date(2024, 12, 1),
    retrain: bool = True,
) -> DataFrame:
    """Predict the return probability of each line item received on or after `first_scored_day`.

    The model is trained on line items received earlier and saved as `return_risk_model`. Set
    `retrain=False` to score with the saved model.
    """
    labelled_df = returns.build_labelled_lines(
        Project(spark, source_dir)["stg_line_items"]
    )
    model_table = Warehouse(spark, warehouse_dir).table("return_risk_model")
    in_scoring_period = col("receipt_date") >= first_scored_day
    if retrain:
        train_rates(
            model_table,
            labelled_df.where(~in_scoring_period),
            returns.FEATURES,
            returns.LABEL,
        )
    return score(model_table, labelled_df.where(in_scoring_period)).selectExpr(
        "order_key", "line_number", returns.LABEL, "probability AS return_probability"
    )


def revenue_expected_range(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2023, 1, 1),
) -> DataFrame:
    """Compare daily revenue with the expected range from a trend fitted per weekday."""
    orders_df = Project(spark, source_dir, warehouse_dir)["fct_orders"]
    daily_revenue_df = (
        orders_df.where(col("order_date") >= first_day)
        .groupBy("order_date")
        .agg(total("net_item_sales_amount").alias("revenue"))
    )
    ranges_df = fit_weekday_trends(daily_revenue_df, "order_date", "revenue")
    return ranges_df.withColumnRenamed("expected", "expected_revenue")
