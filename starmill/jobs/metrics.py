"""Jobs that query the order metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starmill.models.dimensions import METRIC_CALENDAR_DAYS
from starmill.operators.metrics import PERIOD, MetricQuery
from starmill.operators.sketches import approx_distinct_by_period
from starmill.plans.order_metrics import ORDER_METRICS
from starmill.plans.project import Project
from starmill.plans.schedule import LAST_DAY

ORDINARY_SHIPPING = {"ship_priority": 0}


def _get_calendar_bounds(last_day: date) -> tuple[date, date]:
    return last_day - timedelta(days=METRIC_CALENDAR_DAYS), last_day


def metric_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute every declared metric over all orders, as a single row."""
    query = MetricQuery(tuple(ORDER_METRICS.metrics))
    return ORDER_METRICS.answer(query, Project(spark, source_dir, warehouse_dir))


def metrics_by_day(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    metrics: Sequence[str] = (
        "order_count",
        "return_count",
        "revenue",
        "avg_order_value",
    ),
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute daily metrics for the ten years up to `last_day`, including days with no orders."""
    query = MetricQuery(
        tuple(metrics), grain="day", calendar=_get_calendar_bounds(last_day)
    )
    metrics_df = ORDER_METRICS.answer(query, Project(spark, source_dir, warehouse_dir))
    return metrics_df.withColumnRenamed(PERIOD, "date_day")


def metrics_by_period(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    metrics: Sequence[str] = (
        "order_count",
        "unique_customers",
        "revenue",
        "avg_order_value",
    ),
    grain: str = "quarter",
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute metrics by week, month, quarter or year, counting distinct customers per period."""
    query = MetricQuery(
        tuple(metrics), grain=grain, calendar=_get_calendar_bounds(last_day)
    )
    metrics_df = ORDER_METRICS.answer(query, Project(spark, source_dir, warehouse_dir))
    return metrics_df.withColumnRenamed(PERIOD, f"{grain}_start")


def metrics_by_dimensions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    metrics: Sequence[str] = (
        "order_count",
        "item_discount_amount",
        "revenue",
        "unique_customers",
    ),
    dimensions: Sequence[str] = ("order_year", "customer__region", "priority_code"),
    where: Mapping[str, Any] = ORDINARY_SHIPPING,
) -> DataFrame:
    """Compute metrics grouped by order or customer dimensions. Unknown names raise an error."""
    query = MetricQuery(tuple(metrics), tuple(dimensions), where)
    return ORDER_METRICS.answer(query, Project(spark, source_dir, warehouse_dir))


def saved_query(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    name: str = "revenue_by_market_segment",
) -> DataFrame:
    """Run the saved metric query called `name`."""
    return ORDER_METRICS.answer_saved(name, Project(spark, source_dir, warehouse_dir))


def approx_unique_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count orders and estimate distinct customers in a single pass.

    Results are aggregated by month, quarter, year and overall.
    """
    orders_df = Project(spark, source_dir, warehouse_dir)["fct_orders"]
    estimates_df = approx_distinct_by_period(orders_df, "order_date", "customer_key")
    return estimates_df.toDF("grain", "period_start", "order_count", "unique_customers")
