"""Order facts partitioned by event day, the UTC date of the order timestamp."""

from __future__ import annotations

from datetime import date, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from starmill.functions.dates import timestamp
from starmill.functions.money import total, total_from_mills
from starmill.models.pricing import with_mills
from starmill.models.sales import few_orders_with_totals
from starmill.operators.day_batches import PARTITION_COLUMN
from starmill.operators.joins import prefilter_by_keys

BEGIN = date(2025, 1, 11)
LOOKBACK_DAYS = 3
DAILY_RUN_TIME = time(6)

# Business date whose gross amounts are set to null in the daily table.
MASKED_DATE = date(2024, 9, 21)


def filter_orders_by_event_day(
    orders: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Filter orders to an inclusive date range with an optional end, and add `event_day`.

    The filters use the stored timestamp rather than its date to allow predicate pushdown.
    """
    orders = orders.where(col("order_time") >= timestamp(start_date))
    if end_date is not None:
        orders = orders.where(
            col("order_time") < timestamp(end_date + timedelta(days=1))
        )
    return orders.withColumn(PARTITION_COLUMN, col("order_time").cast("date"))


def facts(
    orders: DataFrame,
    lines: DataFrame,
    start_date: date,
    end_date: date,
    masked_date: date = MASKED_DATE,
) -> DataFrame:
    """Return orders in the date range with their totals, excluding orders without lines."""
    masked_gross = when(
        ~col("order_date").eqNullSafe(masked_date), col("gross_item_sales_amount")
    )
    headers = filter_orders_by_event_day(
        orders.drop("total_price", "comment"), start_date, end_date
    )
    return few_orders_with_totals(headers, lines).withColumn(
        "gross_item_sales_amount", masked_gross
    )


def find_stale_days(
    stored_facts: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the days whose line count in `stored_facts` differs from the current source count.

    `orders` is the output of `filter_orders_by_event_day` for the same days as `stored_facts`.
    """
    source_counts = few_orders_with_totals(orders, lines).selectExpr(
        PARTITION_COLUMN, "line_count AS source_lines"
    )
    return (
        stored_facts.selectExpr(PARTITION_COLUMN, "line_count AS stored_lines")
        .unionByName(source_counts, allowMissingColumns=True)
        .fillna(0)
        .groupBy(PARTITION_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in ("stored_lines", "source_lines")))
        .where("stored_lines <> source_lines")
    )


def summarize_missed_late_lines(
    orders: DataFrame,
    lines: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    run_time: time = DAILY_RUN_TIME,
) -> DataFrame:
    """Summarize, by event day, the late-arriving lines missed by the lookback window.

    A line is missed if it or its order was loaded after the day's last rebuild. `orders` is the
    output of `filter_orders_by_event_day`. Both inputs must include `loaded_at`.
    """
    allowed_lateness = timedelta(
        days=lookback_days, hours=run_time.hour, minutes=run_time.minute
    )
    deadlines = orders.select(
        "order_key",
        PARTITION_COLUMN,
        col("loaded_at").alias("order_loaded_at"),
        (col(PARTITION_COLUMN).cast("timestamp_ntz") + lit(allowed_lateness)).alias(
            "deadline"
        ),
    )
    arrivals = (
        with_mills(prefilter_by_keys(lines, orders, "order_key"))
        .groupBy("order_key", "loaded_at")
        .agg(expr("count(*) AS lines"), total_from_mills("net_mills").alias("net"))
    )
    is_missed = "greatest(loaded_at, order_loaded_at) > deadline"
    per_order = (
        arrivals.join(deadlines, "order_key")
        .groupBy("order_key", PARTITION_COLUMN)
        .agg(
            expr("sum(lines) AS lines"),
            expr(f"sum(IF({is_missed}, lines, 0)) AS missed_lines"),
            expr(f"sum(net) FILTER (WHERE {is_missed}) AS missed_net"),
        )
    )
    return per_order.groupBy(PARTITION_COLUMN).agg(
        expr("sum(lines) AS line_count"),
        expr("sum(missed_lines) AS missed_lines"),
        expr("count_if(missed_lines > 0) AS affected_orders"),
        total("missed_net").alias("missed_net"),
    )
