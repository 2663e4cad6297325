"""Example-based tests for business rules and for report and metric parameters."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from starmill.jobs import marts_sql, metrics, metrics_sql, reports
from starmill.models import customers, revenue
from starmill.operators.metrics import MetricQuery
from starmill.operators.pivot import column_name, find_categories
from starmill.operators.sketches import approx_distinct_by_period
from starmill.plans.order_metrics import ORDER_METRICS
from starmill.session import create_local_df
from tests.comparing import assert_matches_sql, collect_rows, run_sql

TIER_BY_VALUE = {
    "-1": "tier1",
    "200000": "tier1",
    "200000.01": "tier4",
    "999999": "tier4",
    "999999.50": None,
    "1000000": "tier3",
    "1999999": "tier3",
    "2000000": None,
    "2000000.01": "tier2",
}


def test_customer_tier_boundaries(spark):
    rows = enumerate(map(Decimal, TIER_BY_VALUE))
    orders = create_local_df(
        spark, rows, "customer_key bigint, total_price decimal(12,2)"
    )
    tiers = customers.tiers(orders.select("customer_key"), orders)
    assert [tier for *_, tier in collect_rows(tiers)] == list(TIER_BY_VALUE.values())


def test_monthly_growth_skips_missing_months_and_sorts_nulls_last(spark):
    months = [date(2024, month, 1) for month in (1, 4, 5, 6)] + [None]
    rows = zip(months, map(Decimal, (100, 0, -50, 25, 50)), strict=True)
    df = create_local_df(spark, rows, "order_month date, gross_revenue decimal(38,3)")
    growth = {
        row.order_month: row.growth_rate for row in revenue.monthly_growth(df).collect()
    }
    assert [growth[month] for month in months] == [None, -1, None, -1.5, 1]


def test_customers_are_sorted_by_gross_sales_descending(spark, awkward_dir):
    sales = [
        row.total_gross_sales
        for row in reports.customer_orders(spark, awkward_dir).collect()
    ]
    expected = sorted((amount for amount in sales if amount is not None), reverse=True)
    assert len(expected) > 1 and sales[: len(expected)] == expected


def test_start_date_can_be_overridden(spark, awkward_dir):
    items = reports.order_items_since(spark, awkward_dir, start_date=date(2015, 3, 3))
    sql = f"FROM ({marts_sql.FCT_ORDER_ITEMS}) WHERE order_date >= DATE '2015-03-03'"
    assert_matches_sql(items, sql, awkward_dir)


def test_all_orders_are_included_outside_development(spark, awkward_dir):
    amounts = reports.recent_order_amounts(spark, awkward_dir, development=False).drop(
        "order_time"
    )
    sql = f"SELECT {', '.join(amounts.columns)} FROM ({marts_sql.FCT_ORDERS})"
    assert_matches_sql(amounts, sql, awkward_dir)


def test_similar_pivot_values_get_unique_column_names():
    modes = ["AIR", "air", "AIR ", "EXPRESS AIR", "EXPRESS_AIR", "", "?", "YEAR"]
    names = [column_name(mode, taken="year") for mode in modes]
    assert (names[0], names[3]) == ("air", "express_air")
    assert len({"year", *names}) == len(modes) + 1


def test_exceeding_pivot_max_values_raises_instead_of_truncating(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "3")
    with pytest.raises(ValueError, match="more than 3 values"):
        find_categories(session.range(4), "id")


@pytest.fixture
def star(spark):
    """Return a three-order star schema; order 1's customer is duplicated, order 3's is missing."""
    order_rows = [
        (1, 1, date(2025, 1, 5), "F", 10),
        (2, 2, date(2025, 3, 9), "O", 40),
        (3, 9, date(2025, 3, 1), None, 7),
    ]
    schema = """order_key int, customer_key int, order_date date, status_code string,
                net_item_sales_amount int"""
    customer_rows = [(1, "ASIA"), (1, "ASIA"), (2, "EUROPE")]
    return {
        "fct_orders": create_local_df(spark, order_rows, schema),
        "dim_customers": create_local_df(
            spark, customer_rows, "customer_key int, region string"
        ),
    }


@pytest.mark.parametrize(
    ("where", "answer"),
    [
        ({}, (57, 3, 19)),
        ({"status_code": ["F", "O"]}, (50, 2, 25)),
        ({"order__date": lambda day: day > "2025-03-01"}, (40, 1, 40)),
        ({"customer__region": "ASIA"}, (20, 1, 10)),
        ({"customer__region": None}, (7, 1, 7)),
        ({"customer__region": "NOWHERE"}, (None, 0, None)),
    ],
)
def test_metric_filters(star, where, answer):
    query = MetricQuery(("revenue", "unique_customers", "avg_order_value"), where=where)
    assert collect_rows(ORDER_METRICS.answer(query, star)) == [answer]


def test_calendar_fills_missing_periods_for_every_group(star):
    calendar = (date(2025, 1, 6), date(2025, 3, 31))
    query = MetricQuery(
        ("count_order",), ("customer__region",), grain="month", calendar=calendar
    )
    assert collect_rows(ORDER_METRICS.answer(query, star)) == [
        (date(2025, month, 1), region, int(month == 3))
        for month in (1, 2, 3)
        for region in (None, "EUROPE")
    ]


@pytest.mark.parametrize(
    ("query", "message"),
    [
        (MetricQuery(("profit",)), "unknown metric profit"),
        (MetricQuery(("revenue",), ("region",)), "unknown dimension region"),
        (
            MetricQuery(("revenue",), where={"colour": "red"}),
            "unknown dimension colour",
        ),
        (MetricQuery(()), "at least one metric"),
    ],
)
def test_invalid_metric_query_raises(query, message):
    with pytest.raises(ValueError, match=message):
        ORDER_METRICS.answer(query, {})


@pytest.mark.parametrize("tables", ["source_dir", "awkward_dir", "empty_dir"])
def test_approx_unique_customers_is_within_tolerance(request, spark, tables):
    folder = request.getfixturevalue(tables)
    estimated = collect_rows(metrics.approx_unique_customers(spark, folder))
    exact = collect_rows(run_sql(metrics_sql.EXACT_UNIQUE_CUSTOMERS, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def test_approx_distinct_rollup_deduplicates_customers_across_months(spark):
    orders = spark.range(600_000).selectExpr(
        "make_date(2024, id DIV 100000 + 1, 1) AS day", "id"
    )
    periods = approx_distinct_by_period(
        orders.selectExpr("day", "id % 150000 AS buyer"), "day", "buyer"
    )
    exact = {"month": 100_000, "quarter": 150_000, "year": 150_000, "all": 150_000}
    for row in periods.collect():
        assert row.distinct_estimate == pytest.approx(exact[row.grain], rel=0.03)
