"""Tests for column functions, and for line item pricing against exact Python arithmetic."""

from __future__ import annotations

import hashlib
import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starmill.functions.dates import hours_between, period_start, timestamp
from starmill.functions.keys import row_json, surrogate_key
from starmill.functions.money import cents_to_dollars, total_from_mills
from starmill.functions.sql_functions import register_sql_functions
from starmill.models import pricing
from starmill.operators.spines import date_spine
from starmill.session import create_local_df

LINE_SCHEMA = """extended_price decimal(12,2), quantity decimal(12,2), discount_percentage decimal(4,2),
          tax_rate decimal(4,2)"""


def decimal_strategy(limit: str) -> st.SearchStrategy:
    return st.decimals(f"-{limit}", limit, places=2)


def to_mills(amount: Fraction) -> Fraction:
    rounded = Fraction(math.floor(abs(amount) * 1000 + Fraction(1, 2)), 1000)
    return rounded if amount >= 0 else -rounded


PRICES = decimal_strategy("9999999999.99") | decimal_strategy("1")
RATES = decimal_strategy("2")


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(PRICES, PRICES, RATES, RATES), min_size=40, max_size=60))
@example(
    [tuple(map(Decimal, (price, "4", "0.05", "0.50"))) for price in ("0.01", "-0.01")]
)
def test_amounts_and_mills_are_exact(spark, lines):
    priced_df = pricing.with_mills(
        pricing.with_amounts(create_local_df(spark, lines, LINE_SCHEMA))
    )
    for row in priced_df.collect():
        gross, quantity, discount_rate, tax_rate = map(Fraction, row[:4])
        discount = to_mills(-gross * discount_rate)
        tax = to_mills((gross + discount) * tax_rate)
        net = gross + discount + tax
        discounted = to_mills(gross * (1 - discount_rate))
        assert gross == Fraction(row.gross_mills, 1000)
        assert (
            row.item_discount_amount == discount == Fraction(row.discount_mills, 1000)
        )
        assert row.item_tax_amount == tax == Fraction(row.tax_mills, 1000)
        assert row.net_item_sales_amount == net == Fraction(row.net_mills, 1000)
        assert row.discounted_item_sales_amount == discounted
        assert discounted == Fraction(row.discounted_mills, 1000)
        if quantity:
            assert row.base_price == to_mills(gross / quantity)
            assert row.discounted_price == to_mills(
                to_mills(gross / quantity) * (1 - discount_rate)
            )
        else:
            assert (row.base_price, row.discounted_price) == (None, None)


def test_total_from_mills_handles_sums_beyond_64_bits(spark):
    lines = spark.range(10_000).selectExpr("9999999999999999 AS mills")
    assert (
        lines.agg(total_from_mills("mills")).first()[0]
        == Decimal("9999999999999.999") * 10_000
    )


@pytest.mark.parametrize(
    ("cents", "precision", "dollars"),
    [
        (199, 2, Decimal("1.99")),
        (250, 0, 3),
        (-250, 0, -3),
        (10**16, 2, None),
        (None, 2, None),
    ],
)
def test_cents_to_dollars(spark, cents, precision, dollars):
    converted = cents_to_dollars(lit(cents).cast("bigint"), precision)
    assert spark.range(1).select(converted).first()[0] == dollars


def test_surrogate_key_and_row_json_preserve_null_positions(spark):
    df = spark.sql("SELECT 1 AS a, CAST(NULL AS int) AS `b.c`, 1.50 AS d")
    key, json_str = df.select(
        surrogate_key("a", "b.c"), row_json("d", "b.c", "a")
    ).first()
    assert key == hashlib.md5(b"1-").hexdigest()
    assert json_str == '{"d":1.50,"b.c":null,"a":1}'


def test_sql_functions_can_be_registered_twice(spark):
    register_sql_functions(spark)
    register_sql_functions(spark)
    calls = "area_of_circle(-2), string_reverse_nulls(NULL), string_reverse_nulls('')"
    assert tuple(spark.sql(f"SELECT {calls}").first()) == (
        4 * math.pi,
        "string was null",
        None,
    )


def test_hours_between_ignores_session_time_zone_dst(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    hours = hours_between(
        timestamp(date(2025, 3, 30)), timestamp(datetime(2025, 3, 30, 6, 30))
    )
    assert session.range(1).select(hours).first()[0] == 6.5


@pytest.mark.parametrize(
    ("grain", "last", "days"),
    [
        ("day", date(2024, 3, 1), ["2024-02-28", "2024-02-29", "2024-03-01"]),
        ("week", date(2024, 3, 4), ["2024-02-26", "2024-03-04"]),
        ("month", date(2024, 3, 31), ["2024-02-01", "2024-03-01"]),
        ("year", date(2024, 2, 27), []),
    ],
)
def test_date_spine_includes_every_period_overlapping_range(spark, grain, last, days):
    spine = date_spine(spark.range(1), lit(date(2024, 2, 28)), lit(last), grain)
    assert [str(row.date_day) for row in spine.collect()] == days


def test_unknown_grain_raises():
    with pytest.raises(ValueError, match="unknown time grain"):
        period_start("day", "fortnight")
