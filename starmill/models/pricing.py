"""Order line pricing: unit prices, discount, tax and net amount.

Each amount is rounded to three decimal places before later calculations use it, and is null if any
input is null. `extended_price` is the price of the whole line, and discounts are negative amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.functions.money import (
    checked_money,
    hundredths_sql,
    money,
    rounded_quotient_sql,
)

# Staged line columns used for pricing, and SQL expressions for each in integer hundredths.
INPUT_COLUMNS = ("extended_price", "quantity", "discount_percentage", "tax_rate")
_CENTS, _HUNDREDTHS_OF_UNITS, _PERCENT_OFF, _PERCENT_TAX = map(
    hundredths_sql, INPUT_COLUMNS
)

# Use integer division: decimal division would cost as much as all other amounts combined.
_UNIT_PRICE_MILLS = rounded_quotient_sql(
    f"{_CENTS} * 1000", f"nullif({_HUNDREDTHS_OF_UNITS}, 0)"
)

# SQL expressions for the line amounts published in output tables.
AMOUNT_EXPRS = {
    "base_price": f"{_UNIT_PRICE_MILLS} * 0.001",
    "discounted_price": "base_price * (1 - discount_percentage)",
    "discounted_item_sales_amount": "extended_price * (1 - discount_percentage)",
    "item_discount_amount": "-extended_price * discount_percentage",
    "item_tax_amount": "(extended_price + item_discount_amount) * tax_rate",
    "net_item_sales_amount": "extended_price + item_discount_amount + item_tax_amount",
}

# The amounts used in sums, in integer mills (thousandths). Tests verify that both forms agree.
MILLS_EXPRS = {
    "gross_mills": f"{_CENTS} * 10",
    "discounted_mills": rounded_quotient_sql(
        f"gross_mills * (100 - {_PERCENT_OFF})", 100
    ),
    "discount_mills": rounded_quotient_sql(f"-gross_mills * {_PERCENT_OFF}", 100),
    "tax_mills": rounded_quotient_sql(
        f"(gross_mills + discount_mills) * {_PERCENT_TAX}", 100
    ),
    "net_mills": "gross_mills + discount_mills + tax_mills",
}


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add the `AMOUNT_EXPRS` columns to staged lines. Spark prunes any that are unused.

    Decimal overflow fails the job regardless of the session's ANSI setting.
    """
    is_ansi = lines.sparkSession.conf.get("spark.sql.ansi.enabled").lower() == "true"
    cast_money = money if is_ansi else checked_money
    return lines.select(
        "*", *(cast_money(expr).alias(name) for name, expr in AMOUNT_EXPRS.items())
    )


def with_mills(lines: DataFrame) -> DataFrame:
    """Add the `MILLS_EXPRS` columns to staged lines, for aggregation with `total_from_mills`."""
    return lines.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in MILLS_EXPRS.items())
    )
