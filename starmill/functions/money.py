"""Exact monetary arithmetic. Rounds half away from zero to match the accounting records.

Tables store decimals. Sums over order lines are computed in mills (integer thousandths of the
currency unit) because Spark allocates objects for every decimal operation but not for integer
operations. Helpers ending in `_sql` return SQL strings for use in other expressions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

MONEY = "decimal(16,3)"

# Amount columns included in every account report, in output order.
ACCOUNT_FIELDS = (
    "gross_item_sales_amount",
    "item_discount_amount",
    "item_tax_amount",
    "net_item_sales_amount",
)


def money(amount: str) -> Column:
    """Cast a column or SQL expression to a monetary amount with three decimal places."""
    return expr(f"CAST({amount} AS {MONEY})")


def checked_money(amount: str) -> Column:
    """Cast like `money`, but always raise on overflow. A plain cast raises only in ANSI mode."""
    overflow_error = (
        f"raise_error(concat('the amount ', {amount}, ' does not fit {MONEY}'))"
    )
    return expr(
        f"coalesce(try_cast({amount} AS {MONEY}), nvl2({amount}, {overflow_error}, NULL))"
    )


def total(amount: str, scale: int = 3) -> Column:
    """Sum a column or SQL expression as a maximum-precision decimal; null if it has no values."""
    return expr(f"CAST(sum({amount}) AS decimal(38,{scale}))")


def total_from_mills(mills: str, scale: int = 3) -> Column:
    """Compute the `total`, in currency units, of an amount given in mills.

    Whole units and remainders are summed separately, which is exact up to 9e18 units per group.
    """
    units_sum = f"sum(({mills}) DIV 1000)"
    remainder_sum = f"sum(({mills}) % 1000)"
    return expr(f"CAST({units_sum} + {remainder_sum} * 0.001 AS decimal(38,{scale}))")


def hundredths_sql(column: str) -> str:
    """Convert a scale-2 decimal to integer hundredths via double, lossless up to 15 digits."""
    return f"CAST(rint(CAST({column} AS double) * 100) AS bigint)"


def rounded_quotient_sql(dividend: str, divisor: str | int) -> str:
    """Divide two integers and round the quotient x to the nearest integer: trunc(2x) - trunc(x)."""
    return f"(2 * ({dividend}) DIV ({divisor}) - ({dividend}) DIV ({divisor}))"


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns as doubles, returning null where the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def cents_to_dollars(cents: Column, precision: int = 2) -> Column:
    """Convert integer cents to dollars with `precision` decimal places; null if over 16 digits."""
    dollars = cents.cast("decimal(20,0)") * Decimal("0.01")
    return dollars.try_cast(f"decimal(16,{precision})")
