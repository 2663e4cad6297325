"""Dimension and calendar tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import convert_timezone, date_sub, expr, lit

from starmill.functions.dates import period_start
from starmill.operators.joins import broadcast_if_small
from starmill.operators.spines import date_spine

FIRST_CALENDAR_DAY = date(1992, 1, 1)
METRIC_CALENDAR_DAYS = 3650
BUSINESS_TIME_ZONE = "America/Los_Angeles"

# Output columns of each model, in order.
CUSTOMER_COLUMNS = """
    customer_key name address nation region phone_number account_balance market_segment""".split()
SUPPLIER_COLUMNS = """
    supplier_key supplier_name supplier_address nation region phone_number
    account_balance""".split()
PART_COLUMNS = (
    "part_key manufacturer name brand type size container retail_price".split()
)
PART_SUPPLIER_COLUMNS = """
    part_supplier_key part_key part_name manufacturer brand part_type part_size container
    retail_price supplier_key supplier_name supplier_address phone_number account_balance
    nation_key available_quantity cost""".split()


def _join_geography(df: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Add nation and region names, dropping unmatched rows."""
    nation_names = broadcast_if_small(nations.withColumnRenamed("name", "nation"))
    region_names = broadcast_if_small(regions.withColumnRenamed("name", "region"))
    return df.join(nation_names, "nation_key").join(region_names, "region_key")


def customers(staged: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Return customers with a matching nation and region, preserving duplicate keys."""
    return _join_geography(staged, nations, regions).select(*CUSTOMER_COLUMNS)


def suppliers(staged: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Return suppliers with a matching nation and region."""
    return _join_geography(staged, nations, regions).select(*SUPPLIER_COLUMNS)


def parts(staged: DataFrame) -> DataFrame:
    """Return all parts, including those never offered or ordered."""
    return staged.select(*PART_COLUMNS)


def part_suppliers(
    catalogue: DataFrame, offers: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Enrich supply offers with part and supplier attributes, dropping unmatched offers."""
    column_renames = {name: f"part_{name}" for name in ("name", "type", "size")}
    offers_with_parts = offers.join(
        catalogue.withColumnsRenamed(column_renames), "part_key"
    )
    return offers_with_parts.join(vendors, "supplier_key").selectExpr(
        *PART_SUPPLIER_COLUMNS
    )


def _get_latest_load(source: DataFrame) -> DataFrame:
    """Return the latest load timestamp as `now`, so calendar rebuilds are deterministic."""
    return source.agg(expr("max(loaded_at) AS now"))


def all_days(source: DataFrame) -> DataFrame:
    """Build a date spine from 1992 until one year after the latest load (exclusive)."""
    end_date = expr("date_sub(add_months(CAST(now AS date), 12), 1)")
    return date_spine(
        _get_latest_load(source), lit(FIRST_CALENDAR_DAY), end_date
    ).select("date_day")


def time_spine(source: DataFrame) -> DataFrame:
    """Build a ten-year date spine with quarters, up to the latest load's local business date."""
    today = convert_timezone(lit("UTC"), lit(BUSINESS_TIME_ZONE), "now").cast("date")
    days = date_spine(
        _get_latest_load(source), date_sub(today, METRIC_CALENDAR_DAYS), today
    )
    quarter = period_start("date_day", "quarter").alias("almost_fiscal_quarter")
    return days.select("date_day", quarter)
