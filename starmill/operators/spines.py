"""Date spines and time window filters."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, datediff, explode, lit, sequence, when

from starmill.functions.dates import period_start, timestamp


def date_spine(
    df: DataFrame, start: Column, end: Column, grain: str = "day"
) -> DataFrame:
    """Repeat each row for every period that overlaps the dates `start` through `end`, inclusive.

    The new column `date_day` is the period's start date. An empty or null range yields no rows.
    """
    days = datediff(end, start)
    offset = explode(when(days >= 0, sequence(lit(0), days)))
    day = date_add(start, col("_offset"))
    period = period_start(day, grain)
    return (
        df.select("*", offset.alias("_offset"))
        .where((col("_offset") == 0) | (day == period))
        .select(*df.columns, period.alias("date_day"))
    )


def filter_recent(
    df: DataFrame, column: str, now: datetime, lookback_days: int = 7
) -> DataFrame:
    """Keep rows from `lookback_days` before `now` onward, to speed up development runs."""
    return df.where(col(column) >= timestamp(now - timedelta(days=lookback_days)))
