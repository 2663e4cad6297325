"""Aggregations of the one-minute bars delivered by trading venues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

VOLUME_AGGREGATES = (
    "sum(number_of_contracts) AS contracts",
    "sum(number_of_trades) AS trades",
)


def aggregate_daily_bars(bars: DataFrame) -> DataFrame:
    """Build one OHLC bar per security and day, breaking time ties by `file_name` and `line_no`.

    Open and close prices use aggregates rather than window functions, so a heavily traded
    security's bars are partially aggregated before the shuffle.
    """
    sort_key = "struct(trade_time, file_name, line_no)"
    price_aggregates = (
        f"min_by(start_price, {sort_key}) FILTER (WHERE start_price IS NOT NULL) AS open_price",
        "max(max_price) AS high_price",
        "min(min_price) AS low_price",
        f"max_by(end_price, {sort_key}) FILTER (WHERE end_price IS NOT NULL) AS close_price",
    )
    return (
        bars.dropna(subset=["security_id", "trade_date", "trade_time"])
        .groupBy("security_id", "trade_date")
        .agg(*map(expr, price_aggregates + VOLUME_AGGREGATES))
    )


def aggregate_segment_volumes(bars: DataFrame) -> DataFrame:
    """Return the number of bars, contracts and trades by trading day and market segment."""
    return bars.groupBy("trade_date", "market_segment").agg(
        expr("count(*) AS bar_count"), *map(expr, VOLUME_AGGREGATES)
    )
