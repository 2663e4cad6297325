"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc

GRAINS = ("day", "week", "month", "quarter", "year")


def timestamp(value: datetime | date) -> Column:
    """Return a `timestamp_ntz` literal, the type used by the sources. Dates map to midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def period_start(date_col: Column | str, grain: str) -> Column:
    """Truncate a date to the given time grain. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown time grain {grain!r}; choose from {', '.join(GRAINS)}"
        )
    if grain == "day":
        return col(date_col) if isinstance(date_col, str) else date_col
    return trunc(date_col, grain)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`, both `timestamp_ntz` columns."""
    return (end - start).cast("decimal(20,6)").cast("double") / 3600
