"""Aggregate tables whose sums are updated incrementally with each batch."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmill.operators.layout import gathered_by
from starmill.sources.tables import Table


def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by `keys`, preserving column order and types."""
    sums = [
        expr(f"CAST(sum({name}) AS {data_type}) AS {name}")
        for name, data_type in df.dtypes
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*sums).select(df.columns)


def add_to_totals(
    table: Table, batch_df: DataFrame, keys: Sequence[str], **marks: Any
) -> None:
    """Add `batch_df` (one row per `keys`) to an aggregate table small enough to rewrite in full."""
    totals_df = (
        sum_by_keys(batch_df.unionByName(table.read()), keys)
        if table.exists
        else batch_df
    )
    table.replace(totals_df, **marks)


def add_to_daily_totals(
    table: Table, batch_df: DataFrame, keys: Sequence[str], day: str, **marks: Any
) -> None:
    """Like `add_to_totals`, but for large tables: rewrite only the day partitions in `batch_df`."""
    if not table.exists:
        table.replace_partitions(gathered_by(batch_df, day), day, **marks)
        return
    batch_df.persist()
    try:
        batch_days = [row[0] for row in batch_df.select(day).distinct().collect()]
        totals_df = sum_by_keys(
            batch_df.unionByName(table.read_partitions(day, batch_days)), keys
        )
        table.replace_partitions(gathered_by(totals_df, day), day, **marks)
    finally:
        batch_df.unpersist()
