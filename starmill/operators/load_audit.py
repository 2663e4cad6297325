"""Audits of the changes an `IncrementalTable` applies or misses, derived from the change feed.

A load's latest change is either applied or no later than the watermark. The watermark before a
load is therefore the maximum change time of all earlier loads, so no load has to be replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, struct, when

from starmill.operators.joins import broadcast_if_small
from starmill.operators.merge import ChangeFeed
from starmill.session import materialize


def _compute_load_watermarks(df: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return each load's starting watermark, materialized so the result's size can be measured."""
    prior_loads = Window.orderBy(feed.load).rowsBetween(Window.unboundedPreceding, -1)
    loads_df = df.groupBy(feed.load).agg(
        F.max(when(feed.is_usable, col(feed.updated_at))).alias("watermark"),
        count("*").alias("rows_delivered"),
        count_if(~feed.is_usable).alias("rows_ignored"),
    )
    return materialize(
        loads_df.withColumn("watermark", F.max("watermark").over(prior_loads))
    )


def _passes_watermark(feed: ChangeFeed) -> Column:
    return expr(f"watermark IS NULL OR {feed.updated_at} > watermark")


def build_load_log(df: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Report each load's watermark, row counts, inserted and updated key counts, and table size."""
    loads_df = _compute_load_watermarks(df, feed)
    joined_df = df.where(feed.is_usable).join(broadcast_if_small(loads_df), feed.load)
    is_new = col(feed.load) == F.min(feed.load).over(Window.partitionBy(feed.key))
    upsert_stats_df = (
        joined_df.where(_passes_watermark(feed))
        .groupBy(feed.key, feed.load)
        .count()
        .withColumn("is_new", is_new)
        .groupBy(feed.load)
        .agg(
            expr("sum(count) AS rows_taken"),
            expr("count_if(is_new) AS keys_inserted"),
            expr("count_if(NOT is_new) AS keys_updated"),
        )
    )
    return (
        loads_df.join(upsert_stats_df, feed.load, "left")
        .fillna(0, upsert_stats_df.columns[1:])
        .withColumn(
            "table_rows", F.sum("keys_inserted").over(Window.orderBy(feed.load))
        )
    )


def drift(
    df: DataFrame,
    feed: ChangeFeed,
    columns: Sequence[str],
    target_df: DataFrame | None = None,
) -> DataFrame:
    """Return the keys that are 'missing' from the target or have 'stale' values in `columns`.

    If `target_df` is omitted, the target's contents are derived from the change feed `df`.
    """
    values = struct(*columns)
    ordering = struct(feed.updated_at, feed.tie_breaker)
    valid_df = df.where(feed.is_usable)
    latest = max_by(values, ordering).alias("latest")
    if target_df is None:
        stored = max_by(values, when(_passes_watermark(feed), ordering)).alias("stored")
        joined_df = valid_df.join(
            broadcast_if_small(_compute_load_watermarks(df, feed)), feed.load
        )
        comparison_df = joined_df.groupBy(feed.key).agg(stored, latest)
    else:
        stored_df = target_df.select(feed.key, values.alias("stored"))
        comparison_df = (
            valid_df.groupBy(feed.key).agg(latest).join(stored_df, feed.key, "left")
        )
    return comparison_df.where("stored IS DISTINCT FROM latest").selectExpr(
        feed.key,
        "IF(stored IS NULL, 'missing', 'stale') AS drift",
        *(
            f"{side}.{name} AS {side}_{name}"
            for side in ("stored", "latest")
            for name in columns
        ),
    )
