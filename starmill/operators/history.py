"""SCD Type 2 history: each version of a key is valid from one change until the next."""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, expr, greatest, lead, lit

from starmill.functions.keys import surrogate_key
from starmill.operators.layers import LAYER, LayeredTable, get_latest_per_key
from starmill.operators.merge import ChangeFeed, iter_pending_loads
from starmill.operators.spines import date_spine
from starmill.sources.tables import Table


def make_scd2_table(table: Table, feed: ChangeFeed) -> LayeredTable:
    """Return an SCD2 table in which closing a version rewrites only that version."""
    return LayeredTable(table, [feed.key, feed.updated_at])


def take_snapshots(target: LayeredTable, changes: DataFrame, feed: ChangeFeed) -> None:
    """Apply pending loads to a table from `make_scd2_table`. Keys absent from a load stay open."""
    for load in iter_pending_loads(target.table, changes, feed):
        df = load.offers.withColumn("_offered", lit(True))
        if target.table.exists:
            open_versions = target.concerning(load.offers, load.layer).where(
                "valid_to IS NULL"
            )
            df = df.unionByName(open_versions, allowMissingColumns=True).select(
                df.columns
            )
        target.put(load.layer, _open_and_close_versions(df, feed), **load.marks)
    if not target.table.exists:
        target.reshape(
            _open_and_close_versions(
                changes.drop(feed.load).withColumn("_offered", lit(True)), feed
            )
        )
    target.compact()


def _open_and_close_versions(df: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return newly opened and closed versions, given stored and incoming (`_offered`) rows.

    An incoming change applies only if its key is new or it is later than the current version.
    """
    key, time_col = feed.key, feed.updated_at
    columns = [
        name for name in df.columns if name not in (feed.tie_breaker, "_offered")
    ]
    struct_fields = ", ".join(
        [time_col, *(name for name in columns if name not in (key, time_col))]
    )
    current_and_incoming = df.groupBy(key).agg(
        expr(f"max(struct({struct_fields})) FILTER (WHERE _offered IS NULL) AS _open"),
        expr(f"max(struct({struct_fields})) FILTER (WHERE _offered) AS _offer"),
    )
    versions = (
        current_and_incoming.where(
            f"_open IS NULL OR _offer.{time_col} > _open.{time_col}"
        )
        .selectExpr(
            key,
            f"stack(2, _open, _offer.{time_col}, _offer, NULL) AS (_version, valid_to)",
        )
        .where("_version IS NOT NULL")
        .select(key, "_version.*", "valid_to")
    )
    return versions.select(
        *columns,
        surrogate_key(key, time_col, separator="|").alias("scd_id"),
        col(time_col).alias("updated_at"),
        col(time_col).alias("valid_from"),
        "valid_to",
    )


def add_validity_ranges(versions: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Set `valid_from` to each version's change time and `valid_to` to that of the next version.

    The input has one row per key and change date, so window size is bounded by the number of dates.
    """
    window = Window.partitionBy(feed.key).orderBy(feed.updated_at)
    changed_at = col(feed.updated_at)
    return versions.withColumns(
        {"valid_from": changed_at, "valid_to": lead(changed_at).over(window)}
    )


def merge_into_history(
    target: LayeredTable, layer: str, changes: DataFrame, feed: ChangeFeed, **marks: Any
) -> None:
    """Upsert one version per key and change date. A late change splits the version it falls into.

    Only new versions and those whose `valid_to` changed are written to the SCD2 table.
    """
    valid_changes = changes.where(feed.is_usable)
    df = valid_changes.withColumns(
        {LAYER: lit(None).cast("int"), "_stored_end": lit(None)}
    )
    if target.table.exists:
        existing = target.concerning(valid_changes, layer).withColumnRenamed(
            "valid_to", "_stored_end"
        )
        df = df.unionByName(existing.drop("valid_from"))
    deduplicated = get_latest_per_key(
        df, [feed.key, feed.updated_at], [feed.tie_breaker, LAYER]
    )
    is_changed = f"{LAYER} IS NULL OR valid_to IS DISTINCT FROM _stored_end"
    changed = (
        add_validity_ranges(deduplicated, feed)
        .where(is_changed)
        .drop(LAYER, "_stored_end")
    )
    target.put(layer, changed, **marks)
    target.compact()


def replay_snapshots(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Compute in a single pass the versions that `take_snapshots` would record incrementally."""
    earlier_loads = (
        Window.partitionBy(feed.key)
        .orderBy(feed.load)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = (
        feed.latest(changes.where(feed.is_usable), feed.load)
        .withColumn("_open_since", F.max(feed.updated_at).over(earlier_loads))
        .where(f"_open_since IS NULL OR {feed.updated_at} > _open_since")
        .drop("_open_since", feed.tie_breaker, feed.load)
    )
    return add_validity_ranges(versions, feed)


def as_of(history: DataFrame, day: date) -> DataFrame:
    """Return the version of each key that was valid on `day`."""
    is_expired = coalesce(col("valid_to") <= day, lit(False))
    return history.where((col("valid_from") <= day) & ~is_expired)


def count_daily_versions(
    history: DataFrame, column: str, start: date, end: date
) -> DataFrame:
    """Count valid versions per day and value of `column`, omitting zero counts.

    To avoid exploding versions into daily rows, each contributes +1 at `valid_from` and -1 at
    `valid_to`. The running total of these deltas is then forward-filled over a date spine.
    """
    deltas = (
        history.select(
            column, expr("stack(2, valid_from, 1, valid_to, -1) AS (day, step)")
        )
        .where(col("day") <= end)
        .groupBy(column, greatest("day", lit(start)).alias("day"))
        .agg(F.sum("step").alias("step"))
    )
    window = Window.partitionBy(column).orderBy("day")
    running_totals = deltas.select(
        column,
        "day",
        F.sum("step").over(window).alias("versions"),
        coalesce(date_sub(lead("day").over(window), 1), lit(end)).alias("until"),
    ).where("versions > 0")
    return date_spine(running_totals, col("day"), col("until")).select(
        "date_day", column, "versions"
    )
