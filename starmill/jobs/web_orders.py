"""Web order tables, maintained incrementally from the order change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.models.web_orders import (
    COLUMNS,
    FEED,
    LEGACY_COLUMNS,
    select_changes,
    deduplicate_order_states,
)
from starmill.operators import history, load_audit
from starmill.operators.layers import LayeredTable
from starmill.operators.merge import IncrementalTable
from starmill.plans.project import Project
from starmill.plans.schedule import FEED_START, LAST_DAY
from starmill.sources.tables import Warehouse


def _read_order_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return Project(spark, source_dir)["order_feed"]


def _get_incremental_table(
    spark: SparkSession, warehouse_dir: str | None, name: str
) -> IncrementalTable:
    return IncrementalTable(Warehouse(spark, warehouse_dir).table(name), FEED)


def _get_snapshot_table(spark: SparkSession, warehouse_dir: str | None) -> LayeredTable:
    return history.make_scd2_table(
        Warehouse(spark, warehouse_dir).table("orders_snapshot"), FEED
    )


def raw_orders_union(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish `raw_orders` with the deduplicated order states from all loads.

    Also registers the table as the temp view `raw_orders_preview`.
    """
    deduplicated_df = deduplicate_order_states(_read_order_feed(spark, source_dir))
    published_df = Warehouse(spark, warehouse_dir).publish(
        "raw_orders", deduplicated_df
    )
    published_df.createOrReplaceTempView("raw_orders_preview")
    return published_df


def orders_incremental(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert new loads into `orders_current`, applying only changes newer than its watermark.

    With `full_refresh`, the table is rebuilt from all loads instead, which recovers late-arriving
    changes. Also registers the table as the temp view `orders_current_preview`.
    """
    table = _get_incremental_table(spark, warehouse_dir, "orders_current")
    update = table.full_refresh if full_refresh else table.catch_up
    update(select_changes(_read_order_feed(spark, source_dir)))
    current_df = table.store.read()
    current_df.createOrReplaceTempView("orders_current_preview")
    return current_df


def orders_full_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild `orders_current` from all loads to recover late-arriving changes."""
    return orders_incremental(spark, source_dir, warehouse_dir, full_refresh=True)


def orders_incremental_schema_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    last_former_load: int = 2,
) -> DataFrame:
    """Upsert loads across a schema change, evolving the table schema without a rebuild.

    Loads through `last_former_load` have the amount column; later loads replace it with platform.
    """
    feed_df = _read_order_feed(spark, source_dir)
    table = _get_incremental_table(spark, warehouse_dir, "orders_synced")
    last_load = table.store.table.marks.get("last_load")
    if last_load is None or last_load <= last_former_load:
        table.catch_up(
            select_changes(
                feed_df.where(col(FEED.load) <= last_former_load), LEGACY_COLUMNS
            )
        )
    table.catch_up(select_changes(feed_df))
    return table.store.read()


def orders_incremental_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the watermark and row counts for each load of `orders_incremental`."""
    return load_audit.build_load_log(
        _read_order_feed(spark, source_dir), FEED
    ).withColumnsRenamed(
        {"keys_inserted": "orders_inserted", "keys_updated": "orders_updated"}
    )


def orders_incremental_drift(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return orders missing or stale in `orders_incremental`, to show if a full refresh is needed.

    Audits the published table if it exists, otherwise the table that the feed would produce.
    """
    store = _get_incremental_table(spark, warehouse_dir, "orders_current").store
    published_df = store.read() if store.table.exists else None
    return load_audit.drift(
        _read_order_feed(spark, source_dir),
        FEED,
        ["modified_at", "status"],
        published_df,
    )


def orders_snapshot(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply each new load to `orders_snapshot`, the SCD Type 2 history of orders."""
    store = _get_snapshot_table(spark, warehouse_dir)
    history.take_snapshots(
        store, select_changes(_read_order_feed(spark, source_dir)), FEED
    )
    return store.read()


def _load_order_versions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    columns: tuple[str, ...],
) -> DataFrame:
    """Read the published snapshot table if it exists, otherwise replay the feed for `columns`."""
    if (
        warehouse_dir
        and (store := _get_snapshot_table(spark, warehouse_dir)).table.exists
    ):
        return store.read()
    return history.replay_snapshots(
        select_changes(_read_order_feed(spark, source_dir), columns), FEED
    )


def orders_as_of(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = date(2025, 1, 31),
) -> DataFrame:
    """Return orders as of `day` from the snapshot history, for restating a closed month."""
    return history.as_of(
        _load_order_versions(spark, source_dir, warehouse_dir, COLUMNS), day
    ).select(*COLUMNS)


def orders_status_by_day(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = FEED_START,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count orders by day and status from the snapshot history."""
    versions_df = _load_order_versions(
        spark, source_dir, warehouse_dir, (FEED.key, FEED.updated_at, "status")
    )
    counts_df = history.count_daily_versions(versions_df, "status", first_day, last_day)
    return counts_df.withColumnRenamed("versions", "order_count")
