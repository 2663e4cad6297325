"""Order facts by event day: initial load, incremental runs, backfills and late data reporting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starmill.functions.dates import timestamp
from starmill.functions.money import total
from starmill.models import daily_orders, staging
from starmill.models.daily_orders import BEGIN, LOOKBACK_DAYS
from starmill.operators.day_batches import PARTITION_COLUMN, BuildDays, DailyTable
from starmill.plans.project import Project
from starmill.plans.schedule import DAILY_RUNS, LAST_DAY, RUN_TIME
from starmill.session import materialize
from starmill.sources.tables import Warehouse

TABLE = "fct_orders_daily"

# Table columns that describe an order, in output order.
ORDER_COLUMNS = """
    order_key order_date order_time customer_key status_code priority_code clerk_name
    ship_priority order_count return_count item_discount_amount item_tax_amount
    net_item_sales_amount gross_item_sales_amount event_day""".split()


def _make_daily_builder(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> BuildDays:
    """Return a partition builder that reads rows loaded by `as_of`, recorded in `built_at`."""
    project = Project(spark, source_dir, as_of=as_of)
    built_at = timestamp(as_of) if as_of else lit(None).cast("timestamp_ntz")

    def build_partitions(first_day: date, last_day: date) -> DataFrame:
        facts_df = daily_orders.facts(
            project["stg_orders"], project["stg_line_items"], first_day, last_day
        )
        return facts_df.withColumn("built_at", built_at)

    return build_partitions


def _run_incremental_load(
    daily_table: DailyTable, source_dir: str, run_time: datetime
) -> None:
    """Run one load, first resuming any earlier day's interrupted run at its original as-of time."""
    run_times = [run_time]
    last_run_time = daily_table.table.marks.get("run_time")
    if (
        daily_table.unfinished
        and last_run_time
        and daily_table.table.marks["request"] == f"run {last_run_time[:10]}"
    ):
        if (
            interrupted_run_time := datetime.fromisoformat(last_run_time)
        ).date() < run_time.date():
            run_times.insert(0, interrupted_run_time)
    for as_of in run_times:
        build_partitions = _make_daily_builder(
            daily_table.table.spark, source_dir, as_of
        )
        daily_table.run(build_partitions, as_of.date(), run_time=as_of.isoformat())


def daily_orders_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    begin: date = BEGIN,
    run_day: date = LAST_DAY,
    full_refresh: bool = False,
    days_per_commit: int = DailyTable.days_per_commit,
) -> DataFrame:
    """Build the missing daily partitions from `begin` through `run_day` using all source rows.

    Partitions are committed in batches of `days_per_commit`, and committed batches survive an
    interruption. Rerunning a completed job overwrites only the most recent partitions. Requesting
    a `full_refresh` raises an error.
    """
    table = Warehouse(spark, warehouse_dir).table(TABLE)
    daily_table = DailyTable(table, begin, LOOKBACK_DAYS, days_per_commit)
    daily_table.run(_make_daily_builder(spark, source_dir), run_day, full_refresh)
    return daily_table.table.read().select(*ORDER_COLUMNS)


def daily_orders_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = DAILY_RUNS,
    begin: date = BEGIN,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """For each run time, rebuild that day and the previous `lookback` days to capture late data.

    Returns each order's counts and net amount, with the time of the run that last built it.
    """
    daily_table = DailyTable(
        Warehouse(spark, warehouse_dir).table(TABLE), begin, lookback
    )
    for run_time in sorted(run_times):
        _run_incremental_load(daily_table, source_dir, run_time)
    return daily_table.table.read().select(
        "order_key",
        PARTITION_COLUMN,
        "built_at",
        "line_count",
        "return_count",
        "net_item_sales_amount",
    )


def daily_orders_downstream(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = DAILY_RUNS,
    begin: date = BEGIN,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Load as in `daily_orders_run`, copying completed partitions downstream after each run.

    Returns the order count and net amount per day from the downstream table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    upstream = DailyTable(warehouse.table(TABLE), begin, lookback)
    downstream = DailyTable(warehouse.table(f"{TABLE}_downstream"), begin)
    for run_time in sorted(run_times):
        _run_incremental_load(upstream, source_dir, run_time)
        downstream.follow(upstream)
    net_col = "net_item_sales_amount"
    grouped_by_day = downstream.table.read().groupBy(PARTITION_COLUMN)
    return grouped_by_day.agg(
        count("*").alias("order_count"), total(net_col).alias(net_col)
    )


def daily_orders_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2024, 9, 20),
    last_day: date = date(2024, 9, 22),
    begin: date = date(2024, 9, 1),
    first_run_day: date = date(2024, 9, 24),
) -> DataFrame:
    """Backfill only the partitions from `first_day` through `last_day` using all source rows.

    If the table is not loaded through `first_run_day`, it is first built as of the end of that day.
    """
    daily_table = DailyTable(Warehouse(spark, warehouse_dir).table(TABLE), begin)
    if max(daily_table.finished, default=date.min) < first_run_day:
        end_of_day = datetime.combine(first_run_day, time.max)
        daily_table.run(
            _make_daily_builder(spark, source_dir, end_of_day), first_run_day
        )
    daily_table.backfill(_make_daily_builder(spark, source_dir), first_day, last_day)
    amount_cols = ("gross_item_sales_amount", "net_item_sales_amount")
    return daily_table.table.read().select(
        "order_key", PARTITION_COLUMN, "order_date", "line_count", *amount_cols
    )


def daily_orders_repair(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    first_day: date = BEGIN,
    repair_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild partitions from `first_day` on that received line items after their lookback window.

    Skips partitions that an upcoming run will rebuild anyway. Returns the repaired days with their
    line item counts before the repair and as of `repair_time`.
    """
    project = Project(spark, source_dir, as_of=repair_time)
    daily_table = DailyTable(Warehouse(spark, warehouse_dir).table(TABLE), first_day)
    last_day = max(daily_table.finished) - timedelta(days=LOOKBACK_DAYS)
    existing_df = daily_table.table.read().where(
        col(PARTITION_COLUMN).between(first_day, last_day)
    )
    orders_df = daily_orders.filter_orders_by_event_day(
        project["stg_orders"], first_day, last_day
    )
    stale_days_df = materialize(
        daily_orders.find_stale_days(existing_df, orders_df, project["stg_line_items"])
    )
    daily_table.repair(
        _make_daily_builder(spark, source_dir, repair_time),
        (row[PARTITION_COLUMN] for row in stale_days_df.collect()),
    )
    return stale_days_df


def daily_orders_late_loss(
    spark: SparkSession,
    source_dir: str,
    first_day: date = BEGIN,
    last_day: date = LAST_DAY,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Report line items and revenue that missed the lookback window, to find days to backfill."""
    project = Project(spark, source_dir)
    orders_df = staging.orders(project["src_orders"], "loaded_at")
    line_items_df = staging.line_items(project["src_lineitem"], "loaded_at")
    orders_in_range_df = daily_orders.filter_orders_by_event_day(
        orders_df, first_day, last_day
    )
    return daily_orders.summarize_missed_late_lines(
        orders_in_range_df, line_items_df, lookback
    )
