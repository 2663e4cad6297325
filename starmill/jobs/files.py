"""CSV ingestion jobs for trading venue price bars and manually maintained seed files.

Each job reads files recursively from `files_dir`. If it is not set, the job reads the raw table
of file lines populated by an upstream loader.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmill.models import trades
from starmill.operators.joins import union_all
from starmill.plans.external import FILE_NAME_COLUMN, ExternalTable
from starmill.plans.layouts import SEED_ORDERS, SEED_RATES, TRADES
from starmill.plans.project import Project
from starmill.plans.schedule import FILE_REFRESHES
from starmill.session import tuned
from starmill.sources.delimited import (
    align_by_header,
    infer_layout,
    infer_types,
    is_valid,
    find_rejected_lines,
    parse_valid_lines,
)
from starmill.sources.files import (
    LineTable,
    TextFiles,
    TextFolder,
    with_line_numbers,
    number_and_filter_lines,
)
from starmill.sources.tables import Warehouse


def _trade_files(
    spark: SparkSession, source_dir: str, files_dir: str | None
) -> TextFiles:
    if files_dir:
        return TextFolder(spark, files_dir)
    return LineTable(Project(spark, source_dir)["trade_lines"])


def _read_upload_lines(
    spark: SparkSession, source_dir: str, files_dir: str | None, dataset: str
) -> DataFrame:
    if files_dir:
        return with_line_numbers(TextFolder(spark, files_dir).scan())
    uploads_df = Project(spark, source_dir)["upload_lines"]
    return with_line_numbers(uploads_df.where(col("dataset") == dataset))


def external_trades_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load all trade files into `trades` by source file, quarantining invalid lines."""
    table = ExternalTable(Warehouse(spark, warehouse_dir), "trades", TRADES)
    table.take(_trade_files(spark, source_dir, files_dir).scan(), delivery="all")
    return table.read()


def external_location_load(
    spark: SparkSession, files_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load an entire storage location into `trades` and reconcile the line counts of each file.

    Files are identified by relative path. Each file's valid, invalid and header lines add up to
    its total line count. Files that are empty or still being copied are listed in `trades_skipped`.
    """
    warehouse = Warehouse(tuned(spark), warehouse_dir)
    files = TextFolder(spark, files_dir)
    table = ExternalTable(warehouse, "trades", TRADES)
    table.take(files.scan(), delivery="all")
    warehouse.publish("trades_skipped", files.skipped())
    file_stats_df = table.account(files.listing(), "all", col("number_of_contracts"))
    return file_stats_df.withColumnsRenamed(
        {"file_name": FILE_NAME_COLUMN, "control_total": "contracts"}
    )


def external_trades_rejects(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Publish only the quarantine table of invalid trade lines and their rejection reasons."""
    raw_lines_df = _trade_files(spark, source_dir, files_dir).scan()
    rejected_df = find_rejected_lines(
        number_and_filter_lines(raw_lines_df, ~is_valid(TRADES))[1], TRADES
    )
    return Warehouse(spark, warehouse_dir).publish("trades_quarantine", rejected_df)


def external_trades_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_dir: str | None = None,
    refresh_times: Sequence[datetime] = FILE_REFRESHES,
) -> DataFrame:
    """Load new files into `trades_refreshed` at each refresh time and return the file registry."""
    table = ExternalTable(Warehouse(spark, warehouse_dir), "trades_refreshed", TRADES)
    files = _trade_files(spark, source_dir, files_dir)
    for refresh_time in sorted(refresh_times):
        table.refresh(files, refresh_time, control_total=col("number_of_contracts"))
    return table.register.read().withColumnRenamed("control_total", "contracts")


def trades_daily_bars(
    spark: SparkSession, source_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Compute open, high, low, close and volume (OHLCV) bars per security and trading day."""
    lines_df = with_line_numbers(_trade_files(spark, source_dir, files_dir).scan())
    return trades.aggregate_daily_bars(
        parse_valid_lines(lines_df, TRADES, "file_name", "line_no")
    )


def seed_orders_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Publish the valid lines of the order seed files as `seed_orders`."""
    orders_df = parse_valid_lines(
        _read_upload_lines(spark, source_dir, files_dir, "orders"), SEED_ORDERS
    )
    return Warehouse(spark, warehouse_dir).publish("seed_orders", orders_df)


def seed_rates_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Publish the contract rates as `seed_rates`, rounded to cents and to whole numbers."""
    parsed_df = parse_valid_lines(
        _read_upload_lines(spark, source_dir, files_dir, "rates"), SEED_RATES
    )
    rates_df = parsed_df.selectExpr(
        "effective_date",
        "CAST(rate AS decimal(10,2)) AS rate",
        "CAST(rate AS decimal(38,0)) AS rate_whole",
    )
    return Warehouse(spark, warehouse_dir).publish("seed_rates", rates_df)


def seed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lines rejected by the seed loads, for manual correction."""
    return union_all(
        [
            find_rejected_lines(
                _read_upload_lines(spark, source_dir, None, dataset), layout
            ).select(lit(dataset).alias("dataset"), "*")
            for dataset, layout in {"orders": SEED_ORDERS, "rates": SEED_RATES}.items()
        ]
    )


def seed_type_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each uploaded dataset."""
    uploads_df = Project(spark, source_dir)["upload_lines"]
    return infer_types(uploads_df, "dataset").drop("digits", "places")


def seed_inferred_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_dir: str | None = None,
    dataset: str = "orders",
) -> DataFrame:
    """Publish an upload as `upload_<dataset>`, inferring the schema from its header and values.

    Column order may vary between files. `file_name` is appended as the last column. Lines with the
    wrong field count, or from files with mismatched columns, go to `upload_<dataset>_quarantine`.
    """
    lines_df, header_mismatch_df = align_by_header(
        _read_upload_lines(spark, source_dir, files_dir, dataset)
    )
    layout = infer_layout(lines_df, "file_name")
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.publish(
        f"upload_{dataset}_quarantine",
        find_rejected_lines(lines_df, layout).union(header_mismatch_df),
    )
    return warehouse.publish(
        f"upload_{dataset}", parse_valid_lines(lines_df, layout, "file_name")
    )
