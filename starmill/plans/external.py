"""Ingest CSV files into a typed table, with a quarantine and a registry of processed files."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from starmill.functions.dates import timestamp
from starmill.operators.joins import union_all
from starmill.operators.layout import gathered_by
from starmill.session import run_concurrently, create_local_df
from starmill.sources.delimited import (
    Layout,
    is_valid,
    find_rejected_lines,
    parse_valid_lines,
)
from starmill.sources.files import TextFiles, number_and_filter_lines
from starmill.sources.tables import Warehouse

FILE_NAME_COLUMN = "source_file_name"
FILE_BUCKET_COLUMN = "file_bucket"
AUDIT_COLUMNS = ("valid_rows", "invalid_rows", "control_total")

# File names are hashed into this many partitions. One per file would mean millions of directories.
NUM_FILE_BUCKETS = 64

# A refresh ingests new files in batches of this size until none remain.
FILES_PER_COMMIT = 10_000


def _file_bucket(name: Column) -> Column:
    return pmod(F.hash(name), lit(NUM_FILE_BUCKETS))


class ExternalTable:
    """Manages the warehouse tables `<name>`, `<name>_quarantine` and `<name>_files`."""

    def __init__(self, warehouse: Warehouse, name: str, layout: Layout):
        self.spark = warehouse.spark
        self.layout = layout
        self.rows = warehouse.table(name)
        self.quarantine = warehouse.table(f"{name}_quarantine")
        self.register = warehouse.table(f"{name}_files")

    def read(self, file_name: str | None = None) -> DataFrame:
        """Read all valid rows, or only those from `file_name` using partition pruning."""
        df = self.rows.read()
        if file_name is not None:
            name = lit(file_name)
            df = df.where(
                (col(FILE_BUCKET_COLUMN) == _file_bucket(name))
                & (col(FILE_NAME_COLUMN) == name)
            )
        return df.drop(FILE_BUCKET_COLUMN)

    def take(self, raw_df: DataFrame, delivery: str) -> None:
        """Append valid lines to the table and invalid ones to the quarantine as batch `delivery`.

        Re-ingesting a batch overwrites it. The files are read twice, and their lines are shuffled
        once, as raw strings before parsing.
        """
        lines_df, invalid_df = number_and_filter_lines(raw_df, ~is_valid(self.layout))
        bucketed_df = lines_df.withColumn(
            FILE_BUCKET_COLUMN, _file_bucket(col("file_name"))
        )
        valid_df = parse_valid_lines(
            gathered_by(bucketed_df, FILE_BUCKET_COLUMN),
            self.layout,
            "file_name",
            FILE_BUCKET_COLUMN,
        )
        sorted_df = valid_df.withColumnRenamed(
            "file_name", FILE_NAME_COLUMN
        ).sortWithinPartitions(FILE_BUCKET_COLUMN, FILE_NAME_COLUMN)
        write_tasks = [
            partial(self.rows.append, delivery, sorted_df, FILE_BUCKET_COLUMN),
            partial(
                self.quarantine.append,
                delivery,
                find_rejected_lines(invalid_df, self.layout),
            ),
        ]
        run_concurrently(self.spark, write_tasks)

    def refresh(
        self,
        files: TextFiles,
        now: datetime,
        control_total: Column,
        files_per_commit: int = FILES_PER_COMMIT,
    ) -> None:
        """Ingest and register every unregistered file that has landed by `now`.

        The registry records each file's line counts and the sum of `control_total` over its rows.
        It is written last and its version determines the batch number. After an interruption, the
        next refresh therefore reuses the unregistered batch's number and overwrites its rows.
        """
        landed_df = files.listing().where(col("landed_at") <= timestamp(now))
        while True:
            registered_df = (
                self.register.read() if self.register.exists else landed_df.limit(0)
            )
            pending_df = landed_df.join(registered_df, "file_name", "left_anti").select(
                "file_name"
            )
            file_names = [
                row[0] for row in pending_df.orderBy("file_name").take(files_per_commit)
            ]
            if file_names or not self.register.exists:
                delivery = f"refresh-{self.register.version + 1}"
                self.take(files.scan(file_names), delivery)
                ingested_df = create_local_df(
                    self.spark, zip(file_names), "file_name string"
                )
                audit_df = self.account(ingested_df, delivery, control_total)
                registered_at = timestamp(now).alias("registered_at")
                self.register.append(
                    delivery,
                    audit_df.select("file_name", registered_at, *AUDIT_COLUMNS),
                )
            if len(file_names) < files_per_commit:
                return

    def account(
        self, files_df: DataFrame, delivery: str, control_total: Column
    ) -> DataFrame:
        """Compute the `AUDIT_COLUMNS` and `first_invalid_line` for each `file_name` in a batch.

        They are aggregated from the stored rows, which is cheaper than parsing the files again.
        """
        audit_dfs = [
            files_df.selectExpr("file_name", "0", "0", "0", "NULL"),
            self.rows.read([delivery]).select(
                FILE_NAME_COLUMN, lit(1), lit(0), control_total, lit(None)
            ),
            self.quarantine.read([delivery]).selectExpr(
                "file_name", "0", "1", "0", "line_no"
            ),
        ]
        sums = (F.sum(name).alias(name) for name in AUDIT_COLUMNS)
        return (
            union_all(
                [df.toDF("file_name", *AUDIT_COLUMNS, "line_no") for df in audit_dfs]
            )
            .groupBy("file_name")
            .agg(*sums, F.min("line_no").cast("long").alias("first_invalid_line"))
        )
