"""Partitioning and sorting of DataFrames before writing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def sorted_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Sort rows globally, so that range filters on the written table can skip whole files.

    Ties are broken by source partition ID. This spreads a skewed value over many write tasks
    while keeping the partitioning deterministic across task retries.
    """
    if not columns:
        return rows
    return (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*columns, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*columns)
    )


def gathered_by(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance rows by `column` to avoid small files in a partitioned write.

    Unlike `repartition`, this lets adaptive query execution split skewed partitions.
    """
    return rows.hint("rebalance", column)
