"""Jobs that apply the shared column functions to source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.functions.money import cents_to_dollars
from starmill.functions.sql_functions import register_sql_functions
from starmill.sources.raw import read_source


def amounts_in_dollars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert web order amounts from cents to exact and rounded whole-dollar amounts."""
    cents = col("amount_cents")
    return read_source(spark, source_dir, "order_feed").select(
        "change_id",
        cents,
        cents_to_dollars(cents).alias("amount_dollars"),
        cents_to_dollars(cents, precision=0).alias("whole_dollars"),
    )


def part_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the `area_of_circle` SQL UDF and apply it to part sizes."""
    register_sql_functions(spark, "area_of_circle")
    return read_source(spark, source_dir, "src_part").selectExpr(
        "p_partkey AS part_key", "p_size AS radius", "area_of_circle(p_size) AS area"
    )


def missing_comment_markers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the `string_reverse_nulls` SQL UDF and flag orders with a null comment."""
    register_sql_functions(spark, "string_reverse_nulls")
    return read_source(spark, source_dir, "src_orders").selectExpr(
        "o_orderkey AS order_key", "string_reverse_nulls(o_comment) AS marker"
    )
