"""Schemas and batch and streaming readers for the raw tables.

A source directory contains one `<name>.parquet` per table, either a file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.arrivals import create_file_stream_reader

SCHEMAS = {
    "src_orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice decimal(12,2),
        o_orderdate date, o_ordertime timestamp_ntz, o_orderpriority string, o_clerk string,
        o_shippriority int, o_comment string, loaded_at timestamp_ntz""",
    "src_lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity decimal(12,2), l_extendedprice decimal(12,2), l_discount decimal(4,2),
        l_tax decimal(4,2), l_returnflag string, l_linestatus string, l_shipdate date,
        l_commitdate date, l_receiptdate date, l_shipinstruct string, l_shipmode string,
        l_comment string, loaded_at timestamp_ntz""",
    "src_customer": """
        c_custkey bigint, c_name string, c_address string, c_nationkey bigint, c_phone string,
        c_acctbal decimal(12,2), c_mktsegment string, c_comment string, loaded_at timestamp_ntz""",
    "src_supplier": """
        s_suppkey bigint, s_name string, s_address string, s_nationkey bigint, s_phone string,
        s_acctbal decimal(12,2), s_comment string, loaded_at timestamp_ntz""",
    "src_part": """
        p_partkey bigint, p_name string, p_mfgr string, p_brand string, p_type string, p_size int,
        p_container string, p_retailprice decimal(12,2), p_comment string,
        loaded_at timestamp_ntz""",
    "src_partsupp": """
        ps_partkey bigint, ps_suppkey bigint, ps_availqty int, ps_supplycost decimal(12,2),
        ps_comment string, loaded_at timestamp_ntz""",
    "src_nation": """
        n_nationkey bigint, n_name string, n_regionkey bigint, n_comment string,
        loaded_at timestamp_ntz""",
    "src_region": "r_regionkey bigint, r_name string, r_comment string, loaded_at timestamp_ntz",
    "src_orders_static": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice decimal(12,2),
        o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority int,
        o_comment string""",
    "order_feed": """
        change_id bigint, order_id bigint, customer_id bigint, status string, order_date date,
        modified_at date, platform string, amount_cents bigint, load_no int""",
    "trade_lines": "file_name string, line_no int, line string, landed_at timestamp_ntz",
    "upload_lines": "file_name string, line_no int, line string, dataset string",
}

# Source tables for the warehouse. `loaded_at` holds each row's ingestion time.
WAREHOUSE_SOURCES = (
    "src_orders",
    "src_lineitem",
    "src_customer",
    "src_supplier",
    "src_part",
    "src_partsupp",
    "src_nation",
    "src_region",
)


def get_source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_source_path(source_dir, name))


def stream_source(
    spark: SparkSession, source_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream, with at most `max_files` files per micro-batch."""
    reader = create_file_stream_reader(spark, max_files).schema(SCHEMAS[name])
    # File streams require a directory or glob. Braces make this a glob, so a single file works too.
    return reader.parquet(get_source_path(source_dir, f"{{{name}}}"))
