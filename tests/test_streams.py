"""Streaming jobs produce the same tables regardless of batching, arrival order or restarts."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pytest

from starmill.jobs import files_sql, streams, streams_sql
from starmill.sources.raw import get_source_path
from tests import samples
from tests.comparing import assert_matches_sql, collect_rows
from tests.stopping import fail_after_commit, fail_before_commit

# Maps each job to its streaming source and the table it commits last.
STREAMS = {
    "stream_fct_orders": ("src_lineitem", "fct_orders_live"),
    "stream_segment_revenue": ("src_lineitem", "segment_revenue_live"),
    "stream_line_checks": ("src_lineitem", "line_checks_by_day"),
    "stream_orders_upsert": ("order_feed", "orders_live"),
    "stream_orders_history": ("order_feed", "orders_history_live"),
    "stream_trade_files": ("trade_lines", "trade_volumes_live"),
}

# Tables a job appends to before its last commit, with the SQL for their expected final contents.
SIDE_TABLES = {
    "stream_line_checks": {"line_failures": streams_sql.LINE_FAILURES},
    "stream_trade_files": {
        "trades_live": files_sql.EXTERNAL_TRADES_LOAD,
        "trades_live_quarantine": files_sql.EXTERNAL_TRADES_REJECTS,
    },
}


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_batching_and_restarts(
    spark, tmp_path, warehouse, name
):
    job, (source_table, target_table) = getattr(streams, name), STREAMS[name]
    tables = samples.make_edge_case_tables(seed=3)
    rows = tables[source_table]
    random.Random(0).shuffle(rows)
    source_dir = samples.write_sources(
        tmp_path / "raw", **{**tables, source_table: rows[0::3]}
    )
    samples.append_source_file(source_dir, source_table, rows[1::3])
    with fail_before_commit(target_table, 2):
        job(spark, source_dir, warehouse.path, max_files=1)
    samples.append_source_file(source_dir, source_table, rows[2::3])

    result_df = job(spark, source_dir, warehouse.path, max_files=1)
    assert warehouse.table(target_table).marks["batch"] == 2
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), source_dir)
    for side_table, sql in SIDE_TABLES.get(name, {}).items():
        assert_matches_sql(
            warehouse.table(side_table).read().drop("file_bucket"), sql, source_dir
        )


def test_replaying_committed_batch_is_idempotent(spark, tmp_path, warehouse):
    source_dir = samples.write_sources(tmp_path / "raw", **samples.make_clean_tables())
    with fail_after_commit("segment_revenue_live", 1):
        streams.stream_segment_revenue(spark, source_dir, warehouse.path)
    totals_df = streams.stream_segment_revenue(spark, source_dir, warehouse.path)
    assert collect_rows(totals_df.select("line_count", "revenue")) == [(2, 1_200_000)]


@pytest.mark.parametrize("name", ["stream_fct_orders", "stream_segment_revenue"])
def test_line_items_stay_pending_until_order_arrives_or_completes(
    spark, tmp_path, warehouse, name
):
    job, (_, target_table), tables = (
        getattr(streams, name),
        STREAMS[name],
        samples.make_clean_tables(),
    )
    order = tables["src_orders"][0]
    line = tables["src_lineitem"][0]
    open_order = {**order, "o_orderkey": 4, "o_orderstatus": "O", "o_ordertime": None}
    tables["src_orders"] += [open_order, {**order, "o_orderkey": 5, "o_custkey": 2}]
    source_dir = samples.write_sources(tmp_path / "raw", **tables)
    for _ in range(2):
        samples.append_source_file(
            source_dir, "src_lineitem", [{**line, "l_orderkey": n} for n in range(3, 7)]
        )
        job(spark, source_dir, warehouse.path)

    Path(get_source_path(source_dir, "src_orders"), "0.parquet").unlink()
    tables["src_orders"][2:3] = [{**order, "o_orderkey": key} for key in (3, 4)]
    samples.append_source_file(source_dir, "src_orders", tables["src_orders"])
    samples.append_source_file(
        source_dir, "src_customer", [{**tables["src_customer"][0], "c_custkey": 2}]
    )
    with fail_before_commit(target_table, 3):
        job(spark, source_dir, warehouse.path)
    with fail_after_commit(target_table, 3):
        job(spark, source_dir, warehouse.path)
    result_df = job(spark, source_dir, warehouse.path)
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), source_dir)
    assert result_df.groupBy().sum("line_count").first()[0] == 8


def test_new_line_items_rewrite_only_affected_partitions(spark, tmp_path, warehouse):
    tables = samples.make_clean_tables()
    tables["src_orders"][1]["o_ordertime"] = datetime(2025, 1, 21)
    source_dir = samples.write_sources(tmp_path / "raw", **tables)
    streams.stream_fct_orders(spark, source_dir, warehouse.path)
    before = warehouse.table("fct_orders_live").parts

    samples.append_source_file(source_dir, "src_lineitem", tables["src_lineitem"][1:])
    facts_df = streams.stream_fct_orders(spark, source_dir, warehouse.path)
    assert collect_rows(facts_df.select("order_key", "line_count")) == [(1, 1), (2, 2)]
    after = warehouse.table("fct_orders_live").parts
    assert [name for name in after if after[name] != before[name]] == [
        "event_day=2025-01-21"
    ]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_can_start_with_empty_source(spark, tmp_path, warehouse, name):
    job, (source_table, _), tables = (
        getattr(streams, name),
        STREAMS[name],
        samples.make_edge_case_tables(),
    )
    source_dir = str(tmp_path / "raw")
    for static_table in tables.keys() - {source_table}:
        samples.append_source_file(source_dir, static_table, tables[static_table])
    Path(get_source_path(source_dir, source_table)).mkdir()
    assert job(spark, source_dir, warehouse.path).isEmpty()

    samples.append_source_file(source_dir, source_table, tables[source_table])
    result_df = job(spark, source_dir, warehouse.path)
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), source_dir)
