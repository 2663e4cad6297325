"""Test incremental and SCD Type 2 tables against a plain Python replay of the change feed."""

from __future__ import annotations

from datetime import date

import pytest

from starmill.jobs import streams, streams_sql, web_orders, web_orders_sql
from starmill.models.web_orders import COLUMNS, FEED, LEGACY_COLUMNS, select_changes
from starmill.operators import layers
from starmill.operators.history import (
    merge_into_history,
    take_snapshots,
    make_scd2_table,
)
from starmill.operators.merge import IncrementalTable, make_upsert_table, merge_changes
from starmill.sources.raw import read_source
from tests import samples
from tests.comparing import assert_matches_sql, sort_rows, collect_rows
from tests.stopping import fail_before_commit

CHANGES = samples.make_edge_case_feed(seed=2)
VALID_CHANGES = sorted(
    (
        row
        for row in CHANGES
        if None not in (row.get("order_id"), row.get("modified_at"))
    ),
    key=lambda row: (row["modified_at"], row["change_id"]),
)
LOADS = [
    [row for row in VALID_CHANGES if row["load_no"] == load_no] for load_no in range(7)
]

# Batch and streaming jobs that consume the change feed, mapped to their target tables.
BATCH_JOB_TABLES = {
    "orders_incremental": "orders_current",
    "orders_incremental_schema_sync": "orders_synced",
    "orders_snapshot": "orders_snapshot",
}
STREAMING_JOB_TABLES = {
    "stream_orders_upsert": "orders_live",
    "stream_orders_history": "orders_history_live",
}


@pytest.fixture(params=["all shuffled", "unchanged rows passed by"])
def either_way(request, monkeypatch) -> None:
    """Run with both merge strategies: for small tables, and for tables too large to shuffle."""
    if request.param == "unchanged rows passed by":
        monkeypatch.setattr(layers, "CHEAP_SHUFFLE_BYTES", 0)


def values(row: dict) -> list:
    return [row[name] for name in COLUMNS]


def get_latest_per_order(rows) -> dict[int, dict]:
    return {row["order_id"]: row for row in rows}


def make_feed_df(spark, source_dir, rows):
    samples.append_source_file(source_dir, "order_feed", rows)
    return read_source(spark, str(source_dir), "order_feed")


def make_change(order_id: int, day: int, load_no: int, **overrides) -> dict:
    metadata = {
        "modified_at": date(2025, 1, day),
        "change_id": load_no,
        "load_no": load_no,
    }
    return {"order_id": order_id, **metadata, **overrides}


@pytest.mark.usefixtures("either_way")
def test_incremental_table_loads_only_rows_after_watermark(spark, tmp_path, warehouse):
    expected_incremental: dict[int, dict] = {}
    for load in LOADS:
        watermark = max(
            (row["modified_at"] for row in expected_incremental.values()),
            default=date.min,
        )
        expected_incremental |= get_latest_per_order(
            row for row in load if row["modified_at"] > watermark
        )
    feed_df = select_changes(make_feed_df(spark, tmp_path, CHANGES))
    table = IncrementalTable(warehouse.table("orders"), FEED)
    table.catch_up(feed_df)
    assert collect_rows(table.store.read()) == sort_rows(
        map(values, expected_incremental.values())
    )

    expected_full_refresh = get_latest_per_order(VALID_CHANGES)
    assert expected_full_refresh != expected_incremental
    table.full_refresh(feed_df)
    table.catch_up(feed_df)
    assert collect_rows(table.store.read()) == sort_rows(
        map(values, expected_full_refresh.values())
    )


@pytest.mark.usefixtures("either_way")
def test_snapshot_closes_version_only_when_newer_one_arrives(
    spark, tmp_path, warehouse
):
    current: dict[int, dict] = {}
    closed = []
    for load in LOADS:
        for key, incoming in get_latest_per_order(load).items():
            if (
                incoming["modified_at"]
                > current.setdefault(key, incoming)["modified_at"]
            ):
                closed.append([*values(current[key]), incoming["modified_at"]])
                current[key] = incoming
    history_table = make_scd2_table(warehouse.table("orders"), FEED)
    take_snapshots(
        history_table, select_changes(make_feed_df(spark, tmp_path, CHANGES)), FEED
    )
    expected = closed + [[*values(row), None] for row in current.values()]
    assert closed and collect_rows(
        history_table.read().select(*COLUMNS, "valid_to")
    ) == sort_rows(expected)


@pytest.mark.usefixtures("either_way")
def test_merges_are_independent_of_arrival_order(spark, tmp_path, warehouse):
    feed_df = make_feed_df(spark, tmp_path, CHANGES)
    current_table = make_upsert_table(warehouse.table("orders"), FEED)
    history_table = make_scd2_table(warehouse.table("history"), FEED)
    for condition in ("load_no > 3", "load_no = 1", "load_no IN (2, 4)"):
        batch_df = select_changes(feed_df.where(condition)).drop(FEED.load)
        merge_changes(current_table, condition, batch_df, FEED)
        merge_into_history(history_table, condition, batch_df, FEED)
    latest = get_latest_per_order(VALID_CHANGES).values()
    assert collect_rows(current_table.read().select(*COLUMNS)) == sort_rows(
        map(values, latest)
    )

    versions = {(row["order_id"], row["modified_at"]): row for row in VALID_CHANGES}
    expected = [
        [
            *values(row),
            min((d for k, d in versions if k == key and d > day), default=None),
        ]
        for (key, day), row in versions.items()
    ]
    assert collect_rows(history_table.read().select(*COLUMNS, "valid_to")) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("name", "table"), (BATCH_JOB_TABLES | STREAMING_JOB_TABLES).items()
)
def test_small_load_has_bounded_write_amplification(
    spark, tmp_path, warehouse, name, table
):
    def run_and_count_written_rows() -> int:
        job = getattr(streams if name in STREAMING_JOB_TABLES else web_orders, name)
        sql = getattr(
            streams_sql if name in STREAMING_JOB_TABLES else web_orders_sql,
            name.upper(),
        )
        assert_matches_sql(
            job(spark, str(tmp_path), warehouse.path), sql, str(tmp_path)
        )
        return spark.read.parquet(f"{warehouse.path}/{table}/data").count()

    samples.append_source_file(
        tmp_path, "order_feed", [make_change(key, 3, 3) for key in range(20_000)]
    )
    assert run_and_count_written_rows() == 20_000
    for load_no in (4, 5):
        sparse_updates = [
            make_change(key, load_no, load_no) for key in range(load_no, 20_000, 100)
        ]
        samples.append_source_file(tmp_path, "order_feed", sparse_updates)
        assert run_and_count_written_rows() <= 20_000 + 2 * len(sparse_updates) * (
            load_no - 3
        )


@pytest.mark.parametrize("name", BATCH_JOB_TABLES)
def test_load_split_across_two_files_is_fully_ingested(
    spark, tmp_path, warehouse, name
):
    job = getattr(web_orders, name)
    sql = getattr(web_orders_sql, name.upper())
    rows = sorted(CHANGES, key=lambda row: row["load_no"])
    split_points = [len(rows) * 3 // 8, len(rows) * 7 // 8]
    for start, end in zip([0, *split_points], [*split_points, None]):
        samples.append_source_file(tmp_path, "order_feed", rows[start:end])
        assert_matches_sql(
            job(spark, str(tmp_path), warehouse.path), sql, str(tmp_path)
        )


def test_late_rows_from_earlier_load_are_ingested_or_reported_as_drift(
    spark, tmp_path, warehouse
):
    def get_drifted_orders() -> list[tuple]:
        report_df = web_orders.orders_incremental_drift(
            spark, str(tmp_path), warehouse.path
        )
        return collect_rows(report_df.select("order_id", "drift"))

    samples.append_source_file(
        tmp_path, "order_feed", [make_change(1, 5, 1), make_change(2, 6, 2)]
    )
    web_orders.orders_incremental(spark, str(tmp_path), warehouse.path)
    samples.append_source_file(
        tmp_path, "order_feed", [make_change(1, 7, 1), make_change(3, 4, 1)]
    )
    assert get_drifted_orders() == [(1, "stale"), (3, "missing")]
    web_orders.orders_incremental(spark, str(tmp_path), warehouse.path)
    assert get_drifted_orders() == [(3, "missing")]


def test_layers_compact_at_threshold_and_support_column_type_change(spark, warehouse):
    layered_table = layers.LayeredTable(warehouse.table("t"), ["id"])
    for layer_id in range(3):
        layered_table.put(
            str(layer_id),
            spark.range(layer_id, 3).selectExpr("id", f"{layer_id} AS value"),
        )
        layered_table.compact()
    assert list(layered_table.table.parts) == ["0", "2"]
    layered_table.put("3", spark.sql("SELECT 3L AS id, 'x' AS value"))
    merged_df = layers.read_merged(warehouse.table("t"))
    assert collect_rows(merged_df) == [(0, "0"), (1, "1"), (2, "2"), (3, "x")]


@pytest.mark.usefixtures("either_way")
def test_dropped_column_is_null_when_added_back(spark, tmp_path, warehouse):
    feed_df = make_feed_df(
        spark, tmp_path, [make_change(0, 1, 1, amount_cents=5, platform="kiosk")]
    )
    table = IncrementalTable(warehouse.table("orders"), FEED)
    for columns, expected_value in (
        (LEGACY_COLUMNS, 5),
        (COLUMNS, None),
        (LEGACY_COLUMNS, None),
    ):
        table.catch_up(select_changes(feed_df, columns))
        assert tuple(table.store.read().columns) == columns
        assert [row[-1] for row in table.store.read().collect()] == [expected_value]


@pytest.mark.parametrize(("name", "table"), BATCH_JOB_TABLES.items())
def test_interrupted_job_resumes_from_last_committed_load(
    spark, awkward_dir, warehouse, name, table
):
    job = getattr(web_orders, name)
    sql = getattr(web_orders_sql, name.upper())
    with fail_before_commit(table, 3):
        job(spark, awkward_dir, warehouse.path)
    assert warehouse.table(table).marks["last_load"] == 2
    assert_matches_sql(job(spark, awkward_dir, warehouse.path), sql, awkward_dir)
    version = warehouse.table(table).version
    assert_matches_sql(job(spark, awkward_dir, warehouse.path), sql, awkward_dir)
    assert warehouse.table(table).version == version


def test_readers_use_published_tables(spark, tmp_path, empty_dir, warehouse):
    samples.append_source_file(
        tmp_path, "order_feed", [make_change(1, 2, 1, status="a"), make_change(1, 4, 2)]
    )
    web_orders.orders_incremental(spark, str(tmp_path), warehouse.path)
    assert (
        spark.sql("SELECT day(modified_at) FROM orders_current_preview").first()[0] == 4
    )

    web_orders.orders_snapshot(spark, str(tmp_path), warehouse.path)
    for day, expected_statuses in ((1, []), (3, ["a"]), (4, [None])):
        orders_df = web_orders.orders_as_of(
            spark, empty_dir, warehouse.path, date(2025, 1, day)
        )
        assert [row.status for row in orders_df.collect()] == expected_statuses
