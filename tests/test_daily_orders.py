"""Tests for incremental tables partitioned by event day."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from starmill.jobs import daily_orders, daily_orders_sql
from starmill.models.daily_orders import BEGIN
from starmill.operators.day_batches import (
    DailyTable,
    date_range,
    batch_consecutive_days,
)
from starmill.session import create_local_df
from tests import samples
from tests.comparing import assert_matches_sql, collect_rows
from tests.stopping import fail_before_commit


def january(day: int) -> date:
    return date(2025, 1, day)


class RecordingBuilder:
    """Builds one row per day with the current `edition` and records the requested date ranges."""

    def __init__(self, spark):
        self.spark = spark
        self.edition = "a"
        self.empty_days = set()
        self.requests = []

    def __call__(self, start_date: date, end_date: date):
        self.requests.append((start_date.day, end_date.day))
        days = [
            day
            for day in date_range(start_date, end_date)
            if day.day not in self.empty_days
        ]
        rows = [(self.edition, day) for day in days]
        return create_local_df(self.spark, rows, "edition string, event_day date")


@pytest.fixture
def build(spark) -> RecordingBuilder:
    return RecordingBuilder(spark)


def make_daily_table(warehouse, name: str = "days", **options) -> DailyTable:
    return DailyTable(warehouse.table(name), january(1), **options)


def read_editions(table: DailyTable) -> str:
    """Return each completed day's edition in date order, with a dash for empty days."""
    edition_by_day = {day: edition for edition, day in collect_rows(table.table.read())}
    return "".join(edition_by_day.get(day, "-") for day in sorted(table.finished))


def test_batches_split_at_gaps_and_max_size():
    batches = batch_consecutive_days(map(january, [9, 1, 2, 3, 5]), longest=2)
    assert [[day.day for day in batch] for batch in batches] == [[1, 2], [3], [5], [9]]


def test_run_overwrites_lookback_window_and_fills_missing_days(warehouse, build):
    table = make_daily_table(warehouse, lookback=2)
    table.run(build, january(4))
    build.edition, build.empty_days = "b", {3}
    table.run(build, january(5))
    assert read_editions(table) == "aa-bb"
    build.edition = "c"
    table.run(build, january(10))
    assert read_editions(table) == "aa-bbccccc"


def test_run_for_earlier_date_leaves_table_unchanged(warehouse, build):
    make_daily_table(warehouse).run(build, january(6))
    build.edition = "b"
    make_daily_table(warehouse).run(build, january(5))
    assert read_editions(make_daily_table(warehouse)) == "aaaaaa"
    make_daily_table(warehouse).run(build, january(6))
    assert read_editions(make_daily_table(warehouse)) == "aabbbb"


def test_backfill_and_repair_overwrite_only_requested_days(warehouse, build):
    table = make_daily_table(warehouse)
    table.run(build, january(6))
    build.edition = "b"
    table.backfill(build, january(2), january(3))
    table.backfill(build, january(2), january(3))
    assert read_editions(table) == "abbaaa"
    build.edition = "c"
    table.repair(build, [january(5), january(2)])
    assert read_editions(table) == "acbaca"
    assert table.table.read().count() == 6


def test_resumed_run_builds_only_unfinished_days(warehouse, build):
    with fail_before_commit("days", 3):
        make_daily_table(warehouse, days_per_commit=2).run(build, january(6))
    table = make_daily_table(warehouse, days_per_commit=2)
    assert read_editions(table) == "aaaa"
    build.edition, build.requests = "b", []
    table.run(build, january(6))
    assert build.requests == [(5, 6)]
    assert read_editions(table) == "aaaabb"


def test_interrupted_initial_load_keeps_committed_weeks(warehouse, build):
    with fail_before_commit("days", 3):
        make_daily_table(warehouse).run(build, january(20))
    build.edition = "b"
    make_daily_table(warehouse).run(build, january(20))
    assert read_editions(make_daily_table(warehouse)) == "a" * 14 + "b" * 6


def test_next_run_rebuilds_days_from_interrupted_run(warehouse, build):
    make_daily_table(warehouse).run(build, january(5))
    with fail_before_commit("days", 3):
        make_daily_table(warehouse).run(build, january(6))
    build.edition = "b"
    make_daily_table(warehouse).run(build, january(7))
    assert read_editions(make_daily_table(warehouse)) == "aabbbbb"


def test_run_after_failure_matches_uninterrupted_runs(spark, tmp_path, warehouse):
    def run(*days: int, into: str | None = warehouse.path) -> list[tuple]:
        run_times = [datetime(2025, 1, day, 6) for day in days]
        return collect_rows(
            daily_orders.daily_orders_run(spark, raw_dir, into, run_times, january(19))
        )

    tables = samples.make_clean_tables()
    line_item = tables["src_lineitem"][0]
    tables["src_lineitem"] += [
        {**line_item, "loaded_at": datetime(2025, 1, day)} for day in (23, 24)
    ]
    raw_dir = samples.write_sources(tmp_path / "raw", **tables)
    run(22)
    with fail_before_commit(daily_orders.TABLE, 3):
        run(23)
    expected = run(22, 23, 24, into=None)
    assert run(24) == expected and [row[3] for row in expected] == [2, 1]


def test_downstream_table_copies_only_changed_completed_days(warehouse, build):
    upstream = make_daily_table(warehouse, days_per_commit=3)
    with fail_before_commit("days", 2):
        upstream.run(build, january(5))
    downstream = make_daily_table(warehouse, "copy")
    downstream.follow(upstream)
    assert read_editions(downstream) == "aaa"

    original_partition_path = downstream.table.parts["event_day=2025-01-01"]
    build.edition, build.empty_days = "b", {2}
    upstream.run(build, january(5))
    upstream.backfill(build, january(2), january(2))
    with fail_before_commit("copy", 3):
        downstream.follow(upstream)
    downstream = make_daily_table(warehouse, "copy")
    downstream.follow(upstream)
    assert read_editions(downstream) == read_editions(upstream) == "a-abb"
    assert downstream.table.parts["event_day=2025-01-01"] == original_partition_path


def test_rejects_full_refresh_and_invalid_dates(warehouse, build):
    table = make_daily_table(warehouse)
    with pytest.raises(ValueError, match="never refreshed in full"):
        table.run(build, january(2), full_refresh=True)
    with pytest.raises(ValueError, match="cannot run"):
        table.run(build, date(2024, 12, 31))
    with pytest.raises(ValueError, match="cannot backfill"):
        table.backfill(build, january(3), january(2))
    assert not build.requests


def test_repair_loads_late_data_outside_lookback_window(spark, awkward_dir, warehouse):
    def repair():
        as_of = datetime(2026, 1, 1)
        return daily_orders.daily_orders_repair(
            spark, awkward_dir, warehouse.path, BEGIN, as_of
        )

    daily_orders.daily_orders_run(spark, awkward_dir, warehouse.path)
    paths_before = warehouse.table(daily_orders.TABLE).parts
    repaired = repair().collect()
    table = warehouse.table(daily_orders.TABLE)
    rewritten = {
        name for name, path in table.parts.items() if path != paths_before.get(name)
    }
    assert repaired and rewritten == {f"event_day={row.event_day}" for row in repaired}
    assert max(row.event_day for row in repaired) <= date(2025, 2, 25)
    assert table.read().where("built_at IS NULL").isEmpty()
    closed_days_filter = "event_day <= DATE '2025-02-25'"
    actual_df = (
        table.read().where(closed_days_filter).select(*daily_orders.ORDER_COLUMNS)
    )
    expected_sql = (
        f"FROM ({daily_orders_sql.DAILY_ORDERS_LOAD}) WHERE {closed_days_filter}"
    )
    assert_matches_sql(actual_df, expected_sql, awkward_dir)
    assert repair().isEmpty()
