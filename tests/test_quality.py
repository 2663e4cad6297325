"""Tests for data quality checks, severity thresholds and failure handling in jobs."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from starmill.jobs import quality, quality_sql
from starmill.jobs.warehouse import project_build_gated
from starmill.operators.checks import (
    AcceptedValues,
    Between,
    NonNegative,
    NotNull,
    Relationship,
    ExpressionCheck,
    SingularCheck,
    Unique,
)
from starmill.operators.compare import diff_rows
from starmill.operators.grading import evaluate
from starmill.plans.catalog import ORDER_KEYED_MODELS
from starmill.plans.project import Project
from starmill.plans.quality import (
    CheckFailures,
    QualityGateResult,
    GateClosed,
    write_central_failures,
    read_failure_history,
)
from starmill.plans.suites import MART_CHECKS
from starmill.session import create_local_df
from starmill.sources.raw import WAREHOUSE_SOURCES, read_source
from tests import samples
from tests.comparing import assert_matches_sql, collect_rows, run_sql
from tests.watching import watched_plans


@pytest.fixture
def relations(spark):
    rows = [
        (1, "a"),
        (1, "A"),
        (2, "A"),
        (None, None),
        (None, "a "),
        (-4, "a"),
        (-4, "a"),
    ]
    return {
        "child": create_local_df(spark, rows, "n int, code string"),
        "parent": create_local_df(spark, [(1,), (1,), (None,)], "id int"),
    }


def outnumbered_parents(parent, child):
    child_counts = child.groupBy("n").count().toDF("id", "children")
    return parent.distinct().join(child_counts, "id").where("children > 1")


EXPECTED_FAILURE_COUNTS = {
    SingularCheck("parent", "id", outnumbered_parents, ("child",)): 1,
    NotNull("child", "n"): 2,
    NonNegative("child", "n"): 2,
    Between("child", "n", -4, 1): 1,
    ExpressionCheck("child", "code", "code = 'A' AND n > 1"): 1,
    AcceptedValues("child", "code", ("a",)): 2,
    Unique("child", "pair", ("n", "code")): 1,
    Unique("child", "n"): 2,
    Relationship("child", "n", "parent", "id"): 3,
    NotNull("parent", "id"): 1,
    NonNegative("parent", "id"): 0,
}


@pytest.mark.parametrize("check", EXPECTED_FAILURE_COUNTS, ids=lambda check: check.name)
def test_check_returns_one_row_per_failure(relations, check):
    assert check.failing_rows(relations).count() == EXPECTED_FAILURE_COUNTS[check]


def test_batched_checks_match_individual_failure_counts(spark, relations):
    outcomes = evaluate(spark, list(EXPECTED_FAILURE_COUNTS), relations)
    assert [(outcome.check, outcome.failures) for outcome in outcomes] == list(
        EXPECTED_FAILURE_COUNTS.items()
    )


@pytest.mark.parametrize(
    ("options", "failures", "status"),
    [
        ({}, 0, "pass"),
        ({}, 1, "error"),
        ({"severity": "warn"}, 10**9, "warn"),
        ({"warn_above": 10, "error_above": 100}, 10, "pass"),
        ({"warn_above": 10, "error_above": 100}, 100, "warn"),
        ({"warn_above": 10, "error_above": 100}, 101, "error"),
    ],
)
def test_status_respects_severity_and_thresholds(options, failures, status):
    assert NotNull("model", "column", **options).status(failures) == status


def test_quality_gate_stops_at_first_failure(relations):
    checks = [
        NonNegative("parent", "id"),
        NotNull("child", "n"),
        NotNull("no such table", "n"),
    ]
    gate_result = QualityGateResult.run(checks, relations)
    assert gate_result.verdicts == [(1, 0, "TEST 1: PASS"), (2, 2, "TEST 2: FAIL")]
    with pytest.raises(GateClosed, match="TEST 2: FAIL"):
        gate_result.require_passed()


def test_diff_rows_counts_duplicates_and_is_null_safe(relations):
    df = relations["child"]
    assert diff_rows(df, df.orderBy("code")).isEmpty()
    assert collect_rows(diff_rows(df.distinct(), df)) == [("right", 1, -4, "a")]


def test_failure_history_is_idempotent_and_skips_default_environment(spark, warehouse):
    def run(day: int, environment: str) -> list[str]:
        failures = [
            CheckFailures("check", NotNull("model", "id"), spark.range(day, day + 1))
        ]
        central_df = write_central_failures(
            warehouse, failures, datetime(2025, 1, day), environment
        )
        assert [row.test_failures_json for row in central_df.collect()] == [
            f'{{"id":{day}}}'
        ]
        return sorted(
            row.test_failures_json for row in read_failure_history(warehouse).collect()
        )

    assert run(1, "default") == []
    assert run(2, "prod") == run(2, "prod") == ['{"id":2}']
    assert run(3, "stage") == ['{"id":2}', '{"id":3}']


def test_suite_records_results_and_can_store_failing_rows(
    spark, awkward_dir, warehouse
):
    report = quality.staging_tests(
        spark, awkward_dir, warehouse.path, store_failures=True
    )
    assert collect_rows(
        warehouse.table("check_results").read().drop("run")
    ) == collect_rows(report)
    stored_df = warehouse.table("failures/non_negative_stg_orders_total_price").read()
    assert (
        stored_df.count()
        == report.where("column_name = 'total_price'").first().failures
        > 0
    )


def test_singular_check_can_fail_quality_gate(relations):
    check = SingularCheck("parent", "id", outnumbered_parents, ("child",))
    assert not QualityGateResult.run([check], relations).passed


def test_mart_checks_scan_line_items_twice(spark, source_dir):
    with watched_plans() as plans:
        quality.mart_tests(spark, source_dir)
    assert sum(plan.count("FileScan parquet [l_") for plan in plans) == 2


def test_stored_failures_of_order_keyed_models_contain_full_rows(
    spark, awkward_dir, warehouse
):
    quality.mart_tests(spark, awkward_dir, warehouse.path, store_failures=True)
    project = Project(spark, awkward_dir)
    for check in (check for check in MART_CHECKS if check.model in ORDER_KEYED_MODELS):
        stored_df = warehouse.table(f"failures/{check.name}").read()
        expected = CheckFailures.of(check, project)
        assert (stored_df.dtypes, collect_rows(stored_df)) == (
            expected.rows.dtypes,
            collect_rows(expected.rows),
        )


@pytest.mark.parametrize("tables", ["source_dir", "awkward_dir"])
def test_central_table_contains_only_latest_run_failures(
    request, spark, warehouse, tables
):
    folder = request.getfixturevalue(tables)
    central_df = quality.suite_failures_central(
        spark, folder, warehouse.path, environment="prod"
    )
    metadata_df = central_df.drop("test_failures_json", "_timestamp")
    assert_matches_sql(metadata_df, quality_sql.SUITE_FAILURES, folder)
    orphan = central_df.where(
        "test_name = 'relationships_src_lineitem_l_orderkey'"
    ).first()
    columns = read_source(spark, folder, "src_lineitem").columns
    assert json.loads(orphan.test_failures_json).keys() == set(columns)

    report = quality.singular_tests(spark, folder, warehouse.path, environment="prod")
    latest_df = warehouse.table("test_failure_central").read()
    failure_counts = report.where("failures > 0").select("test_name", "failures")
    assert collect_rows(latest_df.groupBy("test_name").count()) == collect_rows(
        failure_counts
    )
    assert (
        read_failure_history(warehouse).count()
        == central_df.count() + latest_df.count()
    )


@pytest.mark.parametrize("tables", ["source_dir", "awkward_dir"])
def test_quarantine_preserves_all_rows_and_clean_sources_build(
    request, spark, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    clean_dir = str(tmp_path / "clean")
    quality.source_quarantine(spark, folder, clean_dir)
    for name in WAREHOUSE_SOURCES:
        valid_df = read_source(spark, clean_dir, name)
        quarantined_df = spark.read.schema(valid_df.schema).parquet(
            f"{clean_dir}/quarantine/{name}"
        )
        combined_df = valid_df.union(quarantined_df.select(valid_df.columns))
        assert collect_rows(combined_df) == collect_rows(
            read_source(spark, folder, name)
        )
    assert quality.quality_gate(spark, clean_dir, raise_on_failure=True).count() == 5
    assert project_build_gated(spark, clean_dir).where("status = 'skipped'").isEmpty()


def test_source_is_stale_only_past_freshness_threshold(spark, tmp_path):
    folder = samples.write_sources(tmp_path, **samples.make_clean_tables())
    threshold = samples.LONG_AGO.replace(hour=12)
    for check_time, status in ((threshold, "pass"), (threshold + samples.TICK, "warn")):
        report = quality.source_freshness(spark, folder, check_time)
        assert {row.status for row in report.collect()} == {status}


@pytest.mark.parametrize("tables", ["source_dir", "awkward_dir", "empty_dir"])
def test_profile_has_exact_counts_and_distinct_estimates_within_tolerance(
    request, spark, tables
):
    folder = request.getfixturevalue(tables)
    profiles = {row[:2]: row for row in quality.source_profile(spark, folder).collect()}
    for table in WAREHOUSE_SOURCES:
        values_by_column = run_sql(f"FROM {table}", folder).to_pydict()
        for position, (name, dtype) in enumerate(
            read_source(spark, folder, table).dtypes, start=1
        ):
            row, values = profiles.pop((table, name)), values_by_column[name]
            assert row[2:6] == (position, dtype, len(values), values.count(None))
            distinct_count = len(set(values) - {None})
            assert row.distinct_estimate == pytest.approx(distinct_count, rel=0.03)
    assert not profiles
