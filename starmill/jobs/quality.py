"""Jobs that run the declared data quality checks and track their failures."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, struct

from starmill.functions.keys import row_json
from starmill.jobs.reports import monthly_gross_revenue
from starmill.operators.checks import Check
from starmill.operators.compare import find_changed_keys
from starmill.operators.grading import evaluate
from starmill.operators.joins import union_all
from starmill.operators.profile import check_freshness, profile_tables
from starmill.plans import suites
from starmill.plans.catalog import ORDER_KEYED_MODELS
from starmill.plans.project import Project
from starmill.plans.quality import (
    DEFAULT_ENVIRONMENT,
    FAILURE_COLUMNS,
    CheckFailures,
    QualityGateResult,
    write_central_failures,
    count_stored_failures,
    read_failure_history,
    record_check_results,
    store_findings,
)
from starmill.plans.quarantine import copy_clean_sources
from starmill.plans.schedule import CHECK_RUNS, RUN_TIME
from starmill.session import (
    run_concurrently,
    create_local_df,
    materialize,
    new_scratch_path,
)
from starmill.sources.raw import WAREHOUSE_SOURCES, get_source_path
from starmill.sources.tables import Warehouse

SINGULAR_REPORT = """
    test_name string, severity string, failures bigint, affected_orders bigint, status string"""


def _store_failures(
    project: Project, warehouse: Warehouse, checks: Sequence[Check]
) -> list[CheckFailures]:
    revenue_model = "monthly_gross_revenue"
    dirs = (project.source_dir, warehouse.path)
    key_project = None
    if (
        any(check in suites.MART_CHECKS for check in checks)
        and not project.has_published_facts()
    ):
        key_project = Project(project.spark, *dirs).for_key_checks()
    if any(revenue_model in check.reads for check in checks):
        revenue_df = (
            key_project[revenue_model]
            if key_project
            else monthly_gross_revenue(project.spark, *dirs)
        )
        project.use(revenue_model, materialize(revenue_df))
    return store_findings(
        warehouse, [_build_finding(check, project, key_project) for check in checks]
    )


def _build_finding(
    check: Check, project: Project, key_project: Project | None
) -> CheckFailures:
    """Return a check's failures, using the key-check models in `key_project` where possible.

    Sales models are checked in `key_project`, and full rows are computed only for failing orders.
    """
    if (
        not key_project
        or check not in suites.MART_CHECKS
        or check.model not in ORDER_KEYED_MODELS
    ):
        return CheckFailures.of(check, project)
    if check.by_value:
        return CheckFailures.of(check, key_project)
    candidates_df = project.of_orders(check.model, check.failing_rows(key_project))
    other_inputs = {name: project[name] for name in check.reads[1:]}
    return CheckFailures.of(check, {check.model: candidates_df} | other_inputs)


def _run_suite(
    project: Project,
    warehouse_dir: str | None,
    checks: Sequence[Check],
    store_failures: bool,
) -> DataFrame:
    warehouse = Warehouse(project.spark, warehouse_dir)
    if store_failures:
        results = count_stored_failures(_store_failures(project, warehouse, checks))
    else:
        results = evaluate(project.spark, checks, project)
    return record_check_results(warehouse, results)


def source_tests(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    store_failures: bool = False,
) -> DataFrame:
    """Check the raw tables' keys, relationships and codes, and append results to `check_results`.

    With `store_failures`, each check's failing rows are also written to `failures/<check>`.
    """
    project = Project(spark, source_dir)
    return _run_suite(
        project, warehouse_dir, suites.SOURCE_CHECKS, store_failures
    ).drop("model")


def frozen_orders_tests(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    store_failures: bool = False,
) -> DataFrame:
    """Check the frozen orders snapshot to assess its reliability as a comparison baseline."""
    project = Project(spark, source_dir)
    return _run_suite(
        project, warehouse_dir, suites.FROZEN_ORDER_CHECKS, store_failures
    )


def staging_tests(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    store_failures: bool = False,
) -> DataFrame:
    """Check the staging views and record the results in the same way as `source_tests`."""
    project = Project(spark, source_dir)
    return _run_suite(project, warehouse_dir, suites.STAGING_CHECKS, store_failures)


def mart_tests(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    store_failures: bool = False,
) -> DataFrame:
    """Check the dimensions, facts and aggregates, computing any that are not published."""
    project = Project(spark, source_dir, warehouse_dir)
    project = project if store_failures else project.for_key_checks()
    return _run_suite(project, warehouse_dir, suites.MART_CHECKS, store_failures)


def singular_tests(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Run the singular (custom) checks and report the number of orders each one affects.

    Failing rows are stored and consolidated in the central table, as in `suite_failures_central`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    findings = _store_failures(
        Project(spark, source_dir), warehouse, suites.SINGULAR_CHECKS
    )
    results = count_stored_failures(findings)
    record_check_results(warehouse, results)
    failures_df = write_central_failures(warehouse, findings, run_time, environment)
    order_counts = dict(
        failures_df.groupBy("test_name").agg(count_distinct("failing_value")).collect()
    )
    rows = [
        (
            r.check.name,
            r.check.severity,
            r.failures,
            order_counts.get(r.check.name, 0),
            r.status,
        )
        for r in results
    ]
    return create_local_df(spark, rows, SINGULAR_REPORT)


def suite_failures_central(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    suite_names: Sequence[str] = ("source", "staging", "mart"),
    run_time: datetime = RUN_TIME,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Run suites, store each check's failing rows, and consolidate them in the central table.

    Valid suites are source, frozen_orders, staging, mart and singular. Each check runs once, and
    its result is recorded in `check_results`. Runs outside the default environment also append to
    the failure history.
    """
    if not suite_names or set(suite_names) - suites.SUITES.keys():
        raise ValueError(f"choose one or more of the suites {', '.join(suites.SUITES)}")
    project = Project(spark, source_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    checks = dict.fromkeys(
        check for name in suite_names for check in suites.SUITES[name]
    )
    findings = _store_failures(project, warehouse, list(checks))
    record_check_results(warehouse, count_stored_failures(findings))
    return write_central_failures(warehouse, findings, run_time, environment)


def source_quarantine(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Copy the sources, quarantining rows that would block a build and their dependent rows.

    The new `target_dir` can be used as any job's source directory. Rejected rows are written to
    its `quarantine` subdirectory. Returns each table's row count and amount by category: kept,
    repeated, invalid or orphan.
    """
    return copy_clean_sources(
        Project(spark, source_dir), target_dir or new_scratch_path(spark)
    )


def quality_gate(
    spark: SparkSession, source_dir: str, raise_on_failure: bool = False
) -> DataFrame:
    """Run the blocking checks in order, stopping at the first failure, and return their results.

    With `raise_on_failure`, a failure raises `GateClosed` to stop downstream jobs.
    """
    gate_result = QualityGateResult.run(
        suites.BLOCKING_CHECKS, Project(spark, source_dir)
    )
    if raise_on_failure:
        gate_result.require_passed()
    return create_local_df(
        spark, gate_result.verdicts, "position int, failures bigint, message string"
    )


def _build_tracked_findings(
    project: Project, check_names: Iterable[str]
) -> list[CheckFailures]:
    tracked_checks = {name: suites.TRACKED_CHECKS[name] for name in check_names}
    return [
        CheckFailures(
            name, check, check.failing_rows(project).select(*key_cols, *detail_cols)
        )
        for name, (check, key_cols, detail_cols) in tracked_checks.items()
    ]


def failure_central(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Store each tracked check's failing rows and consolidate them as JSON in one table."""
    warehouse = Warehouse(spark, warehouse_dir)
    findings = _build_tracked_findings(
        Project(spark, source_dir), suites.TRACKED_CHECKS
    )
    failures_df = write_central_failures(
        warehouse, store_findings(warehouse, findings), run_time, environment
    )
    return failures_df.select(*FAILURE_COLUMNS)


def failure_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    runs: Mapping[datetime, str] = CHECK_RUNS,
    checks: Sequence[str] = ("unique_line", "order_price_non_negative"),
) -> DataFrame:
    """Check the sources as of each run time and return the history of failing rows.

    `runs` maps run time to environment. Runs in the default environment are not added to the
    history.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for run_time, environment in sorted(runs.items()):
        findings = _build_tracked_findings(
            Project(spark, source_dir, as_of=run_time), checks
        )
        write_central_failures(warehouse, findings, run_time, environment)
    return read_failure_history(warehouse)


def failure_changes(
    spark: SparkSession,
    source_dir: str,
    since: datetime = min(CHECK_RUNS),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return tracked failures that are 'new', 'changed' or 'gone' between `since` and `run_time`.

    Failures are matched by key, so a duplicated line item with an additional copy is 'changed'.
    Unchanged failures are excluded, leaving only those that need investigation. Each row shows
    its last known values.
    """

    def get_failures_as_of(as_of: datetime) -> DataFrame:
        findings = _build_tracked_findings(
            Project(spark, source_dir, as_of=as_of), suites.TRACKED_CHECKS
        )
        key_exprs = (
            row_json(*key_cols).alias("key")
            for _, key_cols, _ in suites.TRACKED_CHECKS.values()
        )
        failures_df = union_all(
            list(map(CheckFailures.in_common_shape, findings, key_exprs))
        )
        failure_key = struct("test_name", "model_name", "key").alias("failure")
        return failures_df.groupBy(failure_key).agg(
            F.max("test_failures_json").alias("row")
        )

    changes_df = find_changed_keys(
        get_failures_as_of(since),
        get_failures_as_of(run_time),
        "failure",
        {"row": "row"},
    )
    return changes_df.selectExpr(
        "decode(change, 'added', 'new', 'removed', 'gone', 'changed') AS change",
        "failure.test_name",
        "failure.model_name",
        "coalesce(new_row, old_row) AS test_failures_json",
    )


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    check_time: datetime = RUN_TIME,
    warn_after_hours: float = 12,
) -> DataFrame:
    """Report the time since each raw table's last load, flagging stale tables without failing."""
    project = Project(spark, source_dir)
    sources = {name: project[name] for name in WAREHOUSE_SOURCES}
    return check_freshness(sources, "loaded_at", check_time, warn_after_hours)


def source_profile(
    spark: SparkSession, source_dir: str, tables: Sequence[str] = WAREHOUSE_SOURCES
) -> DataFrame:
    """Profile the type, nulls and cardinality of every source file column, declared or not."""
    read_tasks = [
        partial(spark.read.parquet, get_source_path(source_dir, name))
        for name in tables
    ]
    return profile_tables(
        dict(zip(tables, run_concurrently(spark, read_tasks), strict=True))
    )
