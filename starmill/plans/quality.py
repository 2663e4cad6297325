"""Record data quality check results, store failing rows and enforce quality gates."""

from __future__ import annotations

import logging
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from starmill.functions.dates import timestamp
from starmill.functions.keys import row_json, surrogate_key
from starmill.operators.checks import Check
from starmill.operators.grading import CheckResult
from starmill.operators.joins import union_all
from starmill.operators.relations import Relations
from starmill.session import run_concurrently, create_local_df
from starmill.sources.tables import Warehouse

log = logging.getLogger(__name__)

LOG_LEVELS = {"pass": logging.DEBUG, "warn": logging.WARNING, "error": logging.ERROR}

CHECK_RESULT_SCHEMA = """
    model string, column_name string, check_name string, failures bigint, status string"""
FAILURE_COLUMNS = ("test_name", "model_name", "test_failures_json", "_timestamp")
HISTORY_SCHEMA = """
    sk_id string, test_name string, model_name string, test_failures_json string,
    _timestamp timestamp_ntz"""

# The environment for development runs, which are not recorded in the failure history.
DEFAULT_ENVIRONMENT = "default"


def record_check_results(
    warehouse: Warehouse, results: Sequence[CheckResult]
) -> DataFrame:
    """Log the results, append them to `check_results` under a new run number, and return them."""
    rows = [
        (r.check.model, r.check.column, r.check.kind, r.failures, r.status)
        for r in results
    ]
    for *details, status in rows:
        log.log(LOG_LEVELS[status], "%s.%s: %s has %d failures", *details)
    report_df = create_local_df(warehouse.spark, rows, CHECK_RESULT_SCHEMA)
    results_table = warehouse.table("check_results")
    run_number = results_table.version + 1
    results_table.append(
        f"run-{run_number}", report_df.withColumn("run", lit(run_number)).coalesce(1)
    )
    return report_df


class GateClosed(Exception):
    """Raised when a blocking check fails. The message identifies the check."""


@dataclass(frozen=True)
class QualityGateResult:
    """The failure counts of the blocking checks that ran. Only the last can be nonzero."""

    failures: tuple[int, ...]

    @classmethod
    def run(cls, checks: Sequence[Check], relations: Relations) -> QualityGateResult:
        """Evaluate the checks in order, stopping at the first failure."""
        failures: list[int] = []
        for check in checks:
            failures.append(check.count_failures(relations))
            if failures[-1]:
                break
        return cls(tuple(failures))

    @property
    def passed(self) -> bool:
        return not any(self.failures)

    @property
    def verdicts(self) -> list[tuple[int, int, str]]:
        """Each check's position, failure count and message."""
        return [
            (position, count, f"TEST {position}: {'FAIL' if count else 'PASS'}")
            for position, count in enumerate(self.failures, start=1)
        ]

    def require_passed(self) -> None:
        if not self.passed:
            *_, message = self.verdicts[-1]
            raise GateClosed(message)


@dataclass(frozen=True)
class CheckFailures:
    """A named set of failing rows for one check, with check-specific columns for debugging."""

    name: str
    check: Check
    rows: DataFrame

    @classmethod
    def of(cls, check: Check, relations: Relations) -> CheckFailures:
        failures_df = check.failing_rows(relations)
        report_df = (
            failures_df.select(check.column, "n_records")
            if check.by_value
            else failures_df
        )
        return cls(check.name, check, report_df)

    def in_common_shape(self, *extra_columns: Column) -> DataFrame:
        """Normalize to a common schema: check and model names, failing value, count and row JSON."""
        check, columns = self.check, self.rows.columns
        value = col(check.column) if check.column in columns else lit(None)
        return self.rows.select(
            lit(self.name).alias("test_name"),
            lit(check.model).alias("model_name"),
            value.cast("string").alias("failing_value"),
            expr("n_records" if check.by_value else "1L").alias("n_records"),
            row_json(*columns).alias("test_failures_json"),
            *extra_columns,
        )


def store_findings(
    warehouse: Warehouse, findings: Sequence[CheckFailures]
) -> list[CheckFailures]:
    """Overwrite each check's `failures/<name>` table and return findings backed by those tables."""

    def store(finding: CheckFailures) -> CheckFailures:
        return replace(
            finding, rows=warehouse.publish(f"failures/{finding.name}", finding.rows)
        )

    return run_concurrently(
        warehouse.spark, [partial(store, finding) for finding in findings]
    )


def count_stored_failures(findings: Sequence[CheckFailures]) -> list[CheckResult]:
    """Compute check results by counting the stored failing rows, without rerunning the checks."""
    names_df = union_all(
        [finding.rows.select(lit(finding.name).alias("name")) for finding in findings]
    )
    failure_counts = dict(names_df.groupBy("name").count().collect())
    return [
        CheckResult(finding.check, failure_counts.get(finding.name, 0))
        for finding in findings
    ]


def write_central_failures(
    warehouse: Warehouse,
    findings: Sequence[CheckFailures],
    run_time: datetime,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Overwrite `test_failure_central` with this run's failing rows as JSON, and return it.

    Outside the default environment, the rows are also added to `test_failure_history`. This is
    idempotent: a run is identified by its time and checks, so a retry leaves the history unchanged.
    """
    run_time = run_time.replace(microsecond=0)
    failures_df = union_all([finding.in_common_shape() for finding in findings])
    failures_df = failures_df.withColumn("_timestamp", timestamp(run_time))
    central_df = warehouse.publish("test_failure_central", failures_df)

    checks_hash = zlib.crc32(
        " ".join(sorted(finding.name for finding in findings)).encode()
    )
    history = warehouse.table("test_failure_history")
    run_id = f"{run_time.isoformat()} {checks_hash:08x}"
    if environment != DEFAULT_ENVIRONMENT and run_id not in history.parts:
        key = surrogate_key("test_name", "test_failures_json", "_timestamp")
        history.put(run_id, central_df.select(key.alias("sk_id"), *FAILURE_COLUMNS))
    return central_df


def read_failure_history(warehouse: Warehouse) -> DataFrame:
    """Read the failing rows of all runs outside the default environment; empty if none exist."""
    history = warehouse.table("test_failure_history")
    return (
        history.read()
        if history.exists
        else create_local_df(warehouse.spark, [], HISTORY_SCHEMA)
    )
