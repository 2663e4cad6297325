"""Run data quality checks concurrently and determine their statuses."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import count_if, expr

from starmill.operators.checks import Check, RowCheck, Unique
from starmill.operators.relations import Relations
from starmill.session import run_concurrently

STATUSES = ("pass", "warn", "error")


@dataclass(frozen=True)
class CheckResult:
    """An executed check and its failure count."""

    check: Check
    failures: int

    @property
    def status(self) -> str:
        return self.check.status(self.failures)


def get_worst_status(results: Iterable[CheckResult]) -> str:
    """Return the most severe status among the results, or 'pass' if there are none."""
    return max(
        (result.status for result in results), key=STATUSES.index, default="pass"
    )


def evaluate(
    spark: SparkSession, checks: Sequence[Check], relations: Relations
) -> list[CheckResult]:
    """Run all checks concurrently, without stopping early when one finds failures.

    A model's row checks share a scan with its uniqueness check to avoid recomputing a view.
    """
    dfs = {name: relations[name] for check in checks for name in check.reads}
    groups = _group_checks_by_scan(checks)
    group_counts = run_concurrently(
        spark, [partial(_count_group_failures, group, dfs) for group in groups]
    )
    failures = {
        check: count for counts in group_counts for check, count in counts.items()
    }
    return [CheckResult(check, failures[check]) for check in checks]


def _group_checks_by_scan(checks: Sequence[Check]) -> list[list[Check]]:
    """Group each model's row checks with one of its `Unique` checks. Other checks run alone."""
    unique_checks = {
        check.model: check for check in checks if isinstance(check, Unique)
    }
    groups: dict[str | Check, list[Check]] = {}
    for check in checks:
        shares_scan = isinstance(check, RowCheck) or check == unique_checks.get(
            check.model
        )
        groups.setdefault(check.model if shares_scan else check, []).append(check)
    return list(groups.values())


def _count_group_failures(
    checks: Sequence[Check], relations: Relations
) -> dict[Check, int]:
    """Count failures per check for one group from `_group_checks_by_scan`."""
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    if not row_checks:
        return {check: check.count_failures(relations) for check in checks}
    df = relations[checks[0].model]
    predicates = [check.is_broken() for check in row_checks]
    count_exprs = [
        count_if(predicate).alias(f"_broken_{index}")
        for index, predicate in enumerate(predicates)
    ]
    unique_check = next((check for check in checks if isinstance(check, Unique)), None)
    if unique_check is None:
        failure_counts = df.where(reduce(or_, predicates)).agg(*count_exprs).first()
        return dict(zip(row_checks, failure_counts, strict=True))

    key_counts = df.groupBy(*unique_check.grouping).agg(
        count_if(unique_check.has_value()).alias("_rows"), *count_exprs
    )
    sum_exprs = [
        expr(f"coalesce(sum(_broken_{index}), 0)") for index in range(len(count_exprs))
    ]
    failure_counts = key_counts.agg(expr("count_if(_rows > 1)"), *sum_exprs).first()
    return dict(zip([unique_check, *row_checks], failure_counts, strict=True))


def worst_status_expr(checks: Mapping[str, Check]) -> Column:
    """Return each row's most severe status. `checks` maps failure count columns to their checks."""
    errors = [
        f"{name} > {c.error_above}"
        for name, c in checks.items()
        if c.severity == "error"
    ]
    warnings = [f"{name} > {check.warn_above}" for name, check in checks.items()]
    has_error, has_warning = (
        " OR ".join(["false", *conditions]) for conditions in (errors, warnings)
    )
    return expr(
        f"CASE WHEN {has_error} THEN 'error' WHEN {has_warning} THEN 'warn' ELSE 'pass' END"
    )
