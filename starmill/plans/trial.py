"""Build changed models in a trial warehouse and diff them against production before release."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.checks import Check
from starmill.operators.compare import diff_rows
from starmill.plans.build import build_with_checks
from starmill.plans.catalog import Models, with_descendants
from starmill.plans.project import Project
from starmill.session import run_concurrently, create_local_df
from starmill.sources.tables import Warehouse

REPORT_SCHEMA = """
    model string, reason string, status string, trial_rows bigint, only_in_trial bigint,
    only_in_production bigint, added_columns string, removed_columns string"""


def find_changed_models(production: Project, proposed: Models) -> list[str]:
    """Return the proposed models that are new or have a different configuration or Spark plan.

    Plans are compared rather than source code, so a cosmetic edit does not count as a change,
    while a logic change in a shared helper counts for every model that uses it.
    """

    def has_changed(name: str) -> bool:
        old_model = production.models.get(name)
        new_model = proposed[name]
        if old_model is new_model:
            return False
        if old_model is None or old_model != replace(new_model, build=old_model.build):
            return True
        parent_dfs = [production[parent] for parent in old_model.reads]
        old_df = old_model.build(*parent_dfs)
        new_df = new_model.build(*parent_dfs)
        return old_df.columns != new_df.columns or not old_df.sameSemantics(new_df)

    return [name for name in proposed if has_changed(name)]


def run_trial_build(
    production: Project,
    proposed: Models,
    trial_warehouse: Warehouse,
    checks: Sequence[Check],
) -> DataFrame:
    """Build and check changed and downstream models, then diff them against production.

    Output goes to `trial_warehouse`. All other models are read from production, which is never
    written to. Models downstream of a failed check are still built, so one run shows the full
    impact. Views are materialized too, so they are computed once and can be inspected afterwards.
    """
    changed = find_changed_models(production, proposed)
    selected = with_descendants(proposed, changed)
    stored_models = {name: replace(proposed[name], stored=True) for name in selected}
    project = Project(
        production.spark, production.source_dir, models={**proposed, **stored_models}
    )
    for name in selected:
        check_inputs = (
            dep for check in checks if check.model == name for dep in check.reads
        )
        for parent in {*proposed[name].reads, *check_inputs}.difference(selected):
            project.use(parent, production[parent])
    build_results = build_with_checks(
        project, trial_warehouse, selected, checks, stop_on_error=False
    )

    def build_report_row(name: str) -> tuple:
        old_df = (
            production[name] if name in production.models else project[name].limit(0)
        )
        reason = "changed" if name in changed else "downstream"
        result = build_results[name]
        return (
            name,
            reason,
            result.status,
            result.row_count,
            *_summarize_diff(project[name], old_df),
        )

    rows = run_concurrently(
        production.spark, [partial(build_report_row, name) for name in selected]
    )
    return create_local_df(production.spark, rows, REPORT_SCHEMA)


def _summarize_diff(new_df: DataFrame, old_df: DataFrame) -> tuple[int, int, str, str]:
    """Return the added and removed row counts, followed by the added and removed column names.

    Rows are compared on common columns. A column whose type changed counts as removed and added.
    """
    common_columns = [
        name for name, data_type in old_df.dtypes if (name, data_type) in new_df.dtypes
    ]
    diff_df = diff_rows(new_df, old_df.select(*common_columns), ("new", "old"))
    row_counts = dict(diff_df.groupBy("side").agg(F.sum("surplus")).collect())
    added, removed = (
        ", ".join(c for c in df.columns if c not in common_columns)
        for df in (new_df, old_df)
    )
    return row_counts.get("new", 0), row_counts.get("old", 0), added, removed
