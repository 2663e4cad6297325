"""Build warehouse tables, either unconditionally or gated on upstream data quality checks."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from starmill.operators.checks import Check
from starmill.operators.grading import CheckResult, evaluate, get_worst_status
from starmill.plans.catalog import (
    Models,
    group_by_dependency_level,
    with_ancestors,
    with_descendants,
)
from starmill.plans.project import Project
from starmill.plans.quality import record_check_results
from starmill.session import run_concurrently
from starmill.sources.filesystem import File, Folder
from starmill.sources.raw import get_source_path
from starmill.sources.tables import Warehouse

SKIPPED = "skipped"


def compute_build_fingerprints(
    project: Project, names: Collection[str], run_number: int
) -> dict[str, str]:
    """Hash the run number and each model's source file paths, sizes and modification times.

    Compute the fingerprints before the project reads any data. A file that arrives in between
    then causes an unnecessary rebuild at worst, never a stale table.
    """

    @cache
    def list_source_files(source: str) -> list[File]:
        return Folder(
            project.spark, get_source_path(project.source_dir, source)
        ).files()

    def compute_fingerprint(name: str) -> str:
        lineage = (
            project.models[model] for model in with_ancestors(project.models, [name])
        )
        sources = {
            parent for model in lineage for parent in model.reads
        } - project.models.keys()
        state = [run_number, *map(list_source_files, sorted(sources))]
        return hashlib.sha256(json.dumps(state).encode()).hexdigest()

    return {name: compute_fingerprint(name) for name in names}


def publish_tables(
    project: Project,
    warehouse: Warehouse,
    names: Collection[str],
    fingerprints: Mapping[str, str] | None = None,
) -> None:
    """Write the stored models in `names` as tables, running independent writes concurrently.

    Subsequent project lookups read the written tables. When an interrupted run is retried, tables
    that already match their fingerprint from `compute_build_fingerprints` are not rewritten.
    """

    def publish(name: str) -> None:
        table = warehouse.table(name)
        fingerprint = fingerprints and fingerprints[name]
        if not fingerprint or table.marks.get("stamp") != fingerprint:
            table.replace(project.for_storage(name), stamp=fingerprint)
        project.use(name, table.read())

    stored_names = [name for name in names if project.models[name].stored]
    for level in group_by_dependency_level(project.models, stored_names):
        run_concurrently(project.spark, [partial(publish, name) for name in level])


def register_views(project: Project, names: Collection[str] | None = None) -> None:
    """Register the named models (all by default) as temporary views in the Spark session."""
    for name in project.models if names is None else names:
        project[name].createOrReplaceTempView(name)


@dataclass(frozen=True)
class BuildResult:
    """A model's worst check status and row count, or 'skipped' with no row count."""

    status: str
    row_count: int | None = None


def build_with_checks(
    project: Project,
    warehouse: Warehouse,
    names: Collection[str],
    checks: Sequence[Check],
    stop_on_error: bool = True,
) -> dict[str, BuildResult]:
    """Build and check the named models, by default skipping those downstream of a check error.

    A skipped table keeps its previous version. A check that also reads another model runs after
    that model is built, or not at all if it was skipped.
    """
    build_results: dict[str, BuildResult] = {}
    skipped: set[str] = set()
    check_results: list[CheckResult] = []
    for level in group_by_dependency_level(
        _add_check_dependencies(project.models, checks), names
    ):
        ready = [name for name in level if name not in skipped]
        publish_tables(project, warehouse, ready)
        runnable_checks = [
            c for c in checks if c.model in ready and skipped.isdisjoint(c.reads)
        ]
        count_tasks = [project[name].count for name in ready]
        check_task = partial(evaluate, project.spark, runnable_checks, project)
        level_results, *row_counts = run_concurrently(
            project.spark, [check_task, *count_tasks]
        )
        check_results += level_results
        for name, row_count in zip(ready, row_counts, strict=True):
            build_results[name] = BuildResult(
                get_worst_status(r for r in check_results if r.check.model == name),
                row_count,
            )
            if stop_on_error and build_results[name].status == "error":
                skipped |= set(with_descendants(project.models, [name])) - {name}
    record_check_results(warehouse, check_results)
    return {name: build_results.get(name, BuildResult(SKIPPED)) for name in names}


def _add_check_dependencies(models: Models, checks: Sequence[Check]) -> Models:
    """Return the models with ordering dependencies on the other models that their checks read."""
    updated_models = dict(models)
    for check in checks:
        if check.model in updated_models:
            model = updated_models[check.model]
            dependencies = tuple(name for name in check.reads if name != check.model)
            updated_models[check.model] = replace(
                model, after=model.after + dependencies
            )
    return updated_models
