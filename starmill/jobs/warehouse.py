"""Warehouse-wide build and maintenance jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmill.functions.money import total
from starmill.functions.sql_functions import register_sql_functions
from starmill.plans.build import (
    build_with_checks,
    compute_build_fingerprints,
    publish_tables,
    register_views,
)
from starmill.plans.catalog import MODELS, STAGING, Models, with_ancestors
from starmill.plans.project import Project
from starmill.plans.quality import QualityGateResult
from starmill.plans.suites import BLOCKING_CHECKS, MODEL_CHECKS
from starmill.plans.trial import run_trial_build
from starmill.session import run_concurrently, create_local_df
from starmill.sources.filesystem import Folder
from starmill.sources.tables import Warehouse

# Default target models for each type of run. Their upstream dependencies are also built.
RUN_TARGETS = (
    "dim_parts",
    "time_spine",
    "customer_tier",
    "gross_revenue",
    "monthly_revenue_growth",
    "revenue_by_market_segment",
    "agg_suppliers",
    "order_items_since",
)
GATED_TARGETS = (
    "dim_customers",
    "dim_parts",
    "customer_tier",
    "fct_orders",
    "monthly_gross_revenue",
    "agg_suppliers",
)

NET = "net_item_sales_amount"
RUN_REPORT = (
    "model string, materialization string, row_count bigint, net_amount decimal(38,3)"
)


def project_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    targets: Sequence[str] = RUN_TARGETS,
    resume: bool = True,
    behind_gate: bool = False,
) -> DataFrame:
    """Publish the warehouse's tables and views, and report each model's row count and net amount.

    The report is written last and its version determines the run number. An interrupted run
    therefore restarts with the same number and reuses its completed tables, unless their source
    files have changed or `resume` is False. With `behind_gate`, nothing is published unless the
    blocking checks pass.
    """
    project = Project(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    model_names = with_ancestors(MODELS, targets)
    report = warehouse.table("run_report")
    fingerprints = (
        compute_build_fingerprints(project, model_names, report.version + 1)
        if resume
        else None
    )
    if behind_gate:
        QualityGateResult.run(BLOCKING_CHECKS, project).require_passed()
    publish_tables(project, warehouse, model_names, fingerprints)
    register_views(project, model_names)
    register_sql_functions(spark)

    report_models = [name for name in model_names if name not in STAGING]
    stats = run_concurrently(
        spark, [partial(_get_model_stats, project, name) for name in report_models]
    )
    return report.replace(create_local_df(spark, stats, RUN_REPORT).coalesce(1)).read()


def _get_model_stats(project: Project, name: str) -> tuple:
    df = project[name]
    row_count, net_amount = df.agg(
        count("*"), total(NET) if NET in df.columns else lit(None)
    ).first()
    return (
        name,
        "table" if project.models[name].stored else "view",
        row_count,
        net_amount,
    )


def project_build_gated(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    targets: Sequence[str] = GATED_TARGETS,
) -> DataFrame:
    """Build and validate models in dependency order so bad data never reaches downstream tables.

    Returns each model's status and row count. All check results are written to `check_results`.
    """
    project = Project(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    results = build_with_checks(
        project, warehouse, with_ancestors(MODELS, targets), MODEL_CHECKS
    )
    rows = [(name, result.status, result.row_count) for name, result in results.items()]
    return create_local_df(spark, rows, "model string, status string, row_count bigint")


def try_changed_models(
    spark: SparkSession,
    source_dir: str,
    production_dir: str,
    proposed: Models,
    trial_dir: str | None = None,
) -> DataFrame:
    """Preview the impact of a proposed model catalog without modifying production.

    Only the changed models and their descendants are built, in `trial_dir`. Returns each model's
    check status, row count, and row and column differences from production.
    """
    production = Project(spark, source_dir, production_dir)
    return run_trial_build(
        production, proposed, Warehouse(spark, trial_dir), MODEL_CHECKS
    )


def unused_storage(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List unreferenced table folders and their sizes in bytes, for a retention job to clean up.

    Nothing is deleted. Run it between other jobs: in-progress writes are also reported as unused.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    rows = [
        (name, folder, Folder(spark, folder).size())
        for name in warehouse.table_names()
        for folder in warehouse.table(name).unused_folders()
    ]
    return create_local_df(
        spark, rows, "table_name string, folder string, bytes bigint"
    )
