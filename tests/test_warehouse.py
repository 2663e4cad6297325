"""Tests for full warehouse runs: publishing, resuming, quality gates and trial builds."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from starmill.functions.money import money
from starmill.jobs import reports, reports_sql, warehouse_sql
from starmill.jobs.warehouse import project_build_gated, project_run, try_changed_models
from starmill.models import dimensions, sales
from starmill.plans.catalog import MODELS, group_by_dependency_level, with_ancestors
from starmill.plans.project import Project
from starmill.plans.quality import GateClosed
from starmill.plans.trial import find_changed_models
from starmill.sources.tables import Warehouse
from tests import samples
from tests.comparing import assert_matches_sql, sort_rows, collect_rows, run_sql
from tests.stopping import fail_before_commit

TABLES = [name for name, model in MODELS.items() if model.stored]


def versions(warehouse: Warehouse) -> dict[str, int]:
    return {name: warehouse.table(name).version for name in TABLES}


@pytest.fixture(scope="module")
def production(spark, awkward_dir) -> Warehouse:
    """Build a warehouse from the edge-case sources, with each table split into multiple files."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    warehouse = Warehouse(session)
    project_run(session, awkward_dir, warehouse.path)
    return warehouse


def test_models_are_grouped_in_topological_order():
    levels = {
        name: n
        for n, group in enumerate(group_by_dependency_level(MODELS, MODELS))
        for name in group
    }
    for name, model in MODELS.items():
        assert all(levels.get(parent, -1) < levels[name] for parent in model.parents)


def test_unknown_target_raises():
    with pytest.raises(ValueError, match="unknown model 'fct_nothing'"):
        with_ancestors(MODELS, ["fct_nothing"])


def test_run_makes_models_queryable_by_name(production, awkward_dir):
    growth_df = production.spark.sql("SELECT * FROM monthly_revenue_growth")
    assert_matches_sql(growth_df, reports_sql.MONTHLY_REVENUE_GROWTH, awkward_dir)
    assert production.spark.table("stg_regions").columns == [
        "region_key",
        "name",
        "comment",
    ]


@pytest.mark.parametrize("name", ["fct_orders", "fct_order_items"])
def test_facts_are_stored_in_date_order(production, name):
    files = sorted(
        urlparse(uri).path for uri in production.table(name).read().inputFiles()
    )
    columns = (pq.ParquetFile(path).read(["order_date"])[0] for path in files)
    dates = [(day,) for column in columns for day in column.to_pylist()]
    assert len(files) > 1 and dates == sort_rows(dates)


@pytest.mark.parametrize(
    "name", ["agg_suppliers", "gross_revenue", "revenue_by_market_segment"]
)
def test_reports_read_tables_from_another_environment(
    spark, production, awkward_dir, empty_dir, name
):
    report_df = getattr(reports, name)(spark, empty_dir, production.path)
    assert_matches_sql(report_df, getattr(reports_sql, name.upper()), awkward_dir)


def test_interrupted_run_keeps_committed_tables(spark, awkward_dir, warehouse):
    with fail_before_commit("fct_orders", 1):
        project_run(spark, awkward_dir, warehouse.path)
    assert versions(warehouse) == {**dict.fromkeys(TABLES, 1), "fct_orders": 0}
    report_df = project_run(spark, awkward_dir, warehouse.path)
    assert versions(warehouse) == dict.fromkeys(TABLES, 1)
    assert_matches_sql(report_df, warehouse_sql.PROJECT_RUN, awkward_dir)

    project_run(spark, awkward_dir, warehouse.path, targets=["dim_parts"])
    assert versions(warehouse) == {**dict.fromkeys(TABLES, 1), "dim_parts": 2}


def test_resumed_run_rebuilds_tables_with_changed_sources(spark, tmp_path, warehouse):
    tables = samples.make_clean_tables()
    source_dir = samples.write_sources(tmp_path / "raw", **tables)
    with fail_before_commit("run_report", 1):
        project_run(spark, source_dir, warehouse.path)
    samples.append_source_file(source_dir, "src_lineitem", tables["src_lineitem"][:1])
    report_df = project_run(spark, source_dir, warehouse.path).where(
        "net_amount IS NOT NULL"
    )
    assert {row.net_amount for row in report_df.collect()} == {1_800_000}
    rebuilt = {"fct_orders": 2, "fct_order_items": 2}
    assert versions(warehouse) == {**dict.fromkeys(TABLES, 1), **rebuilt}


def test_failed_quality_gate_blocks_publishing(spark, awkward_dir, warehouse):
    with pytest.raises(GateClosed, match="TEST 4: FAIL"):
        project_run(spark, awkward_dir, warehouse.path, behind_gate=True)
    assert not any(versions(warehouse).values())


def test_downstream_models_are_skipped_on_error_but_not_on_warning(
    spark, tmp_path, warehouse
):
    def run_gated_build() -> dict[str, str]:
        report_df = project_build_gated(spark, source_dir, warehouse.path)
        assert_matches_sql(report_df, warehouse_sql.PROJECT_BUILD_GATED, source_dir)
        return {
            row.model: row.status for row in report_df.collect() if row.status != "pass"
        }

    tables = samples.make_clean_tables()
    source_dir = samples.write_sources(tmp_path / "raw", **tables)
    assert run_gated_build() == {}

    samples.append_source_file(source_dir, "src_partsupp", tables["src_partsupp"])
    samples.append_source_file(
        source_dir, "src_supplier", [{"s_suppkey": 2, "s_acctbal": Decimal(-1)}]
    )
    assert run_gated_build() == {
        "stg_suppliers": "warn",
        "stg_part_suppliers": "error",
        "part_suppliers": "skipped",
        "fct_order_items": "skipped",
        "monthly_gross_revenue": "skipped",
    }
    not_rebuilt = {"fct_order_items": 1, "time_spine": 0}
    assert versions(warehouse) == dict.fromkeys(TABLES, 2) | not_rebuilt
    errors_df = warehouse.table("check_results").read().where("status = 'error'")
    assert collect_rows(errors_df) == [
        ("stg_part_suppliers", "part_supplier_key", "unique", 1, "error", 2)
    ]


def test_change_detection_compares_query_plans_not_source_code(spark, awkward_dir):
    proposed = {
        **MODELS,
        "dim_parts": replace(
            MODELS["dim_parts"], build=lambda df: dimensions.parts(df)
        ),
        "order_items_since": MODELS["order_items_since"].with_options(
            start_date=date(1996, 1, 1)
        ),
    }
    assert find_changed_models(Project(spark, awkward_dir), proposed) == [
        "order_items_since"
    ]


def test_trial_builds_only_affected_models_without_modifying_production(
    production, awkward_dir
):
    def build_non_retail_customers(*parents):
        non_retail_df = dimensions.customers(*parents).where(
            "market_segment IS DISTINCT FROM 'retail'"
        )
        return non_retail_df.withColumn("note", lit("")).drop("address")

    spark = production.spark
    versions_before = versions(production)
    proposed = {
        **MODELS,
        "dim_customers": replace(
            MODELS["dim_customers"], build=build_non_retail_customers
        ),
    }
    trial_warehouse = Warehouse(spark)
    report_df = try_changed_models(
        spark, awkward_dir, production.path, proposed, trial_warehouse.path
    )

    diff_by_model = {row.model: row for row in report_df.collect()}
    retail_count = (
        production.table("dim_customers")
        .read()
        .where("market_segment = 'retail'")
        .count()
    )
    assert {name: row.reason for name, row in diff_by_model.items()} == {
        "dim_customers": "changed",
        "revenue_by_market_segment": "downstream",
        "customer_orders": "downstream",
    }
    assert diff_by_model["dim_customers"][4:] == (0, retail_count, "note", "address")
    assert diff_by_model["revenue_by_market_segment"][4:] == (0, 1, "", "")
    assert {name for name in MODELS if trial_warehouse.table(name).exists} == set(
        diff_by_model
    )
    assert versions(production) == versions_before


def test_trial_propagates_changed_amount_to_downstream_reports(production, awkward_dir):
    def build_facts_with_doubled_sales(*parents, **options):
        facts_df = sales.line_facts(*parents, **options)
        return facts_df.withColumn(
            "net_item_sales_amount", money("2 * net_item_sales_amount")
        )

    spark = production.spark
    trial_warehouse = Warehouse(production.spark)
    proposed = {
        **MODELS,
        "fct_order_items": replace(
            MODELS["fct_order_items"], build=build_facts_with_doubled_sales
        ),
    }
    try_changed_models(
        spark, awkward_dir, production.path, proposed, trial_warehouse.path
    )
    expected_sql = f"SELECT order_month, 2 * gross_revenue FROM ({reports_sql.MONTHLY_GROSS_REVENUE})"
    trial_df = trial_warehouse.table("monthly_gross_revenue").read()
    assert collect_rows(trial_df) == collect_rows(run_sql(expected_sql, awkward_dir))


def test_declared_type_mismatch_is_logged_or_raises_when_enforced(
    spark, empty_dir, caplog
):
    name = "monthly_gross_revenue"
    reports.monthly_gross_revenue(spark, empty_dir)
    assert f"{name}: order_month is date, declared int" in caplog.messages
    strict_models = {**MODELS, name: replace(MODELS[name], enforce_types=True)}
    with pytest.raises(
        TypeError, match=r"gross_revenue is decimal\(38,3\), declared int"
    ):
        Project(spark, empty_dir, models=strict_models)[name]
