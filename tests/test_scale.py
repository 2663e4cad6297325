"""Tests for the query plan properties needed to scale to large and skewed tables."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from starmill.jobs import audits, findings, marts, metrics, quality, reports, web_orders
from starmill.jobs.marts_sql import FCT_ORDERS
from starmill.models import daily_orders
from starmill.operators.checks import NotNull
from starmill.operators.joins import (
    broadcast_if_small,
    prefilter_by_keys,
    apply_bloom_filter,
)
from starmill.operators.layout import gathered_by, sorted_by
from starmill.plans.project import Project
from starmill.plans.quality import store_findings
from starmill.plans.suites import LINE_ORDER_FK, LINE_PART_FK, SINGULAR_CHECKS, SUITES
from starmill.session import materialize
from starmill.sources.raw import read_source, get_source_path
from tests import samples
from tests.comparing import sort_rows, collect_rows, run_sql
from tests.watching import collect_shuffle_stages

NUM_ROWS = 60_000

# Disable automatic broadcast joins and lower the AQE thresholds so small data is treated as large.
CONSTRAINED_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.maxMetadataStringLength": "2000",
}


def hot(num_keys: int) -> str:
    """Return a SQL expression for a skewed key that is 1 in a third of the rows."""
    return f"IF(id % 3 = 0, 1, id % {num_keys})"


SKEWED_SOURCES = {
    "src_orders": {"o_orderkey": "id", "o_custkey": hot(5000)},
    "src_lineitem": {
        "l_orderkey": hot(20_000),
        "l_partkey": hot(5000),
        "l_extendedprice": "CAST(id AS decimal(12,2))",
    },
    "src_part": {"p_partkey": "id"},
    "src_partsupp": {"ps_partkey": hot(NUM_ROWS)},
    "src_customer": {"c_custkey": hot(NUM_ROWS)},
    "order_feed": {"change_id": "id", "order_id": hot(20_000)},
}

MOSTLY_VALID_SOURCES = {
    "src_orders": {
        "o_orderkey": "id",
        "o_custkey": "IF(id % 1000 = 1, -id, id)",
        "o_orderdate": "DATE '2020-01-02'",
    },
    "src_lineitem": {
        "l_orderkey": "IF(id % 1000 = 2, -id, id)",
        "l_partkey": "IF(id % 1000 = 3, -id, id)",
        "l_suppkey": "id",
        "l_shipdate": "IF(id % 1000 = 4, DATE '2020-01-01', DATE '2020-01-02')",
    },
    "src_part": {"p_partkey": "id"},
    "src_partsupp": {"ps_partkey": "id", "ps_suppkey": "id"},
    "src_supplier": {
        "s_suppkey": "id",
        "s_nationkey": "IF(id % 1000 = 5, NULL, s_nationkey)",
    },
    "src_customer": {"c_custkey": "id"},
}


@pytest.fixture(scope="module")
def cramped(spark):
    session = spark.newSession()
    for name, value in CONSTRAINED_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def lopsided_dir(spark, tmp_path_factory) -> str:
    """Write sources where one order, part and customer has a third of the rows on both join sides."""
    return write_scaled_sources(spark, tmp_path_factory, SKEWED_SOURCES)


@pytest.fixture(scope="module")
def mostly_sound_dir(spark, tmp_path_factory) -> str:
    """Write sources with one line item per order and each defect type in one row per thousand."""
    return write_scaled_sources(spark, tmp_path_factory, MOSTLY_VALID_SOURCES)


def write_scaled_sources(
    spark, tmp_path_factory, overrides: dict[str, dict[str, str]]
) -> str:
    """Write clean source tables and return their folder.

    Each table in `overrides` gets `NUM_ROWS` copies of a seed row, with the given columns
    replaced by SQL expressions.
    """
    tables = samples.make_clean_tables()
    tables["order_feed"] = [{"modified_at": date(2025, 1, 1), "load_no": 1}]
    seed_dir = samples.write_sources(tmp_path_factory.mktemp("seeds"), **tables)
    folder = str(tmp_path_factory.mktemp("grown"))
    for name in tables.keys() - overrides:
        samples.append_source_file(folder, name, tables[name])
    for name, column_exprs in overrides.items():
        seed = read_source(spark, seed_dir, name).limit(1)
        copies = seed.withColumn(
            "id", expr(f"explode(sequence(1L, {NUM_ROWS}))")
        ).repartition(8)
        df = copies.withColumns(
            {column: expr(sql) for column, sql in column_exprs.items()}
        )
        df.drop("id").write.parquet(get_source_path(folder, name))
    return folder


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        audits.order_total_reconciliation,
        findings.check_relationships,
        findings.check_unique,
        metrics.saved_query,
        reports.customer_orders,
        reports.revenue_by_market_segment,
        reports.segment_returns_monthly,
        web_orders.orders_incremental_drift,
        web_orders.orders_status_by_day,
    ],
    ids=lambda job: job.__name__,
)
def test_hot_keys_do_not_skew_shuffle_partitions(cramped, lopsided_dir, job):
    stages = collect_shuffle_stages(job(cramped, lopsided_dir))
    sizes_by_stage = [
        list(stage.mapStats().get().bytesByPartitionId()) for stage in stages
    ]
    large_shuffles = [sizes for sizes in sizes_by_stage if sum(sizes) > 20_000]
    assert large_shuffles and all(
        max(sizes) < sum(sizes) / 8 for sizes in large_shuffles
    )


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (audits.fact_reconciliation, {"order_key", "part_key"}),
        (marts.order_items, {"order_key"}),
        (reports.gross_revenue, {"order_key", "part_key"}),
        (reports.monthly_gross_revenue, {"order_key", "part_key"}),
        (reports.ship_modes_pivot_fixed, {"order_key", "part_key"}),
        (reports.supplier_margin, {"order_key"}),
    ],
)
def test_line_item_joins_split_skewed_partitions(cramped, lopsided_dir, job, keys):
    result = job(cramped, lopsided_dir)
    result.toArrow()
    assert keys <= set(
        re.findall(r"Join\(skew=true\) \[(\w+)#", get_executed_plan(result))
    )


def test_line_item_facts_and_checks_use_skew_join_on_part_key(cramped, lopsided_dir):
    project = Project(cramped, lopsided_dir)
    project.use("src_partsupp", materialize(project["src_partsupp"].distinct()))
    flagged_df = LINE_PART_FK.flag(project["src_lineitem"], "unknown_part", project)
    for result in (project["fct_order_items"], flagged_df):
        result.toArrow()
        assert re.search(
            r"Join\(skew=true\) \[(part_key|l_partkey)#", get_executed_plan(result)
        )


@pytest.mark.parametrize("arrange", [sorted_by, gathered_by])
def test_skewed_day_is_split_across_write_tasks(cramped, arrange):
    df = cramped.range(NUM_ROWS, numPartitions=8).selectExpr("id", f"{hot(50)} AS day")
    tasks = arrange(df, "day").select(spark_partition_id().alias("task"), "*").toArrow()
    assert max(tasks["task"].value_counts().field("counts").to_pylist()) < NUM_ROWS / 6


def test_sorted_facts_are_correct_after_shuffle_file_loss_mid_read(cramped, source_dir):
    facts = Project(cramped, source_dir).for_storage("fct_orders")
    spark_env = cramped._jvm.org.apache.spark.SparkEnv.get()
    rows = []
    for row in facts.withColumn("task", spark_partition_id()).toLocalIterator():
        if not rows:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rows.append(row)
    assert rows[0].task < rows[-1].task
    assert sort_rows(row[:-1] for row in rows) == collect_rows(
        run_sql(FCT_ORDERS, source_dir)
    )


def test_line_item_fact_shuffles_exclude_derived_columns(cramped, source_dir):
    stages = collect_shuffle_stages(
        Project(cramped, source_dir).for_storage("fct_order_items")
    )
    shuffled_columns = {
        name for stage in stages for name in stage.schema().fieldNames()
    }
    assert "tax_rate" in shuffled_columns
    assert shuffled_columns.isdisjoint(
        {"order_item_key", "net_item_sales_amount", "comment"}
    )


def test_report_prunes_unused_columns(cramped, source_dir):
    plan = get_executed_plan(reports.monthly_gross_revenue(cramped, source_dir))
    assert re.findall(r"ReadSchema: struct<(o_.*)>", plan) == [
        "o_orderkey:bigint,o_orderdate:date"
    ]
    assert "l_comment" not in plan and "l_quantity" not in plan and "md5" not in plan


def test_date_filters_are_pushed_down_to_file_scans(cramped, source_dir):
    items_plan = get_executed_plan(reports.order_items_since(cramped, source_dir))
    assert "GreaterThanOrEqual(o_orderdate,1999-01-01)" in items_plan
    project = Project(cramped, source_dir)
    date_range = (date(2025, 2, 1), date(2025, 2, 9))
    daily_plan = get_executed_plan(
        daily_orders.facts(
            project["stg_orders"], project["stg_line_items"], *date_range
        )
    )
    assert "LessThan(o_ordertime,2025-02-10T00:00)" in daily_plan
    assert "GreaterThanOrEqual(l_orderkey," in daily_plan


def test_prefilter_broadcasts_only_up_to_max_keys(cramped):
    df = cramped.range(100)
    keys_df = cramped.range(10, 40, 10)
    for limit, expect_broadcast in ((3, True), (2, False)):
        filtered_df = prefilter_by_keys(df, keys_df, "id", max_keys=limit)
        assert ("Broadcast" in get_executed_plan(filtered_df)) == expect_broadcast
        assert collect_rows(filtered_df.join(keys_df, "id")) == [(10,), (20,), (30,)]


def test_lookup_table_is_broadcast_only_if_known_to_be_small(cramped, source_dir):
    def is_broadcast(lookup_df: DataFrame) -> bool:
        return "Broadcast" in get_executed_plan(
            cramped.range(100).join(lookup_df, "id")
        )

    nations = read_source(cramped, source_dir, "src_nation").selectExpr(
        "n_nationkey AS id"
    )
    assert is_broadcast(broadcast_if_small(nations))
    assert not is_broadcast(broadcast_if_small(nations, max_bytes=100))
    assert not is_broadcast(broadcast_if_small(cramped.range(5)))


@pytest.mark.parametrize("name", ["line_without_offer", "shipped_before_ordered"])
def test_singular_checks_shuffle_few_full_width_rows(cramped, mostly_sound_dir, name):
    check = next(check for check in SINGULAR_CHECKS if check.name == name)
    failures = check.failing_rows(Project(cramped, mostly_sound_dir))
    full_row_stages = [
        stage
        for stage in collect_shuffle_stages(failures)
        if "comment" in stage.schema().fieldNames()
    ]
    assert (
        sum(stage.getRuntimeStatistics().rowCount().get() for stage in full_row_stages)
        < NUM_ROWS / 100
    )
    assert failures.count() == NUM_ROWS / 1000


def test_storing_failures_shuffles_few_full_width_rows(
    cramped, mostly_sound_dir, monkeypatch
):
    checks = (LINE_ORDER_FK, LINE_PART_FK, NotNull("fct_order_items", "nation_key"))
    monkeypatch.setitem(SUITES, "joining", checks)
    stages = []

    def store_findings_spy(warehouse, check_failures):
        stages.extend(
            stage
            for finding in check_failures
            for stage in collect_shuffle_stages(finding.rows)
        )
        return store_findings(warehouse, check_failures)

    monkeypatch.setattr(quality, "store_findings", store_findings_spy)
    central_df = quality.suite_failures_central(
        cramped, mostly_sound_dir, suite_names=["joining"]
    )
    failure_counts = dict(central_df.groupBy("test_name").count().collect())
    assert failure_counts == {check.name: NUM_ROWS / 1000 for check in checks}
    full_row_stages = [
        s for s in stages if {"l_shipmode", "ship_mode"} & set(s.schema().fieldNames())
    ]
    assert (
        sum(stage.getRuntimeStatistics().rowCount().get() for stage in full_row_stages)
        < NUM_ROWS / 100
    )


@pytest.mark.parametrize(
    ("max_words", "max_keys"), [(1, 5000), (64, 500), (1 << 20, 105)]
)
def test_bloom_filter_keeps_all_matching_rows_at_any_saturation(
    cramped, max_words, max_keys
):
    df = cramped.range(10_000).selectExpr(
        "id % 5000 - 9 AS n", "nullif(id % 4, 0) AS part"
    )
    keys_df = df.where("(n + 9) % 50 = 0")
    filtered_df = apply_bloom_filter(df, keys_df, "n", "part", max_words=max_words)
    counts_by_key = {
        row[:2]: row[2] for row in filtered_df.groupBy("n", "part").count().collect()
    }
    assert set(collect_rows(keys_df)) <= counts_by_key.keys()
    assert set(counts_by_key.values()) == {2} and len(counts_by_key) <= max_keys
