"""Create a copy of the sources that passes the blocking checks, and quarantine rejected rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from starmill.functions.money import total
from starmill.operators.checks import NonNegative, Relationship
from starmill.operators.joins import union_all
from starmill.operators.screening import KEPT, OUTCOME, QuarantineRules
from starmill.plans.project import Project
from starmill.plans.suites import RAW_LINE_STATUS_CHECK, SOURCE_RELATIONSHIPS
from starmill.session import run_concurrently
from starmill.sources.filesystem import Folder
from starmill.sources.raw import get_source_path


def _get_parent_relationships(table: str) -> tuple[Relationship, ...]:
    return tuple(check for check in SOURCE_RELATIONSHIPS if check.model == table)


# Sources grouped in dependency order: a table's parents are always in an earlier stage.
QUARANTINE_STAGES: tuple[Mapping[str, QuarantineRules], ...] = (
    {"src_region": QuarantineRules(), "src_part": QuarantineRules()},
    {
        "src_nation": QuarantineRules(
            parents=_get_parent_relationships("src_nation"), required=("n_regionkey",)
        )
    },
    {
        "src_supplier": QuarantineRules(
            parents=_get_parent_relationships("src_supplier"), required=("s_nationkey",)
        ),
        "src_customer": QuarantineRules(
            key=("c_custkey",),
            parents=(
                Relationship(
                    "src_customer", "c_nationkey", "src_nation", "n_nationkey"
                ),
            ),
            required=("c_nationkey",),
        ),
    },
    {
        "src_orders": QuarantineRules(
            rules=(NonNegative("src_orders", "o_totalprice"),),
            parents=_get_parent_relationships("src_orders"),
        ),
        "src_partsupp": QuarantineRules(
            key=("ps_partkey", "ps_suppkey"),
            rules=(NonNegative("src_partsupp", "ps_supplycost"),),
            parents=_get_parent_relationships("src_partsupp"),
        ),
    },
    {
        "src_lineitem": QuarantineRules(
            key=("l_orderkey", "l_linenumber"),
            rules=(NonNegative("src_lineitem", "l_quantity"), RAW_LINE_STATUS_CHECK),
            parents=_get_parent_relationships("src_lineitem"),
        )
    },
)

# The monetary amount column of each table.
AMOUNT_COLUMNS = {
    "src_orders": "o_totalprice",
    "src_lineitem": "l_extendedprice",
    "src_partsupp": "ps_supplycost",
}


def copy_clean_sources(project: Project, target_dir: str) -> DataFrame:
    """Write clean sources to the new directory `target_dir` and summarize each table by outcome.

    Each table is written once, to `quarantine/<table>/outcome=<outcome>`. The partition of valid
    rows is then moved to the table's source path, so the table is published atomically.
    """
    spark = project.spark
    clean_project = Project(project.spark, target_dir)
    folder = Folder(spark, target_dir)

    def copy_source(name: str, rules: QuarantineRules) -> DataFrame:
        classified_df = rules.judge(project[name], clean_project)
        quarantine_path = f"quarantine/{name}"
        classified_df.write.parquet(
            f"{target_dir}/{quarantine_path}", partitionBy=OUTCOME
        )
        if folder.has(valid_path := f"{quarantine_path}/{OUTCOME}={KEPT}"):
            folder.move(valid_path, get_source_path(".", name))
        else:
            project[name].limit(0).write.parquet(get_source_path(target_dir, name))
        quarantined_df = spark.read.schema(classified_df.schema).parquet(
            f"{target_dir}/{quarantine_path}"
        )
        combined_df = (
            clean_project[name]
            .withColumn(OUTCOME, lit(KEPT))
            .unionByName(quarantined_df)
        )
        amount = expr(AMOUNT_COLUMNS.get(name, "NULL")).alias("amount")
        return combined_df.select(lit(name).alias("table_name"), OUTCOME, amount)

    outcome_dfs = []
    for stage in QUARANTINE_STAGES:
        outcome_dfs += run_concurrently(
            spark, [partial(copy_source, *entry) for entry in stage.items()]
        )
    grouped = union_all(outcome_dfs).groupBy("table_name", OUTCOME)
    return grouped.agg(
        count("*").alias("row_count"), total("amount", scale=2).alias("amount")
    )
