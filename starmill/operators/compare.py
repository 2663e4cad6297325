"""Compare two tables as multisets of rows, by key, or by column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, struct, when


def diff_rows(
    left: DataFrame, right: DataFrame, sides: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return distinct rows whose counts differ, with the `side` that has more and its `surplus`.

    Compares the columns of `right`, treating nulls as equal. An empty result means equal tables.
    Summing signed counts takes one shuffle, whereas `exceptAll` in both directions takes two.
    """
    columns = right.columns
    signed_left = left.select(*columns, expr("1 AS _sign"))
    signed_right = right.select("*", expr("-1 AS _sign"))
    net_counts = (
        signed_left.unionByName(signed_right)
        .groupBy(*columns)
        .agg(expr("sum(_sign) AS _balance"))
    )
    side = when(col("_balance") > 0, sides[0]).otherwise(sides[1])
    return net_counts.where("_balance <> 0").select(
        side.alias("side"), F.abs("_balance").alias("surplus"), *columns
    )


def _full_outer_join(
    left: DataFrame, right: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Join on `key`, packing `columns` into `_left` and `_right` structs, null if unmatched."""
    left_structs = left.select(key, struct(*columns).alias("_left"))
    return left_structs.join(
        right.select(key, struct(*columns).alias("_right")), key, "full"
    )


def find_changed_keys(
    old: DataFrame, new: DataFrame, key: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Return the keys that were 'added', 'removed' or 'modified'. Keys must be unique per side.

    `aliases` maps each compared column to an alias, output as `old_<alias>` and `new_<alias>`.
    """
    change_expr = """CASE WHEN _left IS NULL THEN 'added' WHEN _right IS NULL THEN 'removed'
                ELSE 'modified' END AS change"""
    value_exprs = [
        f"{side}.{column} AS {prefix}_{alias}"
        for column, alias in aliases.items()
        for side, prefix in (("_left", "old"), ("_right", "new"))
    ]
    joined = _full_outer_join(old, new, key, list(aliases))
    return joined.where("_left IS DISTINCT FROM _right").selectExpr(
        key, change_expr, *value_exprs
    )


def count_column_differences(
    left: DataFrame,
    right: DataFrame,
    key: str,
    sides: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Count keys in six match categories per column of `right`. Keys must be unique per side."""
    side_categories = [
        f"{category}_{side}" for category in ("null_in", "only") for side in sides
    ]
    categories = ["equal_rows", "differing_rows", *side_categories]
    columns = [name for name in right.columns if name != key]

    def build_counts_expr(name: str) -> str:
        left_col = f"_left.{name}"
        right_col = f"_right.{name}"
        matched = "_left IS NOT NULL AND _right IS NOT NULL"
        conditions = [
            f"{matched} AND {left_col} <=> {right_col}",
            f"{left_col} <> {right_col}",
            f"{matched} AND {left_col} IS NULL AND {right_col} IS NOT NULL",
            f"{matched} AND {left_col} IS NOT NULL AND {right_col} IS NULL",
            "_right IS NULL",
            "_left IS NULL",
        ]
        named_conditions = zip(conditions, categories, strict=True)
        count_exprs = (
            f"count_if({condition}) AS {category}"
            for condition, category in named_conditions
        )
        return f"struct('{name}' AS column_name, {', '.join(count_exprs)})"

    report = expr(f"array({', '.join(map(build_counts_expr, columns))}) AS report")
    return (
        _full_outer_join(left, right, key, columns).agg(report).select(inline("report"))
    )
