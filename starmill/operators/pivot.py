"""Pivot tables over a fixed list of categories or categories discovered in the data."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from starmill.functions.money import total


def column_name(category: str, taken: str) -> str:
    """Return a sanitized, unique column name for `category` that does not collide with `taken`.

    A plain code such as "EXPRESS AIR" becomes `express_air`. Other spellings get a hash suffix, so
    "air" and "AIR " cannot collide with "AIR" in a case-insensitive catalog. The name does not
    depend on the other categories, so it is stable when new ones appear.
    """
    slug = re.sub(r"[^a-z0-9]+", "_", category.lower()).strip("_")
    if re.fullmatch(r"[A-Z]+( [A-Z]+)*", category) and slug != taken.lower():
        return slug
    return f"{slug}__{hashlib.sha256(category.encode()).hexdigest()[:12]}"


def find_categories(df: DataFrame, column: str) -> list[str]:
    """Return the sorted distinct non-null values. Raise if they exceed Spark's pivot limit."""
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = df.select(column).dropna().distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"{column} has more than {limit} values; see spark.sql.pivotMaxValues"
        )
    return sorted(row[0] for row in rows)


def pivot_sums(
    df: DataFrame, key: str, column: str, amount: str, categories: Sequence[str]
) -> DataFrame:
    """Pivot to one row per `key`, summing `amount` for each category under its `column_name`.

    Empty cells are null. Unlisted categories are not summed, but their keys still get a row.
    """
    if not categories:
        return df.select(key).distinct()
    wide_df = df.groupBy(key).pivot(column, list(categories)).agg(total(amount))
    return wide_df.toDF(key, *(column_name(category, key) for category in categories))


def unpivot_sums(
    wide_df: DataFrame, key: str, column: str, amount: str, categories: Sequence[str]
) -> DataFrame:
    """Unpivot the output of `pivot_sums` to one row per cell, including null cells."""
    if not categories:
        null_cols = [lit(None).cast("string"), lit(None).cast("decimal(38,3)")]
        return wide_df.select(key, *null_cols).toDF(key, column, amount).limit(0)
    cells = [
        struct(
            lit(category).alias(column), col(column_name(category, key)).alias(amount)
        )
        for category in categories
    ]
    return wide_df.select(key, inline(array(*cells)))
