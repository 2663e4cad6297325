"""Row-level data quality rules that decide which rows to keep and which to quarantine."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starmill.operators.checks import Check, Relationship
from starmill.operators.joins import broadcast_if_small
from starmill.operators.relations import Relations
from starmill.session import run_concurrently, materialize

OUTCOME, KEPT = "outcome", "kept"


@dataclass(frozen=True)
class QuarantineRules:
    """Rules for quarantining rows of a stored table. The first match sets a row's outcome.

    - 'repeated': another row has the same `key` (null-safe) and ranks higher by `newest`, then by
      all columns in order. One row of each set of exact duplicates is retained.
    - 'invalid': the row violates one of `rules`.
    - 'orphan': the row violates a relationship in `parents`, or a `required` foreign key is null.
    """

    key: tuple[str, ...] = ()
    rules: tuple[Check, ...] = ()
    parents: tuple[Relationship, ...] = ()
    required: tuple[str, ...] = ()
    newest: str = "loaded_at"

    def judge(self, df: DataFrame, parent_tables: Relations) -> DataFrame:
        """Add the `OUTCOME` column to `df`, which must be read directly from files.

        Rows are joined only to the keys that fail a check. These are usually few enough to
        broadcast; otherwise Spark splits the skewed partitions.
        """
        bad_keys = [
            relationship.orphans(
                {
                    relationship.model: df,
                    relationship.parent: parent_tables[relationship.parent],
                }
            )
            for relationship in self.parents
        ]
        tagged_df = df.withColumn(
            "_row", struct("_metadata.file_path", "_metadata.row_index")
        )
        bad_keys += [self._winners(tagged_df, df.columns)] if self.key else []
        bad_keys = run_concurrently(
            df.sparkSession, [partial(materialize, keys) for keys in bad_keys]
        )
        bad_keys = [broadcast_if_small(keys) for keys in bad_keys]

        reasons: list[tuple[Column, str]] = []
        if self.key:
            tagged_df = tagged_df.join(
                bad_keys.pop(), struct(*self.key) == col("_key"), "left"
            )
            reasons.append((col("_row") != col("_winner"), "repeated"))
        reasons += [(rule.is_broken(), "invalid") for rule in self.rules]
        reasons += [(isnull(column), "orphan") for column in self.required]
        for relationship, orphans_df in zip(self.parents, bad_keys, strict=True):
            flag = f"_unknown_{relationship.column}"
            tagged_df = tagged_df.join(
                orphans_df.toDF(relationship.column, flag), relationship.column, "left"
            )
            reasons.append((isnotnull(flag), "orphan"))
        outcome = coalesce(
            *(when(condition, name) for condition, name in reasons), lit(KEPT)
        )
        return tagged_df.select(*df.columns, outcome.alias(OUTCOME))

    def _winners(self, tagged_df: DataFrame, columns: list[str]) -> DataFrame:
        """Return the row ID to keep per duplicate key. Hot keys are reduced before the shuffle."""
        row_id = F.max(struct(self.newest, *columns, "_row"))["_row"].alias("_winner")
        grouped = tagged_df.groupBy(struct(*self.key).alias("_key"))
        return (
            grouped.agg(row_id, count("*").alias("_rows"))
            .where("_rows > 1")
            .drop("_rows")
        )
