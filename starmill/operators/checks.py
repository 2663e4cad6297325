"""Data quality checks: column constraints with warning and error thresholds.

A check is a query for its failing rows. Spark reads only the checked column, and can push the
predicate down through a view to use file statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from starmill.functions.keys import surrogate_key
from starmill.operators.joins import count_copies, prefilter_by_keys, apply_bloom_filter
from starmill.operators.relations import Relations


@dataclass(frozen=True)
class Check:
    """A constraint on one column of a table or model. Nulls pass unless a check says otherwise.

    A failure count over `error_above` is an error, unless `severity` is "warn". Otherwise, a
    count over `warn_above` is a warning.
    """

    model: str
    column: str
    _: KW_ONLY
    severity: str = "error"
    warn_above: int = 0
    error_above: int = 0

    kind: ClassVar[str]
    # Whether a failure is a value with its `n_records`, rather than a whole row.
    by_value: ClassVar[bool] = False

    def __post_init__(self) -> None:
        if self.severity not in ("warn", "error"):
            raise ValueError(
                f"severity must be 'warn' or 'error', not {self.severity!r}"
            )

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.model}_{self.column}"

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.model,)

    def is_broken(self) -> Column:
        """Return the failure predicate, for checks that can be evaluated on a single row."""
        raise TypeError(f"a {self.kind} check does not apply to single rows")

    def failing_rows(self, relations: Relations) -> DataFrame:
        """Return one row per failure."""
        return relations[self.model].where(self.is_broken())

    def count_failures(self, relations: Relations) -> int:
        return self.failing_rows(relations).count()

    def flag(self, df: DataFrame, flag_column: str, relations: Relations) -> DataFrame:
        """Add a boolean `flag_column` that is true for failing rows."""
        return df.withColumn(flag_column, self.is_broken().eqNullSafe(True))

    def status(self, failures: int) -> str:
        if self.severity == "error" and failures > self.error_above:
            return "error"
        return "warn" if failures > self.warn_above else "pass"


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(expr("count(*) AS n_records"))


@dataclass(frozen=True)
class RowCheck(Check):
    """A row-level check: each row matching `is_broken` is one failure."""


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Each row with a null value is one failure."""

    kind = "not_null"

    def is_broken(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class NonNegative(RowCheck):
    """Each row with a negative value is one failure."""

    kind = "non_negative"

    def is_broken(self) -> Column:
        return col(self.column) < 0


@dataclass(frozen=True)
class Between(RowCheck):
    """Values must be between `lowest` and `highest`, inclusive."""

    lowest: Any
    highest: Any
    kind = "between"

    def is_broken(self) -> Column:
        return ~col(self.column).between(self.lowest, self.highest)


@dataclass(frozen=True)
class ExpressionCheck(RowCheck):
    """A custom row-level check: rows fail where the SQL predicate `broken_if` is true."""

    broken_if: str
    kind = "rule"

    def is_broken(self) -> Column:
        return expr(self.broken_if)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Each distinct value not in `values` is one failure. Case- and whitespace-sensitive."""

    values: tuple[Any, ...]
    kind = "accepted_values"
    by_value = True

    def is_broken(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def failing_rows(self, relations: Relations) -> DataFrame:
        return _count_by(super().failing_rows(relations), self.column)


@dataclass(frozen=True)
class Unique(Check):
    """Each duplicated value is one failure.

    For a surrogate key, `parts` lists its source columns, in which null counts as a value.
    Grouping by them shuffles much less data, and only duplicates are hashed.
    """

    parts: tuple[str, ...] = ()
    kind = "unique"
    by_value = True

    @property
    def grouping(self) -> tuple[str, ...]:
        return self.parts or (self.column,)

    def has_value(self) -> Column:
        return lit(True) if self.parts else isnotnull(self.column)

    def failing_rows(self, relations: Relations) -> DataFrame:
        keyed_rows = relations[self.model].where(self.has_value())
        duplicates = _count_by(keyed_rows, *self.grouping).where("n_records > 1")
        if not self.parts:
            return duplicates
        return duplicates.select(surrogate_key(*self.parts).alias(self.column), "*")


@dataclass(frozen=True)
class Relationship(Check):
    """A foreign key check against `parent_column` of `parent`. Each orphaned row is one failure."""

    parent: str
    parent_column: str
    kind = "relationships"

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.model, self.parent)

    def orphans(self, relations: Relations) -> DataFrame:
        """Return each orphaned key with its `n_records`, aggregating both sides before the join.

        Uses an outer join because Spark pushes an anti join below the aggregation, which would
        send all rows of a skewed key to one task.
        """
        key_counts = _count_by(
            relations[self.model].where(isnotnull(self.column)), self.column
        )
        parent_keys = (
            self._parent_keys(relations).distinct().withColumn("_known", lit(True))
        )
        return (
            key_counts.join(parent_keys, self.column, "left")
            .where("_known IS NULL")
            .drop("_known")
        )

    def count_failures(self, relations: Relations) -> int:
        return self.orphans(relations).agg(F.sum("n_records")).first()[0] or 0

    def failing_rows(self, relations: Relations) -> DataFrame:
        """Return orphaned rows, prefiltering by orphaned key so few other full rows are shuffled."""
        candidates = apply_bloom_filter(
            relations[self.model], self.orphans(relations), self.column
        )
        return (
            self.flag(candidates, "_orphan", relations).where("_orphan").drop("_orphan")
        )

    def flag(self, df: DataFrame, flag_column: str, relations: Relations) -> DataFrame:
        parent_keys = count_copies(self._parent_keys(relations), self.column).toDF(
            self.column, "_known"
        )
        is_orphan = isnotnull(self.column) & isnull("_known")
        return df.join(parent_keys, self.column, "left").select(
            *df.columns, is_orphan.alias(flag_column)
        )

    def parents_of(self, df: DataFrame, relations: Relations) -> Relations:
        """Prefilter the parent table by the keys in `df`, which should be comparatively small."""
        child_keys = df.select(col(self.column).alias(self.parent_column))
        return {
            self.parent: prefilter_by_keys(
                relations[self.parent], child_keys, self.parent_column
            )
        }

    def _parent_keys(self, relations: Relations) -> DataFrame:
        return relations[self.parent].select(col(self.parent_column).alias(self.column))


@dataclass(frozen=True)
class SingularCheck(Check):
    """A check defined by a custom query that returns the failing rows. It may join or aggregate.

    `query` is called with `model` followed by each of `others`, and gives the check its name.
    `column` is the result column that identifies what failed.
    """

    query: Callable[..., DataFrame]
    others: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.query.__name__

    kind = name

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.model, *self.others)

    def failing_rows(self, relations: Relations) -> DataFrame:
        return self.query(*(relations[name] for name in self.reads))


def find_missing_values(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return each row once per null required column, with that column's name in `column_name`."""
    null_columns = array_compact(
        array(*(when(isnull(name), name) for name in required))
    )
    incomplete = df.where(" OR ".join(f"{name} IS NULL" for name in required))
    return incomplete.select(explode(null_columns).alias("column_name"), "*")
