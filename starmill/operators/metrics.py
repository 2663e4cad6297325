"""A semantic layer that computes metrics for any dimensions and filters in one aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit

from starmill.functions.dates import period_start
from starmill.functions.money import ratio
from starmill.operators.joins import count_copies
from starmill.operators.relations import Relations
from starmill.operators.spines import date_spine

PERIOD = "period"


@dataclass(frozen=True)
class Measure:
    """The `sum`, `count` or `count_distinct` of a SQL expression over the fact table.

    A sum with no values is null unless `zero_if_empty` is set, which is meant for sums of counts.
    """

    aggregate: str
    expression: str
    zero_if_empty: bool = False

    def __post_init__(self) -> None:
        if self.aggregate not in ("sum", "count", "count_distinct"):
            raise ValueError(f"unknown aggregate {self.aggregate!r}")

    @property
    def additive(self) -> bool:
        return self.aggregate != "count_distinct"

    def per_row(self) -> Column:
        """Return the row-level value. Counts use a 0/1 indicator so that they can be weighted."""
        value = expr(self.expression)
        return value.isNotNull().cast("int") if self.aggregate == "count" else value

    def over(self, column: str) -> Column:
        """Aggregate a column of `per_row` values or their partial sums."""
        return F.sum(column) if self.additive else count_distinct(column)

    def shown(self, column: str) -> Column:
        """Return the output column, replacing null with 0 for counts and `zero_if_empty` sums."""
        nullable = self.aggregate == "sum" and not self.zero_if_empty
        return col(column) if nullable else coalesce(column, lit(0))


@dataclass(frozen=True)
class Ratio:
    """A metric that divides one simple metric by another, after each has been aggregated."""

    numerator: str
    denominator: str


@dataclass(frozen=True)
class Entity:
    """A business entity, with its source model and its dimensions (SQL expressions).

    Queries refer to a dimension as `<entity>__<dimension>`; the prefix is optional for the fact
    table's own dimensions. A linked entity's join `key` must also be a column of the fact table.
    """

    name: str
    model: str
    key: str
    dimensions: Mapping[str, str]

    def qualified(self) -> dict[str, str]:
        return {f"{self.name}__{name}": sql for name, sql in self.dimensions.items()}


@dataclass(frozen=True)
class MetricQuery:
    """A query for metrics grouped by dimensions and, if `grain` is set, the time column `period`.

    `where` maps a dimension to a value, a list of values, or a predicate on the dimension's Column.
    `calendar` is an inclusive date range: facts are filtered to it, and every period gets a row.
    """

    metrics: tuple[str, ...]
    dimensions: tuple[str, ...] = ()
    where: Mapping[str, Any] = field(default_factory=dict)
    grain: str | None = None
    calendar: tuple[date, date] | None = None

    @property
    def groups(self) -> list[str]:
        return [PERIOD, *self.dimensions] if self.grain else list(self.dimensions)

    def used(self, dimensions: Mapping[str, str]) -> dict[str, str]:
        """Return the subset of `dimensions` that the query groups or filters by."""
        referenced = {*self.dimensions, *self.where}
        return {name: sql for name, sql in dimensions.items() if name in referenced}


@dataclass(frozen=True)
class MetricLayer:
    """A semantic model: a fact table with its linked entities, measures, metrics and saved queries.

    A simple metric is defined by the name of its measure.
    """

    facts: Entity
    time_column: str
    linked: tuple[Entity, ...]
    measures: Mapping[str, Measure]
    metrics: Mapping[str, str | Ratio]
    saved_queries: Mapping[str, MetricQuery]

    def answer_saved(self, name: str, relations: Relations) -> DataFrame:
        _validate_names("saved query", [name], self.saved_queries)
        return self.answer(self.saved_queries[name], relations)

    def answer(self, query: MetricQuery, relations: Relations) -> DataFrame:
        """Evaluate `query`, returning one row per group and a column per dimension and metric.

        Entities are left joined: a fact counts once per matching entity row, or once with null
        dimensions if unmatched. Only entities referenced by the query are joined.
        """
        available_dimensions = self._own_dimensions()
        for entity in self.linked:
            available_dimensions |= entity.qualified()
        _validate_names(
            "dimension", [*query.dimensions, *query.where], available_dimensions
        )
        measures = self._measures_of(query.metrics)
        entities = [entity for entity in self.linked if query.used(entity.qualified())]

        df = self._fact_rows(query, relations, entities, measures)
        if entities:
            df = _join_entities(df, query, relations, entities, measures)
        aggregates = [
            measure.over(name).alias(name) for name, measure in measures.items()
        ]
        agg_df = df.groupBy(*query.groups).agg(*aggregates)
        if query.grain and query.calendar:
            agg_df = _fill_calendar(agg_df, query)
        metrics = [self._metric(name).alias(name) for name in query.metrics]
        return agg_df.select(*query.groups, *metrics)

    def _own_dimensions(self) -> dict[str, str]:
        return {**self.facts.dimensions, **self.facts.qualified()}

    def _measures_of(self, metrics: Sequence[str]) -> dict[str, Measure]:
        """Return the measures that `metrics` depend on, keyed by internal column name."""
        if not metrics:
            raise ValueError("a metric query needs at least one metric")
        _validate_names("metric", metrics, self.metrics)
        measures: dict[str, Measure] = {}
        for definition in (self.metrics[name] for name in metrics):
            if isinstance(definition, Ratio):
                measures |= self._measures_of(
                    [definition.numerator, definition.denominator]
                )
            else:
                measures[f"_{definition}"] = self.measures[definition]
        return measures

    def _metric(self, name: str) -> Column:
        definition = self.metrics[name]
        if isinstance(definition, Ratio):
            return ratio(
                self._metric(definition.numerator), self._metric(definition.denominator)
            )
        return self.measures[definition].shown(f"_{definition}")

    def _fact_rows(
        self,
        query: MetricQuery,
        relations: Relations,
        entities: list[Entity],
        measures: Mapping[str, Measure],
    ) -> DataFrame:
        """Apply the fact-level filters and select only the columns that the query needs."""
        facts_df = relations[self.facts.model]
        dimensions = query.used(self._own_dimensions())
        if query.calendar:
            facts_df = facts_df.where(col(self.time_column).between(*query.calendar))
        period = (
            [period_start(self.time_column, query.grain).alias(PERIOD)]
            if query.grain
            else []
        )
        projected_df = facts_df.select(
            *period,
            *(expr(f"{sql} AS {name}") for name, sql in dimensions.items()),
            *(expr(f"{entity.key} AS _{entity.name}_key") for entity in entities),
            *(measure.per_row().alias(name) for name, measure in measures.items()),
        )
        return _apply_filters(projected_df, query.where, dimensions)


def _validate_names(kind: str, names: Iterable[str], known: Mapping[str, Any]) -> None:
    unknown = [name for name in names if name not in known]
    if unknown:
        raise ValueError(
            f"unknown {kind} {', '.join(unknown)}; choose from {', '.join(known)}"
        )


def _apply_filters(
    df: DataFrame, where: Mapping[str, Any], dimensions: Iterable[str]
) -> DataFrame:
    for name in (name for name in dimensions if name in where):
        column, criterion = col(name), where[name]
        if callable(criterion):
            df = df.where(criterion(column))
        elif isinstance(criterion, list | tuple | set):
            df = df.where(column.isin(*criterion))
        else:
            df = df.where(column.isNull() if criterion is None else column == criterion)
    return df


def _join_entities(
    df: DataFrame,
    query: MetricQuery,
    relations: Relations,
    entities: list[Entity],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Join linked dimensions to pre-aggregated facts, weighting by row count to avoid fan-out."""
    additive_cols = [name for name, measure in measures.items() if measure.additive]
    grouped = df.groupBy(*(name for name in df.columns if name not in additive_cols))
    df = grouped.agg(count("*"), *(F.sum(name).alias(name) for name in additive_cols))
    for entity in entities:
        join_key = f"_{entity.name}_key"
        dims = query.used(entity.qualified())
        entity_df = relations[entity.model].selectExpr(
            f"{entity.key} AS {join_key}",
            *(f"{sql} AS {name}" for name, sql in dims.items()),
        )
        df = df.join(count_copies(entity_df, join_key, *dims), join_key, "left")
        weighted_cols = {
            name: expr(f"{name} * coalesce(copies, 1)") for name in additive_cols
        }
        df = _apply_filters(
            df.withColumns(weighted_cols).drop("copies"), query.where, dims
        )
    return df


def _fill_calendar(df: DataFrame, query: MetricQuery) -> DataFrame:
    """Fill gaps so that every group has a row for every period of the calendar."""
    if query.dimensions:
        groups_df = df.select(*query.dimensions).distinct()
    else:
        groups_df = df.sparkSession.range(1, numPartitions=1).select()
    start, end = map(lit, query.calendar)
    spine_df = date_spine(groups_df, start, end, query.grain).withColumnRenamed(
        "date_day", PERIOD
    )
    aggs = [F.max(name).alias(name) for name in df.columns if name not in query.groups]
    return (
        df.unionByName(spine_df, allowMissingColumns=True)
        .groupBy(*query.groups)
        .agg(*aggs)
    )
