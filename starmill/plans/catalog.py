"""Catalog of warehouse models with their build functions, dependencies and materialization."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from starmill.models import customers, dimensions, revenue, sales, staging, suppliers


@dataclass(frozen=True)
class Model:
    """A model definition. `build` receives one DataFrame for each source or model in `reads`.

    A `stored` model is materialized as a table; otherwise it is a view. On write, `build` also
    receives `sort_by`, if set, so it can sort at the cheapest point in the plan. `after` lists
    models whose values it republishes without reading them, so their check errors block it too.
    Type mismatches against `declared_types` are logged, or raise an error if `enforce_types` is set.
    """

    build: Callable[..., DataFrame]
    reads: tuple[str, ...]
    stored: bool = False
    sort_by: tuple[str, ...] = ()
    after: tuple[str, ...] = ()
    declared_types: str | None = None
    enforce_types: bool = False

    @property
    def parents(self) -> tuple[str, ...]:
        return self.reads + self.after

    def with_options(self, **options: Any) -> Model:
        """Return a copy with keyword arguments bound to `build`, such as a different start date."""
        return replace(self, build=partial(self.build, **options))


Models = Mapping[str, Model]

GEOGRAPHY_MODELS = ("stg_nations", "stg_regions")

STAGING: Models = {
    "stg_customers": Model(staging.customers, ("src_customer",)),
    "stg_orders": Model(staging.orders, ("src_orders",)),
    "stg_line_items": Model(staging.line_items, ("src_lineitem",)),
    "stg_parts": Model(staging.parts, ("src_part",)),
    "stg_suppliers": Model(staging.suppliers, ("src_supplier",)),
    "stg_part_suppliers": Model(staging.offers, ("src_partsupp",)),
    "stg_nations": Model(staging.nations, ("src_nation",)),
    "stg_regions": Model(staging.regions, ("src_region",)),
}

MODELS: Models = {
    **STAGING,
    "order_items": Model(sales.order_items, ("stg_orders", "stg_line_items")),
    "part_suppliers": Model(
        dimensions.part_suppliers, ("stg_parts", "stg_part_suppliers", "stg_suppliers")
    ),
    "valid_offers": Model(
        sales.valid_offers, ("stg_part_suppliers", "stg_parts", "stg_suppliers")
    ),
    "dim_customers": Model(
        dimensions.customers, ("stg_customers", *GEOGRAPHY_MODELS), stored=True
    ),
    "dim_suppliers": Model(
        dimensions.suppliers, ("stg_suppliers", *GEOGRAPHY_MODELS), stored=True
    ),
    "dim_parts": Model(dimensions.parts, ("stg_parts",), stored=True),
    "fct_order_items": Model(
        sales.line_facts,
        ("stg_orders", "stg_line_items", "part_suppliers"),
        stored=True,
        sort_by=("order_date",),
        after=("order_items",),
    ),
    "fct_orders": Model(
        sales.order_facts,
        ("stg_orders", "stg_line_items"),
        stored=True,
        sort_by=("order_date",),
        after=("order_items",),
    ),
    "time_spine": Model(dimensions.time_spine, ("src_orders",), stored=True),
    "all_days": Model(dimensions.all_days, ("src_orders",)),
    "customer_tier": Model(
        customers.tiers, ("stg_customers", "stg_orders"), stored=True
    ),
    "gross_revenue": Model(revenue.per_order, ("fct_order_items",)),
    "monthly_gross_revenue": Model(
        revenue.per_month,
        ("fct_order_items",),
        declared_types="order_month int, gross_revenue int",
    ),
    "monthly_revenue_growth": Model(revenue.monthly_growth, ("monthly_gross_revenue",)),
    "revenue_by_market_segment": Model(
        customers.revenue_by_segment, ("fct_orders", "dim_customers")
    ),
    "customer_orders": Model(
        customers.order_summaries, ("fct_orders", "dim_customers")
    ),
    "agg_suppliers": Model(suppliers.by_nation, ("dim_suppliers",)),
    "order_items_since": Model(revenue.items_since, ("fct_order_items",)),
}

# Models in which each order's rows are independent of other orders and their line items.
ORDER_KEYED_MODELS = (
    "order_items",
    "fct_order_items",
    "fct_orders",
    "order_items_since",
)


def with_ancestors(models: Models, names: Iterable[str]) -> list[str]:
    """Return the named models and all their upstream models in topological order."""
    ordered: dict[str, None] = {}
    for name in names:
        if name not in models:
            raise ValueError(f"unknown model {name!r}; choose from {', '.join(models)}")
        parents = [parent for parent in models[name].parents if parent in models]
        ordered |= dict.fromkeys([*with_ancestors(models, parents), name])
    return list(ordered)


def with_descendants(models: Models, names: Collection[str]) -> list[str]:
    """Return the named models and all their downstream models."""
    return [
        name
        for name in models
        if not set(names).isdisjoint(with_ancestors(models, [name]))
    ]


def group_by_dependency_level(
    models: Models, names: Collection[str]
) -> list[list[str]]:
    """Group the named models into levels that depend, even transitively, only on earlier levels."""
    pending = {name: set(with_ancestors(models, [name])) - {name} for name in names}
    levels = []
    while pending:
        ready = [
            name for name, ancestors in pending.items() if ancestors.isdisjoint(pending)
        ]
        pending = {
            name: ancestors for name, ancestors in pending.items() if name not in ready
        }
        levels.append(ready)
    return levels
