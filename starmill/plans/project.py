"""Resolve source and model names to DataFrames."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.functions.dates import timestamp
from starmill.models import sales
from starmill.operators.joins import apply_bloom_filter
from starmill.operators.profile import find_type_mismatches
from starmill.plans.catalog import ORDER_KEYED_MODELS, MODELS, Models
from starmill.session import run_concurrently, materialize, tuned
from starmill.sources.raw import read_source
from starmill.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)


class Project:
    """Exposes source tables and models as lazy DataFrames through `project[name]`.

    Each model is a single Spark plan over its sources, so predicate pushdown and column pruning
    reach the file scans. A table already published in `published_dir` is read, not recomputed.
    With `as_of`, sources include only the rows loaded at or before that time.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        published_dir: str | None = None,
        *,
        models: Models = MODELS,
        as_of: datetime | None = None,
    ):
        self.spark = tuned(spark)
        self.source_dir = source_dir
        self.models = models
        self._published = Warehouse(spark, published_dir) if published_dir else None
        self._as_of = as_of
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self.models:
                self._frames[name] = self._source(name)
            elif table := self.published(name):
                self._frames[name] = table.read()
            else:
                self._frames[name] = self.derive(name)
        return self._frames[name]

    def use(self, name: str, df: DataFrame) -> None:
        """Override a source or model with `df` for all subsequent lookups."""
        self._frames[name] = df

    def published(self, name: str) -> Table | None:
        """Return the model's table in `published_dir`, or None if it is not published."""
        if self._published is None or not self.models[name].stored:
            return None
        table = self._published.table(name)
        return table if table.exists else None

    def has_published_facts(self) -> bool:
        return bool(self.published("fct_order_items") or self.published("fct_orders"))

    def derive(self, name: str, **options: Any) -> DataFrame:
        """Build a model from its parents and validate its schema against the declared types."""
        model = self.models[name]
        df = model.build(*(self[parent] for parent in model.reads), **options)
        mismatches = (
            find_type_mismatches(df, model.declared_types)
            if model.declared_types
            else []
        )
        if mismatches and model.enforce_types:
            raise TypeError(f"{name}: {'; '.join(mismatches)}")
        for mismatch in mismatches:
            log.warning("%s: %s", name, mismatch)
        return df

    def for_storage(self, name: str) -> DataFrame:
        """Build a stored model for writing, applying its sort order if it has one."""
        sort_by = self.models[name].sort_by
        return self.derive(name, sort_by=sort_by) if sort_by else self.derive(name)

    def for_net_sales(self, *group_by: str) -> Project:
        """Optimize for reports that only sum the line facts' net amount by the `group_by` columns.

        Unless the line facts are published, `sales.aggregate_line_fact_sales` replaces them.
        """
        if not self.published("fct_order_items"):
            parent_dfs = (
                self[name] for name in ("stg_orders", "stg_line_items", "valid_offers")
            )
            self.use(
                "fct_order_items",
                sales.aggregate_line_fact_sales(*parent_dfs, *group_by),
            )
        return self

    def for_key_checks(self) -> Project:
        """Optimize for checks that read only the keys, dates and net amounts of the sales models.

        Unless the facts are published, these checks share two column-pruned line item scans.
        """
        if self.has_published_facts():
            return self
        self.use("customer_orders", self.derive("customer_orders"))
        pruned_dfs = (
            sales.build_item_summary(self["order_items"], self["part_suppliers"]),
            self["fct_orders"].select("order_key", "customer_key"),
        )
        summary_df, orders_df = run_concurrently(
            self.spark, [partial(materialize, df) for df in pruned_dfs]
        )
        items_df, facts_df = sales.expand_item_summary(summary_df)
        self._frames |= {
            "order_items": items_df,
            "fct_order_items": facts_df,
            "fct_orders": orders_df,
        }
        return self

    def of_orders(self, name: str, order_keys_df: DataFrame) -> DataFrame:
        """Filter a model to the `order_key` values in `order_keys_df` using a Bloom filter.

        False positives may let a few other orders through. For an unpublished model in
        `ORDER_KEYED_MODELS`, the filter is pushed down to its input orders and line items.
        """
        if name not in ORDER_KEYED_MODELS or self.published(name):
            return apply_bloom_filter(self[name], order_keys_df, "order_key")
        model = self.models[name]
        parent_dfs = (
            (
                self.of_orders(parent, order_keys_df)
                if "order_key" in self[parent].columns
                else self[parent]
            )
            for parent in model.reads
        )
        return model.build(*parent_dfs)

    def _source(self, name: str) -> DataFrame:
        df = read_source(self.spark, self.source_dir, name)
        return (
            df.where(col("loaded_at") <= timestamp(self._as_of)) if self._as_of else df
        )
