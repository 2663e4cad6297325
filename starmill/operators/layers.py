"""Keyed merge-on-read tables, where an upsert writes only the changed rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when

from starmill.operators.joins import MAX_BROADCAST_KEYS, prefilter_by_keys
from starmill.sources.filesystem import files_exceed
from starmill.sources.tables import Table

log = logging.getLogger(__name__)

LAYER = "layer_no"

# Up to this size on disk, a shuffle costs no more than the work needed to avoid it.
CHEAP_SHUFFLE_BYTES = 1 << 30

# Compact the delta layers once they reach this fraction of the base's size, or this count.
MAX_LAYER_SHARE = 0.25
MAX_LAYERS = 32


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order_by` values.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    The remaining columns break ties, making the result deterministic across task retries.
    """
    other_cols = [name for name in rows.columns if name not in (*key, *order_by)]
    latest = F.max(struct(*order_by, *other_cols)).alias("_latest")
    select_exprs = [name if name in key else f"_latest.{name}" for name in rows.columns]
    return rows.groupBy(*key).agg(latest).selectExpr(*select_exprs)


class LayeredTable:
    """A merge-on-read table of a base and delta layers, each with at most one row per `key`.

    Reads return each key's row with the highest `order_by` values; the newest layer breaks ties.
    The top layer is never compacted, so it can be overwritten. The first key column must hold
    integers.
    """

    def __init__(self, table: Table, key: Sequence[str], order_by: Sequence[str] = ()):
        self.table = table
        self._key = list(key)
        self._order_by = [*order_by, LAYER]
        self._rule = {"merged_by": [list(key), list(order_by)]}

    def read(self) -> DataFrame:
        return self._resolved(list(self.table.parts)).drop(LAYER)

    def concerning(self, changes_df: DataFrame, exclude_layer: str) -> DataFrame:
        """Return all stored row versions that match `changes_df` on the first key column.

        Skips `exclude_layer`. The result includes the `LAYER` column and may contain other keys.
        """
        stored_df = self._stored(
            [name for name in self.table.parts if name != exclude_layer]
        )
        if files_exceed(stored_df, CHEAP_SHUFFLE_BYTES):
            return prefilter_by_keys(stored_df, changes_df, self._key[0])
        return stored_df

    def put(self, layer: str, rows: DataFrame, **marks: Any) -> None:
        """Append a layer or overwrite the top one, evolving the schema to match `rows`."""
        if self.table.exists:
            self.reshape(rows)
        self.table.put(layer, self._numbered(rows), **self._rule, **marks)

    def reshape(self, template_df: DataFrame) -> None:
        """Evolve the schema to match `template_df`, creating an empty table if needed.

        Added or re-added columns are null in existing rows. Existing data is rewritten only if a
        column's type changes.
        """
        table = self.table
        schema = self._numbered(template_df).schema
        target = {field.name: field.dataType for field in schema}
        current = {field.name: field.dataType for field in table.schema or schema}
        if table.exists and current == target:
            return
        log.info("%s gets the columns %s", table.path, template_df.columns)
        if retyped := [
            name for name, dtype in target.items() if current.get(name, dtype) != dtype
        ]:
            casts = {name: col(name).cast(target[name]) for name in retyped}
            table.replace(self._resolved(list(table.parts)).withColumns(casts))
        added = dict.fromkeys(target.keys() - current, table.version)
        table.note(
            schema, added_after=table.marks.get("added_after", {}) | added, **self._rule
        )

    def replace(self, rows: DataFrame, **marks: Any) -> None:
        """Overwrite the entire table with `rows`."""
        self.table.replace(self._numbered(rows), **self._rule, **marks)

    def compact(self) -> None:
        """Merge all but the top layer into the base once the size or count threshold is reached."""
        lower_layers = list(self.table.parts)[:-1]
        if len(lower_layers) < 2:
            return
        base_size, *delta_sizes = map(self.table.size, lower_layers)
        if (
            len(delta_sizes) >= MAX_LAYERS
            or sum(delta_sizes) >= MAX_LAYER_SHARE * base_size
        ):
            self.table.fold(lower_layers, self._resolved(lower_layers))

    def _numbered(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(LAYER, lit(self.table.version + 1))

    def _stored(self, layers: Sequence[str]) -> DataFrame:
        df = self.table.read(layers)
        for name, added_after in self.table.marks.get("added_after", {}).items():
            if name in df.columns:
                df = df.withColumn(name, when(col(LAYER) > added_after, col(name)))
        return df

    def _resolved(self, layers: Sequence[str]) -> DataFrame:
        """Merge `layers`. Of a large base, shuffle only changed keys if they can be broadcast."""
        df = self._stored(layers)
        if len(layers) < 2:
            return df
        if files_exceed(df, CHEAP_SHUFFLE_BYTES):
            base_df = self._stored(layers[:1])
            delta_df = self._stored(layers[1:])
            if delta_df.count() <= MAX_BROADCAST_KEYS:
                keys_df = broadcast(delta_df.select(self._key[0]))
                versions_df = delta_df.unionByName(
                    base_df.join(keys_df, self._key[0], "left_semi")
                )
                latest_df = get_latest_per_key(versions_df, self._key, self._order_by)
                return latest_df.unionByName(
                    base_df.join(keys_df, self._key[0], "left_anti")
                )
        return get_latest_per_key(df, self._key, self._order_by)


def read_merged(table: Table) -> DataFrame:
    """Read a table written as a `LayeredTable`, using the merge key stored in its metadata."""
    return LayeredTable(table, *table.marks["merged_by"]).read()
