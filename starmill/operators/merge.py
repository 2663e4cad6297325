"""Upserts from a change feed into a current-state table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, greatest, lit, xxhash64

from starmill.operators.layers import LayeredTable, get_latest_per_key
from starmill.session import materialize
from starmill.sources.tables import Table


@dataclass(frozen=True)
class ChangeFeed:
    """Column names for a change feed's key, change time, tie breaker and load number.

    `updated_at` is a date or a timestamp without time zone. Of two changes with the same key and
    time, the one with the higher `tie_breaker` is considered later.
    """

    key: str
    updated_at: str
    tie_breaker: str
    load: str

    @property
    def is_usable(self) -> Column:
        """Predicate for changes with a non-null key and change time. All others are ignored."""
        return expr(f"{self.key} IS NOT NULL AND {self.updated_at} IS NOT NULL")

    def is_after(self, cutoff: str) -> Column:
        """Return a predicate for changes after the ISO string `cutoff`; always true if empty."""
        return col(self.updated_at) > lit(cutoff) if cutoff else lit(True)

    def latest(self, df: DataFrame, *group_by: str) -> DataFrame:
        """Return the latest change for each combination of key and optional `group_by` columns."""
        return get_latest_per_key(
            df, [self.key, *group_by], [self.updated_at, self.tie_breaker]
        )


def make_upsert_table(table: Table, feed: ChangeFeed) -> LayeredTable:
    """Return a table of the latest change per key that tolerates late and duplicate changes."""
    return LayeredTable(table, [feed.key], [feed.updated_at, feed.tie_breaker])


def merge_changes(
    target: LayeredTable,
    layer: str,
    changes_df: DataFrame,
    feed: ChangeFeed,
    **marks: Any,
) -> None:
    """Upsert changes into a table from `make_upsert_table`, without looking up existing rows."""
    target.put(layer, feed.latest(changes_df.where(feed.is_usable)), **marks)
    target.compact()


@dataclass(frozen=True)
class Load:
    """One load's latest change per key, its starting watermark, and the metadata to commit."""

    layer: str
    offers: DataFrame
    cut_off: str
    marks: Mapping[str, Any]


def iter_pending_loads(
    table: Table, changes_df: DataFrame, feed: ChangeFeed
) -> Iterator[Load]:
    """Yield the loads not yet fully merged into `table`, in order, scanning the feed once.

    A load may arrive in several files, so the last merged load is reprocessed if it has changed.
    Late rows of an earlier load are assigned to the last one if they are newer than its starting
    watermark. The feed must retain a load at least until the next has been merged.
    """
    state, load_col = table.marks, col(feed.load)
    last_load = state.get("last_load")
    cutoff = state.get("cut_off", "")
    pending_df = changes_df.where(feed.is_usable)
    if last_load is not None:
        pending_df = pending_df.where((load_col >= last_load) | feed.is_after(cutoff))
        pending_df = pending_df.withColumn(
            feed.load, greatest(load_col, lit(last_load))
        )
    latest_df = materialize(feed.latest(pending_df, feed.load), partition_by=feed.load)
    checksum = bit_xor(xxhash64(feed.key, feed.tie_breaker))
    loads_df = latest_df.groupBy(load_col).agg(
        F.max(feed.updated_at).cast("string"), checksum
    )
    for load, max_ts, digest in sorted(loads_df.collect()):
        if load != last_load:
            cutoff = state.get("watermark", "")
        elif digest == state["digest"]:
            continue
        state = {"last_load": load, "digest": digest, "cut_off": cutoff}
        state["watermark"] = max(cutoff, max_ts)
        yield Load(
            f"load-{load}",
            latest_df.where(load_col == load).drop(feed.load),
            cutoff,
            state,
        )


class IncrementalTable:
    """A current-state table that applies only the changes newer than its high watermark.

    The watermark is the table's latest change time, so late-arriving rows and rows exactly at the
    watermark are missed until a full refresh. The schema follows the most recently supplied
    changes, excluding the tie breaker and load number.
    """

    def __init__(self, table: Table, feed: ChangeFeed):
        self.store = LayeredTable(table, [feed.key])
        self.feed = feed

    def catch_up(self, changes_df: DataFrame) -> None:
        """Merge all pending loads, committing each before starting the next."""
        feed, table = self.feed, self.store.table
        for load in iter_pending_loads(table, changes_df, feed):
            upserts_df = load.offers.where(feed.is_after(load.cut_off)).drop(
                feed.tie_breaker
            )
            self.store.put(load.layer, upserts_df, **load.marks)
        self.store.reshape(changes_df.drop(feed.load, feed.tie_breaker))
        self.store.compact()

    def full_refresh(self, changes_df: DataFrame) -> None:
        """Overwrite the table with the latest row per key across all loads."""
        feed = self.feed
        df = changes_df.where(self.feed.is_usable)
        last_load, max_ts = df.agg(
            F.max(feed.load), F.max(feed.updated_at).cast("string")
        ).first()
        latest_df = feed.latest(df.drop(feed.load)).drop(feed.tie_breaker)
        watermarks = dict.fromkeys(("cut_off", "watermark"), max_ts or "")
        self.store.replace(latest_df, last_load=last_load, digest=None, **watermarks)
