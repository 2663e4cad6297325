"""Maintain tables from the web order change stream, handling out-of-order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.models.web_orders import FEED, select_changes
from starmill.operators.history import merge_into_history
from starmill.operators.layers import LayeredTable
from starmill.operators.merge import merge_changes
from starmill.streaming.batches import process_available_batches


def upsert_current_orders(feed_df: DataFrame, target: LayeredTable) -> None:
    """Upsert the latest change for each order. Older changes never overwrite newer ones."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_changes(target, f"batch-{batch_id}", batch_df, FEED, batch=batch_id)

    process_available_batches(
        select_changes(feed_df).drop(FEED.load), target.table, apply_batch
    )


def update_order_history(feed_df: DataFrame, target: LayeredTable) -> None:
    """Maintain order history, with one version per order for each day it changed."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into_history(target, f"batch-{batch_id}", batch_df, FEED, batch=batch_id)

    process_available_batches(
        select_changes(feed_df).drop(FEED.load), target.table, apply_batch
    )
