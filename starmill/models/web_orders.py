"""Web order models, built from a change feed delivered in numbered loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.operators.merge import ChangeFeed

FEED = ChangeFeed(
    key="order_id", updated_at="modified_at", tie_breaker="change_id", load="load_no"
)

# Feed columns stored in the order tables. The legacy schema predates the `platform` column.
COLUMNS = ("order_id", "customer_id", "status", "order_date", "modified_at", "platform")
LEGACY_COLUMNS = (
    "order_id",
    "customer_id",
    "status",
    "order_date",
    "modified_at",
    "amount_cents",
)


def deduplicate_order_states(feed: DataFrame) -> DataFrame:
    """Return every distinct order state in the feed."""
    return feed.select(*COLUMNS).distinct()


def select_changes(feed: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Select `columns` plus the change ID and load number."""
    return feed.select(*columns, FEED.tie_breaker, FEED.load)
