"""Queries that find invalid order lines for custom data quality checks. Null comparisons pass.

Checks that need a join find the failing keys first, to avoid shuffling full rows for valid lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.models.reconciliation import order_total_mismatches
from starmill.models.staging import OFFER_KEY
from starmill.operators.joins import count_copies, apply_bloom_filter


def received_before_shipped(lines: DataFrame) -> DataFrame:
    return lines.where("receipt_date < ship_date")


def shipped_before_ordered(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return lines shipped before their order date. Lines with no matching order pass."""
    order_dates = orders.select("order_key", "order_date")
    is_early = "ship_date < order_date"
    first_shipments = lines.groupBy("order_key").agg(
        F.min("ship_date").alias("ship_date")
    )
    # Avoid a broadcast join: keys and dates take far more memory than their file sizes suggest.
    failing_orders = first_shipments.join(order_dates.hint("merge"), "order_key").where(
        is_early
    )
    candidate_lines = apply_bloom_filter(lines, failing_orders, "order_key")
    return candidate_lines.join(order_dates.hint("merge"), "order_key").where(is_early)


def line_without_offer(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Return lines whose part and supplier have no matching supply offer."""
    keyed_lines = lines.dropna(subset=OFFER_KEY)
    line_keys = keyed_lines.select(*OFFER_KEY).distinct()
    offer_counts = count_copies(offers, *OFFER_KEY)
    # Use an outer join because Spark would push an anti join below the `distinct`.
    unmatched_keys = line_keys.join(offer_counts, list(OFFER_KEY), "left").where(
        "copies IS NULL"
    )
    return apply_bloom_filter(keyed_lines, unmatched_keys, *OFFER_KEY).join(
        offer_counts, list(OFFER_KEY), "left_anti"
    )


def total_differs_from_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders whose booked total does not match the sum of their lines."""
    return (
        order_total_mismatches(orders, lines)
        .where("reason = 'mismatch'")
        .drop("reason")
    )
