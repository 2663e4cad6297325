"""Streaming ingestion of trade files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.models.trades import aggregate_segment_volumes
from starmill.operators.totals import add_to_totals
from starmill.plans.external import ExternalTable
from starmill.sources.tables import Table
from starmill.streaming.batches import process_available_batches


def ingest_trades(lines_df: DataFrame, trades: ExternalTable, volumes: Table) -> None:
    """Load new lines into `trades` or its quarantine, and update the totals in `volumes`.

    `volumes` is committed last. If the job stops before then, the batch is replayed and overwrites
    its earlier writes to the other two tables.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        part = f"batch-{batch_id}"
        trades.take(batch_df, part)
        increments_df = aggregate_segment_volumes(trades.rows.read([part]))
        add_to_totals(
            volumes, increments_df, ["trade_date", "market_segment"], batch=batch_id
        )

    process_available_batches(lines_df, volumes, apply_batch)
