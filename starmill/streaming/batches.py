"""Exactly-once micro-batch writes from a stream to a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmill.session import create_local_df
from starmill.sources.tables import Table

# Processes one micro-batch and commits the table with the progress marker `batch=<batch ID>`.
ApplyBatch = Callable[[DataFrame, int], None]


def process_available_batches(
    stream_df: DataFrame, table: Table, apply_batch: ApplyBatch
) -> None:
    """Process all data that has arrived since the last call in micro-batches, then return.

    On restart, Spark may replay the last batch with the same ID. The table's `batch` marker is
    committed atomically with its data, so it identifies batches that were already applied. The
    checkpoint is stored in the table's directory, since neither is usable without the other.

    Put joins and aggregations in `apply_batch`, not on the stream. There they run as batch queries,
    so Spark handles skewed keys and late rows are never dropped. Prune columns on the stream,
    however, because each batch reads all of the stream's columns.
    """

    def apply_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.marks.get("batch", -1):
            apply_batch(batch_df, batch_id)

    writer = stream_df.writeStream.option("checkpointLocation", f"{table.path}/stream")
    writer.trigger(availableNow=True).foreachBatch(
        apply_if_new
    ).start().awaitTermination()
    if not table.exists:
        apply_batch(create_local_df(table.spark, [], stream_df.schema), -1)
