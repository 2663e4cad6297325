"""Buffer streaming aggregates until the table they join to has a matching row."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from starmill.operators.totals import sum_by_keys
from starmill.session import materialize
from starmill.sources.tables import Table


@dataclass(frozen=True)
class PendingJoinBuffer:
    """Joins per-`key` sums destined for `table` and buffers unmatched rows in `waiting`.

    `match` adds columns to the sums, including `is_ready`, and drops rows that can never qualify.
    `admit` writes ready rows and the given metadata to `table` in one commit. Pending rows are
    written first but only become visible once that commit references them, so an interruption
    neither loses nor duplicates data.
    """

    table: Table
    waiting: Table
    key: str
    match: Callable[[DataFrame], DataFrame]
    admit: Callable[..., None]

    def take(self, sums_df: DataFrame, **metadata: Any) -> None:
        """Join a new batch without reading previously buffered rows."""
        self._settle(
            materialize(self.match(sums_df)), sums_df.columns, self._parts, metadata
        )

    def retry(self) -> None:
        """Retry the join for all pending rows. Call whenever the joined table may have changed."""
        if self._parts:
            sums_df = sum_by_keys(self.waiting.read(self._parts), [self.key])
            matched_df = materialize(self.match(sums_df))
            if not matched_df.where("is_ready").isEmpty():
                self._settle(matched_df, sums_df.columns, [], {})
                self.waiting.keep_only(self._parts)

    @property
    def _parts(self) -> list[str]:
        return self.table.marks.get("waiting", [])

    def _settle(
        self,
        matched_df: DataFrame,
        columns: list[str],
        existing_parts: list[str],
        metadata: dict[str, Any],
    ) -> None:
        part = f"version-{self.table.version + 1}"
        self.waiting.put(part, matched_df.where("NOT is_ready").select(columns))
        self.admit(
            matched_df.where("is_ready"), waiting=[*existing_parts, part], **metadata
        )
