"""Tables that are built incrementally by overwriting daily partitions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmill.operators.layout import gathered_by
from starmill.session import started
from starmill.sources.tables import Table

log = logging.getLogger(__name__)

PARTITION_COLUMN = "event_day"

# Takes an inclusive date range and returns its rows with an `event_day` column.
BuildDays = Callable[[date, date], DataFrame]


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end`, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def batch_consecutive_days(days: Iterable[date], longest: int) -> Iterator[list[date]]:
    """Yield sorted batches of at most `longest` consecutive days."""
    batch: list[date] = []
    for day in sorted(days):
        if batch and (len(batch) == longest or (day - batch[-1]).days > 1):
            yield batch
            batch = []
        batch.append(day)
    if batch:
        yield batch


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by `event_day`, starting at `begin`.

    Consecutive days are built in batches of up to `days_per_commit` to avoid scanning the sources
    once per day. Batches are written concurrently and committed in order. A run checkpoints its
    pending days before building any, and each commit records those remaining. Retrying an
    interrupted run builds only the remaining days; any other subsequent run adds them to its own.
    """

    table: Table
    begin: date
    lookback: int = 3
    days_per_commit: int = 7

    @property
    def finished(self) -> dict[date, int]:
        """Completed days, including empty ones, mapped to a version that changes on rebuild."""
        versions = self.table.marks.get("days", {})
        return {date.fromisoformat(day): version for day, version in versions.items()}

    @property
    def unfinished(self) -> list[date]:
        """The days still pending from the last run."""
        return [
            date.fromisoformat(day) for day in self.table.marks.get("unfinished", [])
        ]

    def due_days(self, run_day: date) -> list[date]:
        """Return the run day, `lookback` prior days for late-arriving rows, and any unbuilt day."""
        completed = self.finished
        days = date_range(self.begin, run_day)
        return [
            day
            for day in days
            if day not in completed or (run_day - day).days <= self.lookback
        ]

    def run(
        self, build: BuildDays, run_day: date, full_refresh: bool = False, **marks: Any
    ) -> None:
        """Run incrementally. A full refresh is rejected to avoid rebuilding all history by accident.

        A run dated before the latest run is skipped, as it would revert newer partitions.
        If it was interrupted, the later run has already built its days.
        """
        if full_refresh:
            raise ValueError(
                f"{self.table.path} is never refreshed in full; backfill a range"
            )
        if run_day < self.begin:
            raise ValueError(
                f"cannot run on {run_day} for a table that begins on {self.begin}"
            )
        if str(run_day) < self.table.marks.get("run_day", ""):
            log.info("%s has had a later run than that of %s", self.table.path, run_day)
            return
        pending = self.due_days(run_day)
        self._rebuild(build, pending, f"run {run_day}", run_day=str(run_day), **marks)

    def backfill(self, build: BuildDays, start: date, end: date) -> None:
        """Overwrite only the partitions from `start` to `end`, inclusive."""
        if not self.begin <= start <= end:
            raise ValueError(
                f"cannot backfill {start} to {end} of a table begun on {self.begin}"
            )
        self._rebuild(build, date_range(start, end), f"backfill {start} {end}")

    def repair(self, build: BuildDays, days: Iterable[date]) -> None:
        """Overwrite only the partitions for `days`, which need not be consecutive."""
        if pending := sorted(days):
            df = gathered_by(
                build(pending[0], pending[-1]).where(
                    col(PARTITION_COLUMN).isin(pending)
                ),
                PARTITION_COLUMN,
            )
            self.table.replace_partitions(
                df,
                PARTITION_COLUMN,
                pending,
                days=self._progress(self._new_build(pending)),
            )

    def follow(self, upstream: DailyTable) -> None:
        """Copy the partitions that `upstream` has built or rebuilt since the last sync.

        Only those partitions are read. They already have the right layout, so no shuffle is needed.
        """
        synced = self.finished
        upstream_versions = upstream.finished
        stale_days = [
            day
            for day in upstream_versions
            if day >= self.begin and synced.get(day) != upstream_versions[day]
        ]
        for days in batch_consecutive_days(stale_days, self.days_per_commit):
            df = upstream.table.read_partitions(PARTITION_COLUMN, days)
            progress = self._progress({day: upstream_versions[day] for day in days})
            self.table.replace_partitions(df, PARTITION_COLUMN, days, days=progress)

    def _rebuild(
        self, build: BuildDays, requested_days: list[date], request: str, **marks: Any
    ) -> None:
        def stage_batch(days: list[date]) -> Callable[..., Table]:
            df = gathered_by(build(days[0], days[-1]), PARTITION_COLUMN)
            return self.table.draft_partitions(df, PARTITION_COLUMN, days)

        is_retry = self.table.marks.get("request") == request and self.unfinished
        pending = (
            self.unfinished if is_retry else sorted({*requested_days, *self.unfinished})
        )
        if self.table.exists and not is_retry:
            self.table.note(
                request=request, unfinished=[str(day) for day in pending], **marks
            )
        batches = list(batch_consecutive_days(pending, self.days_per_commit))
        with started(
            self.table.spark, [partial(stage_batch, days) for days in batches]
        ) as futures:
            for days, future in zip(batches, futures, strict=True):
                commit, progress = future.result(), self._progress(
                    self._new_build(days)
                )
                remaining = [str(day) for day in pending if day > days[-1]]
                commit(days=progress, request=request, unfinished=remaining, **marks)

    def _new_build(self, days: Iterable[date]) -> dict[date, int]:
        return dict.fromkeys(days, self.table.version + 1)

    def _progress(self, versions: dict[date, int]) -> dict[str, int]:
        return {
            str(day): version for day, version in (self.finished | versions).items()
        }
