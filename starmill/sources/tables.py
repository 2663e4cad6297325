"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory loses data if the job fails midway, and a merge cannot overwrite
its own input. Each write therefore goes to a new directory and is committed by renaming a small
version file into place. This manifest lists the directories that make up the table:

    <table>/data/write_id=<id>/[<column>=<value>/]part-*.parquet
    <table>/versions/0000000007.json

The version file also stores progress markers (`marks`), such as the last processed load. Data and
progress are committed together, so an interrupted job can resume. Files are never deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill.functions.keys import quoted
from starmill.session import create_local_df, new_scratch_path
from starmill.sources.filesystem import Folder

MAX_PARTS = 256


def _version_file(version: int) -> str:
    return f"versions/{version:010d}.json"


class Table:
    """The latest version of a table. Supports a single writer; conflicting commits raise an error.

    A table consists of named, independently replaceable parts, each holding the whole table, one
    batch or one partition. Extra keyword arguments to the write methods are merged into `marks`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)
        latest = self._latest_version()
        state = (
            json.loads(self._folder.read_text(_version_file(latest))) if latest else {}
        )
        self.version: int = state.get("version", 0)
        self.schema = StructType.fromJson(state["schema"]) if state else None
        self.parts: dict[str, str] = state.get("parts", {})
        self.marks: dict[str, Any] = state.get("marks", {})

    @property
    def exists(self) -> bool:
        return self.version > 0

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or only the given parts, without listing other directories."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        names = (
            self.parts
            if parts is None
            else [name for name in parts if name in self.parts]
        )
        if not names:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        paths = [f"{self.path}/data/{self.parts[name]}" for name in names]
        return reader.parquet(*paths).selectExpr(*map(quoted, self.schema.names))

    def size(self, part: str) -> int:
        """Return the size of a part in bytes."""
        return Folder(self.spark, f"{self.path}/data/{self.parts[part]}").size()

    def read_partitions(self, column: str, values: Iterable[Any]) -> DataFrame:
        return self.read(f"{column}={value}" for value in values)

    def replace(self, rows: DataFrame, **marks: Any) -> Table:
        """Overwrite the whole table with `rows`."""
        return self._commit(rows.schema, {"all": self._write(rows)}, marks)

    def put(
        self, part: str, rows: DataFrame, partition_by: str | None = None, **marks: Any
    ) -> Table:
        """Write `rows` as a named part. Reusing a name overwrites it, so retries are idempotent."""
        parts = {**self.parts, part: self._write(rows, partition_by)}
        return self._commit(rows.schema, parts, marks)

    def append(
        self, part: str, rows: DataFrame, partition_by: str | None = None
    ) -> Table:
        """Like `put`, with compaction, for growing tables where only the latest part is retried.

        When the part count exceeds `MAX_PARTS`, compact the smaller half of the others into one.
        """
        self.put(part, rows, partition_by)
        if len(self.parts) > MAX_PARTS:
            smallest_parts = sorted(self.parts.keys() - {part}, key=self.size)[
                : MAX_PARTS // 2
            ]
            self.fold(smallest_parts, self.read(smallest_parts), partition_by)
        return self

    def fold(
        self, parts: Sequence[str], rows: DataFrame, partition_by: str | None = None
    ) -> Table:
        """Replace `parts` with a single part containing `rows`, reusing the first part's name."""
        retained = {
            name: path for name, path in self.parts.items() if name not in parts[1:]
        }
        return self._commit(
            rows.schema, retained | {parts[0]: self._write(rows, partition_by)}, {}
        )

    def keep_only(self, parts: Iterable[str]) -> Table:
        """Commit a version containing only the given parts."""
        return self._commit(self.schema, {name: self.parts[name] for name in parts}, {})

    def note(self, schema: StructType | None = None, **marks: Any) -> Table:
        """Commit a metadata-only update to the progress markers or the read schema."""
        return self._commit(schema or self.schema, self.parts, marks)

    def replace_partitions(
        self, rows: DataFrame, column: str, emptied: Iterable[Any] = (), **marks: Any
    ) -> Table:
        """Overwrite the partitions present in `rows`, leaving the others unchanged.

        Partitions in `emptied` are cleared even if `rows` has no data for them. `column` must hold
        dates or integers, with cardinality low enough to list every value in the version file.
        """
        return self.draft_partitions(rows, column, emptied)(**marks)

    def draft_partitions(
        self, rows: DataFrame, column: str, emptied: Iterable[Any] = ()
    ) -> Callable[..., Table]:
        """Stage a `replace_partitions` write and return a commit function that accepts `marks`.

        Multiple writes can be staged concurrently and then committed sequentially.
        """
        write_dir = self._write(rows, column)
        dropped = {f"{column}={value}" for value in emptied}
        staged_partitions = self._folder.names(f"data/{write_dir}/{column}=*")

        def commit(**marks: Any) -> Table:
            retained = {
                name: path for name, path in self.parts.items() if name not in dropped
            }
            parts = retained | {
                name: f"{write_dir}/{name}" for name in staged_partitions
            }
            return self._commit(rows.schema, parts, marks)

        return commit

    def unused_folders(self) -> list[str]:
        """List directories this version does not reference, for retention cleanup between runs."""
        used, candidates = set(self.parts.values()), []
        partly_used = {path.split("/")[0] for path in used} - used
        for folder in self._folder.names("data/write_id=*"):
            partitions = (
                self._folder.names(f"data/{folder}/*=*")
                if folder in partly_used
                else []
            )
            candidates += [f"{folder}/{name}" for name in partitions] or [folder]
        return [
            f"{self.path}/data/{folder}" for folder in candidates if folder not in used
        ]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, avoiding a directory listing.

        This relies on version numbers being contiguous.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.has(_version_file(version))

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        write_dir = f"write_id=v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.path}/data/{write_dir}", partitionBy=partition_by)
        return write_dir

    def _commit(
        self, schema: StructType, parts: dict[str, str], marks: dict[str, Any]
    ) -> Table:
        version = self.version + 1
        marks = {**self.marks, **marks}
        state = {
            "version": version,
            "schema": schema.jsonValue(),
            "parts": parts,
            "marks": marks,
        }
        self._folder.create_text(_version_file(version), json.dumps(state))
        self.version, self.schema, self.parts, self.marks = (
            version,
            schema,
            parts,
            marks,
        )
        return self


class Warehouse:
    """A directory of tables for one environment. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or new_scratch_path(spark)).rstrip("/")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def table_names(self) -> list[str]:
        """List all published tables, including those one level down, such as 'failures/x'."""
        folder = Folder(self.spark, self.path)
        top_level = folder.names("*")
        nested = [
            f"{group}/{name}"
            for group in top_level
            for name in folder.names(f"{group}/*")
        ]
        return sorted(
            name
            for name in top_level + nested
            if folder.has(f"{name}/{_version_file(1)}")
        )

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows` and read it back."""
        return self.table(name).replace(rows).read()
