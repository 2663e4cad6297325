"""Read text files as numbered lines, from a directory or a table of preloaded lines."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    unhex,
    url_decode,
    when,
)

from starmill.operators.joins import broadcast_if_small, union_all
from starmill.session import create_local_df, materialize
from starmill.sources.arrivals import create_file_stream_reader
from starmill.sources.filesystem import File, Folder

log = logging.getLogger(__name__)

LINE_SCHEMA = "file_name string, line_no int, line string"

# Broadcast threshold for line offsets, in Parquet bytes. Enough for about a million splits.
MAX_OFFSET_BYTES = 32 << 20

# Maximum number of hidden files read through a single ViewFs mount table.
ALIASES_PER_READ = 1_000


class TextFiles(Protocol):
    """A storage-independent interface to a set of input text files."""

    def listing(self) -> DataFrame:
        """Return one row per file, with `file_name` and `landed_at`."""

    def scan(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Read lines from all files, or only `file_names`, as input for `with_line_numbers`."""


class LineTable:
    """Text files loaded into a table by an upstream job, one row per line."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    def listing(self) -> DataFrame:
        """List each file with the latest `landed_at` of its lines."""
        return self._rows.groupBy("file_name").agg(
            F.max("landed_at").alias("landed_at")
        )

    def scan(self, file_names: Sequence[str] | None = None) -> DataFrame:
        lines_df = with_line_numbers(self._rows)
        if file_names is None:
            return lines_df
        if not file_names:
            return lines_df.limit(0)
        file_names_df = create_local_df(
            lines_df.sparkSession, zip(file_names), "file_name string"
        )
        in_range_df = lines_df.where(
            col("file_name").between(min(file_names), max(file_names))
        )
        return in_range_df.join(file_names_df, "file_name", "left_semi")


class TextFolder:
    """Text files in a directory tree, identified by their relative paths.

    The file listing is cached. A file's `landed_at` is its modification time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._folder = Folder(spark, self._path)

    @cached_property
    def _files(self) -> list[File]:
        files = self._folder.files()
        for file in filter(_get_skip_reason, files):
            log.warning("%s is not loaded: it is %s", file.path, _get_skip_reason(file))
        return files

    def listing(self) -> DataFrame:
        """List the loadable files without reading their contents."""
        records = (
            (file.name, datetime(1970, 1, 1) + timedelta(milliseconds=file.modified))
            for file in self._files
            if not _get_skip_reason(file)
        )
        return create_local_df(
            self._spark, records, "file_name string, landed_at timestamp_ntz"
        )

    def skipped(self) -> DataFrame:
        """Return the files excluded from the listing, each with its `reason`."""
        records = (
            (file.name, _get_skip_reason(file))
            for file in self._files
            if _get_skip_reason(file)
        )
        return create_local_df(self._spark, records, "file_name string, reason string")

    def scan(self, file_names: Sequence[str] | None = None) -> DataFrame:
        loadable = {
            file.name: file for file in self._files if not _get_skip_reason(file)
        }
        files = [
            loadable[name] for name in (loadable if file_names is None else file_names)
        ]
        hidden_files = list(filter(_is_hidden, files))
        dfs = []
        if paths := [_escape_glob(file.path) for file in files if not _is_hidden(file)]:
            dfs.append(
                _with_file_metadata(self._spark.read.text(paths), self._relative_name())
            )
        for start in range(0, len(hidden_files), ALIASES_PER_READ):
            dfs.append(
                self._read_by_alias(hidden_files[start : start + ALIASES_PER_READ])
            )
        return union_all(dfs) if dfs else create_local_df(self._spark, [], LINE_SCHEMA)

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream lines from new files. Hidden files cannot be streamed, so warn about each one."""
        for file in filter(_is_hidden, self._files):
            log.warning("%s is not streamed: its name hides it", file.path)
        reader = create_file_stream_reader(self._spark, max_files).option(
            "recursiveFileLookup", True
        )
        return _with_file_metadata(reader.text(self._path), self._relative_name())

    def _relative_name(self) -> Column:
        # Spark reports URL-encoded paths, but leaves plus signs unescaped.
        url_path = regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
        path = url_decode(replace(url_path, lit("+"), lit("%2B")))
        return substr(path, lit(len(self._folder.plain_path.rstrip("/")) + 2))

    def _read_by_alias(self, files: Sequence[File]) -> DataFrame:
        """Read hidden files through ViewFs aliases, as Spark skips them even when named explicitly.

        No data is copied. Each alias is the hex-encoded name plus the original extension, which
        determines the compression codec.
        """
        mount_table = uuid.uuid4().hex
        reader = self._spark.read
        paths = []
        for file in files:
            alias = file.name.encode().hex() + "".join(
                re.findall(r"\.\w+$", file.name, re.ASCII)
            )
            reader = reader.option(
                f"fs.viewfs.mounttable.{mount_table}.link./{alias}", file.url
            )
            paths.append(f"viewfs://{mount_table}/{alias}")
        file_name = unhex(substring_index("_metadata.file_name", ".", 1)).cast("string")
        return _with_file_metadata(reader.text(paths), file_name)


def _get_skip_reason(file: File) -> str | None:
    if file.name.endswith("._COPYING_"):
        return "still being copied"
    return None if file.size else "empty"


def _is_hidden(file: File) -> bool:
    return file.name.rpartition("/")[2].startswith(("_", "."))


def _escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _with_file_metadata(text_df: DataFrame, file_name: Column) -> DataFrame:
    """Select each line from Spark's text source with its file name and input split offset."""
    split = col("_metadata.file_block_start").alias("split")
    return text_df.select(
        file_name.alias("file_name"), split, col("value").alias("line")
    )


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Return `file_name`, `line_no` (1-based) and `line`, computing line numbers if missing."""
    return number_and_filter_lines(lines_df, lit(False))[0]


def number_and_filter_lines(
    lines_df: DataFrame, predicate: Column
) -> tuple[DataFrame, DataFrame]:
    """Return all numbered lines and the small subset matching `predicate`, with no extra scan.

    Numbering does not force a whole file into one task. Tasks read splits sequentially, so row IDs
    are consecutive within a split, even on retry. A first pass counts the lines per split and saves
    the matches. A line's number is its position in its split plus the line count of earlier splits.
    """
    if "line_no" in lines_df.columns:
        df = lines_df.select("file_name", "line_no", "line")
        return df, df.where(predicate)
    # Both passes must use the same input splits, even if the executor count changes between them.
    spark = lines_df.sparkSession
    conf_key = "spark.sql.files.minPartitionNum"
    spark.conf.set(
        conf_key, spark.conf.get(conf_key, str(spark.sparkContext.defaultParallelism))
    )

    df = lines_df.withColumn("row_id", monotonically_increasing_id())
    matched_line = when(predicate, struct("row_id", "line")).alias("picked")
    agg_exprs = expr("count(*) AS size"), expr("min(row_id) AS first_id")
    stats_df = materialize(
        df.groupBy("file_name", "split", matched_line).agg(*agg_exprs)
    )
    splits_df = stats_df.groupBy("file_name", "split").agg(
        expr("sum(size) AS size"), expr("min(first_id) AS first_id")
    )
    offset = "sum(size) OVER (PARTITION BY file_name ORDER BY split) - size - first_id AS offset"
    offsets_df = materialize(splits_df.selectExpr("file_name", "split", offset))
    offsets_df = broadcast_if_small(offsets_df, MAX_OFFSET_BYTES)

    def assign_line_numbers(input_df: DataFrame) -> DataFrame:
        offset = (
            "coalesce(offset, raise_error('the files changed while they were read'))"
        )
        joined_df = input_df.join(offsets_df, ["file_name", "split"], "left")
        return joined_df.selectExpr(
            "file_name", f"int(row_id + {offset} + 1) AS line_no", "line"
        )

    matched_df = stats_df.where("picked IS NOT NULL").select(
        "file_name", "split", "picked.*"
    )
    return assign_line_numbers(df), assign_line_numbers(matched_df)
