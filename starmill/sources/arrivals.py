"""File source configuration for Structured Streaming."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from starmill.session import tuned


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a stream reader for files of any age, with at most `max_files` per micro-batch.

    By default, Spark ignores files more than a week older than the newest file it has seen.
    """
    reader = tuned(spark).readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
