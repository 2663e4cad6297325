"""SparkSession configuration and session-level utilities."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# These settings do not affect results, so jobs can also run in an externally created session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Let AQE split skewed join partitions, even if that requires an extra shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Limit the Arrow batch size: Python workers hold several copies outside the executor heap.
PYTHON_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

SINGLE_MACHINE_SETTINGS = {
    # Use fewer partitions than on a cluster, but keep them small so modest inputs use every core.
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    # Partitions this small can use a shuffled hash join, which avoids a sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # List directories on the driver instead of launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

MAX_CONCURRENT_ACTIONS = 8


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `spark-submit` supplies the master."""
    builder = SparkSession.builder.appName("starmill")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return tuned((builder.master(master) if master else builder).getOrCreate())


def _is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def tuned(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings that are not already set, and return the session."""
    settings = SKEW_SETTINGS | PYTHON_SETTINGS
    settings |= SINGLE_MACHINE_SETTINGS if _is_single_machine(spark) else {}
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def new_scratch_path(spark: SparkSession) -> str:
    """A new path that every executor can reach, below `spark.checkpoint.dir`.

    On a single machine without that setting, a temporary folder serves until the process ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_single_machine(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        temp_dir = tempfile.mkdtemp(prefix="starmill-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/starmill-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to the shared scratch directory and read it back, so it is computed once.

    Unlike a cache, the result survives executor loss, and Spark plans joins using its actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    return materialized_df.select(rows.columns) if partition_by else materialized_df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a local relation with known size from a small list of rows, such as a run report."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Wait for all actions to finish before raising the first error, if any.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with started(spark, actions) as futures:
        wait(futures)
    return [future.result() for future in futures]


@contextmanager
def started(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Submit Spark actions and yield their futures. On exit, cancel any that have not started."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        # Each action gets its own copy of the caller's job group, tags and scheduler pool.
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    finally:
        pool.shutdown(cancel_futures=True)
