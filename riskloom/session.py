"""Spark session helpers. Jobs leave the session configuration unchanged."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.sql import quote

Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8
LARGE_TASK_BYTES = 2 << 30

_MAX_PARTITIONS = 2**31 - 1

RECOMMENDED_SETTINGS = {
    # The JVM does not JIT-compile methods over 8,000 bytes, and whole-stage codegen on wide tables exceeds that.
    "spark.sql.codegen.hugeMethodLimit": 8000,
    # One feature matrix generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": 2000,
    # Streaming state has an entry per applicant or card, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the ``RECOMMENDED_SETTINGS``, for programs that start their own session."""
    return SparkSession.builder.appName("riskloom").config(map=RECOMMENDED_SETTINGS)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a newly read DataFrame across all cores if its scan would use fewer than half of them.

    Use this before expensive per-row operations. A large DataFrame is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    scan_partitions = df.select(quote(id_column)).rdd.getNumPartitions()
    return (
        df.repartition(cores, quote(id_column)) if 2 * scan_partitions < cores else df
    )


def coalesce_to_cluster_size(df: DataFrame) -> DataFrame:
    """Coalesce to a partition count based on cluster size rather than data size.

    Use this before operations in which a single task merges the partial aggregates of all partitions.
    """
    return df.coalesce(_target_parallelism(df.sparkSession))


def coalesce_by_bytes(df: DataFrame, task_bytes: int = LARGE_TASK_BYTES) -> DataFrame:
    """Coalesce to partitions of at most roughly ``task_bytes``, keeping enough of them to use the whole cluster.

    Use this before operations in which each task emits a large partial aggregate that is merged in parallel. It keeps
    the partial aggregates small relative to the input and limits how much data a failed task must reread.
    """
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_partitions = max(
        _target_parallelism(df.sparkSession), estimated_bytes // task_bytes + 1
    )
    return df.coalesce(min(num_partitions, _MAX_PARTITIONS))


def run_concurrently(
    spark: SparkSession,
    steps: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_STEPS,
) -> list[Result]:
    """Run independent steps concurrently in a thread pool and return their results in input order.

    The steps inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small metadata DataFrame. Raise ``ValueError`` rather than truncate if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} {description}, but there are more"
        )
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with size statistics available to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _target_parallelism(spark: SparkSession) -> int:
    return max(shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)
