"""Spark session helpers. Apart from `transient_shuffles`, the library does not modify session settings."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Session settings used by the CLI. They only affect performance, not results.
RECOMMENDED_SETTINGS = {
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single load compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 8
_SIZE_PREFIXES = ("", "k", "m", "g", "t", "p")
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum of the shuffle partition count, AQE initial partition count and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    initial_partitions = int(
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or 0
    )
    return max(
        shuffle_partitions, initial_partitions, spark.sparkContext.defaultParallelism
    )


def _parse_byte_size(setting: str, default_prefix: str = "") -> int:
    number, prefix, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)i?(b?)", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** _SIZE_PREFIXES.index(
        prefix if prefix or unit else default_prefix
    )


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether `size_bytes` is within the session's broadcast join threshold."""
    return size_bytes <= _parse_byte_size(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def get_driver_heap_bytes(spark: SparkSession) -> int:
    """Return the configured driver heap size in bytes."""
    return _parse_byte_size(
        spark.sparkContext.getConf().get("spark.driver.memory", "1g"), "m"
    )


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete a query's shuffle files as soon as the query completes.

    They otherwise remain until the next garbage collection and accumulate in jobs with many checkpoints.
    An explicit session setting is left unchanged.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    The jobs inherit the caller's job group, so cancelling the group cancels them. If a job raises,
    its exception is propagated after the others have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a small number of in-memory rows, such as a job's result."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
