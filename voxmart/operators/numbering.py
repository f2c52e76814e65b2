"""Assign row numbers and surrogate keys without shuffling to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmart.runtime.scratch import save
from voxmart.runtime.session import get_shuffle_partitions, create_local_df

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
ROW_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Sort rows globally into at most `get_shuffle_partitions` range partitions."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], column: str, start: int = 1
) -> DataFrame:
    """Add `column` with consecutive numbers in the given order, like a global `row_number`.

    Rows are numbered within range partitions, then offset by the row count of the preceding
    partitions. Spark resamples range boundaries for every job, so the partitions are checkpointed first.
    """
    partitioned = save(
        range_partition_and_sort(df, order_by).selectExpr(
            "*", "spark_partition_id() AS _range", f"{ROW_IN_PARTITION} AS _row"
        )
    ).rows
    # There is one range per shuffle partition, which bounds the size of the collect and broadcast.
    partition_offsets = []
    for partition_id, row_count in sorted(
        partitioned.groupBy("_range").count().collect()
    ):
        partition_offsets.append((partition_id, start))
        start += row_count
    offsets_df = F.broadcast(
        create_local_df(df.sparkSession, partition_offsets, "_range int, _start bigint")
    )
    return partitioned.join(offsets_df, "_range").select(
        *df.columns, F.expr("_start + _row").alias(column)
    )


def fill_surrogate_keys(df: DataFrame, column: str, above: int) -> DataFrame:
    """Replace nulls in `column` with distinct keys greater than `above`, with no shuffle or count.

    Each of n partitions generates keys with stride n, so there are gaps, as in a database
    sequence. Keys depend on the partitioning: write the result once and read them from that output.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    new_key_sql = (
        f"{above + 1}L + {ROW_IN_PARTITION} * {num_partitions} + spark_partition_id()"
    )
    return df.coalesce(num_partitions).withColumn(
        column, F.expr(f"coalesce({column}, {new_key_sql})")
    )
