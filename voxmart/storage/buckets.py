"""Native Spark bucketing for plain Parquet files, so that joins on the bucket key avoid a shuffle.

Spark only supports bucketing for catalog tables. These functions temporarily register an external
table to write the data or plan the scan; dropping an external table does not delete its files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def bucket_id_sql(key: Sequence[str], buckets: int) -> str:
    """Return a SQL expression for the bucket ID that Spark assigns to a row."""
    return f"pmod(hash({', '.join(key)}), {buckets})"


def bucket_of_file(path: str) -> int:
    """Parse the bucket ID from the name of a file written by Spark."""
    return int(re.search(r"_(\d+)\.[^/]*\Z", path)[1])


def write_buckets(df: DataFrame, path: str, key: Sequence[str], buckets: int) -> None:
    """Write bucketed Parquet to a new directory, with one file per bucket if `df` is partitioned to match."""
    with _temp_table_name(df.sparkSession) as table_name:
        df.write.format("parquet").bucketBy(buckets, *key).option(
            "path", path
        ).saveAsTable(table_name)


def read_buckets(
    spark: SparkSession, pattern: str, ddl: str, key: Sequence[str], buckets: int
) -> DataFrame:
    """Read the output of `write_buckets`, given a directory or a glob matching files in such directories."""
    escaped_pattern = pattern.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        bucket_spec = f"CLUSTERED BY ({', '.join(key)}) INTO {buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({ddl}) USING parquet {bucket_spec} LOCATION '{escaped_pattern}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"voxmart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
