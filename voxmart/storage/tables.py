"""Read access to named tables, independent of how they are stored."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from voxmart.runtime.files import Location, escape_glob
from voxmart.schema import Table

_ROW_GROUP_BYTES = 128 * 1024**2
_MIN_BYTES_PER_TASK = 256 * 1024


class TableReader(Protocol):
    """The read interface for reports, implemented by `TableFolder` and a committed warehouse `Snapshot`."""

    def read(self, table: Table) -> DataFrame: ...

    def size(self, table: Table) -> int:
        """Return the table's size on disk in bytes."""

    def is_bucketed(self, table: Table) -> bool:
        """Return whether the table can be joined on its key without being shuffled."""


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema, which the optimizer eliminates from joins."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


class TableFolder:
    """A directory that stores each table as `<name>.parquet`, either a single file or a directory of files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def size(self, table: Table) -> int:
        return Location(self.spark, self.path(table)).size()

    def is_bucketed(self, table: Table) -> bool:
        return False

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def read_stream(self, table: Table, **options: str) -> DataFrame:
        """Stream the table's files. `options` are passed to Spark's file stream source."""
        path = self.path(table)
        if Location(self.spark, path).is_file():
            # The file stream source requires a directory or a glob, so pass a single file as a glob.
            path = f"{escape_glob(self.folder)}/{{{table.name}.parquet}}"
        return self.spark.readStream.schema(table.ddl).options(**options).parquet(path)

    def spread(self, table: Table, df: DataFrame | None = None) -> DataFrame:
        """Distribute a table, or a `df` read from it, across all cores to parallelize expensive parsing.

        A table with too few row groups to saturate the cluster is repartitioned by its key. Larger
        tables keep their existing partitioning, with no shuffle.
        """
        df = self.read(table) if df is None else df
        size = self.size(table)
        cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(cores, size // _MIN_BYTES_PER_TASK)
        return (
            df.repartition(num_partitions, *table.key)
            if num_partitions > 1 and size < cores * _ROW_GROUP_BYTES
            else df
        )
