"""Commit multiple Parquet tables atomically.

A job writes its output to a new directory and, after validation, commits a versioned manifest that
lists each table's files. Readers use the latest manifest, so they never see partial output.
Committed data is never modified or deleted.

    <root>/manifests/000000000007.json
    <root>/data/<write>/<table>/*.parquet

Every table is bucketed by its key, regardless of size. An upsert therefore shuffles only the
incoming rows, and no merge is needed on read.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmart.errors import ConcurrentWrite, ConstraintViolation
from voxmart.operators.constraints import first_null_column_sql
from voxmart.operators.numbering import fill_surrogate_keys
from voxmart.operators.upsert import INSERTED, upsert
from voxmart.runtime.files import CommitLog, Location, OwnedLocation, escape_glob
from voxmart.runtime.scratch import ScratchSpace, observe_metrics
from voxmart.runtime.session import get_shuffle_partitions
from voxmart.schema import Table
from voxmart.storage.buckets import (
    bucket_id_sql,
    bucket_of_file,
    read_buckets,
    write_buckets,
)
from voxmart.storage.tables import empty_table

# Data files are immutable, so the scan of each table version only needs to be planned once.
_read_buckets_cached = lru_cache(maxsize=16)(read_buckets)


@dataclass(frozen=True)
class TableState:
    """The manifest entry for one table.

    Attributes:
        files: File sizes in bytes, keyed by path relative to the root.
        buckets: Bucket count, or 0 for a table registered in place, which is listed by its full path.
        highest_key: The highest surrogate key generated so far.
    """

    files: Mapping[str, int] = field(default_factory=dict)
    buckets: int = 0
    rows: int = 0
    highest_key: int = 0


def _bucket_key(table: Table) -> tuple[str, ...]:
    """Return the key in the order `get_latest_records` partitions by, so the upsert can reuse its shuffle."""
    return table.key[::-1]


class Snapshot:
    """The tables in one manifest, and the job `progress` committed with them."""

    def __init__(
        self,
        root: Location,
        version: int,
        states: Mapping[str, TableState],
        progress: Mapping,
    ):
        self.root = root
        self.number = version
        self.states = dict(states)
        self.progress = dict(progress)

    def state(self, table: Table) -> TableState:
        return self.states.get(table.name, TableState())

    def size(self, table: Table) -> int:
        """Return the table's size on disk in bytes."""
        return sum(self.state(table).files.values())

    def is_bucketed(self, table: Table) -> bool:
        """Return whether the table can be joined on its key without being shuffled."""
        return self.state(table).buckets > 0

    def read(self, table: Table) -> DataFrame:
        """Read a table, which is empty if it was never written. Columns missing from its files are null."""
        return self._read(table, self.state(table))

    def _read(self, table: Table, state: TableState) -> DataFrame:
        spark = self.root.spark
        if not state.files:
            return empty_table(spark, table)
        if not state.buckets:
            return spark.read.schema(table.ddl).parquet(*state.files)
        pattern = f"{escape_glob(self.root.uri)}/{{{','.join(state.files)}}}"
        return _read_buckets_cached(
            spark, pattern, table.ddl, _bucket_key(table), state.buckets
        )


class SnapshotWriter(Snapshot):
    """An uncommitted snapshot, to which a job writes once per table. Reads see the job's own writes."""

    def __init__(self, base: Snapshot, write_dir: Location, incremental: bool):
        super().__init__(base.root, base.number + 1, base.states, base.progress)
        self.incremental = incremental
        self._folder = write_dir

    def written(self, table: Table) -> DataFrame:
        """Read only the buckets written by this writer. They contain every row it inserted or updated."""
        state = self.state(table)
        written_files = {
            path: size
            for path, size in state.files.items()
            if self._folder.name in path
        }
        return self._read(table, replace(state, files=written_files))

    def upsert(
        self,
        table: Table,
        incoming_df: DataFrame,
        update: Mapping[str, str] | None = None,
        only_if: str = "true",
    ) -> None:
        """Merge rows into a table on its key using `operators.upsert`, and write the result.

        Inserted rows are assigned the table's surrogate key.

        Raises:
            ConstraintViolation: A required column is null.
        """
        state, key, buckets, unchanged_files = (
            self.state(table),
            _bucket_key(table),
            self._buckets(table),
            {},
        )
        incoming_df = incoming_df.withColumns(
            {name: F.col(name).cast(table.columns[name]) for name in key}
        )
        with ScratchSpace(self.root.spark) as scratch:
            if self.incremental and state.files and state.buckets == buckets > 1:
                materialized = scratch.save(
                    incoming_df, touched=f"collect_set({bucket_id_sql(key, buckets)})"
                )
                incoming_df, affected_buckets = materialized.rows, set(
                    materialized.measures["touched"]
                )
                unchanged_files = {
                    path: size
                    for path, size in state.files.items()
                    if bucket_of_file(path) not in affected_buckets
                }
                state = replace(
                    state,
                    files={
                        path: size
                        for path, size in state.files.items()
                        if path not in unchanged_files
                    },
                )
            merged_df = upsert(
                self._read(table, state),
                incoming_df.repartition(buckets, *key),
                table.key,
                update,
                only_if,
            )
            self._write(table, merged_df, unchanged_files, state.rows)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Replace all rows of a table."""
        repartitioned_df = df.repartition(self._buckets(table), *_bucket_key(table))
        self._write(
            table,
            repartitioned_df.withColumn(INSERTED, F.lit(True)),
            kept={},
            rows_before=0,
        )

    def _buckets(self, table: Table) -> int:
        """Return the bucket count. Growing tables scale up to the shuffle partition count, at one shuffle per increase."""
        return max(
            self.state(table).buckets,
            get_shuffle_partitions(self.root.spark) if table.grows else 1,
        )

    def _write(
        self,
        table: Table,
        merged_df: DataFrame,
        kept: Mapping[str, int],
        rows_before: int,
    ) -> None:
        highest_key = self.state(table).highest_key
        buckets = self._buckets(table)
        target = self._folder / table.name
        if table.generated_key:
            merged_df = fill_surrogate_keys(
                merged_df, table.generated_key, above=highest_key
            )
        merged_df, observation = observe_metrics(
            merged_df,
            inserted=f"count_if({INSERTED})",
            highest_key=f"max({table.generated_key or 0})",
            null_column=f"min({first_null_column_sql(table.required)})",
        )
        write_buckets(
            merged_df.select(*table.columns), target.uri, _bucket_key(table), buckets
        )
        metrics = observation.get
        if metrics["null_column"]:
            raise ConstraintViolation(
                f"{table.name}.{metrics['null_column']} is required but holds nulls"
            )
        new_files = {
            f"data/{self._folder.name}/{table.name}/{name}": size
            for name, size in target.sizes("part-*").items()
        }
        self.states[table.name] = TableState(
            {**kept, **new_files},
            buckets,
            rows_before + metrics["inserted"],
            max(highest_key, metrics["highest_key"] or 0),
        )


class TableSet:
    """Tables under one root that are committed atomically, such as the five warehouse tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._manifests = CommitLog(self.root / "manifests")

    def current(self) -> Snapshot:
        """Return the latest committed snapshot. It remains readable after later commits."""
        version, manifest = self._manifests.last()
        states = {
            name: TableState(**state)
            for name, state in manifest.get("tables", {}).items()
        }
        return Snapshot(self.root, version, states, manifest.get("progress", {}))

    @contextmanager
    def draft(self, incremental: bool = False) -> Iterator[SnapshotWriter]:
        """Yield a writer for the next snapshot, and commit it if the block exits without an exception.

        An `incremental` writer first finds the buckets affected by the incoming rows, and reads
        and rewrites only those.

        Raises:
            ConcurrentWrite: Another job has committed since the writer was opened.
        """
        base = self.current()
        write_dir = OwnedLocation(
            self.spark, f"{self.root.path}/data", f"{base.number + 1:012d}"
        )
        writer = SnapshotWriter(base, write_dir, incremental)
        try:
            yield writer
        except Exception:
            write_dir.discard()
            raise
        tables = {name: asdict(state) for name, state in sorted(writer.states.items())}
        try:
            self._manifests.add(
                writer.number, {"tables": tables, "progress": writer.progress}
            )
        except ConcurrentWrite:
            # Clean up only on a conflict: after any other failure the manifest may exist and need these files.
            write_dir.discard()
            raise

    def unused_folders(self, keep_last: int = 2) -> list[str]:
        """List directories that recent snapshots do not reference: superseded, or orphaned by killed jobs.

        Nothing is deleted. The operator must check that no long-running reader is still using them.
        """
        latest_version, _ = self._manifests.last()
        referenced_dirs = {
            path.rpartition("/")[0]
            for version in range(
                max(1, latest_version - max(keep_last, 1) + 1), latest_version + 1
            )
            for state in self._manifests.get(version)["tables"].values()
            for path in state["files"]
        }
        # A write with a higher version than the latest manifest may still be in progress.
        finished_writes = [
            write
            for write in self.root.glob("data/[0-9]*-*")
            if int(write.name.partition("-")[0]) <= latest_version
        ]
        table_dirs = {
            f"data/{write.name}/{table_dir.name}": table_dir
            for write in finished_writes
            for table_dir in write.glob("*")
        }
        return [
            table_dir.uri
            for path, table_dir in table_dirs.items()
            if path not in referenced_dirs
        ]

    def adopt(self, paths: Mapping[Table, str]) -> TableSet:
        """Register existing Parquet tables in place. Their files are read but never copied or modified."""
        key_dfs = [
            self.spark.read.schema(table.ddl)
            .parquet(path)
            .selectExpr(f"'{table.name}' AS name", f"{table.generated_key or 0} AS key")
            for table, path in paths.items()
        ]
        stats = (
            reduce(DataFrame.union, key_dfs)
            .groupBy("name")
            .agg(F.count("*"), F.max("key"))
            .collect()
            if key_dfs
            else []
        )
        stats_by_table = {
            name: (row_count, highest_key or 0)
            for name, row_count, highest_key in stats
        }
        with self.draft() as writer:
            for table, path in paths.items():
                location, (row_count, highest_key) = Location(
                    self.spark, path
                ), stats_by_table.get(table.name, (0, 0))
                writer.states[table.name] = TableState(
                    {location.uri: location.size()},
                    rows=row_count,
                    highest_key=highest_key,
                )
        return self
