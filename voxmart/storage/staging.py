"""The append-only history of all extractions, stored as a partitioned Parquet table.

    <root>/source=<source>/batch=<batch id>/*.parquet

Each batch is written to a hidden directory and renamed into place, so it becomes visible atomically.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmart.errors import ConcurrentWrite
from voxmart.functions.dates import as_utc
from voxmart.operators.numbering import ROW_IN_PARTITION
from voxmart.runtime.files import CommitLog, Location, OwnedLocation
from voxmart.runtime.scratch import write_measured
from voxmart.runtime.session import get_shuffle_partitions
from voxmart.schema import STAGED_FEEDBACK
from voxmart.storage.tables import empty_table

_COLUMNS = list(STAGED_FEEDBACK.columns)
_PARTITIONED_DDL = f"{STAGED_FEEDBACK.ddl}, source string, batch string"

# Directory names are only used for partition pruning; the exact names are stored as columns in the files.
_INVALID_FOLDER_NAME_PATTERN = "[^A-Za-z0-9]+|^$"
_MAX_FOLDER_NAME_LENGTH = 64
_IMPORTED = "imported"

# IDs reserved for a batch of unknown size. Allows trillions of records per batch and two million batches.
IDS_PER_BATCH = 2**42

# Optional input column of unique numbers below `IDS_PER_BATCH`. Providing it avoids a sort.
POSITION = "position"

_RESERVATION_LOCK = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """Metadata for a single write from one source, including its row count and location."""

    source_name: str
    batch_id: str
    rows: int
    location: str


def _source_folder(source_name: str) -> str:
    return re.sub(_INVALID_FOLDER_NAME_PATTERN, "_", source_name)[
        :_MAX_FOLDER_NAME_LENGTH
    ]


class Staging:
    """A staging table at `root`, created on first write.

    Args:
        earlier: Path to a read-only Parquet table of older staging rows to continue from.

    Raises:
        FileExistsError: The root contains Parquet files outside any partition, which reads would ignore.
    """

    def __init__(self, spark: SparkSession, root: str, earlier: str | None = None):
        self.spark = spark
        self.root = Location(spark, root)
        if unpartitioned_file := self.root.last_child("[^_.]*.parquet"):
            raise FileExistsError(
                f"{root} is not a staging table: it holds {unpartitioned_file.name} outside any batch"
            )
        self._earlier = earlier
        self._reserved_ids = CommitLog(self.root / "_ids")

    def read(self) -> DataFrame:
        """Read the full staging history."""
        return self._with_earlier(self._read_partitioned())

    def read_written(self, batch: Batch) -> DataFrame:
        """Read a batch returned by `append` without listing the rest of the table."""
        return self.spark.read.schema(STAGED_FEEDBACK.ddl).parquet(batch.location)

    def read_batch(self, source_name: str, batch_id: str) -> DataFrame:
        """Read a single batch."""
        return self.read_batches([(source_name, batch_id)])

    def read_batches(self, batches: Sequence[tuple[str, str]]) -> DataFrame:
        """Read the given (source name, batch ID) pairs, pruning other partitions and row groups."""
        batch_ids = [batch_id for _, batch_id in batches]
        source_filter = F.col("source").isin(
            [_source_folder(source_name) for source_name, _ in batches]
        )
        pruned_df = self._read_partitioned().filter(
            source_filter & F.col("batch").isin(_IMPORTED, *batch_ids)
        )
        is_requested = F.array("source_name", "batch_id").isin(
            [F.lit(list(batch)) for batch in batches]
        )
        return self._with_earlier(pruned_df).filter(
            F.col("batch_id").isin(batch_ids) & is_requested
        )

    def read_stream(self, **options: str) -> DataFrame:
        """Stream the batches under `root`. `options` are passed to Spark's file stream source."""
        self.root.make_folder()
        reader = self.spark.readStream.schema(STAGED_FEEDBACK.ddl).options(
            recursiveFileLookup=True, **options
        )
        return reader.parquet(self.root.path)

    def append(
        self,
        source_name: str,
        records_df: DataFrame,
        written_at: datetime,
        *,
        check: Callable[[], None] = lambda: None,
        at_most: int | None = None,
        token: str | None = None,
    ) -> Batch:
        """Add lineage columns to records and append them as one batch, in a single pass.

        Args:
            records_df: Records in the common schema, either with a `POSITION` column or from
                `range_partition_and_sort`, in which case each partition gets its own ID range.
                Staging IDs increase in that order and exceed all earlier IDs.
            check: Validation callback run after the write. If it raises, the batch is not committed.
            at_most: Upper bound on the record count, if known. Reduces the gaps between ID ranges.
            token: Idempotency token of 32 hex digits, used in the batch ID. Appending again with the
                same token writes nothing and returns the original batch, so retries are safe.
        """
        batch_id = f"{as_utc(written_at):%Y%m%d%H%M%S}-{token or uuid.uuid4().hex}"
        if token:
            batch_id = self._first_batch_id(token, batch_id)
        target = (
            self.root / f"source={_source_folder(source_name)}" / f"batch={batch_id}"
        )
        if token and target.exists():
            row_count = (
                self.spark.read.schema(STAGED_FEEDBACK.ddl).parquet(target.path).count()
            )
            return Batch(source_name, batch_id, row_count, target.path)

        if POSITION in records_df.columns:
            num_partitions = 1
            partition_expr = "0"
            row_expr = POSITION
        else:
            num_partitions = get_shuffle_partitions(records_df.sparkSession)
            partition_expr = "spark_partition_id()"
            row_expr = ROW_IN_PARTITION
        ids_per_partition = (
            IDS_PER_BATCH // num_partitions if at_most is None else at_most
        )
        first_id = self._reserve_ids(num_partitions * ids_per_partition)
        staged_df = (
            records_df.selectExpr(
                "*", f"'{batch_id}' AS batch_id", f"{row_expr} AS _row"
            )
            .selectExpr(
                "*",
                f"{first_id}L + {partition_expr} * {ids_per_partition}L + _row AS staging_id",
            )
            .selectExpr("*", "md5(batch_id || '/' || staging_id) AS record_id")
        )

        with OwnedLocation(self.spark, self.root.path, "_pending") as pending:
            metrics = write_measured(
                staged_df,
                pending.path,
                _COLUMNS,
                written="count(1)",
                longest="max(_row) + 1",
            )
            if (metrics["longest"] or 0) > ids_per_partition:
                raise ValueError(
                    f"a partition may hold at most {ids_per_partition} records, not {metrics['longest']}"
                )
            check()
            pending.move_to(target)
        return Batch(source_name, batch_id, metrics["written"], target.path)

    def create_from(self, history_df: DataFrame) -> Staging:
        """Create the table from rows that were staged elsewhere, preserving their IDs.

        Historical batches are numerous and heavily skewed in size, so they do not get a partition each.
        Rows are sorted into evenly sized files, whose statistics let readers skip unrelated batches.
        """
        if self.root.exists():
            raise FileExistsError(self.root.path)
        source = F.substring(
            F.regexp_replace("source_name", _INVALID_FOLDER_NAME_PATTERN, "_"),
            1,
            _MAX_FOLDER_NAME_LENGTH,
        )
        with OwnedLocation(
            self.spark, self.root.uri.rpartition("/")[0], "_pending"
        ) as pending:
            (
                history_df.repartitionByRange("source_name", "batch_id", "staging_id")
                .select(
                    *_COLUMNS, source.alias("source"), F.lit(_IMPORTED).alias("batch")
                )
                .sortWithinPartitions("source", "batch", "batch_id", "staging_id")
                .write.partitionBy("source", "batch")
                .parquet(pending.path)
            )
            pending.move_to(self.root)
        return self

    def _read_partitioned(self) -> DataFrame:
        if not self.root.exists():
            return empty_table(
                self.spark,
                STAGED_FEEDBACK.with_optional(source="string", batch="string"),
            )
        return self.spark.read.schema(_PARTITIONED_DDL).parquet(self.root.path)

    def _with_earlier(self, partitioned_df: DataFrame) -> DataFrame:
        df = partitioned_df.drop("source", "batch")
        if self._earlier is None:
            return df
        return df.unionByName(
            self.spark.read.schema(STAGED_FEEDBACK.ddl).parquet(self._earlier)
        )

    def _first_batch_id(self, token: str, proposed_id: str) -> str:
        """Return the batch ID first assigned to a token. It is persisted so retries need not list all batches."""
        token_file = self.root / "_tokens" / token
        if not token_file.exists():
            with OwnedLocation(self.spark, self.root.path, "_pending") as pending:
                pending.write_text(proposed_id)
                pending.move_to(token_file)
        return token_file.read_text()

    def _reserve_ids(self, count: int) -> int:
        """Permanently reserve a staging ID range and return its start. Only the first reservation scans the table."""
        with _RESERVATION_LOCK:
            while True:
                version, last_reservation = self._reserved_ids.last()
                highest_id = (
                    last_reservation["highest_id"]
                    if last_reservation
                    else self._highest_stored_id()
                )
                try:
                    self._reserved_ids.add(
                        version + 1, {"highest_id": highest_id + count}
                    )
                except ConcurrentWrite:
                    continue
                return highest_id + 1

    def _highest_stored_id(self) -> int:
        if self._earlier is None and not self.root.exists():
            return 0
        return self.read().agg(F.max("staging_id")).first()[0] or 0
