"""Streaming upserts into the warehouse and the review table, reusing the batch jobs' logic."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voxmart.plans.dimensions import StarSchema, conform_staged_rows
from voxmart.plans.load import apply_staged
from voxmart.plans.review_table import apply_changes
from voxmart.storage.snapshots import SnapshotWriter, TableSet
from voxmart.streaming.sink import StreamOptions, publish_batches


def load_staged_rows(
    staged: DataFrame, warehouse: TableSet, options: StreamOptions
) -> StreamingQuery:
    """Load a stream of staged rows, publishing the validated star schema after each micro-batch.

    A late-arriving older row inserts its dimension members but does not overwrite the newer fact. A
    constraint violation fails the query and leaves the last valid snapshot published.
    """

    def load_batch(writer: SnapshotWriter, batch_df: DataFrame, _token: str) -> None:
        # Persist because column pruning does not apply to a micro-batch, so each pass would re-read and parse it all.
        batch_df = conform_staged_rows(batch_df, StarSchema.of(writer)).persist()
        try:
            apply_staged(writer, batch_df, datetime.now(UTC))
        finally:
            batch_df.unpersist()

    return publish_batches(
        staged.drop("batch_id", "record_id"), warehouse, load_batch, options
    )


def apply_review_changes(
    changes: DataFrame, tables: TableSet, options: StreamOptions
) -> StreamingQuery:
    """Upsert review changes, keeping the highest `change_id` per review and quarantining invalid rows."""
    return publish_batches(
        changes,
        tables,
        lambda writer, batch_df, _token: apply_changes(writer, batch_df),
        options,
    )
