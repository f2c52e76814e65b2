"""Apply each micro-batch to a set of tables exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voxmart.storage.snapshots import SnapshotWriter, TableSet

# Receives the snapshot writer, the micro-batch, and an idempotency token that is stable across replays.
BatchHandler = Callable[[SnapshotWriter, DataFrame, str], None]


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. Reuse it to resume the query.
        every: Processing-time trigger interval, such as `1 minute`. If None, the query processes
            all available data and then stops.
    """

    checkpoint: str
    every: str | None = None


def publish_batches(
    stream: DataFrame,
    tables: TableSet,
    handler: BatchHandler,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that publishes one snapshot of `tables` per micro-batch.

    The batch ID is committed with the snapshot to make writes idempotent. If the job fails before
    Spark checkpoints a published batch, Spark replays it, and the stored ID is used to skip it.
    """
    query_id: Future[str] = Future()

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"stream {query_id.result()}"
        if tables.current().progress.get(progress_key, -1) >= batch_id:
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with tables.draft(incremental=True) as writer:
            handler(
                writer,
                batch_df,
                uuid.uuid5(uuid.UUID(query_id.result()), str(batch_id)).hex,
            )
            writer.progress[progress_key] = batch_id

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
        .start()
    )
    query_id.set_result(str(query.id))
    return query
