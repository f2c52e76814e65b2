"""Stage survey files and API responses as they arrive. Invalid ones are rejected without stopping the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voxmart.functions.members import with_metadata_fields
from voxmart.functions.scores import score_sum
from voxmart.plans.ingest import DELIVERIES, stage_deliveries
from voxmart.plans.survey_folder import stage_listed_surveys
from voxmart.schema import Table
from voxmart.sources.comments import COMMENT_MAPPING, MAX_RECORDS, kept_comments
from voxmart.sources.surveys import SURVEY_FILE_MAPPING, unpack_files
from voxmart.storage.snapshots import SnapshotWriter, TableSet
from voxmart.storage.staging import Staging
from voxmart.storage.tables import TableReader
from voxmart.streaming.sink import StreamOptions, publish_batches

# The latest version of each comment; last_seen_at, response_id and record_no record its lineage.
CURRENT_COMMENTS = Table(
    "current_comments",
    dict(
        external_id="string",
        author_name="string",
        content="string",
        post_id="string",
        times_staged="bigint",
        first_seen_at="timestamp",
        last_seen_at="timestamp",
        response_id="bigint",
        record_no="bigint",
    ),
    key=("external_id",),
)

_IS_NEWER = "(new.last_seen_at, new.response_id, new.record_no) > (old.last_seen_at, old.response_id, old.record_no)"
_COMMENT_UPDATE = {
    **{
        column: f"IF({_IS_NEWER}, new.{column}, old.{column})"
        for column in CURRENT_COMMENTS.columns
    },
    "times_staged": "old.times_staged + new.times_staged",
    "first_seen_at": "least(old.first_seen_at, new.first_seen_at)",
}


def stage_survey_files(
    files_df: DataFrame, staging: Staging, tables: TableSet, options: StreamOptions
) -> StreamingQuery:
    """Stage a stream of survey files, each exactly once, and maintain `DELIVERIES` in `tables`.

    The input is either rows of `SURVEY_FILES` or a listing from `folders.stream_file_listing`.
    """

    def process_batch(writer: SnapshotWriter, batch_df: DataFrame, token: str) -> None:
        if "content" in batch_df.columns:
            stage_deliveries(
                unpack_files(batch_df), SURVEY_FILE_MAPPING, staging, writer, token
            )
        else:
            stage_listed_surveys(batch_df, staging, writer, token)

    return publish_batches(files_df, tables, process_batch, options)


def stage_responses(
    responses_df: DataFrame,
    staging: Staging,
    tables: TableSet,
    options: StreamOptions,
    max_records: int = MAX_RECORDS,
) -> StreamingQuery:
    """Stage a stream of API responses, and maintain `DELIVERIES` and `CURRENT_COMMENTS` in `tables`."""

    def process_batch(writer: SnapshotWriter, batch_df: DataFrame, token: str) -> None:
        staged_batch = stage_deliveries(
            kept_comments(batch_df, max_records),
            COMMENT_MAPPING,
            staging,
            writer,
            token,
        )
        writer.upsert(
            CURRENT_COMMENTS,
            _get_latest_comments(staging.read_written(staged_batch)),
            _COMMENT_UPDATE,
        )

    return publish_batches(responses_df, tables, process_batch, options)


def _get_latest_comments(staged_df: DataFrame) -> DataFrame:
    latest_expr = """max(struct(extracted_at AS last_seen_at, delivery_id AS response_id, record_no,
                           author_name, content, metadata)) AS newest"""
    comments_df = staged_df.groupBy("external_id").agg(
        F.expr(latest_expr),
        F.expr("count(1) AS times_staged"),
        F.expr("min(extracted_at) AS first_seen_at"),
    )
    flattened_df = with_metadata_fields(
        comments_df.selectExpr("* EXCEPT (newest)", "newest.*"), "postId"
    )
    return flattened_df.withColumnRenamed("postId", "post_id").select(
        *CURRENT_COMMENTS.columns
    )


def summarize_deliveries(staging: Staging, tables: TableReader) -> DataFrame:
    """Return each delivery's `accepted` flag, staged row count, distinct ID count and score sum."""
    totals_df = (
        staging.read()
        .groupBy(*DELIVERIES.key)
        .agg(
            F.expr("count(1) AS staged"),
            F.expr("count(DISTINCT external_id) AS ids"),
            score_sum().alias("scores"),
        )
    )
    return (
        tables.read(DELIVERIES)
        .join(totals_df, list(DELIVERIES.key), "left")
        .selectExpr(
            *DELIVERIES.key,
            "error IS NULL AS accepted",
            "coalesce(staged, 0) AS staged_rows",
            "coalesce(ids, 0) AS distinct_ids",
            "coalesce(scores, 0) AS score_sum",
        )
    )
