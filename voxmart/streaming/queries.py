"""Run the streaming jobs on a directory of input tables until all available data is processed.

Each function takes a session and that directory, streams the input table's files into new output
tables under `spark.checkpoint.dir`, and returns the final committed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxmart.plans.review_table import REVIEW_TABLE
from voxmart.reports.star import denormalize_facts
from voxmart.runtime.scratch import new_folder
from voxmart.schema import (
    COMMENT_RESPONSES,
    RECORD_KEY,
    REVIEW_CHANGES,
    REVIEWS,
    STAGED_FEEDBACK,
    SURVEY_FILES,
    Table,
)
from voxmart.storage.snapshots import TableSet
from voxmart.storage.staging import Staging
from voxmart.storage.tables import TableFolder
from voxmart.streaming import ingest, monitors, upserts
from voxmart.streaming.sink import StreamOptions

# Process a backlog in micro-batches of this many bytes per core, to limit the work lost on a restart.
_BATCH_BYTES_PER_CORE = 512 * 1024**2


def _read_input_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    input_tables = TableFolder(spark, data_dir)
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    stream_df = input_tables.read_stream(table, maxBytesPerTrigger=str(batch_bytes))
    return (
        input_tables.spread(table, stream_df)
        if table in (SURVEY_FILES, COMMENT_RESPONSES)
        else stream_df
    )


def _create_stream_output(spark: SparkSession) -> tuple[TableSet, StreamOptions]:
    root = new_folder(spark, "stream")
    return TableSet(spark, f"{root}/tables"), StreamOptions(f"{root}/checkpoint")


def stream_survey_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage survey files as they arrive, and return a staging summary for each file."""
    (tables, options), staging = _create_stream_output(spark), Staging(
        spark, new_folder(spark, "staging")
    )
    ingest.stage_survey_files(
        _read_input_stream(spark, data_dir, SURVEY_FILES), staging, tables, options
    ).awaitTermination()
    summary_df = ingest.summarize_deliveries(staging, tables.current())
    return summary_df.drop("source_name").withColumnRenamed("delivery_id", "file_id")


def stream_comment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage API responses as they arrive, and return the latest version of each comment."""
    (tables, options), staging = _create_stream_output(spark), Staging(
        spark, new_folder(spark, "staging")
    )
    ingest.stage_responses(
        _read_input_stream(spark, data_dir, COMMENT_RESPONSES), staging, tables, options
    ).awaitTermination()
    return (
        tables.current().read(ingest.CURRENT_COMMENTS).drop("response_id", "record_no")
    )


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from a stream of staged rows, and return its denormalized facts."""
    warehouse, options = _create_stream_output(spark)
    upserts.load_staged_rows(
        _read_input_stream(spark, data_dir, STAGED_FEEDBACK), warehouse, options
    ).awaitTermination()
    value_columns = (
        "content",
        "score",
        "event_date",
        "date_key",
        "source_type",
        "author_name",
        "product_name",
    )
    return denormalize_facts(warehouse.current()).select(
        *RECORD_KEY, "feedback_key", *value_columns
    )


def stream_review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the review change feed to the review table, and return the updated table."""
    tables, options = _create_stream_output(spark)
    tables.adopt({REVIEW_TABLE: TableFolder(spark, data_dir).path(REVIEWS)})
    upserts.apply_review_changes(
        _read_input_stream(spark, data_dir, REVIEW_CHANGES), tables, options
    ).awaitTermination()
    return (
        tables.current().read(REVIEW_TABLE).select(*REVIEWS.columns, "last_change_id")
    )


def stream_daily_source_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows as they arrive, and return the volume per source and event date."""
    tables, options = _create_stream_output(spark)
    monitors.track_daily_volume(
        _read_input_stream(spark, data_dir, STAGED_FEEDBACK), tables, options
    ).awaitTermination()
    return tables.current().read(monitors.DAILY_VOLUME)


def stream_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores per product as rows arrive. A corrected record replaces its previous contribution."""
    tables, options = _create_stream_output(spark)
    monitors.track_product_scores(
        _read_input_stream(spark, data_dir, STAGED_FEEDBACK), tables, options
    ).awaitTermination()
    return monitors.get_product_scores(tables.current())
