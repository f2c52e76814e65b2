"""Source scan and dry-run queries. Each takes a Spark session and a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxmart.functions.dates import utc_date
from voxmart.schema import (
    COMMENT_RESPONSES,
    STAGED_FEEDBACK,
    SURVEY_FIELDS,
    SURVEY_FILES,
    SURVEY_ROWS,
)
from voxmart.sources import comments, surveys
from voxmart.sources.failures import failed_deliveries
from voxmart.sources.requests import CommentApiConfig, build_post_requests
from voxmart.storage.tables import TableFolder

FORUM_API = CommentApiConfig(
    "https://foro0.opiniones.example/v2/index", timeout_seconds=30
)


def survey_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all survey file records as string fields, resolving columns from each file's header."""
    fields_df = surveys.scan_survey_files(
        TableFolder(spark, data_dir).spread(SURVEY_FILES)
    )
    return fields_df.filter("record_no IS NOT NULL").select(
        "file_id", "record_no", *SURVEY_FIELDS
    )


def survey_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which survey files would fail ingestion, why, and at which record."""
    return surveys.validate_files(
        surveys.scan_survey_files(TableFolder(spark, data_dir).spread(SURVEY_FILES))
    )


def resent_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find survey files that duplicate an earlier delivery and would stage its records again."""
    return surveys.find_duplicate_files(TableFolder(spark, data_dir).read(SURVEY_FILES))


def survey_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid survey backlog rows to typed records with rounded scores and UTC timestamps."""
    mapping = surveys.SURVEY_BACKLOG_MAPPING
    return (
        surveys.parse_valid_backlog_rows(TableFolder(spark, data_dir).read(SURVEY_ROWS))
        .withColumn("event_date", utc_date("typed_time"))
        .selectExpr(
            "row_id",
            f"'{mapping.type}' AS source_type",
            f"'{mapping.name}' AS source_name",
            f"{mapping.external_id} AS external_id",
            f"{mapping.author_name} AS author_name",
            f"{mapping.content} AS content",
            f"{mapping.score} AS score",
            f"{mapping.created_at} AS source_created_at",
            "event_date",
            *mapping.metadata,
        )
    )


def survey_row_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backlog values that fail type conversion, so that the export can be corrected."""
    return surveys.get_rejected_values(TableFolder(spark, data_dir).read(SURVEY_ROWS))


def comment_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per comment in each parseable response, with no record limit."""
    return comments.extract_all_comments(
        TableFolder(spark, data_dir).spread(COMMENT_RESPONSES)
    )


def comment_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which responses would fail ingestion, why, and how many comments the record limit drops."""
    return comments.response_verdicts(
        TableFolder(spark, data_dir).spread(COMMENT_RESPONSES)
    )


def delivery_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survey files and API responses that fail ingestion, each with its error."""
    tables = TableFolder(spark, data_dir)
    return failed_deliveries(
        tables.spread(SURVEY_FILES), tables.spread(COMMENT_RESPONSES)
    )


def comment_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next run's forum API requests, one per post referenced by a staged comment."""
    return build_post_requests(
        TableFolder(spark, data_dir).read(STAGED_FEEDBACK), FORUM_API
    )
