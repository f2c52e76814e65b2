"""Report deliveries that cannot be staged, using the same validation rules as the ingest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.sources.comments import COMMENT_MAPPING, HAS_MISSING_TEXT, parse_responses
from voxmart.sources.surveys import SURVEY_FILE_MAPPING, unpack_files


def failed_deliveries(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per failed survey file or API response, with the type and location of its first error."""
    return _failed_files(files).unionByName(_failed_responses(responses))


def _failed_files(files: DataFrame) -> DataFrame:
    # Filter after aggregating; otherwise predicate pushdown would cause the files to be parsed twice.
    first_error_sql = "min(IF(fault IS NULL, NULL, struct(record_no, fault))) AS first"
    return (
        unpack_files(files)
        .withColumn("fault", F.expr(SURVEY_FILE_MAPPING.fault))
        .groupBy("file_id", "run_at", "file_name")
        .agg(F.expr(first_error_sql))
        .filter("first IS NOT NULL")
        .selectExpr(
            f"'{SURVEY_FILE_MAPPING.name}' AS source_name",
            "file_id AS delivery_id",
            "run_at",
            "file_name AS location",
            "IF(first.record_no IS NULL, 'missing_file', 'bad_records') AS error_kind",
            "first.record_no AS first_bad_record",
            "int(NULL) AS http_status",
            "first.fault AS error_message",
        )
    )


def _failed_responses(responses: DataFrame) -> DataFrame:
    return (
        parse_responses(responses)
        .selectExpr(
            "*",
            f"explode(array_compact(array({COMMENT_MAPPING.fault}))) AS error_message",
        )
        .selectExpr(
            f"'{COMMENT_MAPPING.name}' AS source_name",
            "response_id AS delivery_id",
            "run_at",
            "url AS location",
            "verdict AS error_kind",
            f"array_position(transform(comments, {HAS_MISSING_TEXT}), true) AS first_bad_record",
            "http_status",
            "error_message",
        )
    )
