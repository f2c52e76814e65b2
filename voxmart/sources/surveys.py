"""Parse and validate surveys from CSV files or a backlog export of raw fields."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.parsing import (
    is_number,
    parse_formatted_timestamp,
    parse_iso_timestamp,
    parse_score,
)
from voxmart.operators.skew import lookup
from voxmart.runtime.scratch import save
from voxmart.schema import SURVEY_FIELDS
from voxmart.sources.delimited import scan_contents
from voxmart.sources.records import SourceMapping, SourceType

# Defaults for columns missing from a file's header; text columns default to an empty string.
DEFAULT_SCORE = "0"
DEFAULT_TIME = "0001-01-01T00:00:00Z"

# Source mapping for the output of `parse_survey_fields`.
SURVEY_FILE_MAPPING = SourceMapping(
    name="InternalSurveyCsv",
    type=SourceType.CSV,
    external_id="coalesce(survey_id, '')",
    author_name="coalesce(participant, '')",
    content="coalesce(comment, '')",
    score="typed_score",
    created_at="typed_time",
    metadata={"area": "coalesce(area, '')", "channel": "coalesce(channel, '')"},
    delivery_id="file_id",
    record_no="record_no",
    fault="""file_name || CASE WHEN missing_columns IS NULL THEN ' is missing'
                               WHEN typed_score IS NULL THEN ' has a bad score in record ' || record_no
                               WHEN typed_time IS NULL THEN ' has a bad created_at in record ' || record_no END""",
)

# Source mapping for the output of `parse_valid_backlog_rows`.
SURVEY_BACKLOG_MAPPING = replace(
    SURVEY_FILE_MAPPING, delivery_id="NULL", record_no="row_id", fault="NULL"
)


def scan_survey_files(files: DataFrame) -> DataFrame:
    """Extract the seven survey fields from each CSV record as unvalidated strings."""
    return scan_contents(files, SURVEY_FIELDS)


def parse_survey_fields(
    fields_df: DataFrame, time_format: str | None = None
) -> DataFrame:
    """Add `typed_score` and `typed_time` to scanned fields; invalid values parse to null.

    Args:
        time_format: Spark datetime pattern to accept in addition to ISO 8601, such as `dd/MM/yyyy HH:mm`.
    """
    score = parse_score(f"coalesce(score, '{DEFAULT_SCORE}')")
    timestamp = parse_iso_timestamp(f"coalesce(created_at, '{DEFAULT_TIME}')")
    if time_format:
        timestamp = F.coalesce(
            timestamp, parse_formatted_timestamp("created_at", time_format)
        )
    return fields_df.withColumns({"typed_score": score, "typed_time": timestamp})


def validate_files(fields_df: DataFrame) -> DataFrame:
    """Report whether each scanned file can be staged, with its bad record count and first bad record number."""
    is_invalid = "record_no IS NOT NULL AND (typed_score IS NULL OR typed_time IS NULL)"
    return (
        parse_survey_fields(fields_df)
        .selectExpr(
            "file_id",
            "missing_columns",
            "record_no",
            f"IF({is_invalid}, record_no, NULL) AS bad_record",
        )
        .groupBy("file_id", "missing_columns")
        .agg(
            F.expr("count(record_no) AS record_count"),
            F.expr("count(bad_record) AS bad_records"),
            F.expr("min(bad_record) AS first_bad_record"),
        )
        .selectExpr(
            "file_id",
            """CASE WHEN missing_columns IS NULL THEN 'missing_file'
                    WHEN bad_records > 0 THEN 'bad_records'
                    ELSE 'ok' END AS verdict""",
            "record_count",
            "bad_records",
            "first_bad_record",
            "missing_columns",
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's content, with the original's ID as `first_file_id`.

    Staging reingests duplicate files, so their records override any corrections delivered in between.
    File contents are read once and compared by SHA-256 digest.
    """
    non_null_df = files.filter("content IS NOT NULL")
    digests = save(
        non_null_df.selectExpr(
            "file_id", "run_at", "file_name", "sha2(content, 256) AS digest"
        )
    )
    originals_df = digests.rows.groupBy("digest").agg(
        F.expr("min(file_id) AS first_file_id")
    )
    return (
        lookup(
            digests.rows,
            originals_df,
            "digest",
            table_size=digests.size,
            spread_by=["file_id"],
        )
        .filter("file_id > first_file_id")
        .drop("digest")
    )


def unpack_files(files: DataFrame) -> DataFrame:
    """Parse survey files into typed records for `SURVEY_FILE_MAPPING`."""
    return parse_survey_fields(scan_survey_files(files))


def parse_valid_backlog_rows(backlog_df: DataFrame) -> DataFrame:
    """Trim and parse raw backlog fields, keeping only rows with a valid score and timestamp.

    Missing fields are treated as empty strings, so the defaults do not apply.
    """
    parsed_df = parse_survey_fields(
        backlog_df.selectExpr(
            "row_id", *(f"trim(coalesce({f}, '')) AS {f}" for f in SURVEY_FIELDS)
        )
    )
    # Filter with explode: predicate pushdown on a plain filter would parse every field twice.
    filter_expr = "explode(IF(typed_score IS NOT NULL AND typed_time IS NOT NULL, array(true), NULL)) AS _kept"
    return parsed_df.selectExpr("*", filter_expr).drop("_kept")


def with_reject_reasons(backlog_df: DataFrame) -> DataFrame:
    """Add `score_reason` and `created_at_reason` to raw backlog rows; null means the value is valid."""
    score_expr = "trim(coalesce(score, ''))"
    time_expr = "trim(coalesce(created_at, ''))"
    score_reason = (
        F.when(F.expr(score_expr) == "", "missing")
        .when(~is_number(score_expr), "unreadable")
        .when(parse_score(score_expr).isNull(), "too_large")
    )
    time_reason = F.when(F.expr(time_expr) == "", "missing").when(
        parse_iso_timestamp(time_expr).isNull(), "unreadable"
    )
    return backlog_df.withColumns(
        {"score_reason": score_reason, "created_at_reason": time_reason}
    )


def get_rejected_values(backlog_df: DataFrame) -> DataFrame:
    """Return one row per unparseable backlog value, with the raw value and the reject reason."""
    unpivot_expr = "stack(2, 'score', score, score_reason, 'created_at', created_at, created_at_reason)"
    return (
        with_reject_reasons(backlog_df)
        .selectExpr("row_id", f"{unpivot_expr} AS (column_name, raw_value, reason)")
        .filter("reason IS NOT NULL")
    )
