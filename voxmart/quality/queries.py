"""Data quality checks and audits, each taking a SparkSession and a directory of input tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from voxmart.functions.scores import MIN_SCORE, SCORE_IN_RANGE
from voxmart.operators.constraints import key_report, null_counts, repeated_keys
from voxmart.quality import audit, comparison
from voxmart.runtime.scratch import new_folder
from voxmart.schema import (
    FEEDBACK_FACT,
    RECORD_KEY,
    REVIEW_CHANGES,
    REVIEWS,
    STAGED_FEEDBACK,
    STAR,
    SURVEY_ROWS,
)
from voxmart.storage.tables import TableFolder

log = logging.getLogger(__name__)

# Incoming rows are validated against the constraints of their target table.
_REQUIRED_COLUMNS = {
    REVIEW_CHANGES: REVIEWS.required,
    SURVEY_ROWS: ("score", "created_at"),
    STAGED_FEEDBACK: STAGED_FEEDBACK.required,
    FEEDBACK_FACT: FEEDBACK_FACT.required,
}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the source, staging and fact tables."""
    inputs = TableFolder(spark, data_dir)
    null_count_dfs = (
        null_counts(inputs.read(table), columns).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table, columns in _REQUIRED_COLUMNS.items()
    )
    return reduce(DataFrame.union, null_count_dfs).selectExpr(
        "*", "null_count = 0 AS passed"
    )


def check_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted reviews whose score is outside the review table's valid range of 1 to 5."""
    side_sql = f"IF(score < {MIN_SCORE}, 'below', 'above') AS side"
    invalid_changes = (
        TableFolder(spark, data_dir)
        .read(REVIEW_CHANGES)
        .filter(f"NOT {SCORE_IN_RANGE}")
    )
    return invalid_changes.selectExpr(
        "change_id", "statement_id", "review_id", "score", side_sql
    ).distinct()


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every unique key of the review, review change, staging and warehouse tables for duplicates."""
    inputs = TableFolder(spark, data_dir)
    tables = {
        table: inputs.read(table)
        for table in (REVIEWS, REVIEW_CHANGES, STAGED_FEEDBACK, *STAR)
    }
    return key_report(tables, foreign_keys=False).selectExpr(
        "* EXCEPT (dangling_rows)", "repeated_keys = 0 AS passed"
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate record keys in staging (expected) and in the fact table (a constraint violation)."""
    inputs = TableFolder(spark, data_dir)
    key_dfs = (
        inputs.read(table).selectExpr(f"'{table.name}' AS table_name", *RECORD_KEY)
        for table in (STAGED_FEEDBACK, FEEDBACK_FACT)
    )
    return repeated_keys(reduce(DataFrame.union, key_dfs), ["table_name", *RECORD_KEY])


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact foreign keys that have no matching dimension row and would abort a load."""
    return audit.dangling_keys(TableFolder(spark, data_dir))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts excluded from star schema reports, with flags for their missing dimensions."""
    return audit.orphans(TableFolder(spark, data_dir))


def unused_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension members that no fact references, for example after a record is corrected."""
    return audit.unused_members(TableFolder(spark, data_dir))


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a whole audit, with its sample and every repeated record, and return its seven measures."""
    output_dir = new_folder(spark, "audit")
    log.info("writing the audit to %s", output_dir)
    return audit.WarehouseAudit(TableFolder(spark, data_dir)).write(output_dir)[
        "measures"
    ]


def load_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how loading the staging history would affect each fact."""
    inputs = TableFolder(spark, data_dir)
    return comparison.preview_load(inputs.read(STAGED_FEEDBACK), inputs)


def dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dimension member referenced in staging, with its row count and existing surrogate key, if any."""
    inputs = TableFolder(spark, data_dir)
    return comparison.member_coverage(inputs.read(STAGED_FEEDBACK), inputs)
