"""Validation and upserts for the review table, which requires six non-null columns, in-range scores and unique ids."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.scores import SCORE_IN_RANGE
from voxmart.operators.constraints import first_null_column_sql
from voxmart.operators.latest import get_latest_records
from voxmart.operators.skew import lookup
from voxmart.runtime.session import run_concurrently
from voxmart.schema import REVIEW_CHANGES, REVIEWS, Table
from voxmart.storage.snapshots import SnapshotWriter, TableSet

# The review table, plus the id of the statement or individual change that last wrote each row.
REVIEW_TABLE = REVIEWS.with_optional(
    last_statement_id="bigint", last_change_id="bigint"
)

REJECTED_STATEMENTS = Table(
    "rejected_statements",
    dict(statement_id="bigint", reason="string"),
    key=("statement_id",),
)

REJECTED_CHANGES = replace(
    REVIEW_CHANGES, name="rejected_changes", key=("change_id",)
).with_optional(reason="string")

_HAS_NULL = " OR ".join(f"{column} IS NULL" for column in REVIEWS.required)


def find_rejected_statements(changes: DataFrame) -> DataFrame:
    """Return the statements that violate a constraint, with all violations comma-separated in `reason`.

    Redelivered rows share a `change_id` and do not count as duplicate reviews.
    """
    review_checks = changes.groupBy("statement_id", "review_id").agg(
        F.expr(f"bool_or({_HAS_NULL}) AS null_value"),
        F.expr(
            "review_id IS NOT NULL AND min(change_id) != max(change_id) AS repeated_review"
        ),
        F.expr(f"bool_or(NOT {SCORE_IN_RANGE}) AS score_out_of_range"),
    )
    violation_flags = ("null_value", "repeated_review", "score_out_of_range")
    reasons_sql = ", ".join(
        f"IF(bool_or({flag}), '{flag}', NULL)" for flag in violation_flags
    )
    return (
        review_checks.groupBy("statement_id")
        .agg(F.expr(f"concat_ws(',', {reasons_sql}) AS reason"))
        .filter("reason != ''")
    )


def apply_statements(changes: DataFrame, tables: TableSet) -> None:
    """Upsert submitted rows in statement order, rejecting all rows of an invalid statement.

    `REVIEW_TABLE` and `REJECTED_STATEMENTS` are published atomically. Validation does not depend on
    table state, so all statements are validated at once and each review gets its latest accepted row.
    """
    with tables.draft(incremental=True) as draft:
        draft.upsert(REJECTED_STATEMENTS, find_rejected_statements(changes))
        accepted = lookup(
            changes,
            draft.read(REJECTED_STATEMENTS).select("statement_id"),
            "statement_id",
            table_size=draft.size(REJECTED_STATEMENTS),
            spread_by=["change_id"],
            how="left_anti",
        )
        _upsert_latest_changes(draft, accepted, "statement_id")


def apply_changes(draft: SnapshotWriter, changes: DataFrame) -> None:
    """Upsert each change independently of its statement, routing invalid changes to `REJECTED_CHANGES`."""
    reason_sql = f"coalesce({first_null_column_sql(REVIEWS.required)} || ' is null', IF({SCORE_IN_RANGE}, NULL, 'score is out of range'))"
    flagged_changes = changes.selectExpr("*", f"{reason_sql} AS reason")
    rejected = get_latest_records(
        flagged_changes.filter("reason IS NOT NULL"), ["change_id"], ["statement_id"]
    )
    run_concurrently(
        changes.sparkSession,
        [
            lambda: draft.upsert(REJECTED_CHANGES, rejected),
            lambda: _upsert_latest_changes(
                draft, flagged_changes.filter("reason IS NULL"), "change_id"
            ),
        ],
    )


def _upsert_latest_changes(
    draft: SnapshotWriter, changes: DataFrame, sequence_column: str
) -> None:
    """Upsert each review's latest change by `sequence_column`, skipping stale or already applied changes."""
    version_column = f"last_{sequence_column}"
    updates = get_latest_records(changes, REVIEWS.key, [sequence_column]).selectExpr(
        *REVIEWS.columns, f"{sequence_column} AS {version_column}"
    )
    draft.upsert(
        REVIEW_TABLE,
        updates,
        only_if=f"old.{version_column} IS NULL OR new.{version_column} > old.{version_column}",
    )
