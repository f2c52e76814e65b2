"""Backfill a survey backlog, quarantining invalid rows that would fail the source in a regular run."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.dates import as_utc
from voxmart.plans.ingest import stage_source
from voxmart.plans.load import LoadResult, load_warehouse
from voxmart.runtime.session import run_concurrently
from voxmart.schema import SURVEY_FIELDS, SURVEY_ROWS
from voxmart.sources.records import Source
from voxmart.sources.surveys import (
    SURVEY_BACKLOG_MAPPING,
    parse_valid_backlog_rows,
    with_reject_reasons,
)
from voxmart.storage.snapshots import TableSet
from voxmart.storage.staging import Staging

# Row ids restart with every export, so the key also includes the run time and a digest of the row's fields.
QUARANTINED_SURVEYS = replace(
    SURVEY_ROWS,
    name="quarantined_surveys",
    columns={
        **SURVEY_ROWS.columns,
        "reason": "string",
        "run_at": "timestamp",
        "digest": "string",
    },
    key=("run_at", "row_id", "digest"),
)


def backfill_surveys(
    backlog_df: DataFrame,
    staging: Staging,
    warehouse: TableSet,
    quarantine: TableSet,
    run_at: datetime,
) -> LoadResult:
    """Write invalid rows to `QUARANTINED_SURVEYS`, stage the valid ones in row order, and load the warehouse."""

    def quarantine_invalid_rows() -> None:
        reason_sql = "concat_ws(', ', 'score ' || score_reason, 'created_at ' || created_at_reason) AS reason"
        rejected_df = (
            with_reject_reasons(backlog_df)
            .selectExpr(*SURVEY_ROWS.columns, reason_sql)
            .filter("reason != ''")
        )
        lineage_cols = {
            "run_at": F.lit(as_utc(run_at)),
            "digest": F.md5(F.to_json(F.struct(*SURVEY_FIELDS))),
        }
        with quarantine.draft(incremental=True) as draft:
            draft.upsert(QUARANTINED_SURVEYS, rejected_df.withColumns(lineage_cols))

    def stage_valid_rows() -> None:
        valid_source = Source(
            SURVEY_BACKLOG_MAPPING, lambda _: parse_valid_backlog_rows(backlog_df)
        )
        stage_source(valid_source, staging, run_at)

    run_concurrently(staging.spark, [quarantine_invalid_rows, stage_valid_rows])
    return load_warehouse(staging.read(), warehouse, run_at)
