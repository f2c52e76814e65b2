"""Track changes to records between extractions.

Records without an id all share one key, which can account for a large part of staging. To handle this
skew, every function either aggregates before the shuffle or splits hot keys; see `operators.sequences`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.dates import utc_date
from voxmart.functions.scores import safe_divide
from voxmart.operators.latest import get_latest_records
from voxmart.operators.sequences import collapse_runs
from voxmart.schema import RECORD_KEY, VERSION_ORDER

_RECORD_KEY_SQL = ", ".join(RECORD_KEY)
_NEWEST_FIRST = ("~unix_micros(extracted_at)", "~staging_id")


def revisions(staged: DataFrame) -> DataFrame:
    """Return one row per record version. A change of author, text or score starts a new version."""
    tracked_cols = ("author_name", "content", "score")
    runs = collapse_runs(
        staged, RECORD_KEY, VERSION_ORDER, tracked_cols, next_of=["extracted_at"]
    )
    return runs.selectExpr(
        *RECORD_KEY,
        "run_no AS version_no",
        *tracked_cols,
        "extracted_at AS valid_from",
        "next_extracted_at AS valid_to",
        "run_length AS extractions",
    )


def drop_consecutive_duplicates(staged: DataFrame) -> DataFrame:
    """Keep the latest row in each run of identical extractions of a record; `stands_for` is the run length.

    Every record's latest row and every dimension member are retained, so loading the result produces
    the same warehouse as loading the full history.
    """
    tracked_cols = (
        "source_type",
        "author_name",
        "content",
        "score",
        "source_created_at",
        "metadata",
    )
    runs = collapse_runs(staged, RECORD_KEY, _NEWEST_FIRST, tracked_cols)
    return runs.selectExpr(*staged.columns, "run_length AS stands_for")


def date_drift(staged: DataFrame) -> DataFrame:
    """Return records whose event date differs between extractions, with the first and latest dates."""
    version_sql = f"struct({', '.join(VERSION_ORDER)}, event_date)"
    return (
        staged.withColumn("event_date", utc_date("source_created_at"))
        .groupBy(*RECORD_KEY)
        .agg(
            F.expr(f"min({version_sql}).event_date AS first_date"),
            F.expr(f"max({version_sql}).event_date AS latest_date"),
            F.expr("count(DISTINCT event_date) AS distinct_dates"),
        )
        .filter("distinct_dates > 1")
        .selectExpr(
            *RECORD_KEY,
            "first_date",
            "latest_date",
            "datediff(latest_date, first_date) AS days_moved",
            "distinct_dates",
            "trunc(first_date, 'month') != trunc(latest_date, 'month') AS changes_month",
        )
    )


def month_end_totals(staged: DataFrame) -> DataFrame:
    """Return warehouse totals per source as of the end of each month that has extractions.

    To avoid replicating records into every later month, each contributes a delta for the months in
    which it was extracted, and only the sums per source and month are carried forward. The window
    processes at most one row per record and month.
    """
    with_month = staged.withColumn(
        "month_start", F.trunc(utc_date("extracted_at"), "month")
    )
    months = [
        epoch_day
        for (epoch_day,) in with_month.selectExpr("unix_date(month_start)")
        .distinct()
        .collect()
    ]
    monthly_deltas = (
        get_latest_records(with_month, [*RECORD_KEY, "month_start"])
        .selectExpr(
            "*",
            "struct(int(score IS NOT NULL) AS scored, coalesce(bigint(score * 100), 0) AS hundredths) now",
        )
        .selectExpr(
            "*",
            f"lag(now) OVER (PARTITION BY {_RECORD_KEY_SQL} ORDER BY month_start) AS before",
        )
        .groupBy("source_name", F.col("month_start").alias("changed_in"))
        .agg(
            F.expr("count_if(before IS NULL) AS added"),
            F.expr("sum(now.scored - coalesce(before.scored, 0)) AS scored"),
            F.expr(
                "sum(now.hundredths - coalesce(before.hundredths, 0)) AS hundredths"
            ),
        )
    )
    return (
        monthly_deltas.selectExpr(
            "*",
            f"explode(CAST(array({', '.join(map(str, months))}) AS array<int>)) AS day",
        )
        .selectExpr("*", "date_from_unix_date(day) AS month_start")
        .filter("month_start >= changed_in")
        .groupBy("month_start", "source_name")
        .agg(
            F.expr("sum(added) AS records"),
            F.expr("sum(IF(changed_in = month_start, added, 0)) AS new_records"),
            F.expr("sum(scored) AS scored_records"),
            F.expr(
                "IF(sum(scored) > 0, CAST(sum(hundredths) * 0.01 AS decimal(20,2)), NULL) AS score_sum"
            ),
            safe_divide("sum(hundredths)", "100 * sum(scored)").alias("mean_score"),
        )
    )
