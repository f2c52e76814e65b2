"""Feedback volume and scores per source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.scores import SCORE_IN_RANGE, safe_divide, score_sum
from voxmart.reports.star import join_facts_to_dimensions
from voxmart.schema import DIM_SOURCE, FEEDBACK_FACT, RECORD_KEY
from voxmart.storage.tables import TableReader


def extraction_summary(staged: DataFrame, tables: TableReader) -> DataFrame:
    """Return each source's fact count and the minimum and maximum of its facts' latest extraction times."""
    latest_extractions_df = staged.groupBy(*RECORD_KEY).agg(
        F.expr("max(extracted_at) AS last_extracted_at")
    )
    return (
        tables.read(FEEDBACK_FACT)
        .join(latest_extractions_df, list(RECORD_KEY), "left")
        .groupBy("source_key")
        .agg(
            F.expr("count(1) AS records"),
            F.expr("min(last_extracted_at) AS first_extraction"),
            F.expr("max(last_extracted_at) AS last_extraction"),
        )
        .join(tables.read(DIM_SOURCE), "source_key")
        .select("source_name", "records", "first_extraction", "last_extraction")
    )


def calendar_rollup(tables: TableReader) -> DataFrame:
    """Roll up feedback by source, year, quarter and month; `depth` is the number of columns a row is grouped by."""
    rollup_cols = ("source_name", "year_number", "quarter_number", "month_number")
    # Pre-aggregate by month, because a rollup replicates its input once per grouping set.
    monthly_df = (
        join_facts_to_dimensions(
            tables,
            ["score"],
            source_key=rollup_cols[:1],
            date_key=[*rollup_cols[1:], "is_weekend"],
        )
        .groupBy(*rollup_cols)
        .agg(
            F.expr("count(1) AS facts"),
            F.expr("count_if(is_weekend) AS weekend_facts"),
            F.expr("count(score) AS scored"),
            score_sum().alias("total"),
        )
    )
    return (
        monthly_df.rollup(*rollup_cols)
        .agg(
            F.expr(f"{len(rollup_cols)} - bit_count(grouping_id()) AS depth"),
            F.expr("sum(facts) AS feedback_count"),
            F.expr("sum(weekend_facts) AS weekend_count"),
            safe_divide("sum(weekend_facts)", "sum(facts)").alias("weekend_share"),
            safe_divide("sum(total)", "sum(scored)").alias("mean_score"),
        )
        .selectExpr("depth", "* EXCEPT (depth)")
    )


def score_spread(tables: TableReader) -> DataFrame:
    """Return the score distribution per source, which reveals sources with a different scale or no scores."""
    # Each window partition has one row per distinct score, so fewer than 200,000 for a decimal(5,2).
    scored_count_expr = "sum(IF(score IS NULL, NULL, feedback_count))"
    return (
        tables.read(FEEDBACK_FACT)
        .groupBy("source_name", "score")
        .agg(F.expr("count(1) AS feedback_count"))
        .selectExpr(
            "*",
            f"{scored_count_expr} OVER (PARTITION BY source_name) AS all_scored",
            f"{scored_count_expr} OVER (PARTITION BY source_name ORDER BY score NULLS FIRST) AS scored_so_far",
        )
        .selectExpr(
            "* EXCEPT (all_scored, scored_so_far)",
            "IF(score IS NULL, NULL, feedback_count / all_scored) AS share",
            "scored_so_far / all_scored AS cumulative_share",
            f"{SCORE_IN_RANGE} AS in_usual_range",
        )
    )
