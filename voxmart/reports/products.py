"""Feedback volume, distinct authors, rankings and score trends per product, survey area or post."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.scores import mean_score, safe_divide
from voxmart.reports.star import join_facts_to_dimensions
from voxmart.schema import DIM_PRODUCT, FEEDBACK_FACT, SCORE
from voxmart.storage.tables import TableReader


def monthly_scores(tables: TableReader) -> DataFrame:
    """Aggregate feedback volume, distinct authors and scores by product, source and month."""
    return (
        join_facts_to_dimensions(
            tables,
            ["score", "author_key"],
            date_key=["year_number", "month_number"],
            source_key=["source_name"],
            product_key=["product_name"],
        )
        .groupBy("product_name", "source_name", "year_number", "month_number")
        .agg(
            F.expr("count(1) AS feedback_count"),
            F.expr("count(score) AS scored_count"),
            mean_score().alias("mean_score"),
            F.expr("min(score) AS min_score"),
            F.expr("max(score) AS max_score"),
            F.expr("count(DISTINCT author_key) AS authors"),
        )
    )


def quarterly_ranking(
    tables: TableReader, places: int = 10, min_scores: int = 3
) -> DataFrame:
    """Rank the best and worst products of each quarter by mean score, rounded to two decimal places.

    Ties are broken by higher score count, then by name. Spark also applies the `places` limit
    before the shuffle, so no single task receives all products of a quarter.
    """
    quarter_cols = ("year_number", "quarter_number")
    rank_expr = """row_number() OVER (
        PARTITION BY year_number, quarter_number, side ORDER BY merit DESC, scored_count DESC, product_name)"""
    return (
        _product_totals(
            tables,
            join_facts_to_dimensions(
                tables, ["product_key", "score"], date_key=quarter_cols
            ),
            quarter_cols,
        )
        .filter(f"scored_count >= {min_scores}")
        .selectExpr(
            "*", f"CAST(hundredths * 0.01 / scored_count AS {SCORE}) AS mean_score"
        )
        .selectExpr(
            "*", "stack(2, 'best', mean_score, 'worst', -mean_score) AS (side, merit)"
        )
        .selectExpr("*", f"{rank_expr} AS place")
        .select(
            "year_number",
            "quarter_number",
            "side",
            "place",
            "product_name",
            "scored_count",
            "mean_score",
        )
        .filter(f"place <= {places}")
    )


def score_trend(tables: TableReader, days: int = 28) -> DataFrame:
    """Compare each product's rolling mean score over `days` days with that of the preceding window.

    Returns one row per product and day with a score. Facts are pre-aggregated by day, so a
    product's window partition has at most one row per calendar day.
    """

    def rolling_sum(column: str, start_offset: int, end_offset: int) -> str:
        return f"""sum({column}) OVER (PARTITION BY product_name ORDER BY unix_date(event_date)
                                       RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING)"""

    return (
        _product_totals(tables, tables.read(FEEDBACK_FACT), ["event_date"])
        .withColumnRenamed("scored_count", "day_count")
        .selectExpr(
            "*",
            f"{rolling_sum('day_count', days - 1, 0)} AS recent_count",
            f"{rolling_sum('hundredths', days - 1, 0)} AS recent_total",
            f"coalesce({rolling_sum('day_count', 2 * days - 1, days)}, 0) AS prior_count",
            f"coalesce({rolling_sum('hundredths', 2 * days - 1, days)}, 0) AS prior_total",
        )
        .select(
            "product_name",
            "event_date",
            "day_count",
            "recent_count",
            safe_divide("recent_total", "100 * recent_count").alias("recent_mean"),
            "prior_count",
            safe_divide("prior_total", "100 * prior_count").alias("prior_mean"),
            # Cross-multiply so that rounding errors cannot make equal means compare as different.
            F.expr(
                "CAST(recent_total AS decimal(19)) * prior_count < CAST(prior_total AS decimal(19)) * recent_count"
            ).alias("is_falling"),
        )
    )


def _product_totals(
    tables: TableReader, fact_df: DataFrame, period_cols: Sequence[str]
) -> DataFrame:
    """Return `scored_count` and the score sum in `hundredths` for each known product and period.

    Facts are pre-aggregated by key before names are joined, so heavily rated products do not skew the join.
    """
    return (
        fact_df.filter("score IS NOT NULL")
        .groupBy("product_key", *period_cols)
        .agg(
            F.expr("count(1) AS scored_count"),
            F.expr("sum(bigint(score * 100)) AS hundredths"),
        )
        .join(tables.read(DIM_PRODUCT), "product_key")
        .groupBy("product_name", *period_cols)
        .agg(
            F.expr("sum(scored_count) AS scored_count"),
            F.expr("sum(hundredths) AS hundredths"),
        )
    )
