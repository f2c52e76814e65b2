"""Feedback activity per author."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.scores import mean_score
from voxmart.schema import DIM_AUTHOR, FEEDBACK_FACT
from voxmart.storage.tables import TableReader


def author_profiles(tables: TableReader) -> DataFrame:
    """Return activity counts, active period, mean score and latest score for each author with feedback.

    Distinct counts shuffle by author and value, and names are joined after aggregation, so a shared
    account with a large share of the facts does not cause partition skew.
    """
    fact_df = tables.read(FEEDBACK_FACT).filter("author_key IS NOT NULL")
    profiles_df = fact_df.groupBy("author_key").agg(
        F.expr("count(1) AS feedback_count"),
        F.expr("count(DISTINCT source_name) AS sources"),
        F.expr("count(DISTINCT product_key) AS products"),
        F.expr("count(DISTINCT event_date) AS active_days"),
        F.expr("min(event_date) AS first_date"),
        F.expr("max(event_date) AS last_date"),
        mean_score().alias("mean_score"),
        F.expr(
            "max_by(score, IF(score IS NULL, NULL, struct(event_date, feedback_key))) AS last_score"
        ),
    )
    return (
        tables.read(DIM_AUTHOR)
        .select("author_key", "author_name")
        .join(profiles_df, "author_key")
    )
