"""Report entry points. Each takes a Spark session and the directory of a stored warehouse's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxmart.reports import authors, products, sources, star
from voxmart.runtime.scratch import new_folder
from voxmart.schema import STAGED_FEEDBACK
from voxmart.storage.tables import TableFolder


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema to one human-readable row per fact."""
    return star.flat_facts(TableFolder(spark, data_dir))


def star_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 earliest facts with all their dimensions, for spot-checking a load."""
    return star.earliest_facts(TableFolder(spark, data_dir))


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact count and the first and last extraction time for each source."""
    tables = TableFolder(spark, data_dir)
    return sources.extraction_summary(tables.read(STAGED_FEEDBACK), tables)


def source_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up feedback by source, year, quarter and month, with subtotals and the weekend share."""
    return sources.calendar_rollup(TableFolder(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score distribution for each source."""
    return sources.score_spread(TableFolder(spark, data_dir))


def product_monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly volume, distinct authors and scores per product and source to Parquet, and read them back."""
    report_df = products.monthly_scores(TableFolder(spark, data_dir))
    output_path = new_folder(spark, "monthly-scores")
    report_df.write.parquet(output_path)
    return spark.read.schema(report_df.schema).parquet(output_path)


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best and ten worst rated products of each quarter."""
    return products.quarterly_ranking(TableFolder(spark, data_dir))


def product_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's rolling 28-day mean score with that of the previous 28 days."""
    return products.score_trend(TableFolder(spark, data_dir))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's activity counts, active period and scores across all sources."""
    return authors.author_profiles(TableFolder(spark, data_dir))
