"""Queries over the staging history, each taking a SparkSession and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxmart.functions.members import with_product
from voxmart.history import batches, estimates, members, versions
from voxmart.operators.latest import get_latest_records
from voxmart.runtime.scratch import new_folder, save
from voxmart.schema import FEEDBACK_FACT, RECORD_KEY, STAGED_FEEDBACK
from voxmart.storage.staging import Staging
from voxmart.storage.tables import TableFolder


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read(STAGED_FEEDBACK)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently extracted version of each record."""
    value_cols = (
        "staging_id",
        "author_name",
        "content",
        "score",
        "source_created_at",
        "extracted_at",
        "metadata",
    )
    return get_latest_records(_read_staging(spark, data_dir)).select(
        *RECORD_KEY, *value_cols
    )


def author_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw author spelling to its conformed name in the author dimension."""
    return members.author_spellings(_read_staging(spark, data_dir))


def product_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's product, area or post, and the metadata key that supplied it."""
    return with_product(_read_staging(spark, data_dir)).select(
        "staging_id", "product_name", "taken_from"
    )


def metadata_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's metadata keys and their completeness."""
    return members.metadata_profile(_read_staging(spark, data_dir))


def survey_area_channel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest survey scores by area and response channel."""
    return members.area_channel_scores(_read_staging(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing fact keys, plus sequential surrogate keys for new records in record key order."""
    return members.assign_fact_keys(
        _read_staging(spark, data_dir), TableFolder(spark, data_dir).read(FEEDBACK_FACT)
    )


def feedback_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's revisions with their validity intervals (SCD Type 2)."""
    return versions.revisions(_read_staging(spark, data_dir))


def event_date_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose event date changed between extractions."""
    return versions.date_drift(_read_staging(spark, data_dir))


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and scores per source as of each month end."""
    return versions.month_end_totals(_read_staging(spark, data_dir))


def staging_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new staging table without consecutive duplicates and return its rows."""
    compacted_df = save(
        versions.drop_consecutive_duplicates(_read_staging(spark, data_dir))
    ).rows
    Staging(spark, new_folder(spark, "compacted-staging")).create_from(compacted_df)
    return compacted_df.select("staging_id", *RECORD_KEY, "extracted_at", "stands_for")


def staging_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged rows in each batch."""
    return batches.batch_report(_read_staging(spark, data_dir))


def staging_batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to a staging table and read back each source's latest batch."""
    staging = Staging(spark, new_folder(spark, "staging")).create_from(
        _read_staging(spark, data_dir)
    )
    return batches.get_latest_batches(staging).select(
        "staging_id",
        "source_name",
        "batch_id",
        "batch_position",
        "external_id",
        "content",
        "score",
        "extracted_at",
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors for each product, area or post."""
    return estimates.product_reach(_read_staging(spark, data_dir))


def approx_extraction_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between feedback creation and extraction for each source."""
    return estimates.extraction_lag(_read_staging(spark, data_dir))


def approx_hot_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors and products that account for roughly 1% or more of staged rows."""
    return estimates.hot_members(_read_staging(spark, data_dir))
