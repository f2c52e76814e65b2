"""Profile staged authors, metadata and survey scores, and assign surrogate keys to staged records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.members import (
    UNSPECIFIED,
    conform_author_name,
    with_metadata_fields,
)
from voxmart.functions.parsing import parse_json
from voxmart.functions.scores import mean_score
from voxmart.operators.latest import get_latest_records
from voxmart.operators.numbering import add_global_row_number
from voxmart.schema import RECORD_KEY
from voxmart.sources.records import SourceType


def author_spellings(staged: DataFrame) -> DataFrame:
    """Return each raw author spelling with its conformed name, row count and number of spellings of that name."""
    # Spellings of a name differ only in padding, so the window partitions are tiny.
    return (
        staged.groupBy(F.col("author_name").alias("raw_name"))
        .agg(F.expr("count(1) AS staging_rows"))
        .select(
            "raw_name",
            conform_author_name("raw_name").alias("author_name"),
            "staging_rows",
        )
        .selectExpr("*", "count(1) OVER (PARTITION BY author_name) AS spellings")
    )


def metadata_profile(staged: DataFrame) -> DataFrame:
    """Count occurrences and null, blank and distinct values per source and metadata key."""
    # Parsed maps retain duplicate keys, so keep only the last occurrence. A null entry is appended
    # to every row so that the null-key group gives the source's total row count.
    deduped_entries = """filter(map_entries(json.value), (entry, index) ->
        NOT array_contains(slice(map_keys(json.value), index + 2, size(json.value)), entry.key))"""
    profile_df = (
        staged.groupBy("source_name", "metadata")
        .agg(F.expr("count(1) AS copies"))
        .withColumn("json", parse_json("metadata", "map<string,string>"))
        .selectExpr(
            "source_name",
            "copies",
            f"explode(array_append(coalesce({deduped_entries}, array()), NULL)) AS entry",
        )
        .groupBy("source_name", F.expr("entry.key AS metadata_key"))
        .agg(
            F.expr("sum(copies) AS rows_with_key"),
            F.expr("sum(IF(entry.value IS NULL, copies, 0)) AS null_values"),
            F.expr("sum(IF(trim(entry.value) = '', copies, 0)) AS blank_values"),
            F.expr("count(DISTINCT entry.value) AS distinct_values"),
        )
    )
    source_row_count = "max(IF(metadata_key IS NULL, rows_with_key, NULL)) OVER (PARTITION BY source_name)"
    return profile_df.selectExpr("*", f"{source_row_count} AS source_rows").filter(
        "metadata_key IS NOT NULL"
    )


def area_channel_scores(staged: DataFrame) -> DataFrame:
    """Aggregate the latest survey scores by area and response channel, available only in staging metadata."""
    surveys = with_metadata_fields(
        get_latest_records(staged).filter(f"source_type = '{SourceType.CSV}'"),
        "area",
        "channel",
        trimmed=True,
    )
    return (
        surveys.fillna(UNSPECIFIED, ["area", "channel"])
        .groupBy("area", "channel")
        .agg(
            F.expr("count(1) AS survey_count"),
            F.expr("count(score) AS scored_count"),
            mean_score().alias("mean_score"),
        )
        .selectExpr(
            "*",
            "survey_count / sum(survey_count) OVER (PARTITION BY area) AS area_share",
        )
    )


def assign_fact_keys(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Assign a deterministic `feedback_key` and an `is_new` flag to each existing or staged record.

    Existing records keep their surrogate key. New ones are numbered in record key order, starting at the maximum + 1.
    """
    existing_keys = facts.groupBy(*RECORD_KEY).agg(
        F.expr("min(feedback_key) AS feedback_key")
    )
    # An anti join would be pushed below the distinct and shuffle every staged row of a hot key.
    new_keys = (
        staged.select(*RECORD_KEY)
        .distinct()
        .join(existing_keys, list(RECORD_KEY), "left")
        .filter("feedback_key IS NULL")
    )
    max_key = facts.agg(F.max("feedback_key")).first()[0] or 0
    assigned_keys = add_global_row_number(
        new_keys.select(*RECORD_KEY), RECORD_KEY, "feedback_key", start=max_key + 1
    )
    return existing_keys.selectExpr("*", "false AS is_new").union(
        assigned_keys.selectExpr("*", "true AS is_new")
    )
