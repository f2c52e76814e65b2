"""Statistics and lookups for staged batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxmart.operators.latest import get_latest_records
from voxmart.operators.sequences import mark_changes, add_group_row_number
from voxmart.schema import RECORD_KEY, VERSION_ORDER
from voxmart.storage.staging import Staging

BATCH_KEY = ("source_name", "batch_id")


def batch_report(staged: DataFrame) -> DataFrame:
    """Count the new, changed and unchanged rows in each batch.

    Text dominates the row size and is only compared for equality, so its SHA-256 digest is shuffled instead.
    """
    hashed_df = staged.withColumn(
        "digest", _hash_columns("author_name", "content", "score", "metadata")
    )
    flagged_df = mark_changes(
        hashed_df, RECORD_KEY, VERSION_ORDER, ["digest"], keep_slices=True
    )
    # Records with contiguous rows in each batch are counted in their partition. Only the other IDs are reshuffled.
    contiguous_id_count = (
        "count(IF(enters_batch AND NOT may_return, external_id, NULL))"
    )
    remaining_id_count = "count(DISTINCT IF(may_return, external_id, NULL))"
    return (
        _with_batch_entry_flags(flagged_df)
        .groupBy(*BATCH_KEY)
        .agg(
            F.expr("count(1) AS row_count"),
            F.expr(f"{contiguous_id_count} + {remaining_id_count} AS distinct_ids"),
            F.expr("count_if(changed IS NULL) AS new_rows"),
            F.expr("count_if(changed) AS changed_rows"),
            F.expr("count_if(NOT changed) AS repeated_rows"),
            F.expr("min(extracted_at) AS first_extracted_at"),
            F.expr("max(extracted_at) AS last_extracted_at"),
        )
    )


def _with_batch_entry_flags(df: DataFrame) -> DataFrame:
    """Flag rows where a record's batch ID changes (`enters_batch`) and records where one may recur (`may_return`).

    A batch ID cannot recur after a change if the record is in a single slice and its batch IDs are
    non-decreasing. They usually are, because batch IDs start with a timestamp.
    """
    window = Window.partitionBy(*reversed(RECORD_KEY), "_slice", "_cut")
    is_non_decreasing = F.bool_and(
        F.expr("(batch_id >= coalesce(previous_batch, '')) IS TRUE")
    ).over(window)
    return (
        df.withColumn(
            "previous_batch", F.lag("batch_id").over(window.orderBy(*VERSION_ORDER))
        )
        .withColumn("enters_batch", F.expr("batch_id IS DISTINCT FROM previous_batch"))
        .withColumn("may_return", F.col("_cut") | ~is_non_decreasing)
    )


def _hash_columns(*columns: str) -> Column:
    """Hash the columns with SHA-256, prefixing their lengths to disambiguate nulls and value boundaries."""
    values = [F.col(column).cast("string") for column in columns]
    lengths = [F.coalesce(F.octet_length(value), F.lit(-1)) for value in values]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *values), 256))


def get_latest_batches(staging: Staging) -> DataFrame:
    """Return the rows of each source's latest batch, with their `batch_position`.

    The latest batch ID per source is collected first so that the read can prune all other batches.
    """
    batch_keys = (
        get_latest_records(staging.read(), ["source_name"]).select(*BATCH_KEY).collect()
    )
    return add_group_row_number(
        staging.read_batches(batch_keys), BATCH_KEY, ["staging_id"], "batch_position"
    )
