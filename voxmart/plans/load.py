"""Load staged rows into the star schema: upsert dimensions, then facts, then validate and publish atomically.

Dimensions are built from all staged rows, including superseded ones. The fact table gets each
record's latest version. Existing keys never change and nothing is deleted, so a load is safe to rerun.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.dates import as_utc, elapsed_ms
from voxmart.operators.constraints import enforce_keys
from voxmart.operators.latest import get_latest_records
from voxmart.operators.skew import hot_keys_from_counts, salted_join
from voxmart.plans.dimensions import (
    MemberCounts,
    StarSchema,
    add_dimensions,
    count_members,
    member_name,
    upsert_dimension,
    with_member_names,
)
from voxmart.runtime.scratch import ScratchSpace
from voxmart.runtime.session import fits_broadcast, run_concurrently
from voxmart.schema import RECORD_KEY, VERSION_ORDER
from voxmart.storage.snapshots import SnapshotWriter, Snapshot, TableSet
from voxmart.storage.tables import TableReader

log = logging.getLogger(__name__)

# Callback invoked with the name of each completed step. It can abort the job by raising.
StepListener = Callable[[str], None]

# Update condition for record upserts: true unless the existing row came from a later extraction.
NOT_OLDER = "old.staging_id IS NULL OR (new.extracted_at, new.staging_id) >= (old.extracted_at, old.staging_id)"


def log_step(step: str) -> None:
    """Log a completed step. This is the default `StepListener`."""
    log.info("finished step: %s", step)


@dataclass(frozen=True)
class LoadResult:
    """The total row count of each star schema table after a load, and the load's duration."""

    row_counts: dict[str, int]
    duration_ms: int

    @classmethod
    def of(cls, snapshot: Snapshot, start_time: float) -> LoadResult:
        counts = {
            table.name: snapshot.state(table).rows
            for table in StarSchema.of(snapshot).tables
        }
        return cls(counts, elapsed_ms(start_time))


def resolve_facts(
    staged: DataFrame,
    reader: TableReader,
    star: StarSchema = StarSchema(),
    member_counts: MemberCounts | None = None,
) -> DataFrame:
    """Return each record's latest version with its dimension keys from `reader`, dropping unmatched rows.

    A dimension is broadcast if its measured size allows. Otherwise its hot keys are salted.

    Args:
        member_counts: The result of `count_members` for these rows, if already computed.
    """
    spark = staged.sparkSession
    dimensions = list(star.dimensions.values())
    large_dimensions = [
        dimension
        for dimension in dimensions
        if not fits_broadcast(spark, reader.size(dimension))
    ]
    with ScratchSpace(spark) as scratch:
        counts = (
            count_members(staged, large_dimensions, scratch)
            if large_dimensions and not member_counts
            else member_counts
        )
        hot_keys = {
            table: hot_keys_from_counts(
                counts.by_dimension[table],
                member_name(table),
                "mentions",
                counts.staged_rows,
            )
            for table in large_dimensions
        }

    latest_df = get_latest_records(staged)
    facts_df = with_member_names(latest_df, dimensions)
    for surrogate_key, dimension in star.dimensions.items():
        natural_key = member_name(dimension)
        lookup_df = reader.read(dimension).select(natural_key, surrogate_key)
        if dimension in large_dimensions:
            facts_df = salted_join(
                facts_df,
                lookup_df,
                natural_key,
                "inner",
                hot_keys[dimension],
                ["staging_id"],
            )
        else:
            facts_df = facts_df.join(F.broadcast(lookup_df), natural_key)
    if large_dimensions:
        # Text dominates row size, so keep it in the `get_latest_records` partitions, which match the fact table's buckets.
        facts_df = latest_df.select(*RECORD_KEY, "content").join(
            facts_df.drop("content"), list(RECORD_KEY)
        )
    return facts_df.selectExpr(
        *RECORD_KEY,
        "content",
        "score",
        "full_date AS event_date",
        *star.dimensions,
        *VERSION_ORDER,
    )


def apply_staged(
    draft: SnapshotWriter,
    staged: DataFrame,
    loaded_at: datetime,
    on_step: StepListener = log_step,
) -> None:
    """Upsert staged rows into all of a draft's star schema tables, and validate what was written.

    Raises:
        ConstraintViolation: A source has conflicting types, a required column is null, a unique key is
            duplicated, or a fact references a missing dimension row. Null foreign keys are allowed.
    """
    spark = staged.sparkSession
    star = StarSchema.of(draft)
    with ScratchSpace(spark) as scratch:
        counts = count_members(staged, list(star.dimensions.values()), scratch)
        members = counts.by_dimension
        run_concurrently(
            spark,
            [
                partial(upsert_dimension, draft, *entry, loaded_at)
                for entry in members.items()
            ],
        )
        on_step("dimensions")
        facts_df = resolve_facts(staged, draft, star, counts).withColumn(
            "loaded_at", F.lit(as_utc(loaded_at))
        )
    draft.upsert(star.fact, facts_df, only_if=NOT_OLDER)
    on_step("facts")

    # Facts in unchanged buckets already passed these checks when they were written.
    enforce_keys(
        {
            **{dimension: draft.read(dimension) for dimension in members},
            star.fact: draft.written(star.fact),
        }
    )
    on_step("checks")


def load_warehouse(
    staged: DataFrame,
    warehouse: TableSet,
    loaded_at: datetime,
    on_step: StepListener = log_step,
    new_dimensions: Sequence[str] = (),
) -> LoadResult:
    """Load a staging history into a warehouse, creating any missing tables and columns.

    If the load raises or is killed, readers still see the previous snapshot, and the call can be
    retried without cleanup.

    Args:
        new_dimensions: Metadata keys, such as `channel`, to add as dimensions from this load on. Facts that
            are not in `staged` have null foreign keys for them.
    """
    start_time = time.monotonic()
    with warehouse.draft() as draft:
        add_dimensions(draft, new_dimensions)
        apply_staged(draft, staged, loaded_at, on_step)
    result = LoadResult.of(draft, start_time)
    log.info(
        "published load %d in %d ms: %s",
        draft.number,
        result.duration_ms,
        result.row_counts,
    )
    return result
