"""Repair null or dangling foreign keys without reading staging, so orphan facts appear in star schema reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.members import UNKNOWN_AUTHOR, UNSPECIFIED
from voxmart.operators.constraints import enforce_keys
from voxmart.operators.skew import lookup
from voxmart.plans.dimensions import StarSchema, upsert_dimension
from voxmart.quality.audit import orphans
from voxmart.reports.star import MISSING_FLAGS, facts_with_missing_flags
from voxmart.runtime.scratch import ScratchSpace
from voxmart.runtime.session import run_concurrently
from voxmart.schema import DIM_SOURCE, DIMENSIONS, MEMBER_NAMES
from voxmart.storage.snapshots import SnapshotWriter, TableSet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairResult:
    """Orphan fact counts before and after the repair."""

    orphans_before: int
    orphans_after: int


def repair_orphans(warehouse: TableSet, repaired_at: datetime) -> RepairResult:
    """Resolve each invalid foreign key by the natural key on the fact, or fall back to the default member.

    Missing dates, authors and products are inserted. A missing source is not, since its type is unknown,
    and its facts get a null key. If members share a natural key, the lowest surrogate key is used. All
    other data is unchanged, so the repair is idempotent.

    Raises:
        ConstraintViolation: The result violates a constraint. Pre-existing duplicate keys are left
            for the audit to report and do not block the repair.
    """
    snapshot = warehouse.current()
    is_orphan_sql = " OR ".join(MISSING_FLAGS.values())
    star = StarSchema.of(snapshot)
    flagged_facts = facts_with_missing_flags(snapshot, fact=star.fact)
    lookup_columns = {
        "full_date": F.col("event_date"),
        "author_name": F.lit(UNKNOWN_AUTHOR),
        "product_name": F.lit(UNSPECIFIED),
    }
    with warehouse.draft() as draft, ScratchSpace(warehouse.spark) as scratch:
        orphan_facts = scratch.save(
            flagged_facts.filter(is_orphan_sql).withColumns(lookup_columns)
        )
        jobs = [
            partial(
                _resolve_replacement_members, draft, orphan_facts.rows, key, repaired_at
            )
            for key in DIMENSIONS
        ]
        repaired_facts = orphan_facts.rows
        for key, members in zip(
            DIMENSIONS, run_concurrently(warehouse.spark, jobs), strict=True
        ):
            saved_members = scratch.save(members)
            joined = lookup(
                repaired_facts,
                saved_members.rows,
                MEMBER_NAMES[key],
                table_size=saved_members.size,
                spread_by=["feedback_key"],
                how="left",
            )
            repaired_facts = joined.withColumn(
                key, F.expr(f"IF({MISSING_FLAGS[key]}, new_key, {key})")
            ).drop("new_key")

        valid_facts = flagged_facts.filter(f"NOT ({is_orphan_sql})")
        draft.overwrite(
            star.fact,
            valid_facts.select(*star.fact.columns).union(
                repaired_facts.select(*star.fact.columns)
            ),
        )
        enforce_keys(
            *(
                {table: reader.read(table) for table in star.tables}
                for reader in (draft, snapshot)
            )
        )
    result = RepairResult(orphan_facts.count, orphans(draft).count())
    log.info(
        "orphan facts: %d before the repair, %d after it",
        result.orphans_before,
        result.orphans_after,
    )
    return result


def _resolve_replacement_members(
    draft: SnapshotWriter, broken: DataFrame, key: str, repaired_at: datetime
) -> DataFrame:
    """Return the natural key and `new_key` of each replacement for `key`, inserting missing members except sources."""
    dimension = DIMENSIONS[key]
    natural_key = MEMBER_NAMES[key]
    required_members = broken.filter(MISSING_FLAGS[key]).select(natural_key).distinct()
    missing_members = required_members.join(
        draft.read(dimension), natural_key, "left_anti"
    )
    if dimension != DIM_SOURCE and not missing_members.isEmpty():
        upsert_dimension(draft, dimension, missing_members, repaired_at)
    return (
        draft.read(dimension)
        .join(required_members, natural_key)
        .groupBy(natural_key)
        .agg(F.min(key).alias("new_key"))
    )
