"""Load the warehouse incrementally, processing only staged rows that have not been loaded yet."""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmart.functions.dates import as_utc, utc_date
from voxmart.plans.load import LoadResult, apply_staged
from voxmart.runtime.scratch import ScratchSpace
from voxmart.storage.snapshots import SnapshotWriter, Snapshot, TableSet

_PROGRESS_KEY = "staging_loaded"


@dataclass(frozen=True)
class _Watermark:
    """The high-water mark of loaded staging rows: an extraction time cutoff and a maximum staging id per source.

    The ids detect late-arriving batches with an earlier extraction time. Sources are staged
    concurrently and finish in any order, so each source's id is tracked separately.
    """

    until: datetime
    staging_ids: dict[str, int]

    @classmethod
    def of(cls, snapshot: Snapshot) -> _Watermark | None:
        entry = snapshot.progress.get(_PROGRESS_KEY)
        return (
            cls(datetime.fromisoformat(entry["until"]), entry["staging_ids"])
            if entry
            else None
        )

    def record_in(self, draft: SnapshotWriter) -> None:
        draft.progress[_PROGRESS_KEY] = {
            "until": self.until.isoformat(),
            "staging_ids": self.staging_ids,
        }

    def is_passed_by_row(self) -> Column:
        """Return a predicate for rows past the watermark. It lets Parquet statistics skip already loaded files."""
        source_col = F.col("source_name")
        is_new = (F.col("extracted_at") >= self.until) | ~source_col.isin(
            *self.staging_ids
        )
        for name, max_id in self.staging_ids.items():
            is_new |= (source_col == name) & (F.col("staging_id") > max_id)
        return is_new


def load_new_rows(
    staged: DataFrame,
    warehouse: TableSet,
    until: datetime,
    loaded_at: datetime | None = None,
) -> LoadResult | None:
    """Load the rows extracted before `until` that no earlier call has loaded.

    The watermark is published together with the tables and never moves backwards: if a previous
    call had a later `until`, that cutoff is used. Returns None, and publishes nothing, if there are no
    new rows. The staging history is read once.

    Args:
        loaded_at: The load timestamp. Defaults to `until`.
    """
    start_time = time.monotonic()
    watermark = _Watermark.of(warehouse.current()) or _Watermark(as_utc(until), {})
    until = max(as_utc(until), watermark.until)
    with ScratchSpace(staged.sparkSession) as scratch:
        is_new = (F.col("extracted_at") < until) & watermark.is_passed_by_row()
        increment = scratch.save(staged.filter(is_new).drop("batch_id", "record_id"))
        if not increment.count:
            return None
        max_ids = dict(watermark.staging_ids)
        for name, new_id in (
            increment.rows.groupBy("source_name").max("staging_id").collect()
        ):
            max_ids[name] = max(new_id, max_ids.get(name, new_id))
        with warehouse.draft(incremental=True) as draft:
            apply_staged(draft, increment.rows, loaded_at or until)
            _Watermark(until, max_ids).record_in(draft)
    return LoadResult.of(draft, start_time)


def load_month_by_month(staged: DataFrame, warehouse: TableSet) -> list[LoadResult]:
    """Run one incremental load per UTC month of extraction, resuming after the last published load."""
    cutoffs_df = staged.select(
        F.date_add(F.last_day(utc_date("extracted_at")), 1).alias("day")
    ).distinct()
    results = [
        load_new_rows(staged, warehouse, datetime(day.year, day.month, 1, tzinfo=UTC))
        for (day,) in sorted(cutoffs_df.collect())
    ]
    return [result for result in results if result]
