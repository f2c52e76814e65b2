"""End-to-end ETL job: stage every source, then load the warehouse if all of them succeeded."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import datetime

from pyspark import inheritable_thread_target

from voxmart.plans.incremental import load_new_rows
from voxmart.plans.ingest import Ingestion, ingest
from voxmart.plans.load import LoadResult, StepListener, load_warehouse, log_step
from voxmart.sources.records import Source
from voxmart.storage.snapshots import TableSet
from voxmart.storage.staging import Staging

log = logging.getLogger(__name__)

# Maximum concurrent runs during a catch-up: one loads while the others stage or wait to load.
_MAX_OPEN_RUNS = 4


@dataclass(frozen=True)
class RunResult:
    """The ingestion and load results of a run. `load` is None if nothing was published."""

    ingestion: Ingestion
    load: LoadResult | None


def run_etl(
    sources: Sequence[Source],
    staging: Staging,
    warehouse: TableSet,
    run_at: datetime,
    on_step: StepListener = log_step,
    new_only: bool = False,
) -> RunResult:
    """Run the ETL job once, with `run_at` as its logical timestamp.

    If a source fails, batches from the other sources stay staged, and the next successful run loads them.
    An interrupted run can simply be restarted: it stages its records a second time, and the
    load deduplicates them.

    Args:
        new_only: Load only rows that earlier incremental runs have not, instead of the full history. The
            result is the same, except that rows which are not restaged keep their audit timestamps.
    """
    ingestion = ingest(sources, staging, run_at)
    # Reading pins the file list, so batches appended by later runs are excluded from this load.
    history_df = staging.read() if ingestion.is_successful else None
    on_step("staging")
    if history_df is None:
        log.warning(
            "the run at %s had failed sources, so the warehouse was not loaded", run_at
        )
        return RunResult(ingestion, None)
    if new_only:
        return RunResult(
            ingestion,
            load_new_rows(history_df, warehouse, run_at + datetime.resolution, run_at),
        )
    return RunResult(ingestion, load_warehouse(history_df, warehouse, run_at, on_step))


def catch_up(
    sources: Sequence[Source],
    staging: Staging,
    warehouse: TableSet,
    run_times: Iterable[datetime],
) -> list[RunResult]:
    """Execute several runs in chronological order, staging later ones while an earlier one is still loading.

    Staging and loading are each sequential across runs, so every published snapshot matches what
    separate `run_etl` calls would produce. If a run raises, no later run loads; anything they have
    already staged is kept, and the next successful run loads it.
    """

    def execute_run(
        run_at: datetime, staging_done: Future, previous_run: Future | None
    ) -> RunResult:
        def wait_for_previous_run(step: str) -> None:
            log_step(step)
            if step == "staging":
                staging_done.set_result(None)
                if previous_run:
                    previous_run.result()

        return run_etl(sources, staging, warehouse, run_at, wait_for_previous_run)

    runs: list[Future] = []
    with ThreadPoolExecutor(_MAX_OPEN_RUNS) as pool:
        for run_at in sorted(run_times):
            staging_done, previous_run = Future(), runs[-1] if runs else None
            runs.append(
                pool.submit(
                    inheritable_thread_target(staging.spark)(execute_run),
                    run_at,
                    staging_done,
                    previous_run,
                )
            )
            wait([staging_done, runs[-1]], return_when=FIRST_COMPLETED)
            if any(run.done() and run.exception() for run in runs):
                break
    return [run.result() for run in runs]
