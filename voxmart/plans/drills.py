"""Idempotency and crash recovery drills that rerun or interrupt a job on real data and report the results.

Each function takes a session and a directory of input tables, and writes its own outputs under
`spark.checkpoint.dir`. Run them to validate the jobs on a new cluster or file system.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from voxmart.plans.etl import run_etl
from voxmart.plans.load import StepListener, load_warehouse, log_step
from voxmart.plans.trials import (
    LOAD_TIME,
    NEXT_DAY,
    STAR_SIZES_SCHEMA,
    reporting_refusal,
    create_seeded_warehouse,
)
from voxmart.quality.audit import table_sizes
from voxmart.quality.comparison import compare_warehouses
from voxmart.runtime.scratch import new_folder
from voxmart.runtime.session import create_local_df
from voxmart.schema import STAGED_FEEDBACK, STAR
from voxmart.sources.archive import archived_sources, run_times
from voxmart.storage.snapshots import TableSet
from voxmart.storage.staging import Staging
from voxmart.storage.tables import TableFolder


class _SimulatedCrash(BaseException):
    """Simulates a killed job by bypassing its error handling, so partial output is left behind."""


def _crash_after(last_step: str) -> StepListener:
    def listener(step: str) -> None:
        if step == last_step:
            raise _SimulatedCrash

    return listener


def etl_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the first run after staging, restart it, and report table row counts after each run."""
    input_tables = TableFolder(spark, data_dir)
    staging_root = new_folder(spark, "staging")
    warehouse_root = new_folder(spark, "warehouse")

    def execute_run(run_at: datetime, on_step: StepListener = log_step) -> tuple:
        warehouse = TableSet(spark, warehouse_root)
        result = run_etl(
            archived_sources(input_tables),
            Staging(spark, staging_root),
            warehouse,
            run_at,
            on_step,
        )
        snapshot = warehouse.current()
        return (
            run_at,
            result.load is not None,
            *(snapshot.state(table).rows for table in STAR),
        )

    timestamps = run_times(input_tables)
    if timestamps:
        with suppress(_SimulatedCrash):
            execute_run(timestamps[0], _crash_after("staging"))
    return create_local_df(
        spark,
        map(execute_run, timestamps),
        f"run_at timestamp, loaded boolean, {STAR_SIZES_SCHEMA}",
    )


def warehouse_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same staged data twice and report changes per table. Only audit timestamps should differ."""
    input_tables = TableFolder(spark, data_dir)
    warehouse = create_seeded_warehouse(input_tables)
    snapshots = []
    for loaded_at in (LOAD_TIME, NEXT_DAY):
        with reporting_refusal():
            load_warehouse(input_tables.read(STAGED_FEEDBACK), warehouse, loaded_at)
        snapshots.append(warehouse.current())
    return compare_warehouses(*snapshots, refreshed_at=NEXT_DAY).selectExpr(
        "table_name",
        "rows_before AS rows_after_first",
        "rows_after AS rows_after_second",
        "rows_added + rows_altered AS rows_changed",
        "rows_refreshed",
    )


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between the dimension and fact steps, read the warehouse, and restart the load."""
    input_tables = TableFolder(spark, data_dir)
    root = create_seeded_warehouse(input_tables).root.path
    with reporting_refusal(), suppress(_SimulatedCrash):
        load_warehouse(
            input_tables.read(STAGED_FEEDBACK),
            TableSet(spark, root),
            LOAD_TIME,
            _crash_after("dimensions"),
        )
    counts_after_crash = table_sizes(TableSet(spark, root).current()).collect()
    with reporting_refusal():
        load_warehouse(
            input_tables.read(STAGED_FEEDBACK), TableSet(spark, root), LOAD_TIME
        )
    return (
        compare_warehouses(input_tables, TableSet(spark, root).current())
        .join(
            create_local_df(
                spark,
                counts_after_crash,
                "table_name string, rows_while_stopped bigint",
            ),
            "table_name",
        )
        .selectExpr(
            "table_name",
            "rows_before",
            "rows_while_stopped",
            "rows_after",
            "rows_removed + keys_moved AS keys_changed",
        )
    )
