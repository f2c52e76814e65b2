"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of long plans, and gives
downstream steps its exact size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from voxmart.runtime.files import OwnedLocation

# Parquet stores min/max statistics per page, so readers can skip pages that cannot match a filter.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "512"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="voxmart-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the checkpoint directory."""
    return OwnedLocation(spark, get_checkpoint_dir(spark), f"voxmart-{purpose}").path


def observe_metrics(rows: DataFrame, **measures: str) -> tuple[DataFrame, Observation]:
    """Return `rows` with an `Observation` that computes the named SQL aggregates during the first action."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
        ),
        observation,
    )


def write_measured(
    rows: DataFrame,
    path: str,
    columns: list[str],
    options: Mapping[str, str] | None = None,
    **measures: str,
) -> dict:
    """Write `columns` to a new Parquet directory and return the SQL aggregates computed in the same pass."""
    observed_df, observation = observe_metrics(rows, **measures)
    observed_df.selectExpr(*(f"`{column}`" for column in columns)).write.options(
        **options or {}
    ).parquet(path)
    return observation.get


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame read back from scratch space, with its row count, bytes on disk and observed metrics."""

    rows: DataFrame
    count: int
    size: int
    measures: dict


class ScratchSpace(OwnedLocation):
    """A per-job directory of intermediate tables, deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_checkpoint_dir(spark), "voxmart-scratch")

    def save(self, rows: DataFrame, **measures: str) -> Checkpoint:
        """Materialize `rows` and compute any `measures` (named SQL aggregates) in the same pass."""
        return self._save(rows, {}, measures)

    def save_by(self, rows: DataFrame, sort_col: str, **measures: str) -> Checkpoint:
        """Like `save`, but sort within partitions (no shuffle) so that range filters on `sort_col` can skip pages."""
        return self._save(
            rows.sortWithinPartitions(sort_col), _SMALL_PAGE_OPTIONS, measures
        )

    def _save(
        self, rows: DataFrame, options: Mapping[str, str], measures: Mapping[str, str]
    ) -> Checkpoint:
        target = OwnedLocation(self.spark, self.path, "rows")
        metrics = write_measured(
            rows, target.path, rows.columns, options, saved_rows="count(1)", **measures
        )
        saved_df = rows.sparkSession.read.schema(rows.schema).parquet(target.path)
        return Checkpoint(saved_df, metrics.pop("saved_rows"), target.size(), metrics)


_kept: list[ScratchSpace] = []


def save(rows: DataFrame, **measures: str) -> Checkpoint:
    """Checkpoint rows that a returned DataFrame depends on. The files remain until `release_checkpoints` is called."""
    scratch = ScratchSpace(rows.sparkSession)
    _kept.append(scratch)
    return scratch.save(rows, **measures)


def release_checkpoints() -> None:
    """Delete the checkpoints that `save` wrote in this process. Call it after all results have been consumed."""
    while _kept:
        _kept.pop().discard()
