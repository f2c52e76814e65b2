"""Helpers that create isolated output tables, so jobs never modify their input tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from voxmart.errors import ConstraintViolation
from voxmart.runtime.scratch import new_folder
from voxmart.schema import STAR, Table
from voxmart.storage.snapshots import TableSet
from voxmart.storage.staging import Staging
from voxmart.storage.tables import TableFolder

log = logging.getLogger(__name__)

# Fixed timestamps keep results deterministic when the input tables do not supply one.
LOAD_TIME = datetime(2026, 8, 1, tzinfo=UTC)
NEXT_DAY = datetime(2026, 8, 2, tzinfo=UTC)

# Output schema for the row counts of the tables in `STAR`, in the same order.
STAR_SIZES_SCHEMA = "date_rows bigint, source_rows bigint, author_rows bigint, product_rows bigint, fact_rows bigint"


def create_staging(spark: SparkSession, history_path: str | None = None) -> Staging:
    """Create a staging table in the shared directory, optionally seeded from the Parquet table at `history_path`."""
    return Staging(spark, new_folder(spark, "staging"), history_path)


def create_table_set(spark: SparkSession, label: str = "warehouse") -> TableSet:
    """Create an empty table set in the shared directory."""
    return TableSet(spark, new_folder(spark, label))


def create_seeded_warehouse(
    inputs: TableFolder, tables: Sequence[Table] = STAR
) -> TableSet:
    """Create a warehouse seeded with the given tables from the input directory."""
    return create_table_set(inputs.spark).adopt(
        {table: inputs.path(table) for table in tables}
    )


@contextmanager
def reporting_refusal() -> Iterator[None]:
    """Log and suppress `ConstraintViolation`: a rejected load is a valid outcome that leaves the tables unchanged."""
    try:
        yield
    except ConstraintViolation as violation:
        log.error("the load was refused: %s", violation)
