"""Migrate from an existing installation, preserving its history and surrogate keys."""

from __future__ import annotations

import logging

from voxmart.schema import STAGED_FEEDBACK, STAR, Table
from voxmart.storage.snapshots import TableSet
from voxmart.storage.staging import Staging
from voxmart.storage.tables import TableFolder

log = logging.getLogger(__name__)


def migrate_from_export(
    export: TableFolder, staging: Staging, warehouse: TableSet
) -> list[Table]:
    """Initialize a new staging table and warehouse from the tables present in an export folder.

    Staging data is copied. The warehouse tables are read in place until the first load has
    rewritten them; that load also adds missing tables and columns, and checks all constraints.

    Returns the tables that were found.

    Raises:
        FileExistsError: The staging table or the warehouse already exists.
    """
    for root in (staging.root, warehouse.root):
        if root.exists():
            raise FileExistsError(f"{root.path} already exists")
    exported_tables = [table for table in (STAGED_FEEDBACK, *STAR) if export.has(table)]
    log.info(
        "tables in %s: %s",
        export.folder,
        ", ".join(table.name for table in exported_tables) or "none",
    )
    if STAGED_FEEDBACK in exported_tables:
        staging.create_from(export.read(STAGED_FEEDBACK))
    if table_paths := {
        table: export.path(table) for table in STAR if table in exported_tables
    }:
        warehouse.adopt(table_paths)
    return exported_tables
