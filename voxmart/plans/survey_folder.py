"""Stage survey files from a file system, atomically per file."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from voxmart.plans.ingest import stage_deliveries
from voxmart.runtime.scratch import ScratchSpace
from voxmart.schema import SURVEY_FIELDS
from voxmart.sources.folders import in_few_tasks, scan_listed_files
from voxmart.sources.surveys import SURVEY_FILE_MAPPING, parse_survey_fields
from voxmart.storage.snapshots import SnapshotWriter
from voxmart.storage.staging import Batch, Staging

_MAPPING = replace(
    SURVEY_FILE_MAPPING,
    metadata={**SURVEY_FILE_MAPPING.metadata, "encoding": "encoding"},
)


def stage_listed_surveys(
    file_listing: DataFrame,
    staging: Staging,
    report_writer: SnapshotWriter,
    token: str | None = None,
    source_dir: str | None = None,
    **options: str,
) -> Batch:
    """Stage the files in a `folders.list_files` result extended with `file_id`, `field_delimiter` and `run_at`.

    Each record's metadata includes the detected `encoding` of its file. See `stage_deliveries`.

    Args:
        source_dir: The directory that was listed using `options`. Passing it avoids a path lookup per file.
    """
    with ScratchSpace(staging.spark) as scratch:
        raw_fields = scan_listed_files(
            scratch.save(in_few_tasks(file_listing)).rows,
            SURVEY_FIELDS,
            source_dir,
            **options,
        )
        return stage_deliveries(
            parse_survey_fields(raw_fields), _MAPPING, staging, report_writer, token
        )
