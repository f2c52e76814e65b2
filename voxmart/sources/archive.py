"""The three standard sources, backed by tables of archived deliveries so that runs can be replayed."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.dates import as_utc, from_micros
from voxmart.schema import COMMENT_RESPONSES, REVIEWS, SURVEY_FILES, Table
from voxmart.sources.comments import COMMENT_MAPPING, MAX_RECORDS, kept_comments
from voxmart.sources.records import Source
from voxmart.sources.reviews import REVIEW_MAPPING, bind_by_position
from voxmart.sources.surveys import SURVEY_FILE_MAPPING, unpack_files
from voxmart.storage.tables import TableFolder


def run_times(archive: TableFolder) -> list[datetime]:
    """Return the sorted timestamps of all runs with an archived survey file or API response."""
    runs_df = (
        archive.read(SURVEY_FILES)
        .select("run_at")
        .union(archive.read(COMMENT_RESPONSES).select("run_at"))
    )
    return sorted(
        from_micros(micros)
        for (micros,) in runs_df.selectExpr("unix_micros(run_at)").distinct().collect()
    )


def review_source(archive: TableFolder) -> Source:
    """Create a source that performs a full extract of the review table on every run."""
    return Source(REVIEW_MAPPING, lambda _: bind_by_position(archive.read(REVIEWS)))


def archived_sources(archive: TableFolder) -> list[Source]:
    """Create the survey, review and comment sources. Files and responses are filtered by run timestamp."""

    def read_run(table: Table, run_at: datetime) -> DataFrame:
        return archive.read(table).filter(F.col("run_at") == as_utc(run_at))

    return [
        Source(
            SURVEY_FILE_MAPPING,
            partial(read_run, SURVEY_FILES),
            unpack_files,
            most_records="octet_length(content)",
        ),
        review_source(archive),
        Source(
            COMMENT_MAPPING,
            partial(read_run, COMMENT_RESPONSES),
            kept_comments,
            most_records=str(MAX_RECORDS),
        ),
    ]
