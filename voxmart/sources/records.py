"""The common record schema and source column mappings. A new source only needs to supply a mapping."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmart.functions.dates import as_utc
from voxmart.functions.parsing import parse_iso_timestamp
from voxmart.operators.constraints import first_null_column_sql
from voxmart.operators.numbering import range_partition_and_sort
from voxmart.schema import SCORE
from voxmart.storage.staging import IDS_PER_BATCH, POSITION

REQUIRED_FIELDS = ("external_id", "author_name", "content", "source_created_at")

# Staging sort order: by file or response and position within it, falling back to creation time.
SOURCE_ORDER = ("delivery_id", "record_no", "source_created_at", "external_id")

# Excludes the placeholder row that a file or response with no records yields for status reporting.
IS_RECORD = "(delivery_id IS NULL OR record_no IS NOT NULL)"

# Aggregate expression for the first error in source order.
FIRST_ERROR = (
    "min(IF(fault IS NULL, NULL, struct(delivery_id, record_no, fault))).fault"
)


class SourceType(StrEnum):
    """Source types, as stored in staging and the source dimension."""

    CSV = "Csv"
    DATABASE = "RelationalDatabase"
    API = "RestApi"


@dataclass(frozen=True)
class SourceMapping:
    """A source's name and type, and the SQL expressions that map its rows to the common record schema.

    Attributes:
        created_at: When the feedback was written. Defaults to the extraction time.
            Dates, ISO 8601 strings and timestamps without a time zone are interpreted as UTC.
        metadata: Expressions by metadata key; `product`, `area` and `postId` identify the product.
        delivery_id: ID of the file or response containing the row, if applicable.
        record_no: The row's 1-based position in its delivery, or its position in its export. For
            duplicate IDs, the last record takes precedence.
        fault: Error message if the row cannot be staged, otherwise null.
    """

    name: str
    type: str
    external_id: str
    author_name: str
    content: str
    score: str = "NULL"
    created_at: str | None = None
    metadata: Mapping[str, str] = field(default_factory=dict)
    delivery_id: str = "NULL"
    record_no: str = "NULL"
    fault: str = "NULL"


@dataclass(frozen=True)
class Source:
    """A source mapping and the reader that supplies its rows.

    Attributes:
        read: Returns the rows for a given run timestamp. Sorting scans them twice, so a
            reader of a live system should materialize its result with `save`.
        unpack: Required if `read` returns whole files or responses. Explodes each into records,
            preserving order and without a shuffle.
        most_records: SQL expression for an upper bound on the record count per file or response.
            Allows records to be staged from their existing partitions without a sort.
    """

    mapping: SourceMapping
    read: Callable[[datetime], DataFrame]
    unpack: Callable[[DataFrame], DataFrame] | None = None
    most_records: str | None = None

    def records(self, run_at: datetime) -> DataFrame:
        """Return the run's common records, either with a `POSITION` column giving source order or sorted in that order."""
        source_df = self.read(run_at)
        delivery_id_sql = self.mapping.delivery_id
        if self.unpack is None:
            return range_partition_and_sort(
                to_records(source_df, self.mapping, run_at), SOURCE_ORDER
            )
        if position_sql := self._position(source_df):
            return to_records(self.unpack(source_df), self.mapping, run_at).withColumn(
                POSITION, F.expr(position_sql)
            )
        # Sort deliveries before unpacking so that they are parsed only once.
        return to_records(
            self.unpack(range_partition_and_sort(source_df, [delivery_id_sql])),
            self.mapping,
            run_at,
        )

    def _position(self, deliveries: DataFrame) -> str | None:
        """Build SQL assigning each delivery a disjoint position range, or return None if the ranges may not fit a batch."""
        if self.most_records is None:
            return None
        id_sql = self.mapping.delivery_id
        bounds_df = deliveries.selectExpr(
            f"min(bigint({id_sql}))",
            f"max(bigint({id_sql}))",
            f"max({self.most_records})",
        )
        min_id, max_id, stride = (bound or 0 for bound in bounds_df.collect()[0])
        if (max_id - min_id + 1) * stride > IDS_PER_BATCH:
            return None
        return f"(delivery_id - {min_id}L) * {stride}L + record_no - 1"


def to_records(
    df: DataFrame, mapping: SourceMapping, run_at: datetime | None = None
) -> DataFrame:
    """Map source rows to the common record schema and validate them, reporting errors in `fault`.

    Args:
        run_at: The extraction time. Defaults to each row's `run_at` column.
    """
    extracted_at_sql = (
        f"TIMESTAMP '{as_utc(run_at).isoformat()}'" if run_at else "run_at"
    )
    map_args = [
        arg
        for key, sql in mapping.metadata.items()
        for arg in (F.lit(key), F.expr(f"string({sql})"))
    ]
    metadata = F.to_json(F.create_map(*map_args)) if map_args else F.lit("{}")
    mapped_df = df.withColumn("_metadata_json", metadata).selectExpr(
        f"string({mapping.external_id}) AS external_id",
        f"string({mapping.author_name}) AS author_name",
        f"string({mapping.content}) AS content",
        f"({mapping.score}) AS given_score",
        f"try_cast({mapping.score} AS {SCORE}) AS score",
        f"({mapping.created_at or extracted_at_sql}) AS source_created_at",
        f"{extracted_at_sql} AS extracted_at",
        "_metadata_json AS metadata",
        f"bigint({mapping.delivery_id}) AS delivery_id",
        f"bigint({mapping.record_no}) AS record_no",
        f"string({mapping.fault}) AS fault",
    )
    error_sql = f"""CASE WHEN fault IS NOT NULL OR NOT {IS_RECORD} THEN fault
                     WHEN score IS NULL AND given_score IS NOT NULL THEN 'score is not a {SCORE}'
                     ELSE {first_null_column_sql(REQUIRED_FIELDS)} || ' is missing or unreadable' END"""
    records_df = mapped_df.withColumns(
        {
            "source_type": F.lit(str(mapping.type)),
            "source_name": F.lit(mapping.name),
            "source_created_at": to_utc_timestamp(mapped_df, "source_created_at"),
        }
    )
    return records_df.selectExpr(
        "* EXCEPT (given_score, fault)", f"{error_sql} AS fault"
    )


def to_utc_timestamp(df: DataFrame, column: str) -> Column:
    """Convert a date, timestamp or string column to a timestamp, independent of the session time zone."""
    dtype = dict(df.dtypes)[column]
    if dtype == "string":
        return parse_iso_timestamp(column)
    if dtype in ("date", "timestamp_ntz"):
        return F.expr(
            f"try_cast(string(CAST({column} AS timestamp_ntz)) || 'Z' AS timestamp)"
        )
    return F.expr(f"try_cast({column} AS timestamp)")
