"""Derive dimensions from staged rows, including superseded ones. Members are never deleted."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.errors import ConstraintViolation
from voxmart.functions.dates import as_utc, build_date_dimension, utc_date
from voxmart.functions.members import (
    UNSPECIFIED,
    conform_author_name,
    with_metadata_fields,
    with_product,
)
from voxmart.runtime.scratch import ScratchSpace
from voxmart.schema import (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SOURCE,
    DIMENSIONS,
    FEEDBACK_FACT,
    RECORD_KEY,
    STAGED_FEEDBACK,
    VERSION_ORDER,
    Table,
)
from voxmart.storage.snapshots import SnapshotWriter, Snapshot

_ADDED_DIMENSIONS = "metadata_dimensions"
_SOURCE_TYPES = "source_types"


def metadata_dimension(key: str) -> Table:
    """Define an additional dimension table whose members are the values of a metadata key."""
    is_reserved = (
        key.lower() in STAGED_FEEDBACK.columns
        or f"{key.lower()}_key" in FEEDBACK_FACT.columns
    )
    if is_reserved or not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", key):
        raise ValueError(f"{key!r} cannot name a dimension")
    columns = {
        f"{key}_key": "bigint",
        f"{key}_name": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    }
    return Table(
        f"dim_{key}", columns, key=(f"{key}_name",), generated_key=f"{key}_key"
    )


def member_name(dimension: Table) -> str:
    """Return the natural key column that identifies a dimension's members in staged rows."""
    return "full_date" if dimension == DIM_DATE else dimension.key[0]


@dataclass(frozen=True)
class StarSchema:
    """A star schema with the four standard dimensions, plus one for each of the `metadata_keys`."""

    metadata_keys: tuple[str, ...] = ()

    @classmethod
    def of(cls, snapshot: Snapshot) -> StarSchema:
        return cls(tuple(snapshot.progress.get(_ADDED_DIMENSIONS, ())))

    @property
    def dimensions(self) -> dict[str, Table]:
        """The dimension tables, keyed by their foreign key column in the fact table."""
        return DIMENSIONS | {
            table.generated_key: table
            for table in map(metadata_dimension, self.metadata_keys)
        }

    @property
    def fact(self) -> Table:
        extra_key_cols = {
            key: "bigint" for key in self.dimensions if key not in DIMENSIONS
        }
        return replace(FEEDBACK_FACT, foreign_keys=self.dimensions).with_optional(
            **extra_key_cols
        )

    @property
    def tables(self) -> tuple[Table, ...]:
        return (*self.dimensions.values(), self.fact)


def add_dimensions(draft: SnapshotWriter, metadata_keys: Sequence[str]) -> None:
    """Add dimensions to the star schema. The list is published with the tables, so later loads maintain them."""
    draft.progress[_ADDED_DIMENSIONS] = list(
        dict.fromkeys([*StarSchema.of(draft).metadata_keys, *metadata_keys])
    )


def with_member_names(staged: DataFrame, dimensions: Sequence[Table]) -> DataFrame:
    """Add each dimension's `member_name` column to staged rows. Already conformed rows are returned unchanged."""
    if "metadata" not in staged.columns and set(
        map(member_name, [DIM_DATE, *dimensions])
    ) <= set(staged.columns):
        return staged
    df = staged.withColumns(
        {
            "author_name": conform_author_name(),
            "full_date": utc_date("source_created_at"),
        }
    )
    for dimension in dimensions:
        if dimension == DIM_PRODUCT:
            df = with_product(df)
        elif dimension not in DIMENSIONS.values():
            key = dimension.name.removeprefix("dim_")
            name_expr = F.coalesce(key, F.lit(UNSPECIFIED))
            df = (
                with_metadata_fields(df, key, trimmed=True)
                .withColumn(member_name(dimension), name_expr)
                .drop(key)
            )
    return df


def conform_staged_rows(staged: DataFrame, star: StarSchema) -> DataFrame:
    """Select only the columns needed to load `star`, replacing raw values with conformed member names."""
    dimensions = list(star.dimensions.values())
    columns = [
        *RECORD_KEY,
        *VERSION_ORDER,
        "source_type",
        "content",
        "score",
        *map(member_name, dimensions),
    ]
    return with_member_names(staged, dimensions).select(*dict.fromkeys(columns))


@dataclass(frozen=True)
class MemberCounts:
    """Row counts (`mentions`) per dimension member. Each dimension's counts sum to `staged_rows`."""

    by_dimension: Mapping[Table, DataFrame]
    staged_rows: int


def count_members(
    staged: DataFrame, dimensions: Sequence[Table], scratch: ScratchSpace
) -> MemberCounts:
    """Count rows per member for all dimensions in one scan, and save each dimension's counts for separate reads."""
    group_cols = {dimension: [member_name(dimension)] for dimension in dimensions}
    if DIM_SOURCE in group_cols:
        group_cols[DIM_SOURCE].append("source_type")
    grouped = with_member_names(staged, dimensions).groupingSets(
        list(group_cols.values()), *sum(group_cols.values(), [])
    )
    cases = " ".join(
        f"WHEN grouping({cols[0]}) = 0 THEN {index}"
        for index, cols in enumerate(group_cols.values())
    )
    counts_df = grouped.agg(
        F.count("*").alias("mentions"), F.expr(f"CASE {cases} END AS dimension_no")
    )
    saved = scratch.save_by(
        counts_df, "dimension_no", staged_rows="sum(IF(dimension_no = 0, mentions, 0))"
    )
    by_dimension = {
        dimension: saved.rows.filter(f"dimension_no = {index}").select(
            *cols, "mentions"
        )
        for index, (dimension, cols) in enumerate(group_cols.items())
    }
    return MemberCounts(by_dimension, saved.measures["staged_rows"] or 0)


def upsert_dimension(
    draft: SnapshotWriter, dimension: Table, members: DataFrame, loaded_at: datetime
) -> None:
    """Upsert a dimension's members. Existing members keep their surrogate key and `created_at`.

    Raises:
        ConstraintViolation: A source is staged with conflicting types.
    """
    if dimension == DIM_SOURCE:
        _validate_source_types(draft, members)
    load_time = F.lit(as_utc(loaded_at))
    audit_cols = {
        column: load_time
        for column in ("created_at", "updated_at")
        if column in dimension.columns
    }
    dimension_df = (
        build_date_dimension(members)
        if dimension == DIM_DATE
        else members.withColumns(audit_cols)
    )
    draft.upsert(dimension, dimension_df, update={"created_at": "old.created_at"})


def _validate_source_types(draft: SnapshotWriter, sources_df: DataFrame) -> None:
    """Check that each source has one type. Increments are also checked against earlier loads, to match a full load."""
    types = dict(draft.progress.get(_SOURCE_TYPES, {})) if draft.incremental else {}
    for name, source_type in sources_df.select("source_name", "source_type").collect():
        if types.setdefault(name, source_type) != source_type:
            raise ConstraintViolation(
                f"source {name!r} is staged with 2 types: {types[name]} and {source_type}"
            )
    draft.progress[_SOURCE_TYPES] = types
