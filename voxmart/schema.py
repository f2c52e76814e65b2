"""Columns, keys and constraints of every table that the library reads or maintains."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

SCORE = "decimal(5,2)"

# Natural key of a feedback record. External IDs are only unique within their source.
RECORD_KEY = ("source_name", "external_id")

# The latest version of a record is chosen by extraction time, with staging order as the tiebreaker.
VERSION_ORDER = ("extracted_at", "staging_id")


@dataclass(frozen=True)
class Table:
    """A table definition. Parquet does not enforce constraints, so the jobs validate them.

    Attributes:
        columns: Column names and Spark SQL types, in order.
        optional: Nullable columns; all others are required.
        key: Columns that identify a row, used as the merge key in upserts.
        generated_key: Surrogate key column, generated on insert.
        alternate_keys: Additional column sets that must be unique.
        foreign_keys: Maps each foreign key column to the referenced table, where it is a unique key.
        grows: False if the table size is bounded by the calendar and number of sources, regardless of feedback volume.
    """

    name: str
    columns: Mapping[str, str] = field(hash=False)
    optional: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    generated_key: str | None = None
    alternate_keys: tuple[tuple[str, ...], ...] = ()
    foreign_keys: Mapping[str, Table] = field(default_factory=dict, hash=False)
    grows: bool = True

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name not in self.optional)

    @property
    def unique_keys(self) -> tuple[tuple[str, ...], ...]:
        surrogate_key = (self.generated_key,) if self.generated_key else ()
        return tuple(
            key for key in (surrogate_key, self.key, *self.alternate_keys) if key
        )

    def with_optional(self, **columns: str) -> Table:
        """Return a copy of this table definition with additional nullable columns."""
        return replace(
            self,
            columns={**self.columns, **columns},
            optional=(*self.optional, *columns),
        )


# Source tables.

SURVEY_FILES = Table(
    "survey_files",
    dict(
        file_id="bigint",
        run_at="timestamp",
        file_name="string",
        field_delimiter="string",
        content="string",
    ),
    optional=("content",),
    key=("file_id",),
)

SURVEY_FIELDS = (
    "survey_id",
    "participant",
    "comment",
    "score",
    "created_at",
    "area",
    "channel",
)

SURVEY_ROWS = Table(
    "survey_rows", dict(row_id="bigint"), key=("row_id",)
).with_optional(**dict.fromkeys(SURVEY_FIELDS, "string"))

REVIEWS = Table(
    "reviews",
    dict(
        review_id="string",
        author_name="string",
        review_text="string",
        score=SCORE,
        created_at="timestamp",
        product_name="string",
    ),
    key=("review_id",),
)

REVIEW_CHANGES = Table(
    "review_changes",
    dict(change_id="bigint", statement_id="bigint"),
    key=("statement_id", "review_id"),
).with_optional(**REVIEWS.columns)

COMMENT_RESPONSES = Table(
    "comment_responses",
    dict(
        response_id="bigint",
        run_at="timestamp",
        url="string",
        http_status="int",
        body="string",
    ),
    optional=("http_status", "body"),
    key=("response_id",),
)

# Staging table with the full extraction history. delivery_id and record_no trace a row to its file or response.

STAGED_FEEDBACK = Table(
    "staged_feedback",
    dict(
        staging_id="bigint",
        batch_id="string",
        record_id="string",
        source_type="string",
        source_name="string",
        external_id="string",
        author_name="string",
        content="string",
        score=SCORE,
        source_created_at="timestamp",
        extracted_at="timestamp",
        metadata="string",
    ),
    optional=("score",),
    key=("staging_id",),
).with_optional(delivery_id="bigint", record_no="bigint")

# Star schema tables.

DIM_DATE = Table(
    "dim_date",
    dict(
        date_key="bigint",
        full_date="date",
        day_number="smallint",
        month_number="smallint",
        month_name="string",
        quarter_number="smallint",
        year_number="smallint",
        day_of_week_number="smallint",
        day_name="string",
        is_weekend="boolean",
    ),
    key=("date_key",),
    alternate_keys=(("full_date",),),
    grows=False,
)

DIM_SOURCE = Table(
    "dim_source",
    dict(
        source_key="bigint",
        source_name="string",
        source_type="string",
        created_at="timestamp",
    ),
    key=("source_name",),
    generated_key="source_key",
    grows=False,
)

DIM_AUTHOR = Table(
    "dim_author",
    dict(
        author_key="bigint",
        author_name="string",
        created_at="timestamp",
        updated_at="timestamp",
    ),
    key=("author_name",),
    generated_key="author_key",
)

DIM_PRODUCT = Table(
    "dim_product",
    dict(
        product_key="bigint",
        product_name="string",
        created_at="timestamp",
        updated_at="timestamp",
    ),
    key=("product_name",),
    generated_key="product_key",
)

LEGACY_FACT = Table(
    "legacy_fact",
    dict(
        feedback_key="bigint",
        source_name="string",
        external_id="string",
        content="string",
        score=SCORE,
        event_date="date",
        loaded_at="timestamp",
    ),
    optional=("score",),
    key=RECORD_KEY,
    generated_key="feedback_key",
)

DIMENSIONS = dict(
    date_key=DIM_DATE,
    source_key=DIM_SOURCE,
    author_key=DIM_AUTHOR,
    product_key=DIM_PRODUCT,
)

# Maps each dimension key to the natural key column that identifies a member for users and in staged rows.
MEMBER_NAMES = dict(
    zip(
        DIMENSIONS,
        ("full_date", "source_name", "author_name", "product_name"),
        strict=True,
    )
)

# extracted_at and staging_id identify the staging row that a fact came from, so that a late-arriving
# older row cannot overwrite it. They are null in facts written by another loader.
FEEDBACK_FACT = replace(
    LEGACY_FACT, name="feedback_fact", foreign_keys=DIMENSIONS
).with_optional(
    **dict.fromkeys(DIMENSIONS, "bigint"), extracted_at="timestamp", staging_id="bigint"
)

STAR = (*DIMENSIONS.values(), FEEDBACK_FACT)
