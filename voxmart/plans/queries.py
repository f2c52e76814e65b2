"""Batch jobs that run on a directory of input tables.

Each function takes a SparkSession and the input directory, writes its staging table or warehouse to a new
path under `spark.checkpoint.dir`, and returns the published output. The input tables are never modified.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmart.functions.members import with_metadata_fields
from voxmart.operators.numbering import add_global_row_number
from voxmart.plans.backfill import backfill_surveys
from voxmart.plans.dimensions import StarSchema, count_members, upsert_dimension
from voxmart.plans.etl import catch_up, run_etl
from voxmart.plans.incremental import load_month_by_month
from voxmart.plans.load import LoadResult, load_warehouse, resolve_facts
from voxmart.plans.repair import repair_orphans
from voxmart.plans.review_table import (
    REVIEW_TABLE,
    apply_statements,
    find_rejected_statements,
)
from voxmart.plans.trials import (
    LOAD_TIME,
    NEXT_DAY,
    STAR_SIZES_SCHEMA,
    create_staging,
    create_table_set,
    reporting_refusal,
    create_seeded_warehouse,
)
from voxmart.quality.audit import orphans
from voxmart.reports.star import (
    MISSING_FLAGS,
    denormalize_facts,
    join_facts_to_dimensions,
)
from voxmart.runtime.scratch import ScratchSpace
from voxmart.runtime.session import create_local_df
from voxmart.schema import (
    COMMENT_RESPONSES,
    DIM_AUTHOR,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SOURCE,
    FEEDBACK_FACT,
    LEGACY_FACT,
    RECORD_KEY,
    REVIEW_CHANGES,
    REVIEWS,
    STAGED_FEEDBACK,
    SURVEY_FILES,
    SURVEY_ROWS,
    VERSION_ORDER,
    Table,
)
from voxmart.sources.archive import archived_sources, review_source, run_times
from voxmart.sources.comments import COMMENT_MAPPING, kept_comments
from voxmart.sources.records import Source, SourceMapping, SourceType
from voxmart.sources.surveys import SURVEY_FILE_MAPPING, unpack_files
from voxmart.storage.snapshots import TableSet
from voxmart.storage.tables import TableFolder

DOCUMENTS = Table("documents", dict(doc_id="bigint")).with_optional(
    text="string", lang="string", source="string"
)

DOCUMENT_MAPPING = SourceMapping(
    name="DocumentNotes",
    type=SourceType.CSV,
    external_id="doc_id",
    author_name="coalesce(source, '')",
    content="coalesce(text, '')",
    metadata={"area": "coalesce(lang, '')"},
)

COMPLETE_CHANGES = f"""SELECT {", ".join(REVIEWS.columns)}, change_id FROM {{changes}}
                       WHERE {" AND ".join(f"{column} IS NOT NULL" for column in REVIEWS.columns)}"""

_RECORD_COLUMNS = (
    "source_type",
    *RECORD_KEY,
    "author_name",
    "content",
    "score",
    "source_created_at",
    "extracted_at",
)
_FACT_COLUMNS = ("content", "score", "event_date")
_MEMBER_COLUMNS = ("date_key", "source_type", "author_name", "product_name")
_OUTCOME_SCHEMA = """run_at timestamp, source_name string, is_successful boolean, record_count bigint, error_message string,
              batch_id string, run_records bigint, run_successful boolean"""


def _with_kept_key(df: DataFrame, table: Table, max_existing_key: int) -> DataFrame:
    """Add `kept_key`: the surrogate key of existing rows, or null for new rows, whose keys are always higher."""
    return df.selectExpr(
        "*",
        f"IF({table.generated_key} <= {max_existing_key}, {table.generated_key}, NULL) kept_key",
    )


def etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all ETL runs in order against empty staging and warehouse tables, and return the published facts."""
    inputs = TableFolder(spark, data_dir)
    staging = create_staging(spark)
    warehouse = create_table_set(spark)
    catch_up(archived_sources(inputs), staging, warehouse, run_times(inputs))
    return denormalize_facts(warehouse.current()).select(
        *RECORD_KEY, "feedback_key", *_FACT_COLUMNS, "loaded_at", *_MEMBER_COLUMNS
    )


def custom_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews and a custom source defined only by a mapping, and return the facts."""
    inputs = TableFolder(spark, data_dir)
    warehouse = create_table_set(spark)
    sources = [
        review_source(inputs),
        Source(DOCUMENT_MAPPING, lambda _: inputs.read(DOCUMENTS)),
    ]
    run_etl(sources, create_staging(spark), warehouse, NEXT_DAY)
    facts = denormalize_facts(warehouse.current())
    return facts.select(
        *RECORD_KEY, "source_type", *_FACT_COLUMNS, "author_name", "product_name"
    )


def survey_backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill surveys into a new warehouse, and return each fact with its staged row count."""
    staging = create_staging(spark)
    warehouse = create_table_set(spark)
    quarantine = create_table_set(spark, "quarantine")
    backfill_surveys(
        TableFolder(spark, data_dir).read(SURVEY_ROWS),
        staging,
        warehouse,
        quarantine,
        LOAD_TIME,
    )
    staged_counts = (
        staging.read().groupBy(*RECORD_KEY).agg(F.expr("count(1) AS staged_rows"))
    )
    facts = denormalize_facts(warehouse.current()).join(staged_counts, list(RECORD_KEY))
    return facts.select(
        "external_id", *_FACT_COLUMNS, "author_name", "product_name", "staged_rows"
    )


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the submitted statements to the review table, and return the updated table."""
    inputs = TableFolder(spark, data_dir)
    tables = create_table_set(spark, "reviews").adopt(
        {REVIEW_TABLE: inputs.path(REVIEWS)}
    )
    apply_statements(inputs.read(REVIEW_CHANGES), tables)
    return (
        tables.current()
        .read(REVIEW_TABLE)
        .select(*REVIEWS.columns, "last_statement_id")
    )


def review_statement_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submitted statements that violate review table constraints, with rejection reasons."""
    return find_rejected_statements(TableFolder(spark, data_dir).read(REVIEW_CHANGES))


def _run_dimension_upsert(inputs: TableFolder, dimension: Table) -> DataFrame:
    staged = inputs.read(STAGED_FEEDBACK)
    warehouse = create_seeded_warehouse(inputs, [dimension])
    max_existing_key = warehouse.current().state(dimension).highest_key
    with reporting_refusal(), warehouse.draft() as draft, ScratchSpace(
        inputs.spark
    ) as scratch:
        counts = count_members(staged, [dimension], scratch)
        upsert_dimension(draft, dimension, counts.by_dimension[dimension], LOAD_TIME)
    members = warehouse.current().read(dimension)
    if not dimension.generated_key:
        return members
    surrogate_key, natural_key, *attributes = dimension.columns
    return _with_kept_key(members, dimension, max_existing_key).select(
        natural_key, surrogate_key, "kept_key", *attributes
    )


def dim_date_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed calendar attributes for every staged date, and return the date dimension."""
    return _run_dimension_upsert(TableFolder(spark, data_dir), DIM_DATE)


def dim_source_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged sources and their types, and return the source dimension."""
    return _run_dimension_upsert(TableFolder(spark, data_dir), DIM_SOURCE)


def dim_author_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged authors, and return the author dimension."""
    return _run_dimension_upsert(TableFolder(spark, data_dir), DIM_AUTHOR)


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged products, survey areas and posts, and return the product dimension."""
    return _run_dimension_upsert(TableFolder(spark, data_dir), DIM_PRODUCT)


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each record with its dimension keys, provided all four lookups match."""
    inputs = TableFolder(spark, data_dir)
    return resolve_facts(inputs.read(STAGED_FEEDBACK), inputs).drop(*VERSION_ORDER)


def _load_and_read_facts(inputs: TableFolder, warehouse: TableSet) -> DataFrame:
    max_existing_key = warehouse.current().state(FEEDBACK_FACT).highest_key
    with reporting_refusal():
        load_warehouse(inputs.read(STAGED_FEEDBACK), warehouse, LOAD_TIME)
    facts = _with_kept_key(
        denormalize_facts(warehouse.current()), FEEDBACK_FACT, max_existing_key
    )
    return facts.select(
        *RECORD_KEY,
        "feedback_key",
        "kept_key",
        *_FACT_COLUMNS,
        "loaded_at",
        *_MEMBER_COLUMNS,
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging history into the existing warehouse, and return the published facts."""
    inputs = TableFolder(spark, data_dir)
    return _load_and_read_facts(inputs, create_seeded_warehouse(inputs))


def legacy_fact_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse that has only the legacy seven-column fact table, and return the published facts."""
    inputs = TableFolder(spark, data_dir)
    return _load_and_read_facts(
        inputs, create_table_set(spark).adopt({FEEDBACK_FACT: inputs.path(LEGACY_FACT)})
    )


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from staging, and return the row counts of the five tables and the duration."""
    warehouse = create_table_set(spark)
    start_time = time.monotonic()
    with reporting_refusal():
        load_warehouse(
            TableFolder(spark, data_dir).read(STAGED_FEEDBACK), warehouse, LOAD_TIME
        )
    result = LoadResult.of(warehouse.current(), start_time)
    return create_local_df(
        spark,
        [(*result.row_counts.values(), result.duration_ms)],
        f"{STAR_SIZES_SCHEMA}, duration_ms bigint",
    )


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse through monthly incremental loads, and return the final facts."""
    warehouse = create_table_set(spark)
    with reporting_refusal():
        load_month_by_month(
            TableFolder(spark, data_dir).read(STAGED_FEEDBACK), warehouse
        )
    return denormalize_facts(warehouse.current()).select(
        *RECORD_KEY,
        "feedback_key",
        *_FACT_COLUMNS,
        "author_name",
        "product_name",
        "loaded_at",
        "author_created_at",
    )


def custom_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the existing warehouse with the response channel as a fifth dimension, and return the facts."""
    inputs = TableFolder(spark, data_dir)
    star = StarSchema(("channel",))
    warehouse = create_seeded_warehouse(inputs)
    max_existing_key = warehouse.current().state(FEEDBACK_FACT).highest_key
    with reporting_refusal():
        load_warehouse(
            inputs.read(STAGED_FEEDBACK),
            warehouse,
            LOAD_TIME,
            new_dimensions=star.metadata_keys,
        )
    snapshot = warehouse.current()
    dimension_columns = dict(product_key=["product_name"], channel_key=["channel_name"])
    facts = join_facts_to_dimensions(
        snapshot, [*RECORD_KEY, "score"], "left", star.fact, **dimension_columns
    )
    channel_count_sql = (
        f"{snapshot.state(star.dimensions['channel_key']).rows}L AS channel_rows"
    )
    return _with_kept_key(facts, FEEDBACK_FACT, max_existing_key).selectExpr(
        *RECORD_KEY,
        "kept_key",
        "score",
        "product_name",
        "channel_key",
        "channel_name",
        channel_count_sql,
    )


def orphan_fact_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair null and dangling foreign keys, and return every fact with its pre-repair count of invalid keys."""
    inputs = TableFolder(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    with reporting_refusal():
        repair_orphans(warehouse, LOAD_TIME)
    dimension_columns = dict(author_key=["author_name"], product_key=["product_name"])
    facts = join_facts_to_dimensions(
        warehouse.current(), ["date_key", "source_key"], "left", **dimension_columns
    )
    broken_key_count_sql = f"coalesce({' + '.join(f'int({flag})' for flag in MISSING_FLAGS.values())}, 0) AS broken_keys"
    return facts.join(orphans(inputs), "feedback_key", "left").selectExpr(
        "feedback_key",
        "date_key",
        "source_key",
        "author_name",
        "product_name",
        broken_key_count_sql,
    )
