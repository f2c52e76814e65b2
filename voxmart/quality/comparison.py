"""Compare warehouse snapshots and reconcile sources with their extracted data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.dates import as_utc
from voxmart.functions.members import with_dimension_attributes, with_metadata_fields
from voxmart.operators.latest import get_latest_records
from voxmart.quality.audit import stored_members
from voxmart.reports.star import join_facts_to_dimensions
from voxmart.schema import DIMENSIONS, MEMBER_NAMES, RECORD_KEY, STAR, Table
from voxmart.storage.tables import TableReader

_REFRESH_TIME_COLUMNS = ("updated_at", "loaded_at")


def _any_column_differs_sql(columns: Sequence[str]) -> str:
    return (
        " OR ".join(f"NOT old.{column} <=> new.{column}" for column in columns)
        or "false"
    )


def _full_outer_join(
    old: DataFrame, new: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Full outer join the inputs, aliased as `old` and `new`; `present` is null on the side with no match."""
    old, new = (df.selectExpr("*", "true AS present") for df in (old, new))
    return old.alias("old").join(new.alias("new"), list(join_keys), "full")


def compare_warehouses(
    before: TableReader, after: TableReader, refreshed_at: datetime | None = None
) -> DataFrame:
    """Join two warehouse snapshots on surrogate key, and count the changes per table.

    `rows_altered` counts rows with changes other than the refresh timestamp, and `keys_moved` counts
    surrogate keys that now map to a different natural key. `rows_refreshed` counts rows whose refresh
    timestamp changed or, if `refreshed_at` is given, equals that value.
    """

    def compare_table(table: Table) -> DataFrame:
        surrogate_key, *natural_keys = table.unique_keys
        refresh_columns = [
            column for column in table.columns if column in _REFRESH_TIME_COLUMNS
        ]
        value_columns = [
            column
            for column in table.columns
            if column not in (*surrogate_key, *refresh_columns)
        ]
        is_matched_sql = "old.present AND new.present"
        is_refreshed_sql = (
            f"{is_matched_sql} AND ({_any_column_differs_sql(refresh_columns)})"
        )
        if refresh_columns and refreshed_at:
            is_refreshed_sql = f"new.{refresh_columns[0]} = TIMESTAMP '{as_utc(refreshed_at).isoformat()}'"
        return _full_outer_join(
            before.read(table), after.read(table), surrogate_key
        ).selectExpr(
            f"'{table.name}' AS table_name",
            "count(old.present) AS rows_before",
            "count(new.present) AS rows_after",
            "count_if(old.present IS NULL) AS rows_added",
            "count_if(new.present IS NULL) AS rows_removed",
            f"count_if({is_matched_sql} AND ({_any_column_differs_sql(value_columns)})) AS rows_altered",
            f"count_if({is_matched_sql} AND ({_any_column_differs_sql(natural_keys[0])})) AS keys_moved",
            f"count_if({is_refreshed_sql}) AS rows_refreshed",
        )

    return reduce(DataFrame.union, map(compare_table, STAR))


def preview_load(staged: DataFrame, warehouse: TableReader) -> DataFrame:
    """Dry-run a load and return the action it would take for each record.

    `action` is insert, update, refresh (restaged with no changes) or untouched, and
    `changed_fields` lists the fields an update would change.
    """
    compared_columns = ("author_name", "content", "event_date", "product_name", "score")
    # Content is only compared for equality, so shuffle its hash instead of the full text.
    content_hash_sql = "unhex(sha2(content, 256)) AS content"
    existing_facts = join_facts_to_dimensions(
        warehouse,
        [*RECORD_KEY, content_hash_sql, "event_date", "score"],
        "left",
        author_key=["author_name"],
        product_key=["product_name"],
    )
    changed_fields_sql = ", ".join(
        f"IF({_any_column_differs_sql([column])}, '{column.removesuffix('_name')}', NULL)"
        for column in compared_columns
    )
    return (
        _full_outer_join(
            existing_facts,
            with_dimension_attributes(
                get_latest_records(
                    staged.selectExpr("* EXCEPT (content)", content_hash_sql)
                )
            ),
            RECORD_KEY,
        )
        .withColumn(
            "changed_fields",
            F.expr(
                f"IF(old.present AND new.present, concat_ws(',', {changed_fields_sql}), '')"
            ),
        )
        .selectExpr(
            *RECORD_KEY,
            """CASE WHEN old.present IS NULL THEN 'insert'
                    WHEN new.present IS NULL THEN 'untouched'
                    WHEN changed_fields = '' THEN 'refresh'
                    ELSE 'update' END AS action""",
            "changed_fields",
        )
    )


def member_coverage(staged: DataFrame, warehouse: TableReader) -> DataFrame:
    """Return every date, source, author and product referenced in staging, with its row count.

    `member_key` is the member's existing surrogate key, or null if the next load will insert it.
    """
    stack_args = ", ".join(
        f"'{dimension.name}', string({MEMBER_NAMES[key]})"
        for key, dimension in DIMENSIONS.items()
    )
    return (
        with_dimension_attributes(staged)
        .withColumnRenamed("event_date", "full_date")
        .selectExpr(
            f"stack({len(DIMENSIONS)}, {stack_args}) AS (table_name, member_name)"
        )
        .groupBy("table_name", "member_name")
        .agg(F.expr("count(1) AS staging_rows"))
        .join(stored_members(warehouse), ["table_name", "member_name"], "left")
    )


def reconcile_reviews(
    reviews: DataFrame, staged: DataFrame, source_name: str
) -> DataFrame:
    """Return reviews that were inserted, updated or deleted in the source since it was last staged."""
    latest_staged = with_metadata_fields(
        get_latest_records(
            staged.filter(F.col("source_name") == source_name), ["external_id"]
        ),
        "product",
    )
    staged_reviews = latest_staged.withColumnsRenamed(
        dict(
            external_id="review_id",
            content="review_text",
            source_created_at="created_at",
            product="product_name",
        )
    )
    is_edited_sql = _any_column_differs_sql(
        ["author_name", "review_text", "score", "created_at", "product_name"]
    )
    return (
        _full_outer_join(staged_reviews, reviews, ["review_id"])
        .selectExpr(
            "review_id",
            f"""CASE WHEN old.present IS NULL THEN 'not_staged'
                     WHEN new.present IS NULL THEN 'deleted_at_source'
                     WHEN {is_edited_sql} THEN 'edited' END AS status""",
            "old.extracted_at AS last_extracted_at",
        )
        .filter("status IS NOT NULL")
    )
