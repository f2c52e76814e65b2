"""Upsert implemented as a full outer join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

INSERTED = "_inserted"


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    update: Mapping[str, str] | None = None,
    only_if: str = "true",
) -> DataFrame:
    """Merge `source_df`, which must be unique on `key_cols`, into `target_df`. No rows are deleted.

    Matched rows are updated with every column in `source_df`, including nulls, and keep their other columns.
    Inserted rows have null in those other columns and true in the added `INSERTED` column.

    Args:
        update: Per-column SQL expressions over `old` and `new` that override how matched rows are updated, such
            as `{"created_at": "old.created_at"}`.
        only_if: SQL condition over `old` and `new`; a matched row is updated only if it is true.
    """
    source_cols, update = set(source_df.columns), update or {}

    def build_merge_expr(column: str) -> str:
        if column in key_cols:
            return column
        if column not in source_cols:
            return f"old.{column}"
        return f"""CASE WHEN old._present IS NULL THEN new.{column}
                        WHEN new._present AND ({only_if}) THEN {update.get(column, f"new.{column}")}
                        ELSE old.{column} END AS {column}"""

    old_df = target_df.selectExpr("*", "true AS _present").alias("old")
    new_df = source_df.selectExpr("*", "true AS _present").alias("new")
    return old_df.join(new_df, list(key_cols), "full").selectExpr(
        *map(build_merge_expr, target_df.columns), f"old._present IS NULL AS {INSERTED}"
    )
