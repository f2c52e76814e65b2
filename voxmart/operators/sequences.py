"""Window operations on adjacent rows in ordered groups of any size.

Each function returns the same result as a window over the whole group, but operates on `slices`
and carries running totals between them in a small table with one row per slice.

`order_by` is a list of SQL expressions that must be non-null and jointly unique within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxmart.operators.slices import MIN_SLICE_ROWS, slice_groups
from voxmart.runtime.session import get_shuffle_partitions


def mark_changes(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    compare_columns: Sequence[str],
    min_slice_rows: int = MIN_SLICE_ROWS,
    keep_slices: bool = False,
) -> DataFrame:
    """Add `changed`: whether `compare_columns` differ from the previous row, or null for a group's first row.

    The comparison is null-safe: two nulls are equal.

    Args:
        keep_slices: Also return `_slice` and `_cut`; see `SlicedGroups`. A window on them and `key` needs no shuffle.
    """
    slices = slice_groups(df, key, order_by, min_slice_rows)
    slice_key = [*key, "_slice"] if slices.any_cut else key
    # Fix the partition count: Spark otherwise coalesces by byte size, so tasks buffer more rows when rows are narrow.
    repartitioned = slices.rows.repartition(
        get_shuffle_partitions(df.sparkSession), *slice_key
    )
    return (
        repartitioned.selectExpr(
            "*", f"{_differs_from_previous(compare_columns, slices.window)} AS changed"
        )
        .filter("NOT _copy")
        .select(*df.columns, "changed", *(["_slice", "_cut"] if keep_slices else []))
    )


def add_group_row_number(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    column: str,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add `column` with the 1-based row number within each group."""
    slices = slice_groups(df, key, order_by, min_slice_rows)
    original_rows = slices.rows.filter("NOT _copy")
    numbered = original_rows.selectExpr(
        "*", f"bigint(row_number() OVER ({slices.window})) AS {column}"
    )
    if slices.any_cut:
        preceding_window = (
            Window.partitionBy(*key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_sizes = original_rows.filter("_cut").groupBy(*key, "_slice").count()
        offsets = slice_sizes.select(
            *key, "_slice", F.sum("count").over(preceding_window).alias("_rows_before")
        )
        numbered = numbered.join(
            F.broadcast(offsets), [*key, "_slice"], "left"
        ).withColumn(column, F.expr(f"{column} + coalesce(_rows_before, 0)"))
    return numbered.select(*df.columns, column)


def collapse_runs(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    compare_columns: Sequence[str],
    next_of: Sequence[str] = (),
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Keep the first row of each run of consecutive rows with equal `compare_columns` (gaps and islands).

    Adds `run_no`, 1-based within the group, and `run_length`. For each column in `next_of`, also
    adds `next_<column>` with its value in the first row of the next run.
    """
    slices = slice_groups(df, key, order_by, min_slice_rows)
    window = slices.window
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    # `_left` counts the rows remaining in the slice, so a run's length is its `_left` minus the next run's.
    flagged = slices.rows.selectExpr(
        "*",
        f"coalesce({_differs_from_previous(compare_columns, window)}, true) AS _starts",
        f"count(1) OVER ({unbounded_window}) - row_number() OVER ({window}) + 1 AS _left",
    ).filter("NOT _copy")
    run_start_sql = f"struct({', '.join(['_left', *next_of])})"
    runs = (
        flagged.filter("_starts")
        .selectExpr(
            "*",
            f"bigint(row_number() OVER ({window})) AS run_no",
            f"lead({run_start_sql}) OVER ({window}) AS _next",
        )
        .selectExpr("*", "_left - coalesce(_next._left, 0) AS run_length")
    )
    if slices.any_cut:
        runs = runs.join(
            F.broadcast(_compute_run_carryover(flagged, key, run_start_sql)),
            [*key, "_slice"],
            "left",
        ).withColumns(
            {
                "run_no": F.expr("run_no + coalesce(_runs_before, 0)"),
                "run_length": F.expr(
                    "run_length + IF(_next IS NULL, coalesce(_overhang, 0), 0)"
                ),
                "_next": F.expr("coalesce(_next, _later_start)"),
            }
        )
    return runs.selectExpr(
        *df.columns,
        "run_no",
        "run_length",
        *(f"_next.{c} AS next_{c}" for c in next_of),
    )


def _differs_from_previous(compare_columns: Sequence[str], window: str) -> str:
    """Build SQL that tests whether a row differs from the previous row, returning null for the first row."""
    # Lag each column separately: lagging a struct would shuffle a second copy of the columns.
    all_equal_sql = " AND ".join(
        f"lag({column}) OVER ({window}) <=> {column}" for column in compare_columns
    )
    return f"IF(lag(_slice) OVER ({window}) IS NULL, NULL, NOT ({all_equal_sql}))"


def _compute_run_carryover(
    flagged: DataFrame, key: Sequence[str], run_start_sql: str
) -> DataFrame:
    """Compute the per-slice state needed to merge runs across the slice boundaries of a split group.

    `_runs_before` counts the runs that start in preceding slices. The slice's last run extends
    `_overhang` rows into the following slices, until the next run begins at row `_later_start`.
    """
    partition_clause = f"PARTITION BY {', '.join(key)}"
    preceding_window = f"{partition_clause} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    following_window = f"{partition_clause} ORDER BY _slice DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        flagged.filter("_cut")
        .groupBy(*key, "_slice")
        .agg(
            F.expr("count(1) AS _rows"),
            F.expr("count_if(_starts) AS _runs"),
            F.expr(f"max(IF(_starts, {run_start_sql}, NULL)) AS _first_start"),
        )
        .selectExpr(
            "*", f"coalesce(sum(_rows) OVER ({following_window}), 0) AS _rows_after"
        )
        .selectExpr(
            *key,
            "_slice",
            f"sum(_runs) OVER ({preceding_window}) AS _runs_before",
            f"_rows_after - coalesce(max(_rows_after + _first_start._left) OVER ({following_window}), 0) AS _overhang",
            f"last(_first_start, true) OVER ({following_window}) AS _later_start",
        )
    )
