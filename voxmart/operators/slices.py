"""Split large ordered groups into slices, so that a window function never sends a whole group to one task.

Cut points are sampled by hash: a group with several sampled rows is considered large and is split at
them. Each boundary row is duplicated at the start of the next slice, so every row can access its predecessor.
Sampling only determines how the work is partitioned; no rows are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.runtime.session import get_shuffle_partitions

MIN_SLICE_ROWS = 2_000

# These limit the number of cut points, and therefore the size of any table with one row per slice.
_CUTS_PER_PARTITION = 32
_MAX_CUTS = 100_000

_LARGE_GROUP_MIN_CUTS = 3


@dataclass(frozen=True)
class SlicedGroups:
    """Grouped rows, with large groups split into slices.

    Attributes:
        rows: The input plus `_slice`, the zero-based slice index within each group; `_cut`, true for groups
            that were split; and `_copy`, true for duplicated boundary rows.
        window: The SQL window specification over a single slice, in sort order.
    """

    rows: DataFrame
    window: str
    any_cut: bool


def slice_groups(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], min_slice_rows: int
) -> SlicedGroups:
    """Slice the groups defined by `key_cols`. The `order_by` SQL expressions must be non-null and jointly unique."""
    # Partitioning the window by `_cut` lets a filter on it be pushed below the shuffle.
    window = f"PARTITION BY {', '.join(reversed(key_cols))}, _slice, _cut ORDER BY {', '.join(order_by)}"
    sort_key_df = df.selectExpr("*", f"struct({', '.join(order_by)}) AS _place")

    cuts_df = _compute_cut_points(sort_key_df, key_cols, min_slice_rows)
    cuts_arrow = cuts_df.toArrow()
    if not cuts_arrow.num_rows:
        return SlicedGroups(
            df.selectExpr("*", "0 AS _slice", "false AS _copy", "false AS _cut"),
            window,
            any_cut=False,
        )

    joined_df = sort_key_df.join(
        F.broadcast(df.sparkSession.createDataFrame(cuts_arrow, cuts_df.schema)),
        list(key_cols),
        "left",
    )
    sliced_df = (
        _assign_slice_index(
            joined_df,
            most_cuts=pc.max(pc.list_value_length(cuts_arrow["_cuts"])).as_py(),
        )
        .selectExpr(
            "*",
            "explode(IF(get(_cuts, _slice) = _place, array(false, true), array(false))) AS _copy",
        )
        .selectExpr(
            *df.columns,
            "_slice + int(_copy) AS _slice",
            "_copy",
            "_cuts IS NOT NULL AS _cut",
        )
    )
    return SlicedGroups(sliced_df, window, any_cut=True)


def _compute_cut_points(
    df: DataFrame, key_cols: Sequence[str], min_slice_rows: int
) -> DataFrame:
    """Return the sorted `_cuts` of each large group. Their count scales with shuffle partitions, not data size."""
    target_cuts = min(
        _CUTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_CUTS
    )
    rows_per_slice = max(min_slice_rows, df.count() // target_cuts + 1)
    return (
        df.filter(
            f"pmod(xxhash64({', '.join(key_cols)}, _place), {rows_per_slice}) = 0"
        )
        .select(*key_cols, "_place")
        .groupBy(*key_cols)
        .agg(F.expr("sort_array(collect_list(_place)) AS _cuts"))
        .filter(f"size(_cuts) >= {_LARGE_GROUP_MIN_CUTS}")
    )


def _assign_slice_index(df: DataFrame, most_cuts: int) -> DataFrame:
    """Add `_slice`, the number of `_cuts` before a row's sort key `_place`, using binary search."""
    df = df.withColumn("_slice", F.lit(0))
    for step in (2**bit for bit in reversed(range(most_cuts.bit_length()))):
        is_past_cut = f"get(_cuts, _slice + {step - 1}) < _place"
        df = df.withColumn(
            "_slice", F.expr(f"IF({is_past_cut}, _slice + {step}, _slice)")
        )
    return df
