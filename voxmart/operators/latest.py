"""Deduplicate records to the latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voxmart.schema import RECORD_KEY, VERSION_ORDER


def get_latest_records(
    df: DataFrame,
    key: Sequence[str] = RECORD_KEY,
    order_by: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the last row per key in `order_by` order; by default, each staged record's latest extraction.

    Spark applies the one-row limit before and after the shuffle (`WindowGroupLimit`), so even
    a hot key shuffles only one row per input partition.
    """
    descending_sql = ", ".join(f"{column} DESC" for column in order_by)
    # The last key column is the most selective, so sorting on it first saves comparisons.
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(reversed(key))} ORDER BY {descending_sql}) AS _rank"
    return df.selectExpr("*", rank_sql).filter("_rank = 1").drop("_rank")
