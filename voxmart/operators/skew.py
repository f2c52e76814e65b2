"""Detect hot keys and use salting to avoid skewed joins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.runtime.scratch import save
from voxmart.runtime.session import fits_broadcast, get_shuffle_partitions

# A join key is salted once it accounts for this fraction of the rows.
HOT_KEY_THRESHOLD = 0.002

# Salts are hashed to partitions, so it takes several per partition to fill them evenly.
_SALTS_PER_PARTITION = 32

# Sketch counters per candidate value. Keeps the count error below a quarter of the frequency threshold.
_COUNTERS_PER_VALUE = 16
_MERGE_TASKS = 256


def find_frequent_values(values_df: DataFrame, min_fraction: float) -> DataFrame:
    """For each `kind`, find every `value` estimated to account for at least `min_fraction` of its rows.

    Uses a single pass with fixed-size frequent-items sketches, merged in two stages so that no task receives
    the sketch of every input partition. Returns `kind`, its `total`, `value` and `estimate`.
    """
    top_k = math.ceil(1 / min_fraction)
    num_counters = top_k * _COUNTERS_PER_VALUE
    return (
        values_df.selectExpr(
            "kind", "value", f"spark_partition_id() % {_MERGE_TASKS} AS merge_task"
        )
        .groupBy("kind", "merge_task")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
            F.expr("count(1) AS total"),
        )
        .groupBy("kind")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.expr("sum(total) AS total"),
        )
        .selectExpr(
            "kind",
            "total",
            f"inline(approx_top_k_estimate(sketch, {2 * top_k})) AS (value, estimate)",
        )
        .filter(f"estimate >= total * {min_fraction}")
    )


def estimate_hot_keys(rows: DataFrame, key: str) -> dict[int, int]:
    """Map the hash of each hot value of `key`, including null, to a salt count proportional to its frequency.

    Returns at most `2 / HOT_KEY_THRESHOLD` entries, regardless of the row count.
    """
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    hot_df = find_frequent_values(
        rows.selectExpr("'key' AS kind", f"xxhash64({key}) AS value"), HOT_KEY_THRESHOLD
    )
    return dict(
        hot_df.selectExpr("value", f"ceil(estimate / total * {num_salts}) AS salts")
        .filter("salts > 1")
        .collect()
    )


def hot_keys_from_counts(
    counts_df: DataFrame, key: str, count_col: str, total: int | None = None
) -> dict[int, int]:
    """Compute the exact equivalent of `estimate_hot_keys` from per-key row counts, without scanning the rows.

    Args:
        total: The sum of the counts, if already known.
    """
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(counts_df.sparkSession)
    total = total or counts_df.agg(F.sum(count_col)).first()[0] or 1
    # Unlike a fractional threshold, an integer lets Parquet skip pages that contain no hot key.
    min_count = math.ceil(total * HOT_KEY_THRESHOLD)
    hot_df = counts_df.filter(F.col(count_col) >= min_count).withColumn(
        "salts", F.ceil(F.col(count_col) / total * num_salts)
    )
    return dict(hot_df.filter("salts > 1").select(F.xxhash64(key), "salts").collect())


def add_salt(
    rows: DataFrame, key: str, hot_keys: Mapping[int, int], spread_by: Sequence[str]
) -> DataFrame:
    """Add a `_salt` column that distributes each hot key's rows by a hash of the `spread_by` columns."""
    return rows.selectExpr(
        "*",
        f"pmod(hash({', '.join(spread_by)}), {_salt_count_sql(key, hot_keys)}) AS _salt",
    )


def replicate_for_salts(
    table: DataFrame, key: str, hot_keys: Mapping[int, int]
) -> DataFrame:
    """Add a `_salt` column, replicating the few rows with a hot key once per salt value."""
    return table.selectExpr(
        "*", f"explode(sequence(0, {_salt_count_sql(key, hot_keys)} - 1)) AS _salt"
    )


def _salt_count_sql(key: str, hot_keys: Mapping[int, int]) -> str:
    hash_sql = f"xxhash64({key})"
    hashes = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
    counts = ", ".join(map(str, hot_keys.values()))
    return (
        f"IF({hash_sql} IN ({hashes}), map_from_arrays(array({hashes}), array({counts}))[{hash_sql}], 1)"
        if hot_keys
        else "1"
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    hot_keys: Mapping[int, int],
    spread_by: Sequence[str],
) -> DataFrame:
    """Perform a shuffle join, salting rows that have a hot key by their `spread_by` columns."""
    if not hot_keys:
        return rows.join(table, key, how)
    replicated_df = replicate_for_salts(
        table, f"try_cast({key} AS {dict(rows.dtypes)[key]})", hot_keys
    )
    return (
        add_salt(rows, key, hot_keys, spread_by)
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt")
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    table_size: int,
    spread_by: Sequence[str],
    how: str = "inner",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one join of `rows` to the lookup `table` on `key`.

    The table is broadcast if its measured size is within the session's threshold. Otherwise hot keys
    are detected first and salted.

    Args:
        table_size: On-disk size in bytes of the table, or of the table it is projected from.
        spread_by: Columns that distinguish rows with the same key, used to compute the salt.
        how: `inner`, `left`, `left_semi` or `left_anti`.
        skew_of: DataFrame to scan for hot keys, if `rows` is expensive to compute twice.
    """
    if fits_broadcast(rows.sparkSession, table_size):
        return rows.join(F.broadcast(table), key, how)
    return salted_join(
        rows,
        table,
        key,
        how,
        estimate_hot_keys(rows if skew_of is None else skew_of, key),
        spread_by,
    )


def flag_unmatched_keys(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    flag_col: str,
    *,
    table_size: int,
    spread_by: Sequence[str],
    keys_of: DataFrame,
) -> DataFrame:
    """Add a boolean `flag_col` that is true when a row's key is null or missing from `table`.

    If the table is too large to broadcast, the distinct keys in `keys_of` are checked first. The
    unmatched keys are usually few and replace the table in the join, so the rows still need no shuffle.
    """
    known_df = table.selectExpr(key, "true AS _listed")
    if fits_broadcast(rows.sparkSession, table_size):
        joined_df = rows.join(F.broadcast(known_df), key, "left")
        is_unmatched = "_listed IS NULL"
    else:
        # An anti join would be pushed below the distinct and end up shuffling every row.
        unmatched = save(
            keys_of.select(key)
            .distinct()
            .join(known_df, key, "left")
            .filter("_listed IS NULL")
            .select(key)
        )
        unmatched_df = unmatched.rows.selectExpr(key, "true AS _listed")
        joined_df = lookup(
            rows,
            unmatched_df,
            key,
            table_size=unmatched.size,
            spread_by=spread_by,
            how="left",
            skew_of=keys_of,
        )
        is_unmatched = f"{key} IS NULL OR _listed IS NOT NULL"
    return joined_df.selectExpr("* EXCEPT (_listed)", f"{is_unmatched} AS {flag_col}")
