"""Validate not-null, unique key and foreign key constraints using aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.errors import ConstraintViolation
from voxmart.schema import Table

_UniqueKey = tuple[Table, tuple[str, ...]]


def first_null_column_sql(columns: Sequence[str]) -> str:
    """Build SQL that returns the name of the first null column in a row, or null if there is none."""
    cases = " ".join(f"WHEN {column} IS NULL THEN '{column}'" for column in columns)
    return f"CASE {cases} END"


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name`, `row_count` and `null_count` for each column, using a single scan."""
    counts = df.selectExpr(
        "count(1) AS row_count",
        *(f"count(1) - count({name}) AS {name}" for name in columns),
    )
    return counts.unpivot(
        "row_count", list(columns), "column_name", "null_count"
    ).select("column_name", "row_count", "null_count")


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate values of `key` with their `duplicate_count`."""
    return (
        df.groupBy(*key)
        .agg(F.expr("count(1) AS duplicate_count"))
        .filter("duplicate_count > 1")
    )


def key_report(
    tables: Mapping[Table, DataFrame], foreign_keys: bool = True
) -> DataFrame:
    """Check every unique key of these tables, and the foreign keys among them, in one aggregation.

    Each table is scanned once. Each value is counted as a unique key (`owners`) and as a foreign key
    reference (`users`); it is a duplicate if `owners` exceeds one and a dangling reference if it is zero.
    No join is needed, and hot keys are partially aggregated before the shuffle. Null keys are ignored.

    Returns one row per unique key: `table_name`, `key_columns`, `distinct_keys`, `repeated_keys`,
    `surplus_rows`, and `dangling_rows`, the number of rows in other tables that reference a missing value.
    """
    keys = [(table, columns) for table in tables for columns in table.unique_keys]
    value_counts = (
        reduce(
            DataFrame.union,
            (
                _explode_key_values(table, df, keys, foreign_keys)
                for table, df in tables.items()
            ),
        )
        .groupBy("key_no", "number", "texts")
        .agg(F.expr("sum(owners) AS owners"), F.expr("sum(users) AS users"))
        .select("key_no", "owners", "users")
    )
    empty_table_defaults = value_counts.sparkSession.range(
        len(keys), numPartitions=1
    ).selectExpr("int(id)", "0L", "0L")
    table_names = ", ".join(f"'{table.name}'" for table, _ in keys)
    key_names = ", ".join(f"'{','.join(columns)}'" for _, columns in keys)
    return (
        value_counts.union(empty_table_defaults)
        .groupBy("key_no")
        .agg(
            F.expr("count_if(owners > 0) AS distinct_keys"),
            F.expr("count_if(owners > 1) AS repeated_keys"),
            F.expr("sum(greatest(owners - 1, 0)) AS surplus_rows"),
            F.expr("sum(IF(owners = 0, users, 0)) AS dangling_rows"),
        )
        .selectExpr(
            f"array({table_names})[key_no] AS table_name",
            f"array({key_names})[key_no] AS key_columns",
            "*",
        )
        .drop("key_no")
    )


def enforce_keys(
    tables: Mapping[Table, DataFrame], baseline: Mapping[Table, DataFrame] | None = None
) -> None:
    """Raise `ConstraintViolation` on duplicate unique keys or dangling foreign keys.

    Args:
        baseline: An earlier snapshot of the tables. Each key may have as many duplicate rows as it had there.
    """
    baseline_report = (
        key_report(baseline, foreign_keys=False).collect() if baseline else []
    )
    allowed_duplicates = {
        (row.table_name, row.key_columns): row.surplus_rows for row in baseline_report
    }
    violations = []
    for row in key_report(tables).collect():
        label = f"{row.table_name}({row.key_columns})"
        if row.surplus_rows > allowed_duplicates.get(
            (row.table_name, row.key_columns), 0
        ):
            violations.append(f"{label} has {row.repeated_keys} repeated value(s)")
        if row.dangling_rows:
            violations.append(
                f"{label} lacks the value that {row.dangling_rows} row(s) point to"
            )
    if violations:
        raise ConstraintViolation("; ".join(sorted(violations)))


def _explode_key_values(
    table: Table, df: DataFrame, keys: list[_UniqueKey], foreign_keys: bool
) -> DataFrame:
    """Emit one row per unique or foreign key value in each input row; `key_no` is the key's index in `keys`.

    To give all keys a common schema, a value is stored as either a single `number` or an array of `texts`.
    """

    def build_value_sql(columns: Sequence[str]) -> str:
        if [table.columns[column] for column in columns] == ["bigint"]:
            return f"{columns[0]}, CAST(NULL AS array<string>)"
        return f"bigint(NULL), array({', '.join(f'string({column})' for column in columns)})"

    def build_not_null_sql(columns: Sequence[str]) -> str:
        return f"int({' AND '.join(f'{column} IS NOT NULL' for column in columns)})"

    unique_key_entries = [
        f"{keys.index((table, key))}, {build_value_sql(key)}, {build_not_null_sql(key)}, 0"
        for key in table.unique_keys
    ]
    foreign_key_entries = [
        f"{keys.index((parent, (column,)))}, {build_value_sql([column])}, 0, {build_not_null_sql([column])}"
        for column, parent in table.foreign_keys.items()
        if foreign_keys
    ]
    entries = unique_key_entries + foreign_key_entries
    return df.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) AS (key_no, number, texts, owners, users)"
    )
