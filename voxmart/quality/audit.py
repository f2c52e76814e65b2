"""Is a stored warehouse sound? Sizes, orphans, repeated records and unused members."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from voxmart.operators.constraints import repeated_keys
from voxmart.reports.star import MISSING_FLAGS, earliest_facts, facts_with_missing_flags
from voxmart.runtime.session import run_concurrently
from voxmart.schema import DIMENSIONS, FEEDBACK_FACT, MEMBER_NAMES, RECORD_KEY, STAR
from voxmart.storage.tables import TableReader


def _count_rows(df: DataFrame, label: str) -> DataFrame:
    return df.selectExpr(f"'{label}' AS table_name", "count(1) AS row_count")


def table_sizes(tables: TableReader) -> DataFrame:
    """Return `table_name` and `row_count` for the five star schema tables."""
    return reduce(
        DataFrame.union, (_count_rows(tables.read(table), table.name) for table in STAR)
    )


def orphans(tables: TableReader) -> DataFrame:
    """Return facts excluded from star schema reports by a null or dangling foreign key, flagged per dimension."""
    null_key_count_sql = " + ".join(f"int({key} IS NULL)" for key in DIMENSIONS)
    return (
        facts_with_missing_flags(tables)
        .filter(" OR ".join(MISSING_FLAGS.values()))
        .selectExpr(
            "feedback_key",
            *RECORD_KEY,
            *MISSING_FLAGS.values(),
            f"{null_key_count_sql} AS null_keys",
        )
    )


def dangling_keys(tables: TableReader) -> DataFrame:
    """Return fact foreign keys with no matching dimension row. Unlike `orphans`, this ignores null keys."""
    stack_args = ", ".join(
        f"'{key}', IF({flag}, {key}, NULL)" for key, flag in MISSING_FLAGS.items()
    )
    return (
        facts_with_missing_flags(tables)
        .filter(" OR ".join(MISSING_FLAGS.values()))
        .selectExpr(
            "feedback_key",
            f"stack({len(MISSING_FLAGS)}, {stack_args}) AS (key_column, key_value)",
        )
        .filter("key_value IS NOT NULL")
    )


def stored_members(tables: TableReader) -> DataFrame:
    """Return the union of all four dimensions as `table_name`, `member_key` and `member_name`."""
    member_dfs = (
        tables.read(dimension).selectExpr(
            f"'{dimension.name}' AS table_name",
            f"{key} AS member_key",
            f"string({MEMBER_NAMES[key]}) AS member_name",
        )
        for key, dimension in DIMENSIONS.items()
    )
    return reduce(DataFrame.union, member_dfs)


def unused_members(tables: TableReader) -> DataFrame:
    """Return dimension rows that no fact references. Facts are scanned once and reduced to distinct keys."""
    stack_args = ", ".join(
        f"'{dimension.name}', {key}" for key, dimension in DIMENSIONS.items()
    )
    referenced_keys = tables.read(FEEDBACK_FACT).selectExpr(
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (table_name, member_key)"
    )
    # An anti join would be pushed down through the union and run once per dimension.
    return (
        stored_members(tables)
        .join(
            referenced_keys.distinct().selectExpr("*", "true AS is_used"),
            ["table_name", "member_key"],
            "left",
        )
        .filter("is_used IS NULL")
        .drop("is_used")
    )


@dataclass(frozen=True)
class WarehouseAudit:
    """The four warehouse audits, each computed on demand."""

    tables: TableReader

    @property
    def sample(self) -> DataFrame:
        """The 25 earliest facts, joined to all their dimensions."""
        return earliest_facts(self.tables)

    @property
    def repeated_records(self) -> DataFrame:
        """Duplicate record keys in the fact table, with their counts."""
        return repeated_keys(self.tables.read(FEEDBACK_FACT), RECORD_KEY)

    @property
    def measures(self) -> DataFrame:
        """Audit metrics as `measure` and `row_count`: five table row counts, `orphan_facts` and `duplicate_keys`."""
        return (
            table_sizes(self.tables)
            .union(_count_rows(orphans(self.tables), "orphan_facts"))
            .union(_count_rows(self.repeated_records, "duplicate_keys"))
            .toDF("measure", "row_count")
        )

    def write(self, output_dir: str) -> dict[str, DataFrame]:
        """Run all audits, write each full result to a new Parquet table in `output_dir`, and return those tables."""
        results = {
            "measures": self.measures,
            "sample": self.sample,
            "repeated_records": self.repeated_records,
        }
        spark = results["measures"].sparkSession
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{output_dir}/{name}")
                for name, df in results.items()
            ],
        )
        return {
            name: spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
            for name, df in results.items()
        }
