"""Tests for star schema loads, using a staging history small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    at,
    count_scans,
    collect_dicts,
    executed_plans,
    count_rows_read,
    make_staged_df,
    staged_row,
    collect_tuples,
    disable_broadcast_joins,
    write_tables,
)
from voxmart.errors import ConstraintViolation
from voxmart.history.versions import drop_consecutive_duplicates
from voxmart.plans import queries
from voxmart.plans.dimensions import StarSchema
from voxmart.plans.incremental import load_month_by_month, load_new_rows
from voxmart.plans.load import load_warehouse
from voxmart.plans.repair import RepairResult, repair_orphans
from voxmart.quality.audit import WarehouseAudit
from voxmart.quality.comparison import compare_warehouses
from voxmart.reports.star import denormalize_facts, join_facts_to_dimensions
from voxmart.schema import (
    DIM_AUTHOR,
    DIM_DATE,
    DIM_SOURCE,
    FEEDBACK_FACT,
    LEGACY_FACT,
    STAGED_FEEDBACK,
    STAR,
)
from voxmart.storage.snapshots import TableSet
from voxmart.storage.tables import TableFolder

APRIL, MAY, LOAD_1, LOAD_2 = map(
    at, ["2026-04-01", "2026-05-01", "2026-08-01", "2026-08-02"]
)


def make_history_row(
    staging_id, source, external_id, author, score, created_at, extracted_at, **metadata
):
    return staged_row(
        staging_id,
        external_id,
        source_name=source,
        author_name=author,
        score=score and Decimal(score),
        source_created_at=at(created_at),
        extracted_at=extracted_at,
        metadata=metadata,
    )


HISTORY = [
    make_history_row(
        1, "csv", "A", "Old Name", "2", "2024-02-29T10:00:00", APRIL, area="Billing"
    ),
    make_history_row(
        2, "csv", "A", " Noor ", "4", "2024-03-31T22:30:00-04:00", MAY, area=" Support "
    ),
    make_history_row(
        3, "csv", "B", "Noor", "1", "2024-03-03T18:00:00", MAY, area="Support"
    ),
    make_history_row(4, "csv", "B", "noor", "9", "2024-03-03T12:00:00", MAY, area=""),
    make_history_row(
        5,
        "db",
        "A",
        "   ",
        "4.13",
        "2024-12-31T23:59:59",
        MAY,
        product="Support",
        area="Ignored",
    ),
    make_history_row(
        6, "db", "A", "Stale", "3", "2024-12-31T00:00:00", APRIL, product="Lamp"
    ),
    make_history_row(
        7,
        "api",
        "7",
        "Kai",
        None,
        "2024-04-01T00:00:00",
        APRIL,
        postId=" 12 ",
        contact=None,
    ),
    make_history_row(
        8, "api", "8", "Kai\t", None, "2024-04-01T00:00:00", APRIL, postid="12"
    ),
]

EXPECTED_FACTS = [
    ("text 2", 20240401, "Noor", "Support", Decimal(4)),
    ("text 4", 20240303, "noor", "No especificado", Decimal(9)),
    ("text 5", 20241231, "Autor desconocido", "Support", Decimal("4.13")),
    ("text 7", 20240401, "Kai", "Publicación 12", None),
    ("text 8", 20240401, "Kai\t", "No especificado", None),
]
EXPECTED_ROW_COUNTS = dict(
    dim_date=4, dim_source=3, dim_author=7, dim_product=5, feedback_fact=5
)

EXISTING_FACT = (70, "retired", "Z", "old", None, date(2020, 1, 1), at("2020-01-02"))


def collect_facts(warehouse):
    return collect_tuples(
        denormalize_facts(warehouse.current()),
        "content",
        "date_key",
        "author_name",
        "product_name",
        "score",
    )


def import_warehouse(spark, data_dir, tables):
    write_tables(data_dir, tables)
    return TableSet(spark, data_dir / "warehouse").adopt(
        {table: f"{data_dir}/{table.name}.parquet" for table in tables}
    )


def test_initial_load_then_correction_upsert(spark, tmp_path):
    warehouse = TableSet(spark, tmp_path)
    assert (
        load_warehouse(make_staged_df(spark, *HISTORY), warehouse, LOAD_1).row_counts
        == EXPECTED_ROW_COUNTS
    )
    initial_snapshot = warehouse.current()
    assert collect_facts(warehouse) == EXPECTED_FACTS
    assert collect_tuples(initial_snapshot.read(DIM_DATE))[1] == (
        20240303,
        date(2024, 3, 3),
        3,
        3,
        "March",
        1,
        2024,
        7,
        "Sunday",
        True,
    )

    correction = make_history_row(
        9, "csv", "A", "Noor", None, "0001-01-01T00:00:00", MAY, area="New"
    )
    load_warehouse(make_staged_df(spark, *HISTORY, correction), warehouse, LOAD_2)
    assert collect_facts(warehouse) == [
        *EXPECTED_FACTS[1:],
        ("text 9", 10101, "Noor", "New", None),
    ]
    changes_df = compare_warehouses(initial_snapshot, warehouse.current())
    count_columns = (
        "rows_added",
        "rows_removed",
        "rows_altered",
        "keys_moved",
        "rows_refreshed",
    )
    assert collect_tuples(changes_df, "table_name", *count_columns) == [
        ("dim_author", 0, 0, 0, 0, 7),
        ("dim_date", 1, 0, 0, 0, 0),
        ("dim_product", 1, 0, 0, 0, 5),
        ("dim_source", 0, 0, 0, 0, 0),
        ("feedback_fact", 0, 0, 1, 0, 5),
    ]


@pytest.mark.parametrize(
    ("stored", "extra_row", "message"),
    [
        (
            {},
            dict(source_name="csv", source_type="RestApi"),
            "'csv' is staged with 2 types",
        ),
        ({}, dict(content=None), "feedback_fact.content is required"),
        (
            {FEEDBACK_FACT: [(*EXISTING_FACT, None, None, -5)]},
            {},
            r"dim_author\(author_key\) lacks",
        ),
        (
            {FEEDBACK_FACT: [EXISTING_FACT, (71, *EXISTING_FACT[1:])]},
            {},
            r"feedback_fact\(source_name,external_id\) has 1",
        ),
        (
            {DIM_AUTHOR: [(1, "Twin", APRIL, APRIL), (2, "Twin", APRIL, APRIL)]},
            {},
            r"dim_author\(author_name\) has 1",
        ),
    ],
    ids=["two types", "null", "dangling key", "repeated record", "repeated name"],
)
def test_constraint_violation_leaves_warehouse_unchanged(
    spark, tmp_path, stored, extra_row, message
):
    warehouse = import_warehouse(spark, tmp_path, stored)
    initial_snapshot = warehouse.current()
    with pytest.raises(ConstraintViolation, match=message):
        load_warehouse(
            make_staged_df(spark, *HISTORY, staged_row(9, **extra_row)),
            warehouse,
            LOAD_1,
        )
    assert (warehouse.current().number, warehouse.current().states) == (
        initial_snapshot.number,
        initial_snapshot.states,
    )


def test_queries_return_existing_tables_when_load_is_rejected(spark, tmp_path):
    staged_rows = [staged_row(1), staged_row(2, source_type="RestApi")]
    existing_tables = {
        FEEDBACK_FACT: [(*EXISTING_FACT, 20200101, 3)],
        DIM_SOURCE: [(3, "Surveys", "Old", APRIL)],
    }
    data_dir = write_tables(
        tmp_path,
        {**dict.fromkeys(STAR, ()), **existing_tables, STAGED_FEEDBACK: staged_rows},
    )

    assert collect_tuples(queries.dim_source_upsert(spark, data_dir)) == [
        ("Surveys", 3, 3, "Old", APRIL)
    ]
    assert collect_tuples(
        queries.warehouse_first_load(spark, data_dir).drop("duration_ms")
    ) == [(0, 0, 0, 0, 0)]
    assert collect_tuples(
        queries.warehouse_load(spark, data_dir), "kept_key", "date_key", "source_type"
    ) == [(70, None, "Old")]


def test_legacy_facts_without_foreign_keys_load_but_are_flagged_by_audit(
    spark, tmp_path
):
    write_tables(
        tmp_path, {LEGACY_FACT: [EXISTING_FACT, (71, "csv", "A", *EXISTING_FACT[3:])]}
    )
    warehouse = TableSet(spark, tmp_path / "warehouse").adopt(
        {FEEDBACK_FACT: f"{tmp_path}/legacy_fact.parquet"}
    )
    load_warehouse(make_staged_df(spark, *HISTORY), warehouse, LOAD_1)

    audit = WarehouseAudit(warehouse.current())
    assert dict(collect_tuples(audit.measures)) == {
        **EXPECTED_ROW_COUNTS,
        "feedback_fact": 6,
        "orphan_facts": 1,
        "duplicate_keys": 0,
    }
    assert (71, "text 2") in collect_tuples(audit.sample, "feedback_key", "feedback")


def test_audit_sample_skips_all_leading_orphans(spark, tmp_path):
    orphans = [
        (key, "retired", str(key), *EXISTING_FACT[3:], 20240229) for key in range(2_000)
    ]
    warehouse = import_warehouse(spark, tmp_path, {FEEDBACK_FACT: orphans})
    load_warehouse(make_staged_df(spark, *HISTORY), warehouse, LOAD_1)

    sample = collect_tuples(
        WarehouseAudit(warehouse.current()).sample, "sample_rank", "feedback"
    )
    assert (sample[0], sample[-1]) == ((1, "text 4"), (5, "text 5"))


def test_incremental_loads_resume_and_include_late_arriving_batches(spark, tmp_path):
    def reopen_warehouse():
        return TableSet(spark, tmp_path)

    staged_df = make_staged_df(spark, *HISTORY)
    assert (
        load_new_rows(staged_df, reopen_warehouse(), until=MAY).row_counts[
            "feedback_fact"
        ]
        == 4
    )
    assert [
        result.row_counts
        for result in load_month_by_month(staged_df, reopen_warehouse())
    ] == [EXPECTED_ROW_COUNTS]
    assert load_month_by_month(staged_df, reopen_warehouse()) == []

    late_row = make_history_row(
        9, "csv", "A", "Latecomer", "1", "2024-03-03T00:00:00", APRIL, area="Support"
    )
    (result,) = load_month_by_month(
        make_staged_df(spark, *HISTORY, late_row), reopen_warehouse()
    )
    assert result.row_counts == {**EXPECTED_ROW_COUNTS, "dim_author": 8}
    assert collect_facts(reopen_warehouse()) == EXPECTED_FACTS


def test_mid_month_run_loads_after_monthly_catch_up(spark, tmp_path):
    first_row, second_row = (
        staged_row(day, str(day), extracted_at=at(f"2026-08-0{day}")) for day in (2, 3)
    )
    warehouse = TableSet(spark, tmp_path)
    staged_df = make_staged_df(spark, first_row, second_row)
    load_month_by_month(make_staged_df(spark, first_row), warehouse)
    assert (
        load_new_rows(staged_df, warehouse, at("2026-08-04")).row_counts[
            "feedback_fact"
        ]
        == 2
    )
    assert load_month_by_month(staged_df, warehouse) == []


def test_conflicting_source_type_is_rejected_across_months(spark, tmp_path):
    staged_df = make_staged_df(
        spark, staged_row(1), staged_row(2, source_type="RestApi", extracted_at=MAY)
    )
    with pytest.raises(ConstraintViolation, match="2 types"):
        load_month_by_month(staged_df, TableSet(spark, tmp_path))
    assert collect_tuples(
        TableSet(spark, tmp_path).current().read(DIM_SOURCE), "source_type"
    ) == [("Csv",)]


@pytest.mark.parametrize(("load", "scans"), [(load_warehouse, 3), (load_new_rows, 1)])
def test_staging_scan_count_is_bounded_without_broadcast_joins(
    spark, tmp_path, load, scans
):
    staged_df = TableFolder(
        spark, write_tables(tmp_path, {STAGED_FEEDBACK: HISTORY})
    ).read(STAGED_FEEDBACK)
    with disable_broadcast_joins(spark), executed_plans(spark) as plans:
        assert (
            load(staged_df, TableSet(spark, tmp_path / "warehouse"), LOAD_1).row_counts
            == EXPECTED_ROW_COUNTS
        )
    assert count_scans(plans, "staged_feedback.parquet") == scans


def test_load_avoids_redundant_reads_of_large_dimension(spark, tmp_path):
    history = [staged_row(n, str(n), author_name=f"Author {n}") for n in range(10_000)]
    staged_df = TableFolder(
        spark, write_tables(tmp_path, {STAGED_FEEDBACK: history})
    ).read(STAGED_FEEDBACK)
    with disable_broadcast_joins(spark):
        rows_read = count_rows_read(
            spark,
            lambda: load_warehouse(
                staged_df, TableSet(spark, tmp_path / "warehouse"), LOAD_1
            ),
        )
    # Expect seven scans: three of staging, three of authors (upsert, lookup, validation), one of facts (validation).
    assert 7 * len(history) <= rows_read < 8 * len(history)


def test_load_handles_null_names_duplicates_and_empty_input_without_broadcast_joins(
    spark, tmp_path
):
    null_names_row = staged_row(9, source_name="csv", external_id="") | dict(
        author_name=None, metadata=None
    )
    warehouse = TableSet(spark, tmp_path)
    with disable_broadcast_joins(spark):
        assert load_warehouse(
            make_staged_df(spark), warehouse, LOAD_1
        ).row_counts == dict.fromkeys(EXPECTED_ROW_COUNTS, 0)
        result = load_warehouse(
            make_staged_df(spark, *HISTORY, *HISTORY, null_names_row, null_names_row),
            warehouse,
            LOAD_1,
        )
        with pytest.raises(ConstraintViolation, match="dim_date.date_key is required"):
            load_warehouse(
                make_staged_df(spark, staged_row(10, source_created_at=None)),
                warehouse,
                LOAD_2,
            )
    assert result.row_counts == {
        **EXPECTED_ROW_COUNTS,
        "dim_date": 5,
        "feedback_fact": 6,
    }
    assert collect_facts(warehouse) == [
        *EXPECTED_FACTS,
        ("text 9", 20240301, "Autor desconocido", "No especificado", Decimal(3)),
    ]


def test_added_dimension_is_maintained_by_later_loads(spark, tmp_path):
    warehouse = TableSet(spark, tmp_path)
    star_schema = StarSchema(("area",))
    load_warehouse(
        make_staged_df(spark, HISTORY[0]), warehouse, LOAD_1, new_dimensions=["area"]
    )
    assert (
        load_new_rows(
            make_staged_df(spark, *HISTORY[2:4]), warehouse, LOAD_2
        ).row_counts["dim_area"]
        == 3
    )
    facts_df = join_facts_to_dimensions(
        warehouse.current(),
        ["external_id"],
        fact=star_schema.fact,
        area_key=["area_name"],
    )
    assert collect_tuples(facts_df, "external_id", "area_name") == [
        ("A", "Billing"),
        ("B", "No especificado"),
    ]
    with pytest.raises(ValueError, match="cannot name a dimension"):
        load_warehouse(
            make_staged_df(spark), warehouse, LOAD_2, new_dimensions=["product"]
        )


def test_repair_resolves_orphans_except_unknown_sources_and_is_idempotent(
    spark, tmp_path
):
    facts = [EXISTING_FACT, (71, "csv", *EXISTING_FACT[2:], 5, 5, 1, None)]
    warehouse = import_warehouse(
        spark,
        tmp_path,
        {FEEDBACK_FACT: facts, DIM_SOURCE: [(n, "csv", "Csv", APRIL) for n in (8, 9)]},
    )
    assert repair_orphans(warehouse, LOAD_1) == RepairResult(
        orphans_before=2, orphans_after=1
    )
    repaired_snapshot = warehouse.current()
    assert collect_tuples(repaired_snapshot.read(FEEDBACK_FACT), "source_key") == [
        (None,),
        (8,),
    ]
    assert (
        collect_facts(warehouse)
        == [("old", 20200101, "Autor desconocido", "No especificado", None)] * 2
    )

    assert repair_orphans(warehouse, LOAD_2) == RepairResult(1, 1)
    assert all(
        collect_tuples(warehouse.current().read(table))
        == collect_tuples(repaired_snapshot.read(table))
        for table in STAR
    )


def test_audit_write_produces_all_reports(spark, tmp_path):
    warehouse = import_warehouse(
        spark,
        tmp_path,
        {
            FEEDBACK_FACT: [
                (n, "csv", str(n % 30), *EXISTING_FACT[3:]) for n in range(60)
            ]
        },
    )
    reports = WarehouseAudit(warehouse.current()).write(f"{tmp_path}/audit")
    assert (
        dict(collect_tuples(reports["measures"]))["duplicate_keys"] == 30
        and reports["sample"].isEmpty()
    )
    duplicates_df = spark.read.parquet(f"{tmp_path}/audit/repeated_records")
    assert collect_tuples(duplicates_df) == sorted(
        ("csv", str(n), 2) for n in range(30)
    )


def test_incremental_load_includes_slow_source_with_lower_staging_ids(spark, tmp_path):
    earlier_row, slow_source_row, fast_source_row = (
        staged_row(n, str(n), source_name=name)
        for n, name in enumerate(["db", "db", "api"])
    )
    warehouse = TableSet(spark, tmp_path)
    load_new_rows(
        make_staged_df(spark, earlier_row, fast_source_row), warehouse, until=MAY
    )
    assert (
        load_new_rows(
            make_staged_df(spark, earlier_row, slow_source_row, fast_source_row),
            warehouse,
            MAY,
        ).row_counts["feedback_fact"]
        == 3
    )


def test_compacted_history_produces_same_warehouse(spark, tmp_path):
    duplicate_rows = [
        {**row, "staging_id": 10 * row["staging_id"] + offset}
        for row in HISTORY
        for offset in range(3)
    ]
    compacted_df = drop_consecutive_duplicates(make_staged_df(spark, *duplicate_rows))

    assert [row["stands_for"] for row in collect_dicts(compacted_df)] == [3] * len(
        HISTORY
    )
    assert drop_consecutive_duplicates(compacted_df.drop("stands_for")).count() == len(
        HISTORY
    )
    warehouse = TableSet(spark, tmp_path)
    assert (
        load_warehouse(compacted_df, warehouse, LOAD_1).row_counts
        == EXPECTED_ROW_COUNTS
    )
    assert collect_facts(warehouse) == EXPECTED_FACTS
