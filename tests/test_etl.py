"""End-to-end ETL tests, checked against a plain Python replay of the same deliveries."""

import json
import threading
from decimal import Decimal

import pytest

from tests import by_hand
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    make_df,
    read_table,
    collect_tuples,
    write_tables,
)
from voxmart.errors import ConstraintViolation
from voxmart.plans import drills, etl, queries
from voxmart.plans.backfill import QUARANTINED_SURVEYS, backfill_surveys
from voxmart.plans.etl import catch_up, run_etl
from voxmart.plans.load import load_warehouse
from voxmart.schema import (
    COMMENT_RESPONSES,
    FEEDBACK_FACT,
    REVIEWS,
    SURVEY_FILES,
    SURVEY_ROWS,
)
from voxmart.sources.records import Source, SourceMapping
from voxmart.storage.snapshots import TableSet
from voxmart.storage.staging import Staging

RUN_AT = at("2026-08-02")


def replay_runs(input_dir):
    """Yield each run's timestamp, records by source (None if the source failed), and all rows loaded so far."""
    files, reviews, responses = (
        read_table(input_dir, table)
        for table in (SURVEY_FILES, REVIEWS, COMMENT_RESPONSES)
    )

    def extract_records(deliveries, id_column, parse, run_at):
        sorted_deliveries = sorted(deliveries, key=lambda delivery: delivery[id_column])
        batches = [
            parse(delivery)
            for delivery in sorted_deliveries
            if delivery["run_at"] == run_at
        ]
        return (
            None
            if None in batches
            else [record for batch in batches for record in batch]
        )

    staged, loaded = [], []
    for run_at in sorted({delivery["run_at"] for delivery in files + responses}):
        extracts = dict(
            InternalSurveyCsv=extract_records(
                files, "file_id", by_hand.survey_records, run_at
            ),
            PostgreSqlReviews=[by_hand.normalize_review(review) for review in reviews],
            RestApiComments=extract_records(
                responses, "response_id", by_hand.comment_records, run_at
            ),
        )
        staged += [record for records in extracts.values() for record in records or []]
        if None not in extracts.values():
            loaded = [by_hand.to_fact_row(record, run_at) for record in staged]
        yield run_at, extracts, loaded


@pytest.fixture(scope="module", params=["sample", "odd", "none"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    first_run_at, second_run_at, third_run_at = (
        at(f"2026-08-0{day}T23:30:00") for day in (2, 3, 4)
    )
    tables = {
        SURVEY_FILES: [
            (
                9,
                first_run_at,
                "a.csv",
                ",",
                "survey_id,comment\nid1,first run\nid2,only in the failed run",
            ),
            (
                2,
                second_run_at,
                "b.csv",
                ";",
                "survey_id;comment\nid1;earlier record\nid1;wins",
            ),
            (1, second_run_at, "c.csv", ",", "survey_id,comment\nid1,earlier file"),
            (3, third_run_at, "d.csv", ",", None),
        ],
        REVIEWS: [("id1", " ", "", Decimal(5), first_run_at, " Lamp ")],
        COMMENT_RESPONSES: [
            (1, first_run_at, "u", 503, ""),
            (2, third_run_at, "u", 200, '[{"name": "Kai", "body": "too late"}]'),
        ],
    }
    input_dir = tmp_path_factory.mktemp("runs")
    return write_tables(
        input_dir, tables if request.param == "odd" else dict.fromkeys(tables, ())
    )


def test_facts_match_last_successful_run(spark, data_dir):
    loaded = [[], *(loaded for *_, loaded in replay_runs(data_dir))][-1]
    facts = collect_dicts(queries.etl_run(spark, data_dir))
    assert_same_rows(
        facts,
        list(
            {
                (fact["source_name"], fact["external_id"]): fact for fact in loaded
            }.values()
        ),
    )
    assert len({fact["feedback_key"] for fact in facts}) == len(facts)


def test_restarted_runs_match_uninterrupted_runs(spark, data_dir):
    natural_keys = dict(
        date="date_key",
        source="source_name",
        author="author_name",
        product="product_name",
    )
    expected = [
        dict(
            run_at=run_at,
            loaded=None not in extracts.values(),
            **{
                f"{name}_rows": len({fact[column] for fact in loaded})
                for name, column in natural_keys.items()
            },
            fact_rows=len(
                {(fact["source_name"], fact["external_id"]) for fact in loaded}
            ),
        )
        for run_at, extracts, loaded in replay_runs(data_dir)
    ]
    assert_same_rows(collect_dicts(drills.etl_run_restart(spark, data_dir)), expected)


def daily_source(spark, on_read=lambda run_at: None):
    """Return a source that emits one record per run, using the run's day of the month as its ID."""

    def read(run_at):
        on_read(run_at)
        return spark.range(run_at.day, run_at.day + 1)

    return Source(
        SourceMapping(
            "Daily", "Csv", external_id="id", author_name="'Kai'", content="'bien'"
        ),
        read,
    )


def test_slow_load_is_isolated_from_rows_staged_by_later_runs(
    spark, tmp_path, monkeypatch
):
    run_times = [at(f"2026-08-0{day}") for day in (2, 3, 4)]
    last_run_started = threading.Event()

    def slow_load(*args):
        assert last_run_started.wait(60)
        return load_warehouse(*args)

    monkeypatch.setattr(etl, "load_warehouse", slow_load)
    source = daily_source(
        spark, lambda run_at: run_at == run_times[-1] and last_run_started.set()
    )
    runs = catch_up(
        [source],
        Staging(spark, tmp_path / "staging"),
        TableSet(spark, tmp_path / "star"),
        run_times[::-1],
    )
    assert [run.ingestion.run_at for run in runs] == run_times
    assert [run.load.row_counts[FEEDBACK_FACT.name] for run in runs] == [1, 2, 3]


def test_catch_up_stops_loading_after_constraint_violation(
    spark, tmp_path, monkeypatch
):
    run_times = [at(f"2026-08-0{day}") for day in range(1, 9)]

    def fail_second_load(staged_df, warehouse, run_at, on_step):
        if run_at == run_times[1]:
            raise ConstraintViolation("refused")
        return load_warehouse(staged_df, warehouse, run_at, on_step)

    monkeypatch.setattr(etl, "load_warehouse", fail_second_load)
    staging = Staging(spark, tmp_path / "staging")
    warehouse = TableSet(spark, tmp_path / "star")
    with pytest.raises(ConstraintViolation):
        catch_up([daily_source(spark)], staging, warehouse, run_times)
    assert collect_tuples(
        warehouse.current().read(FEEDBACK_FACT).select("external_id")
    ) == [("1",)]
    assert catch_up([daily_source(spark)], staging, warehouse, []) == []


def test_incremental_runs_leave_other_facts_unchanged(spark, tmp_path):
    def read(run_at):
        return spark.range(run_at.day, run_at.day + 2)

    source = Source(SourceMapping("Daily", "Csv", "id", "'Kai'", "'bien'"), read)
    staging = Staging(spark, tmp_path / "staging")
    warehouse = TableSet(spark, tmp_path / "warehouse")
    first_run_at = at("2026-08-02")
    second_run_at = at("2026-08-03")
    for run_at in (first_run_at, second_run_at):
        run_etl([source], staging, warehouse, run_at, new_only=True)
    facts_df = warehouse.current().read(FEEDBACK_FACT)
    assert collect_tuples(facts_df, "external_id", "loaded_at") == [
        ("2", first_run_at),
        ("3", second_run_at),
        ("4", second_run_at),
    ]


def test_backfill_quarantines_invalid_rows_with_raw_values(spark, tmp_path):
    valid_row = (1, "id1", "Ana", "bien", "5", "2024-03-01T10:00:00", None, None)
    invalid_row = (2, " id1 ", None, "", "1000", " ", "a", "b")
    staging = Staging(spark, tmp_path / "staging")
    quarantine = TableSet(spark, tmp_path / "quarantine")
    backlog_df = make_df(spark, SURVEY_ROWS, [valid_row, invalid_row])
    backfill_surveys(
        backlog_df, staging, TableSet(spark, tmp_path / "warehouse"), quarantine, RUN_AT
    )

    quarantined_df = quarantine.current().read(QUARANTINED_SURVEYS).drop("digest")
    assert collect_tuples(quarantined_df) == [
        (*invalid_row, "score too_large, created_at missing", RUN_AT)
    ]
    assert collect_tuples(staging.read(), "record_no") == [(1,)]
