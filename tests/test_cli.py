"""Tests for the CLI, the settings file and the README example."""

import json
import re
from pathlib import Path
from tomllib import loads

import pytest

from tests.support import read_table, run_sql, staged_row, collect_tuples, write_tables
from voxmart import catalog, cli
from voxmart.plans.backfill import QUARANTINED_SURVEYS
from voxmart.plans.sql import LOADED_FACTS
from voxmart.reports.star import denormalize_facts
from voxmart.schema import FEEDBACK_FACT, STAGED_FEEDBACK, SURVEY_ROWS
from voxmart.settings import configured_sources
from voxmart.storage.snapshots import TableSet
from voxmart.storage.staging import Staging
from voxmart.storage.tables import TableFolder

PROJECT_ROOT = Path(__file__).parents[1]


@pytest.fixture
def warehouse(spark, tmp_path):
    return TableSet(spark, tmp_path / "warehouse")


@pytest.fixture
def voxmart(spark, tmp_path):
    """Return a CLI runner whose settings point to the test's temporary directory."""
    (tmp_path / "inbox").mkdir()
    (tmp_path / "tickets.json").write_text(
        '{"no": 1, "text": "hola", "queue": "Soporte"}'
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(f"""
        staging = "{tmp_path}/staging"
        warehouse = "{tmp_path}/warehouse"
        surveys = {{ path = "{tmp_path}/inbox", delimiter = ";" }}
        comments = {{ urls = [] }}
        [[custom]]
        name = "Tickets"
        type = "RestApi"
        path = "{tmp_path}/tickets.json"
        format = "json"
        external_id = "no"
        author_name = "''"
        content = "text"
        metadata = {{ area = "queue" }}
    """)
    return lambda command, *options: cli.main(
        [command, str(settings_path), *map(str, options)]
    )


def test_cli_end_to_end_from_ingestion_to_audit(voxmart, warehouse, tmp_path, capsys):
    (tmp_path / "inbox" / "a.csv").write_text("survey_id;score\nENC-1;cinco")
    assert voxmart("run", "--at", "2026-08-02") == 1
    assert warehouse.current().number == 0

    assert voxmart("load", "--new-only") == 0
    assert collect_tuples(
        denormalize_facts(warehouse.current()), "content", "product_name"
    ) == [("hola", "Soporte")]

    (tmp_path / "inbox" / "a.csv").write_text("survey_id;score\nENC-1;5")
    assert voxmart("run") == 0
    assert voxmart("audit") == 0
    assert ["feedback_fact", "2"] in [
        line.split() for line in capsys.readouterr().out.splitlines()
    ]

    assert voxmart("unused", "--keep", 1) == 0
    assert len(capsys.readouterr().out.splitlines()) == 5


def test_migration_preserves_keys_and_supports_queries(
    spark, voxmart, warehouse, data_root, tmp_path, capsys
):
    export_dir = data_root / "sf0.001"
    assert [
        voxmart("migrate", export_dir),
        voxmart("migrate", export_dir),
        voxmart("load"),
    ] == [0, 1, 0]

    key_columns = ("feedback_key", *FEEDBACK_FACT.key)
    exported_keys = {
        tuple(fact[column] for column in key_columns)
        for fact in read_table(export_dir, FEEDBACK_FACT)
    }
    assert exported_keys < set(
        collect_tuples(warehouse.current().read(FEEDBACK_FACT), *key_columns)
    )

    row_counts_sql = "SELECT count(*) AS facts, (SELECT count(*) FROM staged_feedback) AS staged FROM feedback_fact"
    assert voxmart("sql", row_counts_sql, "--out", tmp_path / "sizes") == 0
    expected = (
        run_sql(export_dir, LOADED_FACTS).num_rows,
        len(read_table(export_dir, STAGED_FEEDBACK)),
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "sizes"))) == [expected]

    assert voxmart("report", "load_change_preview", "--out", tmp_path / "preview") == 0
    actions_df = (
        spark.read.parquet(str(tmp_path / "preview")).select("action").distinct()
    )
    assert collect_tuples(actions_df) == [("refresh",), ("untouched",)]

    assert [
        voxmart("audit"),
        voxmart("extend", "channel"),
        voxmart("repair"),
        voxmart("audit"),
    ] == [1, 0, 0, 0]
    assert (
        voxmart(
            "sql",
            "SELECT * FROM feedback_fact JOIN dim_channel USING (channel_key)",
            "--out",
            tmp_path / "c",
        )
        == 0
    )
    assert not spark.read.parquet(str(tmp_path / "c")).isEmpty()
    assert voxmart("predict", "areas", "2026-07-01") == 0
    assert "accuracy on" in capsys.readouterr().out


def test_migrate_fails_on_directory_without_tables(voxmart, tmp_path):
    assert voxmart("migrate", tmp_path / "inbox") == 1


def test_follow_processes_backlog_exactly_once(voxmart, warehouse, tmp_path):
    assert (
        voxmart(
            "migrate",
            write_tables(
                tmp_path / "export", {STAGED_FEEDBACK: [staged_row(1), staged_row(2)]}
            ),
        )
        == 0
    )
    assert [voxmart("follow", tmp_path / "checkpoint") for _ in range(2)] == [0, 0]
    assert warehouse.current().number == 1
    assert collect_tuples(warehouse.current().read(FEEDBACK_FACT), "content") == [
        ("text 2",)
    ]


def test_compact_writes_new_staging_table_and_preserves_original(
    spark, voxmart, tmp_path
):
    history = [
        staged_row(staging_id, content=text)
        for staging_id, text in enumerate(["a", "a", "b", "b", "a"])
    ]
    voxmart("migrate", write_tables(tmp_path / "export", {STAGED_FEEDBACK: history}))
    assert voxmart("compact", tmp_path / "smaller") == 0
    assert collect_tuples(
        Staging(spark, tmp_path / "smaller").read(), "staging_id"
    ) == [(1,), (3,), (4,)]
    assert Staging(spark, tmp_path / "staging").read().count() == len(history)


def test_backfill_loads_valid_rows_and_quarantines_invalid_rows(
    spark, voxmart, warehouse, tmp_path
):
    rows = [
        (1, "ENC-1", "Ana", "bien", "5", "2024-03-01T10:00:00"),
        (2, "ENC-2", "Kai", "mal", "uno", "ayer"),
    ]
    write_tables(tmp_path, {SURVEY_ROWS: rows})
    assert (
        voxmart("backfill", tmp_path / "survey_rows.parquet", tmp_path / "quarantine")
        == 0
    )
    assert collect_tuples(warehouse.current().read(FEEDBACK_FACT), "content") == [
        ("bien",)
    ]
    assert collect_tuples(
        TableSet(spark, tmp_path / "quarantine").current().read(QUARANTINED_SURVEYS),
        "row_id",
    ) == [(2,)]

    write_tables(
        tmp_path, {SURVEY_ROWS: [(2, "ENC-3", "Noor", "regular", "tres", "hoy")]}
    )
    assert (
        voxmart("backfill", tmp_path / "survey_rows.parquet", tmp_path / "quarantine")
        == 0
    )
    quarantined_df = (
        TableSet(spark, tmp_path / "quarantine").current().read(QUARANTINED_SURVEYS)
    )
    assert collect_tuples(quarantined_df, "row_id", "survey_id") == [
        (2, "ENC-2"),
        (2, "ENC-3"),
    ]


@pytest.mark.parametrize("name", catalog.REPORT_NAMES)
def test_every_named_report_can_be_built(spark, data_root, name):
    tables = TableFolder(spark, data_root / "sf0.001")
    assert catalog.report(name, tables.read(STAGED_FEEDBACK), tables).columns


def test_example_settings_are_valid_and_unknown_sections_are_rejected(spark):
    example_settings = loads((PROJECT_ROOT / "examples" / "settings.toml").read_text())
    assert len(configured_sources(spark, example_settings)) == 4
    with pytest.raises(ValueError, match="unknown settings: review"):
        configured_sources(spark, {"review": {}})


def test_readme_example_runs(spark, tmp_path):
    tickets = [
        dict(ticket_no=n, customer="Ana", message="hola", rating=n, queue="Soporte")
        for n in (1, 2, 3)
    ]
    (tmp_path / "tickets").write_text("\n".join(map(json.dumps, tickets)))
    namespace = {"spark": spark, "root": tmp_path}
    exec(
        re.search(
            "```python\n(.*?)```", (PROJECT_ROOT / "README.md").read_text(), re.DOTALL
        )[1],
        namespace,
    )
    assert collect_tuples(
        namespace["ranking"], "side", "product_name", "mean_score"
    ) == [
        ("best", "Soporte", 2),
        ("worst", "Soporte", 2),
    ]
