"""Streaming tests with out-of-order micro-batches and failures injected before and after commits."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    executed_plans,
    read_table,
    run_sql,
    make_staged_df,
    staged_row,
    to_arrow,
    collect_tuples,
    disable_broadcast_joins,
    write_tables,
)
from voxmart.plans.dimensions import StarSchema
from voxmart.plans.load import load_warehouse
from voxmart.plans.review_table import REJECTED_CHANGES, REVIEW_TABLE
from voxmart.reports.star import denormalize_facts, join_facts_to_dimensions
from voxmart.runtime.files import CommitLog
from voxmart.schema import (
    COMMENT_RESPONSES,
    FEEDBACK_FACT,
    REVIEW_CHANGES,
    STAGED_FEEDBACK,
)
from voxmart.sources.folders import stream_file_listing
from voxmart.storage.snapshots import TableSet
from voxmart.storage.staging import Staging
from voxmart.streaming import ingest, monitors, sql, upserts
from voxmart.streaming.sink import StreamOptions


class StreamHarness:
    """Manage the input folder, checkpoint and output tables of a streaming job under test."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.tables = TableSet(spark, folder / "tables")
        self.options = StreamOptions(str(folder / "checkpoint"))
        (folder / "inbox").mkdir()

    def deliver(self, table, rows):
        input_dir = self.folder / "inbox"
        pq.write_table(
            to_arrow(table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        return self.spark.readStream.schema(table.ddl).parquet(str(input_dir))

    def run_with_stops(self, table, rows, start_query):
        """Stream randomly ordered rows in two batches, failing after the first commit and before the second."""
        rows = random.Random(1).sample(rows, len(rows))
        split_index = len(rows) * 7 // 8
        self._run_until_death(
            start_query, self.deliver(table, rows[:split_index]), after_publishing=True
        )
        first_snapshot = self.tables.current()
        stream_df = self.deliver(table, rows[split_index:])
        self._run_until_death(start_query, stream_df, after_publishing=False)
        assert self.tables.current().number == first_snapshot.number
        start_query(stream_df, self.tables, self.options).awaitTermination()
        assert self.tables.current().number == first_snapshot.number + 1
        return first_snapshot, self.tables.current()

    def _run_until_death(self, start_query, stream_df, after_publishing):
        original_add = CommitLog.add

        def add_with_failure(commit_log, version, entry):
            is_manifest = "tables" in entry
            if after_publishing or not is_manifest:
                original_add(commit_log, version, entry)
            if is_manifest:
                raise OSError("power cut")

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(CommitLog, "add", add_with_failure)
            start_query(stream_df, self.tables, self.options).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    return StreamHarness(spark, tmp_path, monkeypatch)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(staged_rows=8_000)
    )


def test_warehouse_preserves_surrogate_keys_and_ignores_stale_late_rows(feed, data_dir):
    first_snapshot, final_snapshot = feed.run_with_stops(
        STAGED_FEEDBACK, read_table(data_dir, STAGED_FEEDBACK), upserts.load_staged_rows
    )

    assert_same_rows(
        collect_dicts(denormalize_facts(final_snapshot)),
        run_sql(data_dir, sql.STREAMED_FACTS).to_pylist(),
    )
    first_keys, final_keys = (
        set(collect_tuples(s.read(FEEDBACK_FACT), "feedback_key", *FEEDBACK_FACT.key))
        for s in (first_snapshot, final_snapshot)
    )
    assert first_keys < final_keys


def test_conflicting_source_type_in_later_batch_fails_stream(feed):
    def load_row(row):
        upserts.load_staged_rows(
            feed.deliver(STAGED_FEEDBACK, [row]), feed.tables, feed.options
        ).awaitTermination()

    load_row(staged_row(1))
    with pytest.raises(StreamingQueryException, match="is staged with 2 types"):
        load_row(staged_row(2, source_type="RestApi"))
    assert feed.tables.current().number == 1


def test_metadata_is_parsed_and_dropped_before_cache_or_shuffle(spark, feed):
    stream_df = feed.deliver(
        STAGED_FEEDBACK, [staged_row(1, metadata={"product": "Lamp"})]
    )
    with disable_broadcast_joins(spark), executed_plans(spark) as plans:
        upserts.load_staged_rows(
            stream_df, feed.tables, feed.options
        ).awaitTermination()
    shuffled_or_cached = " ".join(
        re.findall(
            r"\) (?:Exchange\nInput|InMemoryTableScan\nOutput) .*", "\n".join(plans)
        )
    )
    assert "content#" in shuffled_or_cached and "metadata#" not in shuffled_or_cached
    assert collect_tuples(denormalize_facts(feed.tables.current()), "product_name") == [
        ("Lamp",)
    ]


def test_malformed_and_duplicate_rows_resolve_in_default_and_added_dimensions(
    spark, feed
):
    star = StarSchema(("area",))
    load_warehouse(
        make_staged_df(spark),
        feed.tables,
        at("2026-08-01"),
        new_dimensions=star.metadata_keys,
    )
    # The malformed metadata is synthetic test data.
    rows = [
        staged_row(1, "") | dict(author_name=None, metadata=None),
        staged_row(2, "B", author_name=" Kai ", metadata='{"area": "cut off'),
        staged_row(3, "C", author_name="Superseded", metadata={"area": "Old"}),
        staged_row(4, "C", metadata={"area": " Billing ", "product": "Lamp"}),
    ]
    upserts.load_staged_rows(
        feed.deliver(STAGED_FEEDBACK, rows * 2), feed.tables, feed.options
    ).awaitTermination()

    snapshot = feed.tables.current()
    columns_by_key = {
        f"{name}_key": [f"{name}_name"] for name in ("author", "product", "area")
    }
    assert collect_tuples(
        join_facts_to_dimensions(snapshot, [], fact=star.fact, **columns_by_key),
        "author_name",
        "product_name",
        "area_name",
    ) == [
        ("Autor desconocido", "No especificado", "No especificado"),
        ("Kai", "No especificado", "No especificado"),
        ("Noor", "Lamp", "Billing"),
    ]
    assert [snapshot.state(table).rows for table in star.tables] == [1, 1, 4, 3, 3, 3]


def test_daily_volume_counts_each_row_exactly_once(feed, data_dir):
    _, snapshot = feed.run_with_stops(
        STAGED_FEEDBACK,
        read_table(data_dir, STAGED_FEEDBACK),
        monitors.track_daily_volume,
    )
    assert_same_rows(
        collect_dicts(snapshot.read(monitors.DAILY_VOLUME)),
        run_sql(data_dir, sql.DAILY_VOLUME).to_pylist(),
    )


def test_corrections_reassign_scores_between_products(feed, data_dir):
    _, snapshot = feed.run_with_stops(
        STAGED_FEEDBACK,
        read_table(data_dir, STAGED_FEEDBACK),
        monitors.track_product_scores,
    )
    assert_same_rows(
        collect_dicts(monitors.get_product_scores(snapshot)),
        run_sql(data_dir, sql.PRODUCT_SCORES).to_pylist(),
    )


def test_review_changes_are_applied_or_rejected_exactly_once(feed, data_dir):
    feed.tables.adopt({REVIEW_TABLE: f"{data_dir}/reviews.parquet"})
    changes = read_table(data_dir, REVIEW_CHANGES)
    _, snapshot = feed.run_with_stops(
        REVIEW_CHANGES, changes + changes[::2], upserts.apply_review_changes
    )

    assert_same_rows(
        collect_dicts(snapshot.read(REVIEW_TABLE)),
        run_sql(data_dir, sql.CHANGED_REVIEWS).to_pylist(),
    )
    invalid_ids = {
        (row["change_id"],)
        for row in changes
        if None in row.values() or not 1 <= row["score"] <= 5
    }
    assert collect_tuples(snapshot.read(REJECTED_CHANGES), "change_id") == sorted(
        invalid_ids
    )


def test_csv_files_stream_through_staging_into_warehouse(spark, feed):
    input_dir = feed.folder / "inbox"
    staging = Staging(spark, feed.folder / "staging")
    files = dict(
        a="survey_id,score\nid1,1\nid2,2",
        b="survey_id,score\nid3,3\nid4,x",
        c="score,survey_id\n5,id1",
    )
    for name, content in files.items():
        (input_dir / f"{name}.csv").write_text(content)
        files_df = stream_file_listing(spark, str(input_dir))
        ingest.stage_survey_files(
            files_df, staging, feed.tables, feed.options
        ).awaitTermination()

    warehouse = TableSet(spark, feed.folder / "warehouse")
    upserts.load_staged_rows(
        staging.read_stream(), warehouse, StreamOptions(f"{feed.folder}/load")
    ).awaitTermination()

    summary_df = ingest.summarize_deliveries(staging, feed.tables.current())
    assert collect_tuples(summary_df, "accepted", "staged_rows") == [
        (False, 0),
        (True, 1),
        (True, 2),
    ]
    assert collect_tuples(
        warehouse.current().read(FEEDBACK_FACT), "external_id", "score"
    ) == [("id1", 5), ("id2", 2)]
