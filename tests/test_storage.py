import random
import re
from types import SimpleNamespace

import pytest

from tests.support import (
    at,
    executed_plans,
    make_df,
    settings,
    make_staged_df,
    staged_row,
    collect_tuples,
    disable_broadcast_joins,
    write_tables,
)
from voxmart.errors import ConcurrentWrite, ConstraintViolation
from voxmart.history import queries as history
from voxmart.operators.numbering import range_partition_and_sort
from voxmart.runtime.files import CommitLog, Location
from voxmart.runtime.scratch import ScratchSpace, get_checkpoint_dir
from voxmart.schema import STAGED_FEEDBACK, Table
from voxmart.sources.records import SOURCE_ORDER
from voxmart.storage.buckets import bucket_of_file
from voxmart.storage.snapshots import TableSet
from voxmart.storage.staging import Staging

NAMES = Table(
    "names",
    dict(id="bigint", name="string", value="int"),
    key=("name",),
    generated_key="id",
)
INCOMING = Table("incoming", dict(name="string", value="int"))
RUN_AT = at("2026-08-02T06:00:00")


def upsert_values(spark, draft, **values):
    draft.upsert(NAMES, make_df(spark, INCOMING, values.items()))


def test_draft_is_visible_to_readers_only_after_commit(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    with tables.draft() as draft:
        upsert_values(spark, draft, a=1)
        assert tables.current().read(NAMES).isEmpty()
    first_snapshot = tables.current()
    with tables.draft() as draft:
        upsert_values(spark, draft, a=2)

    assert collect_tuples(first_snapshot.read(NAMES), "value") == [(1,)]
    assert collect_tuples(tables.current().read(NAMES), "value") == [(2,)]


def test_failed_draft_rolls_back_and_removes_its_files(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    with pytest.raises(
        ConstraintViolation, match="names.value is required"
    ), tables.draft() as draft:
        upsert_values(spark, draft, a=None)
    assert tables.current().number == 0
    assert not list(tmp_path.rglob("*.parquet"))


def test_concurrent_write_rejects_later_commit(spark, tmp_path):
    with pytest.raises(ConcurrentWrite), TableSet(
        spark, tmp_path
    ).draft() as slow_draft:
        upsert_values(spark, slow_draft, slow=1)
        with TableSet(spark, tmp_path).draft() as fast_draft:
            upsert_values(spark, fast_draft, fast=1)
    assert collect_tuples(TableSet(spark, tmp_path).current().read(NAMES), "name") == [
        ("fast",)
    ]


def test_incremental_drafts_rewrite_only_affected_buckets_and_match_full_rewrite(
    spark, tmp_path
):
    tables = TableSet(spark, tmp_path)
    rng = random.Random(1)
    expected, ids_by_name, file_sets = {}, {}, []
    for step, batch_size in enumerate([400, 30, 2, 1, 0, 10, 300]):
        values = {f"n{i}": step for i in rng.sample(range(600), batch_size)}
        with tables.draft(incremental=True) as draft:
            upsert_values(spark, draft, **values)
        expected.update(values)

        rows, state = collect_tuples(
            tables.current().read(NAMES)
        ), tables.current().state(NAMES)
        assert sorted(row[1:] for row in rows) == sorted(expected.items())
        assert all(ids_by_name.setdefault(name, key) == key for key, name, _ in rows)
        assert state.rows == len(set(ids_by_name.values())) == len(expected)
        assert sorted(map(bucket_of_file, state.files)) == list(range(state.buckets))
        file_sets.append(set(state.files))
    assert len(file_sets[3] - file_sets[2]) == 1
    assert file_sets[4] == file_sets[3]


def test_upsert_does_not_shuffle_target_table(spark, tmp_path):
    tables = TableSet(spark, tmp_path / "it's odd")
    for num_buckets in (16, 32):
        with settings(
            spark, {"spark.sql.shuffle.partitions": str(num_buckets)}
        ), tables.draft() as draft:
            upsert_values(spark, draft, a=1, b=1)
    with disable_broadcast_joins(spark), executed_plans(spark) as plans, tables.draft(
        incremental=True
    ) as draft:
        upsert_values(spark, draft, b=2, c=2)

    (plan,) = (plan for plan in plans if "SortMergeJoin" in plan)
    assert (
        "Exchange"
        not in re.search(
            r"SortMergeJoin FullOuter.*?Scan parquet \S*voxmart_", plan, re.DOTALL
        )[0]
    )
    assert collect_tuples(tables.current().read(NAMES), "name", "value") == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
    ]


def test_commit_log_rejects_concurrently_committed_version(
    spark, tmp_path, monkeypatch
):
    commit_log = CommitLog(Location(spark, tmp_path))
    for version in range(1, 10):
        commit_log.add(version, {"writer": version})
        assert commit_log.last() == (version, {"writer": version})
    with monkeypatch.context() as patch, pytest.raises(ConcurrentWrite):
        patch.setattr(Location, "exists", lambda _: False)
        commit_log.add(9, {"writer": "late"})
    assert commit_log.last() == (9, {"writer": 9})


def test_unused_folders_exclude_those_referenced_by_retained_snapshots(spark, tmp_path):
    tables, folders = TableSet(spark, tmp_path), []
    for value in range(3):
        with tables.draft() as draft:
            upsert_values(spark, draft, a=value)
            assert tables.unused_folders(keep_last=1) == folders[:-1]
        folders.append(
            f"file:{tmp_path}/{min(draft.state(NAMES).files).rpartition('/')[0]}"
        )
    assert tables.unused_folders(keep_last=2) == folders[:1]


def test_upsert_does_not_modify_adopted_files(spark, tmp_path):
    write_tables(tmp_path / "old", {NAMES: [(2**40, "a", 1), (3, "b", 1)]})
    original_path = tmp_path / "old" / "names.parquet"
    original_bytes = original_path.read_bytes()
    tables = TableSet(spark, tmp_path / "new").adopt({NAMES: str(original_path)})
    with tables.draft(incremental=True) as draft:
        upsert_values(spark, draft, a=2, c=2)

    row_b, row_a, row_c = collect_tuples(tables.current().read(NAMES))
    assert (row_b, row_a, row_c[1:]) == ((3, "b", 1), (2**40, "a", 2), ("c", 2))
    assert original_path.read_bytes() == original_bytes


def records(spark, count, source_name="Surveys"):
    rows = [
        staged_row(
            0, str(n), source_name=source_name, delivery_id=n // 7, record_no=n % 7
        )
        for n in range(count)
    ]
    source_df = make_staged_df(spark, *random.Random(1).sample(rows, count)).drop(
        "staging_id", "batch_id", "record_id"
    )
    return range_partition_and_sort(source_df, SOURCE_ORDER)


@pytest.mark.parametrize("at_most", [100, None])
def test_staging_ids_increase_in_source_order_across_files_and_batches(
    spark, tmp_path, eight_tasks, at_most
):
    write_tables(tmp_path, {STAGED_FEEDBACK: [staged_row(2**35, "earlier")]})

    def open_staging():
        return Staging(
            spark,
            tmp_path / "staging",
            earlier=str(tmp_path / "staged_feedback.parquet"),
        )

    batches = [
        open_staging().append("Surveys", records(spark, size), RUN_AT, at_most=at_most)
        for size in (100, 0, 3)
    ]

    rows = collect_tuples(
        open_staging().read(), "staging_id", "external_id", "record_id"
    )
    assert [row[1] for row in rows] == ["earlier", *map(str, range(100)), "0", "1", "2"]
    assert len({row[0] for row in rows}) == len({row[2] for row in rows}) == 104
    assert all(re.fullmatch("[0-9a-f]{32}", row[2]) for row in rows)
    assert all(
        re.fullmatch("20260802060000-[0-9a-f]{32}", batch.batch_id) for batch in batches
    )
    assert [
        open_staging().read_batch("Surveys", batch.batch_id).count()
        for batch in batches
    ] == [100, 0, 3]


def test_failed_append_leaves_no_rows(spark, tmp_path):
    staging = Staging(spark, tmp_path)
    with pytest.raises(ValueError, match="at most 5"):
        staging.append("Surveys", records(spark, 6), RUN_AT, at_most=5)
    assert staging.read().isEmpty()


def test_append_with_token_is_idempotent(spark, tmp_path):
    staging = Staging(spark, tmp_path)
    token = "0" * 32
    first_batch = staging.append(
        "a/b [c]", records(spark, 4, "a/b [c]"), RUN_AT, token=token
    )
    assert (
        staging.append(
            "a/b [c]", records(spark, 4, "a/b [c]"), at("2026-08-03"), token=token
        )
        == first_batch
    )
    assert (
        staging.read().count()
        == staging.read_batch("a/b [c]", first_batch.batch_id).count()
        == 4
    )


def test_imported_history_can_be_appended_to_but_not_overwritten(spark, tmp_path):
    imported_df = make_staged_df(
        spark,
        staged_row(50, source_name="007", batch_id="12"),
        staged_row(9, source_name=""),
    )
    staging = Staging(spark, tmp_path / "staging").create_from(imported_df)
    staging.append("007", records(spark, 1, "007"), RUN_AT)

    assert collect_tuples(staging.read(), "staging_id", "source_name") == [
        (9, ""),
        (50, "007"),
        (51, "007"),
    ]
    assert collect_tuples(staging.read_batch("007", "12")) == collect_tuples(
        imported_df.filter("staging_id = 50")
    )
    with pytest.raises(FileExistsError):
        staging.create_from(imported_df)


def test_staging_appends_after_compaction_and_rejects_unpartitioned_folder(
    spark, tmp_path, monkeypatch
):
    folder = write_tables(
        tmp_path / "flat",
        {STAGED_FEEDBACK: [staged_row(n, content=str(n // 2)) for n in range(4)]},
    )
    monkeypatch.setattr(history, "new_folder", lambda *_: str(tmp_path / "compacted"))
    history.staging_compaction(spark, folder)
    staging = Staging(spark, tmp_path / "compacted")
    staging.append("Surveys", records(spark, 1), RUN_AT)

    assert collect_tuples(staging.read(), "staging_id") == [(1,), (3,), (4,)]
    with pytest.raises(FileExistsError, match="not a staging table"):
        Staging(spark, folder)


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        materialized = scratch.save(spark.range(5), total="sum(id)")
        assert (materialized.count, materialized.measures) == (5, {"total": 10})
        files = materialized.rows.inputFiles()
        assert all(
            get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
        )
    assert not Location(spark, files[0]).exists()


def test_cluster_requires_checkpoint_dir():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)
