"""Compare the DataFrame operators with brute-force results on data with skewed keys."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, sort_rows, collect_tuples, disable_broadcast_joins
from voxmart.errors import ConstraintViolation
from voxmart.operators.components import connected_components
from voxmart.operators.constraints import enforce_keys
from voxmart.operators.numbering import fill_surrogate_keys, add_global_row_number
from voxmart.operators.sequences import (
    collapse_runs,
    mark_changes,
    add_group_row_number,
)
from voxmart.operators.skew import hot_keys_from_counts, lookup
from voxmart.operators.upsert import upsert
from voxmart.schema import Table

EVENTS = Table("events", dict(key="string", time="int", id="bigint", value="string"))


def max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row[0] for row in collect_tuples(df.select(F.spark_partition_id(), "*"))
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return events sorted by key: hot keys whose values never, rarely or often change, plus many small groups."""
    choice = random.Random(1).choice
    keys = (
        choice(["still", "calm", "calm", "busy", f"small {choice(range(150))}"])
        for _ in range(3_000)
    )
    sort_keys = sorted(
        (key, choice(range(4)), event_id) for event_id, key in enumerate(keys)
    )
    rows, value = [], None
    for key, time, event_id in sort_keys:
        if key != "still" and (key != "calm" or not choice(range(150))):
            value = choice([None, "", "a", "b"])
        rows.append((key, time, event_id, value))
    return rows


def make_shuffled_events(spark, rows):
    return make_df(spark, EVENTS, random.Random(2).sample(rows, len(rows)))


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


SLICE_ROWS = pytest.mark.parametrize(
    "slice_rows", [1, 100, 10**9], ids=["tiny slices", "slices", "uncut"]
)


@SLICE_ROWS
def test_changes_are_detected_across_slices(spark, events, slice_rows):
    expected = [
        (*row, group[index - 1][3] != row[3] if index else None)
        for group in group_by_key(events)
        for index, row in enumerate(group)
    ]
    assert (
        collect_tuples(
            mark_changes(
                make_shuffled_events(spark, events),
                ["key"],
                ["time", "id"],
                ["value"],
                slice_rows,
            )
        )
        == expected
    )


@SLICE_ROWS
def test_rows_are_numbered_across_slices(spark, events, slice_rows):
    expected = [
        (*row, row_number)
        for group in group_by_key(events)
        for row_number, row in enumerate(group, 1)
    ]
    assert (
        collect_tuples(
            add_group_row_number(
                make_shuffled_events(spark, events),
                ["key"],
                ["time", "id"],
                "number",
                slice_rows,
            )
        )
        == expected
    )


@SLICE_ROWS
def test_runs_are_merged_across_slices(spark, events, slice_rows):
    expected = []
    for group in group_by_key(events):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[3])]
        next_ids = [run[0][2] for run in runs[1:]] + [None]
        expected += [
            (*run[0], index + 1, len(run), next_ids[index])
            for index, run in enumerate(runs)
        ]
    collapsed_df = collapse_runs(
        make_shuffled_events(spark, events),
        ["key"],
        ["time", "id"],
        ["value"],
        ["id"],
        slice_rows,
    )
    assert collect_tuples(collapsed_df) == expected


def test_single_large_group_is_distributed_across_partitions(spark, eight_tasks):
    skewed_df = spark.range(20_000).selectExpr(
        "'only' AS key", "0 AS time", "id", "id % 3 AS value"
    )
    assert (
        max_partition_fraction(
            mark_changes(
                skewed_df, ["key"], ["time", "id"], ["value"], min_slice_rows=1
            )
        )
        < 0.25
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    with disable_broadcast_joins(spark):
        actual = collect_tuples(
            lookup(skewed_df, lookup_df, "key", table_size=1, spread_by=["id"], how=how)
        )
    assert actual == collect_tuples(skewed_df.join(lookup_df, "key", how))


def test_salted_lookup_distributes_hot_and_null_keys(spark, eight_tasks):
    skewed_df = spark.range(20_000).selectExpr("IF(id % 2 = 0, 7, NULL) AS key", "id")
    lookup_df = spark.range(500).selectExpr("int(id) AS key", "-id AS value")
    with disable_broadcast_joins(spark):
        assert (
            max_partition_fraction(
                lookup(
                    skewed_df,
                    lookup_df,
                    "key",
                    table_size=1,
                    spread_by=["id"],
                    how="left",
                )
            )
            < 0.25
        )


def test_precomputed_total_gives_same_hot_keys(spark):
    counts_df = spark.createDataFrame(
        [("shared", 1_000), (None, 500), ("rare", 1)], "key string, uses bigint"
    )
    hot_keys = hot_keys_from_counts(counts_df, "key", "uses")
    assert (
        len(hot_keys) == 2
        and hot_keys_from_counts(counts_df, "key", "uses", total=1_501) == hot_keys
    )


def test_global_row_numbers_are_consecutive_across_partitions(
    spark, events, eight_tasks
):
    numbered_df = add_global_row_number(
        make_shuffled_events(spark, events),
        ["key", "time", "id"],
        "number",
        start=2**40,
    )
    assert collect_tuples(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(events, 2**40)
    ]


def test_generated_surrogate_keys_are_new_and_unique(spark):
    df = spark.range(0, 1_000, 1, numPartitions=100).selectExpr(
        "id", "IF(id % 3 = 0, id, NULL) AS key"
    )
    filled_rows = collect_tuples(fill_surrogate_keys(df, "key", above=999))
    assert len({key for _, key in filled_rows}) == 1_000
    assert all(
        key == row_id if row_id % 3 == 0 else key > 999 for row_id, key in filled_rows
    )


def test_upsert_overwrites_with_nulls_and_preserves_omitted_rows_and_columns(spark):
    schema = "key string, value int, total int, version int"
    target_rows = [(key, 1, 1, 5, "kept") for key in ("newer", "older", "untouched")]
    target_df = spark.createDataFrame(target_rows, f"{schema}, note string")
    updates_df = spark.createDataFrame(
        [("newer", None, 2, 6), ("older", 9, 2, 4), ("unknown", 9, 2, 1)], schema
    )
    merged_df = upsert(
        target_df,
        updates_df,
        ["key"],
        {"total": "old.total + new.total"},
        only_if="new.version > old.version",
    )
    assert collect_tuples(merged_df) == [
        ("newer", None, 3, 6, "kept", False),
        ("older", 1, 1, 5, "kept", False),
        ("unknown", 9, 2, 1, None, True),
        ("untouched", 1, 1, 5, "kept", False),
    ]


def test_enforce_keys_allows_nulls_and_reports_each_violation(spark):
    parent = Table("parent", dict(parent_id="bigint"), key=("parent_id",))
    columns = dict(a="string", b="string", parent_id="bigint")
    child = Table("child", columns, key=("a", "b"), foreign_keys={"parent_id": parent})
    valid_rows = [
        ("x", "y", 1),
        ("y", "x", None),
        ("xy", "", 1),
        ("x", None, 1),
        ("x", None, 1),
    ]

    def check_keys(child_rows):
        enforce_keys(
            {
                parent: make_df(spark, parent, [(1,)]),
                child: make_df(spark, child, child_rows),
            }
        )

    check_keys(valid_rows)
    with pytest.raises(
        ConstraintViolation,
        match=r"child\(a,b\) has 1 repeated.*parent\(parent_id\) lacks",
    ):
        check_keys([*valid_rows, ("x", "y", 2)])


def test_connected_components_of_long_path_star_and_cycle_graphs(spark):
    edges = [(n, n + 1) for n in range(200)] + [(1_000, n) for n in range(1_001, 1_300)]
    edges += [
        (2_000, 2_001),
        (2_001, 2_002),
        (2_002, 2_000),
        (2_001, 2_000),
        (3_000, 3_000),
    ]
    labels = collect_tuples(
        connected_components(spark.createDataFrame(edges, "a int, b int")).rows,
        "component",
        "node",
    )
    components = sort_rows(
        tuple(node for _, node in group) for group in group_by_key(labels)
    )
    assert components == [
        tuple(range(201)),
        tuple(range(1_000, 1_300)),
        (2_000, 2_001, 2_002),
    ]
