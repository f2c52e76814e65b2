"""Tests for change detection in the batch report."""

import re
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import make_staged_df, staged_row, collect_tuples
from voxmart.history.batches import batch_report

COUNT_COLUMNS = (
    "row_count",
    "distinct_ids",
    "new_rows",
    "changed_rows",
    "repeated_rows",
)


def test_nulls_empty_strings_and_shifted_field_boundaries_are_changes_but_duplicates_are_not(
    spark,
):
    versions = [
        ("a,b", "c", None, "{}"),
        ("a", "b,c", None, "{}"),
        ("a", None, None, "{}"),
        (None, "a", None, "{}"),
        ("", "a", None, "{}"),
        ("", "a ", None, "{}"),
        ("", "A ", None, "{}"),
        ("", "A ", None, "3.00"),
        ("", "A ", Decimal(3), None),
        ("", "A ", Decimal("3.01"), None),
        ("", "", None, ""),
        (None, None, None, None),
    ]
    rows = [
        staged_row(staging_id, external_id)
        | dict(zip(("author_name", "content", "score", "metadata"), values))
        for external_id in ("A", "", None)
        for staging_id, values in enumerate(versions)
    ]
    assert collect_tuples(
        batch_report(make_staged_df(spark, *rows, *rows)), *COUNT_COLUMNS
    ) == [(72, 2, 3, 33, 36)]
    assert collect_tuples(batch_report(make_staged_df(spark))) == []


def test_invalid_utf8_strings_are_compared_bytewise(spark):
    # The corrupted strings are synthetic.
    staged_df = make_staged_df(
        spark,
        *(
            staged_row(n, content=hex_value)
            for n, hex_value in enumerate(["FF", "FE", "FE"])
        ),
    )
    assert collect_tuples(
        batch_report(
            staged_df.withColumn("content", F.unhex("content").cast("string"))
        ),
        *COUNT_COLUMNS,
    ) == [(3, 1, 1, 1, 1)]


def test_hot_key_changes_are_counted_across_slices(spark):
    staged_df = make_staged_df(
        spark, *(staged_row(n, "", content=f"text {n // 4}") for n in range(20_000))
    )
    assert collect_tuples(batch_report(staged_df), *COUNT_COLUMNS) == [
        (20_000, 1, 1, 4_999, 15_000)
    ]


def test_id_is_counted_once_per_batch_regardless_of_batch_order(spark):
    histories = {
        "rising": "aabb",
        "back": "aba",
        "falling": "ba",
        "gaps": [None, "a", None, "a"],
        "": [""],
        None: "ab",
    }
    rows = [
        staged_row(staging_id, external_id, batch_id=batch_id)
        for external_id, batch_ids in histories.items()
        for staging_id, batch_id in enumerate(batch_ids)
    ]
    report_df = batch_report(make_staged_df(spark, *rows))
    assert collect_tuples(report_df, "batch_id", "distinct_ids") == [
        (None, 1),
        ("", 1),
        ("a", 4),
        ("b", 3),
    ]


def test_hot_key_adds_no_extra_shuffle_or_sort_for_other_ids(spark, capsys):
    report_df = batch_report(
        make_staged_df(
            spark, *(staged_row(n, "" if n % 4 else str(n)) for n in range(40_000))
        )
    )
    report_df.explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(.*_slice#", plan) and plan.count("Sort [") == 1
    assert not re.search(
        r"hashpartitioning\(source_name#\d+, batch_id#\d+, external_id#", plan
    )
    assert collect_tuples(report_df, "distinct_ids") == [(10_001,)]
