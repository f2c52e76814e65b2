"""Tests for mixing sources to target weights."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_columns_preserved
from tests.support import collect_dicts, collect_tuples, disable_broadcast_joins
from voxmart.llm.mixing import MixtureConfig, mix_sources, plan_mix
from voxmart.llm.queries import MIXTURE


def make_corpus(spark, rows):
    return spark.createDataFrame(
        list(rows), "doc_id bigint, source string, text string"
    )


def compute_targets(spark, sizes: dict, config: MixtureConfig) -> dict:
    rows = [
        (doc_id, source, "w " * size)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    return dict(
        collect_tuples(plan_mix(make_corpus(spark, rows), config), "source", "target")
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # A budget of 1500 is split 5:2:1:5. "B" is capped immediately, "a" only after receiving its share of B's excess.
    targets = compute_targets(
        spark,
        {"a": 150, None: 440, "é": 400, "B": 10},
        MixtureConfig((5, 2, 1), budget=1.5),
    )
    assert targets == pytest.approx({"B": 20, "a": 300, "é": 300, None: 880})


def test_targets_with_named_weights_and_unreachable_budget(spark):
    sizes = {"a": 10, None: 10, "unnamed": 20}
    assert compute_targets(
        spark, sizes, MixtureConfig({"a": 3, None: 1}, budget=0.5)
    ) == {"a": 15, None: 5, "unnamed": 0}
    assert compute_targets(
        spark, sizes, MixtureConfig({"a": 3, None: 1}, budget=9)
    ) == {"a": 20, None: 20, "unnamed": 0}


def test_sampling_meets_targets_regardless_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "id doc_id", "string(least(id % 9, 5)) source", "repeat('w ', id % 7) text"
    )
    plan_rows = collect_dicts(plan_mix(df, MIXTURE))
    assert all(
        math.floor(row["rate"]) <= row["copies"] <= min(2, math.ceil(row["rate"]))
        for row in plan_rows
    )
    for source, target in {row["source"]: row["target"] for row in plan_rows}.items():
        sampled_size = sum(
            row["size"] * row["copies"] for row in plan_rows if row["source"] == source
        )
        assert sampled_size == pytest.approx(target, rel=0.04)

    expected = sorted(
        (row["doc_id"], copy_index + 1)
        for row in plan_rows
        for copy_index in range(row["copies"])
    )
    with disable_broadcast_joins(spark):
        assert (
            collect_tuples(
                mix_sources(df.repartition(5, "text"), MIXTURE), "doc_id", "copy_no"
            )
            == expected
        )


def test_handles_edge_case_rows(spark):
    conflicting_columns = ["row", "draw", "source_key", "weight", "_salt"]
    input_rows = [
        (1, "a", None),
        (2, "a", ""),
        (3, "b", "x y\vz"),
        (3, "b", "x y\vz"),
        (None, None, "w " * 300_000),
    ]
    df = make_corpus(spark, input_rows).withColumns(
        {name: F.lit(name) for name in [*conflicting_columns, "size", "copies"]}
    )
    mixed_rows = collect_dicts(mix_sources(df, MixtureConfig([1], budget=2)))

    assert_columns_preserved(mixed_rows, conflicting_columns)
    assert Counter((row["doc_id"], row["size"]) for row in mixed_rows) == {
        (3, 2): 4,
        (None, 300_000): 2,
    }
    assert collect_dicts(mix_sources(make_corpus(spark, []), MIXTURE)) == []
