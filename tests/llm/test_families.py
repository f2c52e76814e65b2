"""Tests for cluster cores and tiled comparison, using 1-D points that are linked when at most 10 apart."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import compute_components_and_degrees
from tests.support import collect_tuples, disable_broadcast_joins
from voxmart.llm.classes import compare_in_tiles, merge_partial_components
from voxmart.llm.families import build_core_components, with_families
from voxmart.llm.shingles import ShingleSets
from voxmart.llm.words import counts_to_offsets
from voxmart.runtime.scratch import ScratchSpace


def cluster_points(spark, points: list[int], block_size: int) -> tuple[dict, int]:
    """Return each linked point's cluster ID and degree, along with the number of pairwise comparisons."""
    num_comparisons = spark.sparkContext.accumulator(0)

    def is_core(block, sample_size):
        positions = block["place"].to_numpy()
        return np.abs(positions - np.median(positions[:sample_size])) <= 5

    def make_comparator(batch):
        def compare_pairs(left, right):
            distances = np.abs(
                np.subtract.outer(
                    batch["place"][left].to_numpy(), batch["place"][right].to_numpy()
                )
            )
            num_comparisons.add(distances.size)
            return distances <= 10

        return compare_pairs

    points_df = spark.createDataFrame(
        pa.table({"id": range(len(points)), "place": points})
    )
    items_df = points_df.selectExpr(
        "id", "0L AS group", "1L AS copies", f"1 / {block_size} AS weight"
    )
    with ScratchSpace(spark) as scratch:
        assigned_df = with_families(items_df, points_df, is_core, scratch)
        tiled_df = compare_in_tiles(
            assigned_df.selectExpr("*", "group_families AS partners").join(
                points_df, "id"
            ),
            make_comparator,
        )
        rows = collect_tuples(
            merge_partial_components(
                tiled_df.union(build_core_components(assigned_df)), scratch
            )
        )
    return {
        point_id: (cluster_id, degree) for point_id, cluster_id, degree in rows
    }, num_comparisons.value


def test_core_members_are_only_compared_with_non_core_points(spark):
    points = [i % 5 for i in range(20_000)] + [12, 21]
    clusters, num_comparisons = cluster_points(spark, points, block_size=500)
    assert clusters == {
        **{i: (0, 19_999 + (points[i] >= 2)) for i in range(20_000)},
        20_000: (0, 12_001),
        20_001: (0, 1),
    }
    assert num_comparisons <= 2 * len(points)


@pytest.mark.parametrize("block_size", [1, 7])
def test_dispersed_group_matches_brute_force_even_with_empty_blocks(spark, block_size):
    points = [i * i % 31 for i in range(40)]
    edges = [
        (a, b)
        for a, b in combinations(range(40), 2)
        if abs(points[a] - points[b]) <= 10
    ]
    with disable_broadcast_joins(spark):
        assert cluster_points(spark, points, block_size)[
            0
        ] == compute_components_and_degrees(range(40), edges)


@given(
    st.lists(st.sets(st.integers(0, 60), max_size=9), min_size=3, max_size=12),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_all_core_pairs_meet_jaccard_threshold(diffs, threshold):
    members = [sorted(set(range(40)) ^ diff) for diff in diffs]
    shingle_sets = ShingleSets(
        np.concatenate(members).astype(np.uint64),
        counts_to_offsets([len(member) for member in members]),
    )
    core = [
        set(member)
        for member, is_core in zip(members, shingle_sets.core(3, threshold))
        if is_core
    ]
    assert all(len(a & b) / len(a | b) >= threshold for a, b in combinations(core, 2))
