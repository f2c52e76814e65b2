"""Find candidate clusters of similar sets by recursively partitioning on sampled tokens.

A set's tokens are its MinHash values. Each bucket samples 1 / threshold token positions on average
and splits on the token at each, so a pair at the threshold shares one child bucket on average while
dissimilar pairs are quickly separated. Small buckets are compared by brute force, as are dense ones,
which further splits would not shrink. See Christiani, Pagh and Sivertsen, "Scalable and robust
set similarity join", ICDE 2018.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.llm.classes import label_connected_components
from voxmart.llm.shingles import MIN_HASHES, sketches_to_matrix
from voxmart.llm.tasks import map_groups
from voxmart.llm.words import GOLDEN_RATIO, mix64
from voxmart.operators.skew import hot_keys_from_counts, salted_join
from voxmart.runtime.scratch import Checkpoint, ScratchSpace
from voxmart.runtime.session import fits_broadcast

# A bucket is dense if the mean similarity of its sets is at least this fraction of the threshold.
_DENSE_FRACTION = 0.7

# Tree depth assumed for the initial number of runs. Deeper trees trigger extra runs to maintain recall.
_EXPECTED_DEPTH = 5

_BYTES_PER_BUCKET = 16


@dataclass(frozen=True)
class ChosenPath:
    """Approximate search for pairs with a Jaccard similarity of at least `threshold`.

    Attributes:
        recall: Probability of finding a pair exactly at the threshold. It is higher for more similar pairs.
        small_bucket: Buckets with at most this many sets are compared pairwise instead of split.
    """

    threshold: float = 0.8
    recall: float = 0.995
    small_bucket: int = 256

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.small_bucket > 0
        ):
            raise ValueError(
                "Needs 0 < threshold <= 1, 0 < recall < 1 and a positive small_bucket."
            )

    def runs_needed(self, depth: int) -> int:
        """Return the number of independent runs needed to reach the target recall with `depth` splits per path."""
        min_branches, extra_prob = divmod(1 / self.threshold, 1)
        miss_prob = 0.0
        for _ in range(depth):
            child_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = child_miss_prob**min_branches * (
                1 - extra_prob + extra_prob * child_miss_prob
            )
        return (
            math.ceil(math.log(0.9 * (1 - self.recall), miss_prob)) if miss_prob else 1
        )

    @property
    def min_equal_hashes(self) -> int:
        """Number of MinHash values a candidate pair must share. This filter uses 10% of the false negative budget."""
        binomial_pmf = [
            math.comb(MIN_HASHES, k)
            * self.threshold**k
            * (1 - self.threshold) ** (MIN_HASHES - k)
            for k in range(MIN_HASHES + 1)
        ]
        return int(np.searchsorted(np.cumsum(binomial_pmf), 0.1 * (1 - self.recall)))

    def clusters(self, sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return overlapping clusters of candidate pairs as `cluster`, `anchor` (its minimum id) and `id`.

        `sets` must have a unique `id` and the sketch columns from `shingles`. The result may contain duplicates.
        """
        levels, completed_runs, depth = [], 0, _EXPECTED_DEPTH
        while completed_runs < (required_runs := self.runs_needed(depth)):
            new_levels = list(
                self._descend(sets, range(completed_runs, required_runs), scratch)
            )
            levels, completed_runs, depth = (
                levels + new_levels,
                required_runs,
                max(depth, len(new_levels)),
            )

        def union_leaves(kind: str) -> DataFrame:
            return reduce(
                DataFrame.union,
                (
                    level.members_of(kind).select("path", "anchor", "id")
                    for level in levels
                ),
            )

        small_leaves = (
            union_leaves("small")
            .drop("anchor")
            .join(sets.select("id", "size", "sketch"), "id")
        )
        compare = partial(_compare_sketches, self.threshold, self.min_equal_hashes)
        small_clusters = map_groups(
            small_leaves,
            "path",
            ["id"],
            compare,
            "cluster bigint, anchor bigint, id bigint",
        )
        return small_clusters.union(union_leaves("dense"))

    def _descend(
        self, sets: DataFrame, runs: range, scratch: ScratchSpace
    ) -> Iterator[_TreeLevel]:
        """Yield tree levels breadth-first for all runs at once, until no bucket needs further splitting."""
        roots = F.explode(F.array(*(F.xxhash64(F.lit(run)) for run in runs)))
        level = self._split(sets.withColumn("path", roots), scratch)
        yield level
        while level.buckets.measures["open"]:
            level = self._split(scratch.save(level.members_of("open")).rows, scratch)
            yield level

    def _split(self, parents: DataFrame, scratch: ScratchSpace) -> _TreeLevel:
        """Assign sets to child buckets, estimating each child's density from four random members."""
        min_branches, extra_prob = divmod(1 / self.threshold, 1)
        branch_count = f"{int(min_branches)} + IF(pmod(xxhash64(path), 65536) < {extra_prob * 65536}, 1, 0)"
        token = f"substr(tokens, 4 * int(pmod(xxhash64(path, branch), {MIN_HASHES})) + 1, 4)"
        members = parents.selectExpr(
            "*", f"explode(sequence(1, {branch_count})) AS branch"
        ).selectExpr(
            f"xxhash64(path, branch, {token}) AS path", "id", "tokens", "signature"
        )

        samples = [
            f"{agg}_by(signature, hash(path, id, {seed}))"
            for agg in ("min", "max")
            for seed in (0, 1)
        ]
        hamming_distances = [
            f"bit_count({left} ^ {right})" for left, right in combinations(samples, 2)
        ]
        similarity = (
            f"1 - ({' + '.join(hamming_distances)}) / {32 * len(hamming_distances)}"
        )
        kind = f"""CASE WHEN count(1) <= {self.small_bucket} THEN 'small'
                        WHEN {similarity} >= {_DENSE_FRACTION * self.threshold} THEN 'dense' ELSE 'open' END"""
        buckets = (
            members.groupBy("path")
            .agg(
                F.expr(f"{kind} AS fate"),
                F.min("id").alias("anchor"),
                F.count("*").alias("sets"),
            )
            .filter("sets > 1")
        )
        counts = {
            kind: f"count_if(fate = '{kind}')" for kind in ("small", "dense", "open")
        }
        return _TreeLevel(members, scratch.save(buckets, **counts))


@dataclass(frozen=True)
class _TreeLevel:
    """The sets at one depth, keyed by `path`, and the classification (`fate`) of each non-singleton bucket."""

    members: DataFrame
    buckets: Checkpoint

    def members_of(self, kind: str) -> DataFrame:
        """Return the members of buckets of the given kind. Hot keys are salted from known sizes, with no extra scan."""
        selected = self.buckets.rows.filter(F.col("fate") == kind).select(
            "path", "anchor"
        )
        if fits_broadcast(
            selected.sparkSession, self.buckets.measures[kind] * _BYTES_PER_BUCKET
        ):
            return self.members.join(F.broadcast(selected), "path")
        hot_keys = hot_keys_from_counts(self.buckets.rows, "path", "sets")
        return salted_join(self.members, selected, "path", "inner", hot_keys, ["id"])


def _compare_sketches(
    threshold: float, min_equal: int, buckets: pa.RecordBatch
) -> pa.RecordBatch:
    """Compare sketches pairwise within small buckets and return the connected components of similar pairs.

    A cluster's id is a hash of its members, so a cluster found by several runs produces identical rows.
    """
    paths, ids, sizes = (buckets[name].to_numpy() for name in ("path", "id", "size"))
    sketches = sketches_to_matrix(buckets["sketch"])
    left, offset, pairs = np.arange(len(ids)), 0, []
    while len(left):
        offset += 1
        left = left[left + offset < len(ids)]
        left = left[paths[left] == paths[left + offset]]
        size_ratio = sizes[left] / sizes[left + offset]
        matches = left[np.minimum(size_ratio, 1 / size_ratio) >= threshold - 1e-9]
        matches = matches[
            np.count_nonzero(sketches[matches] == sketches[matches + offset], axis=1)
            >= min_equal
        ]
        pairs.append([matches, matches + offset])

    roots = label_connected_components(len(ids), *np.concatenate(pairs, axis=1))
    cluster_ids = np.zeros(len(ids), np.uint64)
    np.add.at(cluster_ids, roots, mix64(ids.astype(np.uint64) + GOLDEN_RATIO))
    clusters = pa.record_batch(
        {"cluster": cluster_ids[roots].view(np.int64), "anchor": ids[roots], "id": ids}
    )
    return clusters.filter(pa.array(np.bincount(roots)[roots] > 1))
