"""Build an approximate nearest-neighbour graph of vectors with NN-descent.

Random projection trees initialise the graph. Local joins then compare each vector's forward and
reverse neighbours with one another until the link count converges. See Dong, Charikar and Li,
"Efficient k-nearest neighbor graph construction for generic similarity measures", WWW 2011.

A link is an edge that meets the similarity threshold. A neighbour list containing only links is saturated
and doubles in size. A vector that would exceed the maximum size is flagged `crowded` instead and keeps only
an edge into its component, so that dense clusters can be counted exactly without enumerating their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxmart.llm.classes import label_connected_components
from voxmart.llm.tasks import group_slices, map_groups
from voxmart.operators.skew import lookup
from voxmart.runtime.scratch import Checkpoint, ScratchSpace

_MAX_DEPTH = 32


def unit_vectors(embeddings: pa.Array) -> np.ndarray:
    """Convert non-zero embeddings of equal dimension to a matrix of L2-normalised rows."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


@dataclass(frozen=True)
class NNDescent:
    """An approximate search for pairs of vectors with a cosine similarity of at least `threshold`.

    Attributes:
        recall: The link recall required by the audit, averaged over the audited vectors.
        neighbours: The initial size of each neighbour list.
        max_neighbours: The list size beyond which a vector is flagged `crowded`.
        leaf_size: The approximate maximum number of vectors per tree leaf.
        audited: The approximate number of vectors the audit holds in memory at a time. 0 disables the audit.
    """

    threshold: float = 0.98
    recall: float = 0.99
    neighbours: int = 4
    max_neighbours: int = 64
    leaf_size: int = 512
    audited: int = 1024

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.neighbours <= self.max_neighbours
        ):
            raise ValueError(
                "Needs 0 < threshold < 1, 0 < recall < 1 and 0 < neighbours <= max_neighbours."
            )

    def trees_needed(self, vectors: int) -> int:
        """Estimate the trees needed for a pair at the threshold, unreachable via neighbours, to share a leaf."""
        depth = math.ceil(math.log2(max(1, vectors / self.leaf_size)))
        split_probability = 1 - (1 - math.acos(self.threshold) / math.pi) ** depth
        return (
            math.ceil(math.log((1 - self.recall) / 10, split_probability))
            if depth
            else 1
        )

    def seed(
        self,
        vectors: DataFrame,
        spaces: Checkpoint,
        trees: range,
        scratch: ScratchSpace,
    ) -> tuple[DataFrame, Checkpoint]:
        """Return the edges within the leaves of `trees`, and the members (`id`, `leaf`) of leaves too large for a task.

        `spaces` holds the vector count (`population`) of each `space`.
        """
        depth_sql = f"int(least({_MAX_DEPTH}, ceil(log2(greatest(1, population / {self.leaf_size})))))"
        signature_udf = F.arrow_udf(
            lambda embeddings: _hyperplane_signatures(trees, embeddings),
            "array<bigint>",
        )
        leaves = scratch.save(
            lookup(
                vectors.select(
                    "id", "space", signature_udf("embedding").alias("sides")
                ),
                spaces.rows,
                "space",
                table_size=spaces.size,
                spread_by=["id"],
                skew_of=vectors,
            )
            .selectExpr(
                "id",
                "space",
                f"{depth_sql} AS depth",
                "posexplode(sides) AS (tree, side)",
            )
            .selectExpr(
                "id",
                f"xxhash64(space, tree + {trees.start}, side & (shiftleft(1L, depth) - 1)) AS leaf",
            )
        ).rows
        # Oversized leaves are not split, as that would separate more pairs than `trees_needed` accounts for.
        oversized = scratch.save(
            leaves.groupBy("leaf").count().filter(F.col("count") >= 2 * self.leaf_size)
        )
        join_oversized = partial(
            lookup,
            leaves,
            oversized.rows,
            "leaf",
            table_size=oversized.size,
            spread_by=["id"],
        )
        bounded_members = join_oversized(how="left_anti").selectExpr(
            "id", "leaf AS group", "-1D AS to_beat"
        )
        return self._introduce(bounded_members, vectors), scratch.save(
            join_oversized(how="left_semi")
        )

    def descend(
        self, edges: DataFrame, vectors: DataFrame, scratch: ScratchSpace
    ) -> Checkpoint:
        """Refine the graph until the link count converges. Return `id`, `neighbour`, `cosine` and `crowded`."""
        graph = self._best(edges, scratch)
        while True:
            candidate_edges = self._introduce(self._neighbourhoods(graph.rows), vectors)
            prev_graph = graph
            graph = self._best(
                graph.rows.drop("to_beat").union(candidate_edges), scratch
            )
            if graph.measures["links"] <= prev_graph.measures["links"] * (
                1 + (1 - self.recall) / 10
            ):
                return graph

    def _neighbourhoods(self, graph: DataFrame) -> DataFrame:
        """Group each vector with its forward neighbours and its nearest reverse neighbours."""
        nearest_first = Window.partitionBy("neighbour").orderBy(F.desc("cosine"), "id")
        edges = graph.filter("NOT crowded").withColumn(
            "rank", F.row_number().over(nearest_first)
        )
        endpoints_sql = "inline(array(struct(id, to_beat), struct(neighbour AS id, NULL AS to_beat)))"
        return (
            edges.filter(F.col("rank") <= self.max_neighbours)
            .selectExpr("*", "explode(array(id, neighbour)) AS group")
            .selectExpr("group", endpoints_sql)
        )

    def _introduce(self, members: DataFrame, vectors: DataFrame) -> DataFrame:
        per_vector = members.groupBy("id").agg(
            F.collect_set("group").alias("groups"),
            F.coalesce(F.max("to_beat"), F.lit(1.0)).alias("to_beat"),
        )
        groups = per_vector.join(vectors, "id").selectExpr(
            "explode(groups) AS group", "id", "to_beat", "embedding"
        )
        join = partial(
            _local_join, self.threshold, self.neighbours, self.max_neighbours
        )
        schema = "id bigint, neighbour bigint, cosine double, crowded boolean"
        return map_groups(groups, "group", ["id"], partial(_local_joins, join), schema)

    def _best(self, edges: DataFrame, scratch: ScratchSpace) -> Checkpoint:
        """Keep each vector's top-k neighbours, with the similarity (`to_beat`) that a new candidate must exceed."""
        vector_window = Window.partitionBy("id")
        link_count = F.count_if(F.col("cosine") >= self.threshold).over(vector_window)
        doublings = F.ceil(
            F.log2(F.greatest(F.lit(1), (link_count + 1) / self.neighbours))
        )
        kth_cosine = F.max(
            F.when(F.col("rank") == F.col("length"), F.col("cosine"))
        ).over(vector_window)
        return scratch.save(
            edges.repartition("id")
            .groupBy("id", "neighbour")
            .agg(F.max("cosine").alias("cosine"), F.bool_or("crowded").alias("crowded"))
            .select(
                "id",
                "neighbour",
                "cosine",
                (
                    F.bool_or("crowded").over(vector_window)
                    | (link_count >= self.max_neighbours)
                ).alias("crowded"),
                (self.neighbours * F.pow(2, doublings)).alias("length"),
                F.row_number()
                .over(vector_window.orderBy(F.desc("cosine"), "neighbour"))
                .alias("rank"),
            )
            .filter("rank <= length")
            .select(
                "id",
                "neighbour",
                "cosine",
                "crowded",
                F.coalesce(kth_cosine, F.lit(-1.0)).alias("to_beat"),
            ),
            links=f"count_if(cosine >= {self.threshold!r}D AND NOT crowded)",
        )


def _hyperplane_signatures(trees: range, embeddings: pa.Array) -> pa.Array:
    """Compute one integer signature per vector and tree, whose bits encode the side of each random hyperplane."""
    dimensions = embeddings.value_lengths().to_numpy()
    signatures = np.zeros((len(embeddings), len(trees)), np.int64)
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        vectors = unit_vectors(embeddings.take(rows))
        for column, tree in enumerate(trees):
            planes = np.random.default_rng(tree).standard_normal(
                (dimension, _MAX_DEPTH)
            )
            signatures[rows, column] = np.packbits(vectors @ planes > 0).view(np.uint32)
    return pa.FixedSizeListArray.from_arrays(signatures.ravel(), len(trees)).cast(
        pa.list_(pa.int64())
    )


def _local_joins(join: Callable[..., tuple], groups: pa.RecordBatch) -> pa.RecordBatch:
    ids = groups["id"].to_numpy()
    to_beat = groups["to_beat"].to_numpy()
    group_edges = [
        join(ids[group], unit_vectors(groups["embedding"][group]), to_beat[group])
        for group in group_slices(groups["group"].to_numpy())
    ]
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*group_edges)],
        ["id", "neighbour", "cosine", "crowded"],
    )


def _local_join(
    threshold: float,
    neighbours: int,
    max_neighbours: int,
    ids: np.ndarray,
    vectors: np.ndarray,
    to_beat: np.ndarray,
) -> tuple:
    """Compare all pairs in one group and return the candidate edges for their neighbour lists."""
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -np.inf)
    is_link = cosines >= threshold
    is_candidate = is_link.copy()
    nearest = np.argpartition(-cosines, min(neighbours, len(ids)) - 1, axis=1)[
        :, :neighbours
    ]
    rows = np.arange(len(ids))[:, None]
    is_candidate[rows, nearest] |= cosines[rows, nearest] > to_beat[:, None]

    is_dense = is_link.sum(axis=1) >= max_neighbours
    if is_dense.any():
        # Also flag vectors linked to a dense cluster, since one group contains only some of their links to it.
        is_dense |= is_link[:, is_dense].any(axis=1)
        roots = label_connected_components(len(ids), *np.nonzero(is_link))[is_dense]
        is_candidate[is_dense] = False
        is_candidate[is_dense, roots], cosines[is_dense, roots] = True, 1.0
    src, dst = np.nonzero(is_candidate)
    return ids[src], ids[dst], cosines[src, dst], is_dense[src]
