"""Detect near-duplicate embeddings by thresholding an NN-descent graph, with recall audited on a sample."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.llm.classes import (
    compare_in_tiles,
    propagate_to_duplicates,
    merge_partial_components,
)
from voxmart.llm.families import build_core_components, with_families
from voxmart.llm.nn_descent import NNDescent, unit_vectors
from voxmart.llm.rows import deduplicate_by_key
from voxmart.operators.skew import lookup
from voxmart.runtime.scratch import Checkpoint, ScratchSpace, save

log = logging.getLogger(__name__)

_MAX_ATTEMPTS = 4

# Prevents floating-point error from classifying a vector just outside a core as a member.
_COSINE_MARGIN = 1e-9


def embedding_duplicates(
    embeddings: DataFrame, search: NNDescent = NNDescent()
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id`, `kept` and `audited_recall` per vector.

    Vectors (`vec_id`, `embedding`, `label`) with the same label and dimension are compared in double
    precision. `n_links` counts the other vectors found with a cosine similarity at or above the threshold.
    `component_id` is the minimum id in the connected component, and that vector is `kept`. If recall is
    below target, the search retries with more trees, and logs a warning after `_MAX_ATTEMPTS` attempts.
    `audited_recall` is the lower of the recalls for high-degree (`crowded`) and low-degree vectors. It is
    null (unknown) if no sampled vector has a link other than to its exact duplicates.

    A vector that is null, empty or zero, has a null or non-finite element, or has no label gets no links.
    Identical vectors are always linked. Rows are deduplicated by id, keeping the last by label and
    embedding; rows with a null id are dropped. Other columns are ignored, and empty input gives empty output.
    """
    with_ids = embeddings.selectExpr(
        "bigint(vec_id) AS id", "label", "embedding"
    ).filter("id IS NOT NULL")
    is_valid = F.expr("""label IS NOT NULL AND exists(embedding, x -> x != 0)
           AND forall(embedding, x -> abs(double(x)) < double('inf'))""").eqNullSafe(
        True
    )
    df = deduplicate_by_key(with_ids, "id", "label", "embedding")
    df = df.withColumn(
        "fingerprint",
        F.expr("struct(xxhash64(label, embedding), xxhash64(1, label, embedding))"),
    )

    with ScratchSpace(embeddings.sparkSession) as scratch:
        vectors = scratch.save(
            df.filter(is_valid)
            .groupBy("fingerprint", F.expr("xxhash64(label, size(embedding)) AS space"))
            .agg(
                F.min("id").alias("id"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
        ).rows
        components, recall = _find_components(vectors, search, scratch)
        assignments = (
            propagate_to_duplicates(components, vectors, df.filter(is_valid))
            .unionByName(df.filter(~is_valid).select("id"), allowMissingColumns=True)
            .selectExpr(
                "id AS vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(class_id, id) AS component_id",
            )
        )
        return save(assignments).rows.withColumns(
            {
                "kept": F.expr("vec_id = component_id"),
                "audited_recall": F.lit(recall).cast("double"),
            }
        )


def _find_components(
    vectors: DataFrame, search: NNDescent, scratch: ScratchSpace
) -> tuple[DataFrame, float | None]:
    """Return `id`, `class_id` and `links` for the distinct vectors that have links, and the estimated recall."""
    space_sizes = vectors.groupBy("space").agg(F.count("*").alias("population"))
    spaces = scratch.save(space_sizes, most="max(population)", total="sum(population)")
    trees = range(search.trees_needed(spaces.measures["most"] or 0))
    ground_truth = _sample_ground_truth(
        vectors, spaces.measures["total"] or 0, search, scratch
    )
    graph = None
    for _ in range(_MAX_ATTEMPTS):
        edges, oversized_leaves = search.seed(vectors, spaces, trees, scratch)
        if oversized_leaves.count:
            edges = edges.union(
                _connect_oversized_leaves(
                    oversized_leaves.rows, vectors, search, scratch
                )
            )
        graph = search.descend(
            edges if graph is None else edges.union(graph.drop("to_beat")),
            vectors,
            scratch,
        ).rows
        components = _count_links(graph, vectors, search, scratch).rows
        recall = (
            None if ground_truth is None else _estimate_recall(components, ground_truth)
        )
        if recall is None or recall >= search.recall:
            break
        trees = range(trees.stop, 2 * trees.stop)
    else:
        log.warning(
            "The audited recall is %.3f, below the target of %.3f.",
            recall,
            search.recall,
        )
    return components, recall


def _connect_oversized_leaves(
    members: DataFrame, vectors: DataFrame, search: NNDescent, scratch: ScratchSpace
) -> DataFrame:
    """Return edges spanning each component within oversized leaves, flagged `crowded` for exact link counting."""
    # A vector belongs to one leaf per tree, and cores and tiles need a unique id for each membership.
    memberships = scratch.save(
        members.selectExpr(
            "id AS vector",
            "leaf AS group",
            "1L AS copies",
            "monotonically_increasing_id() AS id",
        )
    )
    embeddings = memberships.rows.join(
        vectors.selectExpr("id AS vector", "embedding"), "vector"
    ).select("id", "embedding")
    partials = scratch.save(
        _compute_exact_components(memberships.rows, embeddings, search, scratch)
        .select("id", "root")
        .distinct()
    ).rows
    roots = memberships.rows.selectExpr("id AS root", "vector AS neighbour")
    edges = lookup(
        partials, roots, "root", table_size=memberships.size, spread_by=["id"]
    ).join(memberships.rows, "id")
    return edges.selectExpr(
        "vector AS id", "neighbour", "1D AS cosine", "true AS crowded"
    )


def _count_links(
    graph: DataFrame, vectors: DataFrame, search: NNDescent, scratch: ScratchSpace
) -> Checkpoint:
    """Count links per vector, using cores and tiles between high-degree (`crowded`) vectors and the graph otherwise."""
    edges = graph.filter(F.col("cosine") >= search.threshold)
    neighbourhoods = edges.groupBy("id").agg(
        F.expr("array_append(collect_list(neighbour), id) AS star")
    )
    partials = neighbourhoods.selectExpr(
        "explode(star) AS id", "array_min(star) AS root", "0L AS links"
    )
    components = scratch.save(
        merge_partial_components(partials, scratch).drop("links")
    ).rows

    symmetrize_sql = (
        "inline(array(struct(id, neighbour), struct(neighbour AS id, id AS neighbour)))"
    )
    sparse_links = edges.filter("NOT crowded").selectExpr(symmetrize_sql).distinct()
    sparse_links = sparse_links.join(
        vectors.selectExpr("id AS neighbour", "copies AS links"), "neighbour"
    )

    high_degree = components.join(edges.filter("crowded"), "id", "left_semi").join(
        vectors.select("id", "copies"), "id"
    )
    high_degree = scratch.save(
        high_degree.selectExpr("id", "class_id AS group", "copies")
    ).rows
    dense_links = _compute_exact_components(
        high_degree, vectors.select("id", "embedding"), search, scratch
    )

    links = sparse_links.select("id", "links").union(dense_links.select("id", "links"))
    return scratch.save(
        links.groupBy("id").agg(F.sum("links").alias("links")).join(components, "id")
    )


def _compute_exact_components(
    items: DataFrame, embeddings: DataFrame, search: NNDescent, scratch: ScratchSpace
) -> DataFrame:
    """Return `id`, `root` and `links` covering every link between items (`id`, `group`, `copies`) in the same group."""
    weighted = items.withColumn("weight", F.lit(1 / (2 * search.leaf_size)))
    assignments = with_families(
        weighted, embeddings, partial(_is_core, search.threshold), scratch
    )
    members = assignments.selectExpr(
        "id", "copies", "family", "core", "group_families AS partners"
    ).join(embeddings, "id")
    return compare_in_tiles(
        members, partial(_make_cosine_comparer, search.threshold)
    ).union(build_core_components(assignments))


def _is_core(threshold: float, block: pa.RecordBatch, models: int) -> np.ndarray:
    """Return a mask of the vectors within half the threshold angle of the centroid of the first `models` rows."""
    vectors = unit_vectors(block["embedding"])
    centroid = vectors[:models].sum(axis=0)
    return vectors @ centroid > (
        math.sqrt((1 + threshold) / 2) + _COSINE_MARGIN
    ) * np.linalg.norm(centroid)


def _make_cosine_comparer(
    threshold: float, batch: pa.RecordBatch
) -> Callable[[slice, slice], np.ndarray]:
    embeddings = batch["embedding"]
    return (
        lambda left, right: unit_vectors(embeddings[left])
        @ unit_vectors(embeddings[right]).T
        >= threshold
    )


def _sample_ground_truth(
    vectors: DataFrame, num_vectors: int, search: NNDescent, scratch: ScratchSpace
) -> DataFrame | None:
    """Compute exact link counts by hash bucket, until enough low-degree vectors have links or no buckets remain.

    At that sample size, a search at the target recall misses three on average, and at least one with 95% probability.
    """
    target_size = 3 / (1 - search.recall)
    num_buckets = math.ceil(num_vectors / search.audited) if search.audited else 0
    results, low_degree_count = [], 0
    for bucket in range(num_buckets):
        sample = vectors.filter(f"pmod(xxhash64(id), {num_buckets}) = {bucket}").select(
            "id", "space", "embedding"
        )
        sample_bc = vectors.sparkSession.sparkContext.broadcast(sample.toArrow())
        checkpoint = scratch.save(
            _count_true_links(vectors, sample_bc, search),
            uncrowded="count_if(NOT crowded)",
        )
        sample_bc.destroy()
        if checkpoint.count:
            results.append(checkpoint.rows)
            low_degree_count += checkpoint.measures["uncrowded"]
        if low_degree_count >= target_size:
            break
    return reduce(lambda acc, df: acc.union(df), results) if results else None


def _estimate_recall(components: DataFrame, ground_truth: DataFrame) -> float:
    """Return the lower of the mean recalls for high-degree and low-degree vectors.

    High-degree vectors are counted exactly, so a combined average could hide missed isolated pairs.
    """
    recall = F.expr("avg(least(1D, coalesce(links, 0) / true_links)) AS share")
    return (
        ground_truth.join(components, "id", "left")
        .groupBy("crowded")
        .agg(recall)
        .agg(F.min("share"))
        .first()[0]
    )


def _count_true_links(
    vectors: DataFrame, sample_bc: Broadcast, search: NNDescent
) -> DataFrame:
    """Compute `true_links` and the `crowded` flag by brute force for the sampled vectors that have links."""
    vectors = vectors.select("id", "space", "copies", "embedding")
    threshold = search.threshold

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sample_spaces = sample_bc.value["space"].to_numpy()
        for batch in batches:
            spaces = batch["space"].to_numpy()
            for space in np.intersect1d(spaces, sample_spaces):
                sample = sample_bc.value.filter(pa.array(sample_spaces == space))
                ids = sample["id"].to_numpy()
                candidates = batch.filter(pa.array(spaces == space))
                cosines = (
                    unit_vectors(sample["embedding"].combine_chunks())
                    @ unit_vectors(candidates["embedding"]).T
                )
                adjacency = (cosines >= threshold) & (
                    ids[:, None] != candidates["id"].to_numpy()
                )
                link_counts = adjacency @ candidates["copies"].to_numpy()
                result = pa.record_batch(
                    {
                        "id": ids,
                        "links": link_counts,
                        "neighbours": adjacency.sum(axis=1),
                    }
                )
                yield result.filter(pa.array(link_counts > 0))

    return (
        vectors.mapInArrow(
            count_partition_links, "id bigint, links bigint, neighbours bigint"
        )
        .groupBy("id")
        .agg(
            F.sum("links").alias("true_links"),
            (F.sum("neighbours") >= search.max_neighbours).alias("crowded"),
        )
    )
