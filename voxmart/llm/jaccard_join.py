"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

Texts with identical shingle sets are deduplicated, `chosen_path` generates candidates from the
remaining sketches, and only the candidates' texts are shuffled for exact comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.llm.chosen_path import ChosenPath
from voxmart.llm.classes import (
    compare_in_tiles,
    propagate_to_duplicates,
    merge_partial_components,
)
from voxmart.llm.families import build_core_components, with_families
from voxmart.llm.rows import deduplicate_by_key, bloom_semi_join, prefiltered_anti_join
from voxmart.llm.shingles import SKETCH_COLUMNS, build_shingle_sets
from voxmart.llm.words import chunk_texts
from voxmart.operators.skew import lookup
from voxmart.runtime.scratch import ScratchSpace, save

# Approximate limits on the shingles and texts of a group in one side of a tile.
_BLOCK_SHINGLES = 2**19
_BLOCK_TEXTS = 1024

# Sized so that a chunk's shingles stay in the CPU cache while all MinHash values are computed.
_SLICE_BYTES = 2**19


def jaccard_join(
    documents: DataFrame, search: ChosenPath = ChosenPath(), shingle_words: int = 5
) -> DataFrame:
    """Cluster near-duplicates, returning one row per document: `doc_id`, `class_id`, `n_links` and `kept`.

    `n_links` counts the other documents found with similarity at or above the threshold; pairs below
    it are never linked. `class_id` is the lowest id in the connected component, and that document
    is marked `kept`. Word comparison ignores case and punctuation.

    Null texts match nothing. A text shorter than a shingle matches texts with the same words, and a
    text with no words, such as an empty string, matches its exact duplicates. Long texts are not
    truncated. Rows are deduplicated by id, keeping the text that sorts last; rows with a null id are
    dropped. Other columns are ignored, and empty input produces empty output.
    """
    return _run_similarity_join(
        deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text"),
        search,
        shingle_words,
    )


def drop_near_duplicates(
    documents: DataFrame, search: ChosenPath = ChosenPath(), shingle_words: int = 5
) -> DataFrame:
    """Return the documents that `jaccard_join` keeps, with all columns. Rows with a null id are retained."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    duplicate_ids = save(
        _run_similarity_join(documents, search, shingle_words)
        .filter("NOT kept")
        .select("doc_id")
    )
    return prefiltered_anti_join(documents, duplicate_ids, "doc_id")


def _run_similarity_join(
    documents: DataFrame, search: ChosenPath, shingle_words: int
) -> DataFrame:
    docs_with_id = documents.selectExpr("bigint(doc_id) AS id", "text").filter(
        "id IS NOT NULL"
    )
    texts = docs_with_id.filter("text IS NOT NULL")
    with ScratchSpace(documents.sparkSession) as scratch:
        sketches = scratch.save(
            texts.mapInArrow(
                partial(_compute_sketches, shingle_words),
                f"id bigint, {SKETCH_COLUMNS}",
            )
        ).rows
        distinct_sets = scratch.save(
            sketches.groupBy(
                "fingerprint", "size", "tokens", "sketch", "signature"
            ).agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        ).rows

        candidates = scratch.save(
            _build_candidates(search.clusters(distinct_sets, scratch), distinct_sets)
        )
        family_members = with_families(
            candidates.rows,
            texts,
            partial(_is_core, search.threshold, shingle_words),
            scratch,
        )
        candidate_texts = bloom_semi_join(texts, candidates, "id").join(
            _with_partner_families(family_members, scratch), "id"
        )
        tile_components = compare_in_tiles(
            candidate_texts,
            partial(_make_jaccard_comparer, search.threshold, shingle_words),
        )
        partial_components = tile_components.union(
            build_core_components(family_members)
        )
        components = (
            propagate_to_duplicates(
                merge_partial_components(partial_components, scratch),
                distinct_sets,
                sketches,
            )
            .unionByName(
                docs_with_id.filter("text IS NULL").select("id"),
                allowMissingColumns=True,
            )
            .selectExpr(
                "id AS doc_id",
                "coalesce(class_id, id) AS class_id",
                "coalesce(n_links, 0) AS n_links",
            )
        )
        return save(components).rows.withColumn("kept", F.expr("doc_id = class_id"))


def _compute_sketches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        offset = 0
        for texts in chunk_texts(batch["text"], _SLICE_BYTES):
            yield pa.record_batch(
                {"id": batch["id"].slice(offset, len(texts))}
                | build_shingle_sets(texts, shingle_words).sketches()
            )
            offset += len(texts)


def _build_candidates(clusters: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return each clustered shingle set with its `weight`, its `clusters` and their lowest anchor as `group`.

    This puts most clusters in a single group, so their texts are shuffled once however many runs found them.
    """
    weight_sql = (
        f"least(1, greatest(size / {_BLOCK_SHINGLES}, 1 / {_BLOCK_TEXTS})) AS weight"
    )
    groups = clusters.groupBy("id").agg(
        F.min("anchor").alias("group"), F.collect_set("cluster").alias("clusters")
    )
    return groups.join(distinct_sets.selectExpr("id", "copies", weight_sql), "id")


def _with_partner_families(
    family_members: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add `partners`, the families that appear in each candidate's multi-family clusters."""
    cluster_members = family_members.selectExpr(
        "id", "family", "explode(clusters) AS cluster"
    )
    multi_family = scratch.save(
        cluster_members.groupBy("cluster")
        .agg(F.collect_set("family").alias("spanned"))
        .filter("size(spanned) > 1")
    )
    partners = (
        lookup(
            cluster_members,
            multi_family.rows,
            "cluster",
            table_size=multi_family.size,
            spread_by=["id"],
        )
        .groupBy("id")
        .agg(F.expr("array_distinct(flatten(collect_set(spanned))) AS partners"))
    )
    return family_members.join(partners, "id", "left").select(
        "id",
        "copies",
        "family",
        "core",
        F.coalesce("partners", F.array()).alias("partners"),
    )


def _is_core(
    threshold: float, shingle_words: int, block: pa.RecordBatch, models: int
) -> np.ndarray:
    return build_shingle_sets(block["text"], shingle_words).core(models, threshold)


def _make_jaccard_comparer(
    threshold: float, shingle_words: int, batch: pa.RecordBatch
) -> Callable[[slice, slice], np.ndarray]:
    def compute_match_matrix(left: slice, right: slice) -> np.ndarray:
        shingle_sets = build_shingle_sets(
            batch["text"][left.start : right.stop], shingle_words
        )
        return (
            shingle_sets.similarities(
                slice(left.stop - left.start), slice(right.start - left.start, None)
            )
            >= threshold
        )

    return compute_match_matrix
