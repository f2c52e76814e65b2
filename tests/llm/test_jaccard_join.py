"""Tests for near-duplicate detection with the Jaccard similarity join."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    compute_components_and_degrees,
    make_documents,
    random_text,
    random_words,
)
from tests.support import (
    collect_dicts,
    settings,
    collect_tuples,
    disable_broadcast_joins,
)
from voxmart.llm import jaccard_join as module
from voxmart.llm import queries
from voxmart.llm.chosen_path import ChosenPath
from voxmart.llm.jaccard_join import drop_near_duplicates, jaccard_join


def brute_force_clusters(texts: dict, threshold=0.8) -> dict:
    inverted_index, sizes = defaultdict(list), {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\W_]+", text.lower())
        shingles = {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        }
        sizes[doc_id] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, num_shingles in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(doc_ids, 2), num_shingles))
    edges = [
        (a, b)
        for (a, b), count in overlaps.items()
        if count / (sizes[a] + sizes[b] - count) >= threshold
    ]
    return compute_components_and_degrees(texts, edges)


def collect_clusters(df) -> dict:
    return {
        row["doc_id"]: (row["class_id"], row["n_links"]) for row in collect_dicts(df)
    }


def make_near_duplicate(words: list[str], num_edits: int, rng: random.Random) -> str:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"w{rng.randrange(10**6)}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def test_sample_corpus_matches_brute_force(spark, data_root):
    texts = dict(
        collect_tuples(
            queries.read_table(spark, data_root / "sf0.01", "documents"),
            "doc_id",
            "text",
        )
    )
    assert collect_clusters(
        queries.near_duplicate_texts(spark, str(data_root / "sf0.01"))
    ) == brute_force_clusters(texts)


def test_dense_clusters_shared_passages_chains_and_duplicates_match_brute_force(
    spark, monkeypatch
):
    rng = random.Random(6)
    base_words = random_words(150, "base")
    chain_words = random_words(400, "chain")
    texts = [
        make_near_duplicate(base_words, rng.randint(1, 3), rng) for _ in range(150)
    ]
    texts += [
        f"{random_text(80, 'passage')} {random_text(rng.randint(20, 90), seed)}"
        for seed in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [texts[0]] * 150
    rng.shuffle(texts)
    monkeypatch.setattr(module, "_BLOCK_TEXTS", 32)
    with disable_broadcast_joins(spark), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        result_df = jaccard_join(
            make_documents(spark, texts), ChosenPath(small_bucket=16)
        )
        assert collect_clusters(result_df) == brute_force_clusters(
            dict(enumerate(texts))
        )


def test_core_and_borderline_near_duplicates_match_brute_force(spark, monkeypatch):
    rng = random.Random(7)
    base_words = random_words(300, "base")
    texts = [
        make_near_duplicate(base_words, num_edits, rng)
        for num_edits in [1, 2] * 100 + [4, 5, 6, 7] * 8
    ]
    texts += texts[:3] * 5
    rng.shuffle(texts)
    monkeypatch.setattr(module, "_BLOCK_TEXTS", 16)
    assert collect_clusters(
        jaccard_join(make_documents(spark, texts))
    ) == brute_force_clusters(dict(enumerate(texts)))


@pytest.mark.parametrize(("threshold", "kept_words"), [(0.8, 84), (0.5, 54)])
def test_pairs_at_threshold_meet_target_recall(spark, threshold, kept_words):
    originals = [random_words(104, seed) for seed in range(800)]
    truncated = [words[: kept_words - i % 2] for i, words in enumerate(originals)]
    result_df = jaccard_join(
        make_documents(spark, map(" ".join, originals + truncated)),
        ChosenPath(threshold),
    )
    matched_ids = [
        cluster_id
        for (cluster_id,) in collect_tuples(result_df.filter("NOT kept"), "class_id")
    ]
    assert len(matched_ids) >= 398 and not any(
        cluster_id % 2 for cluster_id in matched_ids
    )


def test_required_runs_increase_with_path_depth_and_target_recall():
    assert (
        ChosenPath().runs_needed(1)
        < ChosenPath().runs_needed(9)
        < ChosenPath(recall=0.9999).runs_needed(9)
    )
    assert ChosenPath(threshold=1).runs_needed(9) == 1


def test_handles_edge_case_rows(spark):
    prefix = random_text(60_000, 7)
    conflicting_columns = [
        "id",
        "row",
        "rank",
        "class_id",
        "kept",
        "word",
        "bits",
        "count",
    ]
    rows = [
        None,
        None,
        "",
        "",
        "?!",
        "Two words",
        "«TWO» words…",
        "two other",
        prefix,
        f"{prefix} more",
    ]
    rows += [
        f"{prefix} {random_text(30_000, 8)}",
        (20, "same"),
        (20, "same"),
        (21, "a"),
        (21, "same"),
        (None, "same"),
    ]
    corpus_df = make_documents(spark, rows, conflicting_columns)

    edges = [(2, 3), (5, 6), (8, 9), (20, 21)]
    assert collect_clusters(jaccard_join(corpus_df)) == compute_components_and_degrees(
        [*range(11), 20, 21], edges
    )
    deduplicated_rows = collect_dicts(drop_near_duplicates(corpus_df))
    assert_columns_preserved(deduplicated_rows, conflicting_columns)
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        [0, 1, 2, 4, 5, 7, 8, 10, 20, None]
    )
    assert collect_dicts(jaccard_join(make_documents(spark, []))) == []
