"""Tests for detecting benchmark contamination in a corpus."""

import random
import re

import pytest

from tests.llm.corpus import assert_columns_preserved, make_documents, random_text
from tests.support import collect_dicts, collect_tuples
from voxmart.llm.decontamination import find_benchmark_passages


def make_benchmark(spark, items):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())


def brute_force_matches(text, items, window):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(("window", "shard_bytes"), [(10, 2**20), (4, 400)])
def test_search_matches_brute_force_on_small_vocabulary(spark, window, shard_bytes):
    rng = random.Random(window)

    def make_text(length):
        words = 9 * ["a", "A,", "b", "b-"] + [
            "É",
            "é",
            "averylongword1",
            "averylongword2",
        ]
        return " ".join(rng.choices(words, k=length))

    items = [
        *(make_text(length) for length in (5, 7, 9, 10, 11, 14, 25, 25, 40, 40, 60)),
        "É",
        "é b",
        "--",
    ]
    texts = [make_text(rng.choice([0, 1, 9, 10, 40, 700])) for _ in range(150)]
    result_df = find_benchmark_passages(
        make_documents(spark, texts), make_benchmark(spark, items), window, shard_bytes
    )
    expected = [
        (doc_id, *brute_force_matches(text, items, window))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_tuples(result_df, "doc_id", "n_words", "hit_words", "item_ids")
        == expected
    )


def test_handles_edge_case_rows(spark):
    conflicting_columns = ["row", "hits", "item_id"]
    benchmark_df = make_benchmark(
        spark,
        [
            (9, "red fox"),
            (9, "red fox"),
            (10, "Red, fox"),
            (None, "owl"),
            (1, None),
            (2, ""),
        ],
    )
    rows = [
        None,
        "",
        "a red",
        "fox",
        (4, "red fox"),
        (4, "red fox"),
        (None, "owl"),
        (5, f"{random_text(200_000, 9)} owl"),
    ]
    corpus_df = make_documents(spark, rows, [*conflicting_columns, "n_words"])
    result_df = find_benchmark_passages(corpus_df, benchmark_df)

    assert_columns_preserved(collect_dicts(result_df), conflicting_columns)
    assert collect_tuples(
        result_df.selectExpr(
            "doc_id", "n_words", "array_max(hit_words) AS last", "item_ids"
        )
    ) == [
        (None, 1, 0, []),
        *[(0, 0, None, []), (1, 0, None, []), (2, 2, None, []), (3, 1, None, [])],
        *[(4, 2, 1, ["10", "9"])] * 2,
        (5, 200_001, 200_000, []),
    ]
    assert collect_tuples(
        find_benchmark_passages(corpus_df, make_benchmark(spark, [])), "hit_words"
    ) == [([],)] * len(rows)
    assert (
        collect_dicts(find_benchmark_passages(make_documents(spark, []), benchmark_df))
        == []
    )
