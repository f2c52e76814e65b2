"""Tests for deduplicating many lines that share segments. The texts are synthetic and intentionally corrupted."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents, random_text
from tests.llm.test_line_dedup import apply_random_edits
from tests.support import collect_tuples
from voxmart.llm.line_dedup import deduplicate_lines
from voxmart.runtime import scratch


@pytest.mark.parametrize("same_letters", [False, True])
def test_candidate_pairs_are_not_written_to_disk_for_shared_prefix(
    spark, monkeypatch, same_letters
):
    written_row_counts = []
    original_write = scratch.write_measured

    def spy_write(*args, **kwargs):
        metrics = original_write(*args, **kwargs)
        written_row_counts.append(metrics["saved_rows"])
        return metrics

    monkeypatch.setattr(scratch, "write_measured", spy_write)
    rng = random.Random(2)
    prefix = random_text(20, "phrase")[:64]
    suffixes = [
        random_text(20, 0 if same_letters else seed).replace(" ", "_")[:64]
        for seed in range(300)
    ]
    lines = [prefix + "".join(rng.sample(suffix, 64)) for suffix in suffixes]
    result_df = deduplicate_lines(make_documents(spark, [*lines, f"{lines[7]}!"]))
    assert collect_tuples(result_df.filter("n_near = 1"), "doc_id") == [(300,)]
    assert max(written_row_counts) < 2 * len(lines)


def test_loosely_similar_lines_in_many_batches_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("voxmart.llm.line_packs._PACK_CHARS", 1000)
    rng = random.Random(4)
    lines = [random_text(30, 4)[:130]]
    for _ in range(300):
        lines.append(
            apply_random_edits(rng.choice(lines[:40]), rng.randint(1, 10), rng).strip()
        )
    corpus_df = make_documents(spark, rng.sample(lines, len(lines)))
    join_condition = "earlier_id < doc_id AND levenshtein(earlier, text, int(length(earlier) DIV 16) - 1) >= 0"
    expected_df = corpus_df.join(
        corpus_df.toDF("earlier_id", "earlier"), F.expr(join_condition), "left_semi"
    )
    assert collect_tuples(
        deduplicate_lines(corpus_df).filter("text = ''"), "doc_id"
    ) == collect_tuples(expected_df, "doc_id")
