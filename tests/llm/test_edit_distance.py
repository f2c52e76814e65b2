"""Tests for edit distance on long strings. The texts are synthetic and intentionally corrupted."""

import random
import time

from tests.llm.corpus import random_text
from tests.llm.test_line_dedup import apply_random_edits
from voxmart.llm.edit_distance import segmented_distance_bound, within_edit_distance
from voxmart.runtime.session import create_local_df


def test_segmented_bound_never_underestimates_levenshtein_distance(spark):
    rng = random.Random(5)
    texts = [random_text(num_words, num_words) for num_words in range(0, 200, 2)] + [
        "ab" * 500,
        "\ufeff😀\x00\u0100" * 250,
    ] * 10
    rows = [
        (text, apply_random_edits(text, rng.randint(0, len(text) // 8), rng))
        for text in texts
    ]
    rows += [
        (text, variant)
        for text in texts[80:]
        for variant in ("", text[70:], text[::-1], text.replace("\ufeff", ""))
    ]
    pairs_df = create_local_df(spark, rows, "a string, b string").selectExpr(
        "levenshtein(a, b) AS distance",
        f"{segmented_distance_bound('a', 'b', '50')} AS bound",
        f"{within_edit_distance('a', 'b', '50')} AS is_close",
    )
    for distance, bound, is_close in pairs_df.collect():
        assert bound is None or bound >= distance
        assert is_close == (distance <= 50)


def test_long_line_with_scattered_edits_avoids_full_distance_matrix(spark):
    line = random_text(25_000, 1)
    pair_df = create_local_df(
        spark,
        [(line, apply_random_edits(line, 2000, random.Random(1)))],
        "a string, b string",
    )
    start_time = time.monotonic()
    assert pair_df.selectExpr(
        within_edit_distance("a", "b", str(len(line) // 16 - 1))
    ).first()[0]
    assert time.monotonic() - start_time < 20
