"""Tests for line-level deduplication. Misspelt lines are intentionally corrupted."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_columns_preserved, make_documents, random_text
from tests.support import collect_dicts, collect_tuples, disable_broadcast_joins
from voxmart.llm import key_filter, line_dedup
from voxmart.llm.edit_distance import banded_distance
from voxmart.llm.line_dedup import EditTolerance, deduplicate_lines
from voxmart.llm.line_lots import distribute_substrings, plan_shards
from voxmart.runtime import scratch


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        inserted, deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = text[:pos] + rng.choice("abé😀") * inserted + text[pos + deleted :]
    return text


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch_pos = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    edit_ops = [(1, 0), (0, 1), (1, 1)]
    return mismatch_pos is None or any(
        is_within_edit_distance(
            left[mismatch_pos + a :], right[mismatch_pos + b :], max_edits - 1
        )
        for a, b in edit_ops
    )


@pytest.mark.parametrize("band", [0, 1, 2, 5])
def test_banded_distance_matches_capped_levenshtein(spark, band):
    rng = random.Random(band)
    texts = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 2, 3, 6, 20, 90])))
        for _ in range(2000)
    ]
    pairs_df = spark.createDataFrame(
        [
            (text, apply_random_edits(text, rng.randint(0, band + 3), rng))
            for text in texts
        ],
        ["a", "b"],
    )
    assert (
        pairs_df.filter(
            f"{banded_distance('a', 'b', band)} != least(levenshtein(a, b), {band + 1})"
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("tolerance", "hot_crowd"),
    [
        (EditTolerance(), 4096),
        (EditTolerance(), 1),
        (EditTolerance(3, 6), 20),
        (EditTolerance(0), 4096),
    ],
    ids=str,
)
def test_removed_lines_match_brute_force(spark, monkeypatch, tolerance, hot_crowd):
    monkeypatch.setattr(line_dedup, "_HOT_CROWD", hot_crowd)
    rng = random.Random(3)
    originals = [
        random_text(30, length)[:length].strip() for length in range(8, 100)
    ] + ["ab" * 30]
    lines = [
        apply_random_edits(rng.choice(originals), rng.randint(0, 3), rng)
        for _ in range(600)
    ]
    lines += [
        apply_random_edits(originals[70], rng.randint(1, 4), rng) for _ in range(200)
    ]
    rng.shuffle(lines)

    stripped, duplicate_indices = [line.strip() for line in lines], set()
    for i, earlier_line in enumerate(stripped):
        max_edits = max(
            0,
            min(tolerance.max_edits, len(earlier_line) // tolerance.segment_chars - 1),
        )
        duplicate_indices |= {
            j
            for j in range(i + 1, len(lines))
            if is_within_edit_distance(earlier_line, stripped[j], max_edits)
        }

    doc_starts = range(0, len(lines), 5)
    with disable_broadcast_joins(spark):
        result_df = deduplicate_lines(
            make_documents(spark, ["\n".join(lines[i : i + 5]) for i in doc_starts]),
            tolerance,
        )
        assert collect_tuples(result_df, "doc_id", "text") == [
            (
                start // 5,
                "\n".join(
                    lines[i]
                    for i in range(start, start + 5)
                    if i not in duplicate_indices
                ),
            )
            for start in doc_starts
        ]


@pytest.mark.parametrize("hot_crowd", [4096, 2])
def test_edit_tolerance_scales_with_line_length(spark, monkeypatch, hot_crowd):
    monkeypatch.setattr(line_dedup, "_HOT_CROWD", hot_crowd)
    rng = random.Random(8)
    originals = [
        random_text(300, length)[:length]
        for length in (32, 63, 127, 130, 250, 260, 500, 1020)
    ] + ["abc " * 64]
    lines = [
        apply_random_edits(line, rng.randint(0, len(line) // 12), rng).strip()
        for line in originals * 12
    ]
    corpus_df = make_documents(spark, lines)
    join_condition = "earlier_id < doc_id AND levenshtein(earlier, text) <= greatest(0, length(earlier) DIV 16 - 1)"
    expected_df = corpus_df.join(
        corpus_df.toDF("earlier_id", "earlier"), F.expr(join_condition), "left_semi"
    )
    assert collect_tuples(
        deduplicate_lines(corpus_df).filter("text = ''"), "doc_id"
    ) == collect_tuples(expected_df, "doc_id")


def test_edit_tolerance_is_inclusive_at_any_line_length(spark):
    texts = []
    for length in (32, 256, 496, 1024, 4800):
        for inserted, deleted in [(1, 0), (0, 1), (1, 1)]:
            for excess_edits in (0, 1):
                line = random_text(length, len(texts)).replace(" ", "_")[:length]
                segments = [line[i : i + 16] for i in range(0, length, 16)]
                intact_index = None if excess_edits else len(texts) % len(segments)
                edited_segments = [
                    segment[:8] + "é" * inserted + segment[8 + deleted :]
                    for segment in segments
                ]
                texts += [
                    line,
                    "".join(
                        segments[i] if i == intact_index else segment
                        for i, segment in enumerate(edited_segments)
                    ),
                ]
    result_df = deduplicate_lines(make_documents(spark, texts))
    assert collect_tuples(result_df.filter("n_near = 1"), "doc_id") == [
        (doc_id,) for doc_id in range(1, len(texts), 4)
    ]


def test_probes_are_not_written_to_disk_when_corpus_exceeds_filter_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "_MAX_BYTES", 32 * 1024)
    written_row_counts = []
    original_write = scratch.write_measured

    def spy_write(*args, **kwargs):
        metrics = original_write(*args, **kwargs)
        written_row_counts.append(metrics["saved_rows"])
        return metrics

    monkeypatch.setattr(scratch, "write_measured", spy_write)
    lines = [random_text(200, seed).replace(" ", "_")[:480] for seed in range(1500)]
    # Each near-duplicate keeps one segment intact, shifted as far as allowed, to cross every shard boundary.
    near_duplicates = []
    for i, line in enumerate(lines[:60]):
        intact_index, deleted = divmod(i, 2)
        segments = [line[start : start + 16] for start in range(0, len(line), 16)]
        edited_segments = [
            segment[:8] + "é" * (1 - deleted) + segment[8 + deleted :]
            for segment in segments
        ]
        near_duplicates.append(
            "".join(
                [
                    *edited_segments[:intact_index],
                    segments[intact_index],
                    *edited_segments[intact_index + 1 :],
                ]
            )
        )
    result_df = deduplicate_lines(make_documents(spark, lines + near_duplicates))
    assert collect_tuples(result_df.filter("n_near = 1"), "doc_id") == [
        (doc_id,) for doc_id in range(1500, 1560)
    ]
    assert max(written_row_counts) < 2 * len(lines)


def test_segment_index_is_never_broadcast(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = F.broadcast

    def spy_broadcast(df):
        broadcast_sizes.append(df.toArrow().nbytes)
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    lines = [random_text(100, seed) for seed in range(500)]
    result_df = deduplicate_lines(make_documents(spark, [*lines, f"{lines[7]}!"]))
    assert collect_tuples(result_df.filter("n_near = 1"), "doc_id") == [(500,)]
    # Even a Bloom filter would need more than one byte per segment.
    assert max(broadcast_sizes) < sum(len(line) // 16 for line in lines)


def test_shards_in_multiple_passes_find_all_matches_at_any_edit_position(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_LOT_SEGMENTS", 150)
    monkeypatch.setattr(line_dedup, "_LOTS_PER_CORE", 1)
    lines, near_duplicates = [], []
    for intact_index, pos, (inserted, deleted) in product(
        range(5), range(16), [(1, 0), (0, 1), (1, 1)]
    ):
        lines.append(random_text(40, len(lines)).replace(" ", "😀")[:80])
        segments = [lines[-1][start : start + 16] for start in range(0, 80, 16)]
        edited_segments = [
            segment[:pos] + "é" * inserted + segment[pos + deleted :]
            for segment in segments
        ]
        near_duplicates.append(
            "".join(
                [
                    *edited_segments[:intact_index],
                    segments[intact_index],
                    *edited_segments[intact_index + 1 :],
                ]
            )
        )
    result_df = deduplicate_lines(make_documents(spark, lines + near_duplicates))
    assert collect_tuples(result_df.filter("n_near = 1"), "doc_id") == [
        (doc_id,) for doc_id in range(240, 480)
    ]


@pytest.mark.parametrize("most", [40, 700, 10**6])
def test_each_segment_is_in_exactly_one_shard_of_bounded_size(spark, most):
    lines_df = spark.range(300).selectExpr(
        "id AS place_hash", "int(20 + id) AS chars", "int(chars DIV 16) - 1 AS edits"
    )
    segments_df = lines_df.filter("edits > 0").selectExpr(
        "*", "explode(sequence(0, edits)) AS number"
    )
    shards = plan_shards(lines_df, most)
    predicates = ", ".join(
        f"{shard.holds_line} AND number >= {shard.first} AND number <= {shard.last}"
        for shard in shards
    )
    membership = [
        row[0] for row in segments_df.selectExpr(f"array({predicates})").collect()
    ]
    assert {sum(row) for row in membership} == {1}
    assert max(map(sum, zip(*membership))) <= most


def test_larger_corpus_increases_shard_size_before_shard_count(spark):
    def make_shards(num_lines: int) -> list:
        lines_df = spark.range(num_lines).selectExpr(
            "int(32 + id % 700) AS chars", "int(chars DIV 16) - 1 AS edits"
        )
        return plan_shards(
            lines_df,
            line_dedup._choose_shard_size(
                lines_df.selectExpr("sum(edits + 1)").first()[0], cores=4
            ),
        )

    assert len(make_shards(3_500_000)) == len(make_shards(350_000))


def test_prefilter_drops_most_probes_for_unique_segments(spark):
    texts = [random_text(100, seed)[:480] for seed in range(300)]
    lines_df = make_documents(spark, [*texts, f"{texts[7]}!"]).selectExpr(
        "doc_id AS place",
        "doc_id AS place_hash",
        "text AS line",
        "length(text) AS chars",
        "29 AS edits",
    )
    substrings_df = distribute_substrings(lines_df, plan_shards(lines_df, 10_000), 16)
    hits = collect_tuples(
        line_dedup._prefilter_probes(
            substrings_df, 16, key_filter.num_blocks_for(10_000)
        ),
        "place",
        "first_at",
    )
    assert set(product([7, 300], range(0, 480, 16))) <= set(hits)
    assert len(hits) < len(texts)


def test_hot_key_is_split_across_tasks_without_losing_matches(spark):
    prefix = random_text(12, 4)
    texts = [
        prefix + "".join(chr(0x4E00 + 9 * i + j) for j in range(9)) for i in range(700)
    ]
    result_df = deduplicate_lines(
        make_documents(spark, texts + [f"{text}!" for text in texts])
    )
    assert collect_tuples(result_df.filter("n_near = 1"), "doc_id") == [
        (doc_id,) for doc_id in range(700, 1400)
    ]


def test_line_counts_with_blank_lines_and_surrounding_whitespace(spark):
    line = "a line that is long enough to tolerate two edits in all"
    result_df = deduplicate_lines(
        make_documents(spark, [f"{line}\n\nYes", f" {line}\r\n\n{line}!!\nYet\nYes\n"])
    )
    assert collect_tuples(result_df) == [
        (0, f"{line}\n\nYes", 3, 0, 0, []),
        (1, "\nYet\n", 6, 2, 1, [0, 2, 4]),
    ]


def test_handles_edge_case_rows(spark):
    long_line = random_text(30_000, 5)
    conflicting_columns = [
        "row",
        "place",
        "line",
        "lines",
        "removed",
        "text_hash",
        "at",
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "a\na"),
        (3, "a\na"),
        (None, "b"),
        (4, "b\nc"),
        (5, long_line),
        (6, f"x{long_line}x"),
    ]
    result_df = deduplicate_lines(
        make_documents(
            spark, [*rows, (7, "d\n" * 50_000)], [*conflicting_columns, "n_exact"]
        )
    )

    assert_columns_preserved(collect_dicts(result_df), conflicting_columns)
    expected = [
        (None, "b"),
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, "c"),
        (5, long_line),
        (6, ""),
        (7, "d\n"),
    ]
    assert collect_tuples(result_df, "doc_id", "text") == expected
    duplicate_id_df = deduplicate_lines(
        make_documents(spark, [(1, "a\nb"), (1, "a\nc")])
    )
    assert duplicate_id_df.agg(F.sum("n_exact")).first()[0] == 1
    assert collect_dicts(deduplicate_lines(make_documents(spark, []))) == []
