"""Report tests using small synthetic datasets and manually calculated expected values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    at,
    staged_row,
    collect_tuples,
    disable_broadcast_joins,
    write_tables,
)
from voxmart.history.queries import month_end_snapshots
from voxmart.models.queries import author_name_variants, product_adjusted_scores
from voxmart.plans.queries import review_statement_rejects, review_upsert
from voxmart.quality.queries import dimension_members
from voxmart.reports import queries as reports
from voxmart.schema import (
    DIM_AUTHOR,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SOURCE,
    FEEDBACK_FACT,
    REVIEW_CHANGES,
    REVIEWS,
    STAGED_FEEDBACK,
    SURVEY_FILES,
)
from voxmart.sources.queries import resent_survey_files

DAY, THEN = date(2024, 3, 1), at("2024-01-01")
FRIDAY = 20240301
SATURDAY = 20240302
APRIL = 20240401
DIMENSION_ROWS = {
    DIM_DATE: [
        (FRIDAY, DAY, 1, 3, "March", 1, 2024, 5, "Friday", False),
        (SATURDAY, date(2024, 3, 2), 2, 3, "March", 1, 2024, 6, "Saturday", True),
        (APRIL, date(2024, 4, 1), 1, 4, "April", 2, 2024, 1, "Monday", False),
    ],
    DIM_SOURCE: [(1, "Surveys", "Csv", THEN)],
    DIM_AUTHOR: [(1, "Noor", THEN, THEN), (2, "Kai", THEN, THEN)],
    DIM_PRODUCT: [
        (key, name, THEN, THEN) for key, name in enumerate(["a", "B", "c", "d"], 1)
    ],
}


def fact(score, days=0, date_key=FRIDAY, author_key=1, product_key=1) -> dict:
    foreign_keys = dict(
        date_key=date_key, source_key=1, author_key=author_key, product_key=product_key
    )
    return dict(
        score=score and Decimal(score), event_date=DAY + timedelta(days), **foreign_keys
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *facts, tables=None):
        common = dict(source_name="Surveys", content="", loaded_at=THEN)
        fact_rows = [
            dict(feedback_key=key, external_id=str(key), **common, **row)
            for key, row in enumerate(facts)
        ]
        return collect_tuples(
            query(
                spark,
                write_tables(
                    tmp_path,
                    {**DIMENSION_ROWS, FEEDBACK_FACT: fact_rows, **(tables or {})},
                ),
            )
        )

    return run_query


def test_trend_windows_look_back_27_and_55_days(run):
    trend = run(
        reports.product_score_trend,
        fact(9, -56),
        fact(5, -55),
        fact(4, -28),
        fact(2, -27),
        fact(1),
        fact(None),
    )
    assert trend[0] == ("a", DAY - timedelta(56), 1, 1, 9.0, 0, None, False)
    assert trend[-1] == ("a", DAY, 1, 2, 1.5, 2, 4.5, True)


def test_ranking_breaks_ties_by_score_count_then_name_code_point(run):
    scores = {1: [4, 4, "4.01"], 2: [4, 4, 4], 3: [4, 4, 4, 4], 4: [5, 5, None]}
    ranking = run(
        reports.product_ranking,
        *(fact(score, product_key=key) for key in scores for score in scores[key]),
    )
    expected_ranks = [(1, "c", 4, 4), (2, "B", 3, 4), (3, "a", 3, 4)]
    assert ranking == [
        (2024, 1, direction, *row)
        for direction in ("best", "worst")
        for row in expected_ranks
    ]


def test_rollup_has_subtotals_at_every_level(run):
    rollup = run(
        reports.source_calendar_rollup,
        fact(2),
        fact(5, 0, SATURDAY),
        fact(None, 0, APRIL),
        fact(1, 0, None),
    )
    march_metrics = (2, 1, 0.5, 3.5)
    april_metrics = (1, 0, 0.0, None)
    assert rollup == [
        (0, None, None, None, None, 3, 1, 1 / 3, 3.5),
        (1, "Surveys", None, None, None, 3, 1, 1 / 3, 3.5),
        (2, "Surveys", 2024, None, None, 3, 1, 1 / 3, 3.5),
        (3, "Surveys", 2024, 1, None, *march_metrics),
        (3, "Surveys", 2024, 2, None, *april_metrics),
        (4, "Surveys", 2024, 1, 3, *march_metrics),
        (4, "Surveys", 2024, 2, 4, *april_metrics),
    ]


def test_score_distribution_counts_nulls_but_excludes_them_from_shares(run):
    distribution = run(reports.score_distribution, *map(fact, [None, 1, 5, 5, 9]))
    expected = [
        (None, 1, None, None, None),
        (1, 1, 0.25, 0.25, True),
        (5, 2, 0.5, 0.75, True),
        (9, 1, 0.25, 1.0, False),
    ]
    assert distribution == [("Surveys", *row) for row in expected]


def test_latest_author_score_ignores_nulls(run):
    facts = [
        fact(1),
        fact(4, product_key=2),
        fact(None, 1, product_key=None),
        fact(None, author_key=2),
        fact(5, author_key=9),
    ]
    assert run(reports.author_activity, *facts) == [
        (1, "Noor", 3, 1, 2, 2, DAY, date(2024, 3, 2), 2.5, 4),
        (2, "Kai", 1, 1, 1, 1, DAY, DAY, None, None),
    ]


def test_monthly_scores_count_null_scores_and_orphan_author_keys(run):
    facts = [
        fact(2),
        fact(9, author_key=77),
        fact(None, author_key=None),
        fact(None, date_key=APRIL),
    ]
    assert run(reports.product_monthly_scores, *facts) == [
        ("a", "Surveys", 2024, 3, 3, 2, 5.5, 2, 9, 2),
        ("a", "Surveys", 2024, 4, 1, 0, None, None, None, 1),
    ]


HISTORY = {
    STAGED_FEEDBACK: [
        staged_row(1, "0", score=Decimal(2), extracted_at=at("2026-04-30T23:59:59")),
        staged_row(
            2, "1", score=Decimal(5), extracted_at=at("2026-04-02"), author_name="NOOR "
        ),
        staged_row(
            3,
            "1",
            score=None,
            extracted_at=at("2026-05-01"),
            source_name="Forum",
            metadata={"area": "B"},
        ),
        staged_row(4, "0", score=None, extracted_at=at("2026-07-01")),
    ]
}


def test_source_summary_uses_latest_extraction_per_fact(run):
    summary = run(reports.source_summary, fact(1), fact(1), fact(1), tables=HISTORY)
    assert summary == [("Surveys", 3, at("2026-04-02"), at("2026-07-01"))]


def test_month_end_snapshots_carry_state_forward(run):
    assert run(month_end_snapshots, tables=HISTORY) == [
        (date(2026, 4, 1), "Surveys", 2, 2, 2, 7, 3.5),
        (date(2026, 5, 1), "Forum", 1, 1, 0, None, None),
        (date(2026, 5, 1), "Surveys", 2, 0, 2, 7, 3.5),
        (date(2026, 7, 1), "Forum", 1, 0, 0, None, None),
        (date(2026, 7, 1), "Surveys", 2, 0, 1, 5, 5.0),
    ]


def test_staged_dimension_members_resolve_to_existing_key_or_null(run):
    assert run(dimension_members, tables=HISTORY) == [
        ("dim_author", "NOOR", 1, None),
        ("dim_author", "Noor", 3, 1),
        ("dim_date", "2024-03-01", 4, FRIDAY),
        ("dim_product", "B", 1, 2),
        ("dim_product", "No especificado", 3, None),
        ("dim_source", "Forum", 1, None),
        ("dim_source", "Surveys", 3, 1),
    ]


def test_name_variants_map_to_most_frequent_spelling(run):
    assert run(author_name_variants, tables=HISTORY) == [
        ("NOOR", 1, 2, "Noor"),
        ("Noor", 3, 2, "Noor"),
    ]


def test_adjusted_scores_split_deviation_between_product_effect_and_author_bias(
    spark, run
):
    # Each product deviates from the mean by 2: effect = (2 - bias) / 6 and bias = (2 - effect) / 6 converge to 2 / 7.
    with disable_broadcast_joins(spark):
        scores = run(
            product_adjusted_scores,
            fact(5),
            fact(1, author_key=2, product_key=2),
            fact(9),
            fact(None),
        )
    assert scores == [
        ("B", 1, 1.0, pytest.approx(3 - 2 / 7)),
        ("a", 1, 5.0, pytest.approx(3 + 2 / 7)),
    ]


def test_invalid_statement_is_rejected_atomically(run):
    def make_review(review_id, score):
        return review_id, "Noor", "", score and Decimal(score), THEN, "a"

    statements = {
        1: [("x", 2)],
        2: [("x", 3), ("y", 9), ("z", None)],
        3: [("y", 1), ("y", 2)],
        4: [("z", 5)],
    }
    changes = [
        (10 * stmt_id + i, stmt_id, *make_review(*row))
        for stmt_id in statements
        for i, row in enumerate(statements[stmt_id])
    ]
    tables = {
        REVIEWS: [make_review("w", 4), make_review("x", 1)],
        REVIEW_CHANGES: [*changes, changes[0]],
    }

    assert run(review_upsert, tables=tables) == [
        (*make_review("w", 4), None),
        (*make_review("x", 2), 1),
        (*make_review("z", 5), 4),
    ]
    rejects = run(review_statement_rejects, tables=tables)
    assert rejects == [(2, "null_value,score_out_of_range"), (3, "repeated_review")]


def test_only_later_duplicate_files_count_as_resent(run):
    files = [
        (file_id, THEN, f"{file_id}.csv", ",", content)
        for file_id, content in enumerate(["a", None, "b", None, "a"])
    ]
    assert run(resent_survey_files, tables={SURVEY_FILES: files}) == [
        (4, THEN, "4.csv", 0)
    ]
