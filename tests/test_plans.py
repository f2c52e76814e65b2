"""Physical plan checks for performance problems that only show up at scale."""

import re

import pytest

from tests.support import (
    executed_plans,
    settings,
    collect_tuples,
    disable_broadcast_joins,
)
from voxmart.history import queries as history
from voxmart.models.ratings import adjusted_scores
from voxmart.operators.upsert import upsert
from voxmart.plans import queries as plans
from voxmart.plans.load import resolve_facts
from voxmart.quality import queries as quality
from voxmart.reports import queries as reports
from voxmart.reports.star import denormalize_facts
from voxmart.schema import DIMENSIONS, FEEDBACK_FACT, STAGED_FEEDBACK
from voxmart.sources import queries as sources
from voxmart.sources.archive import archived_sources, run_times
from voxmart.storage.snapshots import TableSet
from voxmart.storage.tables import TableFolder

SHUFFLE_FREE_QUERIES = [
    sources.survey_csv_scan,
    sources.survey_normalize,
    sources.survey_row_rejects,
    sources.comment_response_scan,
    sources.comment_response_validation,
    history.product_conform,
]

QUERIES_WITHOUT_TEXT = [
    quality.orphan_facts,
    quality.foreign_key_check,
    quality.duplicate_keys,
    quality.dimension_members,
    history.survey_area_channel_scores,
    history.month_end_snapshots,
    history.event_date_drift,
    reports.source_summary,
    reports.product_ranking,
    reports.product_score_trend,
    reports.author_activity,
]

QUERIES_WITH_TEXT = [
    plans.fact_key_lookup,
    quality.load_change_preview,
    history.latest_per_key,
    history.feedback_revision_history,
    history.staging_batch_report,
    reports.star_join,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture
def data(spark, data_root):
    return TableFolder(spark, data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@parametrize_queries(SHUFFLE_FREE_QUERIES)
def test_parsing_avoids_shuffles_and_python_udfs(spark, data, plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query(spark, data.folder)))


@parametrize_queries(QUERIES_WITHOUT_TEXT)
def test_unused_content_column_is_pruned(spark, data, plan_of, query):
    assert "content#" not in plan_of(query(spark, data.folder))


@parametrize_queries(QUERIES_WITHOUT_TEXT + QUERIES_WITH_TEXT)
def test_queries_avoid_forced_broadcasts_single_partitions_and_cross_joins(
    spark, data, plan_of, query
):
    with disable_broadcast_joins(spark):
        assert not re.search(
            "Broadcast|SinglePartition|Cartesian", plan_of(query(spark, data.folder))
        )


def test_superseded_rows_are_dropped_before_shuffle(spark, data, plan_of):
    plan = plan_of(history.latest_per_key(spark, data.folder))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_fact_upsert_reuses_deduplication_shuffle(data, plan_of):
    incoming_df = resolve_facts(data.read(STAGED_FEEDBACK), data)
    assert (
        count_shuffles(
            plan_of(upsert(data.read(FEEDBACK_FACT), incoming_df, FEEDBACK_FACT.key))
        )
        == 2
    )


def test_large_dimension_lookups_exclude_content_column(spark, data, plan_of):
    with disable_broadcast_joins(spark):
        plan = plan_of(resolve_facts(data.read(STAGED_FEEDBACK), data))
    lookup_plan = plan[plan.index("SortMergeJoin [product_name") :]
    assert "SortMergeJoin [author_name" in lookup_plan and "content#" not in lookup_plan


def limit_broadcast_threshold(spark, tables):
    threshold = max(map(tables.size, DIMENSIONS.values())) - 1
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)})


def count_text_shuffles(df, capsys) -> int:
    df.explain("formatted")
    return len(re.findall(r"\) Exchange\nInput .*\bcontent#", capsys.readouterr().out))


def test_load_with_one_large_dimension_adds_no_text_shuffle(spark, data, capsys):
    with limit_broadcast_threshold(spark, data):
        incoming_df = resolve_facts(data.read(STAGED_FEEDBACK), data)
        assert (
            count_text_shuffles(
                upsert(data.read(FEEDBACK_FACT), incoming_df, FEEDBACK_FACT.key), capsys
            )
            == 2
        )


def test_batch_report_does_not_shuffle_compared_text_columns(spark, data, capsys):
    history.staging_batch_report(spark, data.folder).explain("formatted")
    shuffle_inputs = " ".join(
        re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    )
    assert "external_id#" in shuffle_inputs and not re.search(
        "author_name#|content#|metadata#", shuffle_inputs
    )


def test_bucketed_facts_denormalize_correctly_without_shuffling_text(
    spark, data, capsys, tmp_path
):
    facts_df = data.read(FEEDBACK_FACT)
    duplicates_df = facts_df.withColumns(
        {"feedback_key": -facts_df.feedback_key, "content": facts_df.external_id}
    )
    with TableSet(spark, tmp_path).draft() as draft:
        draft.overwrite(FEEDBACK_FACT, facts_df.union(duplicates_df))
        for dimension in DIMENSIONS.values():
            draft.overwrite(dimension, data.read(dimension))
    expected = collect_tuples(denormalize_facts(draft))
    for broadcast_settings in (
        limit_broadcast_threshold(spark, draft),
        disable_broadcast_joins(spark),
    ):
        with broadcast_settings:
            denormalized_df = denormalize_facts(draft)
            assert count_text_shuffles(denormalized_df, capsys) == 0
            assert collect_tuples(denormalized_df) == expected


def test_orphan_check_avoids_shuffle_with_large_dimensions(spark, data, plan_of):
    expected = collect_tuples(quality.orphan_facts(spark, data.folder))
    threshold = min(map(data.size, DIMENSIONS.values())) - 1
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
        orphans_df = quality.orphan_facts(spark, data.folder)
        assert count_shuffles(plan_of(orphans_df)) == 0
        assert collect_tuples(orphans_df) == expected != []


def test_file_and_response_sources_push_down_run_filter_and_avoid_shuffle(
    data, plan_of
):
    survey_plan, review_plan, comment_plan = (
        plan_of(source.records(run_times(data)[0])) for source in archived_sources(data)
    )
    assert [
        count_shuffles(plan) for plan in (survey_plan, review_plan, comment_plan)
    ] == [0, 1, 0]
    assert "EqualTo(run_at" in survey_plan and "EqualTo(run_at" in comment_plan


def test_bucketed_score_pairs_join_without_shuffle(spark, data):
    with disable_broadcast_joins(spark), executed_plans(spark) as captured_plans:
        adjusted_scores(data, iterations=3)
    fit_plan = next(
        plan for plan in captured_plans if "SortMergeJoin" in plan
    ).partition("== Initial Plan ==")[0]
    pair_joins = re.findall(r"SortMergeJoin.*?Scan parquet", fit_plan, re.DOTALL)
    assert len(pair_joins) == 4 and "Exchange" not in "".join(pair_joins)
