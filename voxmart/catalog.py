"""Expose warehouse tables as SQL views and look up reports by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from voxmart.history import batches, estimates, members, versions
from voxmart.models import identities, ratings, topics
from voxmart.plans.dimensions import StarSchema
from voxmart.quality import audit, comparison
from voxmart.reports import authors, products, sources, star
from voxmart.schema import FEEDBACK_FACT, STAGED_FEEDBACK
from voxmart.storage.snapshots import Snapshot
from voxmart.storage.tables import TableReader

_WAREHOUSE_REPORTS: dict[str, Callable[[TableReader], DataFrame]] = {
    "author_activity": authors.author_profiles,
    "feedback_topics": lambda warehouse: topics.discover_topics(
        warehouse.read(FEEDBACK_FACT)
    ),
    "foreign_key_check": audit.dangling_keys,
    "orphan_facts": audit.orphans,
    "product_adjusted_scores": ratings.adjusted_scores,
    "product_monthly_scores": products.monthly_scores,
    "product_ranking": products.quarterly_ranking,
    "product_score_trend": products.score_trend,
    "score_distribution": sources.score_spread,
    "source_calendar_rollup": sources.calendar_rollup,
    "star_join": star.flat_facts,
    "unused_dimension_members": audit.unused_members,
}

_STAGING_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "approx_extraction_lag": estimates.extraction_lag,
    "approx_hot_members": estimates.hot_members,
    "approx_product_reach": estimates.product_reach,
    "author_conform": members.author_spellings,
    "author_identity_groups": identities.identity_groups,
    "author_name_variants": identities.name_variants,
    "event_date_drift": versions.date_drift,
    "feedback_revision_history": versions.revisions,
    "metadata_key_profile": members.metadata_profile,
    "month_end_snapshots": versions.month_end_totals,
    "staging_batch_report": batches.batch_report,
    "survey_area_channel_scores": members.area_channel_scores,
}

_CROSS_LAYER_REPORTS: dict[str, Callable[[DataFrame, TableReader], DataFrame]] = {
    "dimension_members": comparison.member_coverage,
    "load_change_preview": comparison.preview_load,
    "source_summary": sources.extraction_summary,
}

REPORT_NAMES = sorted([*_WAREHOUSE_REPORTS, *_STAGING_REPORTS, *_CROSS_LAYER_REPORTS])


def report(name: str, staged: DataFrame, warehouse: TableReader) -> DataFrame:
    """Compute one of `REPORT_NAMES` from the staging history and the warehouse tables."""
    if name in _WAREHOUSE_REPORTS:
        return _WAREHOUSE_REPORTS[name](warehouse)
    if name in _STAGING_REPORTS:
        return _STAGING_REPORTS[name](staged)
    return _CROSS_LAYER_REPORTS[name](staged, warehouse)


def register_views(staged: DataFrame, warehouse: Snapshot) -> None:
    """Register the staging and warehouse tables as temporary views under their table names."""
    staged.createOrReplaceTempView(STAGED_FEEDBACK.name)
    for table in StarSchema.of(warehouse).tables:
        warehouse.read(table).createOrReplaceTempView(table.name)
