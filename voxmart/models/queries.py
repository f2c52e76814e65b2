"""Iterative and machine learning queries, each taking a SparkSession and a directory of input tables."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from voxmart.models.identities import identity_groups, name_variants
from voxmart.models.ratings import adjusted_scores
from voxmart.models.text import Predictions, predict_areas, predict_scores
from voxmart.models.topics import discover_topics
from voxmart.schema import FEEDBACK_FACT, STAGED_FEEDBACK
from voxmart.storage.tables import TableFolder

log = logging.getLogger(__name__)

# Labelled feedback created at or after this time is held out to evaluate the text models.
HOLDOUT_FROM = datetime(2026, 7, 1, tzinfo=UTC)


def _log_metrics_and_get_rows(predictions: Predictions) -> DataFrame:
    log.info(predictions.summary)
    return predictions.rows


def author_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group author names linked directly or transitively by shared contact addresses."""
    return identity_groups(TableFolder(spark, data_dir).read(STAGED_FEEDBACK))


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return author names that differ only in case, accents or whitespace, with the most frequent spelling."""
    return name_variants(TableFolder(spark, data_dir).read(STAGED_FEEDBACK))


def product_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product scores adjusted for author bias."""
    return adjusted_scores(TableFolder(spark, data_dir))


def comment_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict scores from text for comments, which arrive unscored, and for held-out records."""
    return _log_metrics_and_get_rows(
        predict_scores(TableFolder(spark, data_dir).read(STAGED_FEEDBACK), HOLDOUT_FROM)
    )


def survey_area_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict areas from text for unlabelled and held-out surveys."""
    return _log_metrics_and_get_rows(
        predict_areas(TableFolder(spark, data_dir).read(STAGED_FEEDBACK), HOLDOUT_FROM)
    )


def feedback_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics found in the text of all facts, with their top words, volume and mean score."""
    return discover_topics(TableFolder(spark, data_dir).spread(FEEDBACK_FACT))
