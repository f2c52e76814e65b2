"""Predict the scores and areas missing from some sources, using models trained on labelled feedback text.

Both models use each record's latest version. They train on records before a cutoff time and are
evaluated on the labelled records after it, because they will be applied to later feedback.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel, Transformer, feature
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.dates import as_utc
from voxmart.functions.members import with_metadata_fields
from voxmart.functions.scores import MAX_SCORE, MIN_SCORE, SCORE_IN_RANGE
from voxmart.models.areas import WORD, AreaModel, fit_area_model
from voxmart.operators.latest import get_latest_records
from voxmart.runtime.scratch import ScratchSpace, save
from voxmart.schema import RECORD_KEY
from voxmart.sources.records import SourceType

# Feature hashing keeps the score model's size fixed, regardless of vocabulary size.
_NUM_FEATURES = 2**16

_IS_TRAINING = "usage = 'training'"


@dataclass(frozen=True)
class Predictions:
    """Predicted `rows`, with the holdout `metric` for both the model and a constant baseline.

    If there are no training records, `model` is None and `rows` is empty.
    """

    rows: DataFrame
    metric: str
    model: PipelineModel | AreaModel | None = None
    training_records: int = 0
    holdout_records: int = 0
    model_value: float | None = None
    baseline_value: float | None = None

    @property
    def summary(self) -> str:
        model_summary = f"{self.metric} on {self.holdout_records} held-out records: {self.model_value}"
        return f"{model_summary}, against {self.baseline_value} for a constant guess"


def predict_scores(staged: DataFrame, holdout_from: datetime) -> Predictions:
    """Predict scores for unscored and held-out records from text alone, clamped to the valid range.

    Records with out-of-range scores are ignored. The metric is the root mean squared error, and the
    baseline is the training mean.
    """
    columns = (*RECORD_KEY, "usage", "score")
    valid_records = get_latest_records(staged).filter(
        f"score IS NULL OR {SCORE_IN_RANGE}"
    )
    with ScratchSpace(staged.sparkSession) as scratch:
        records = scratch.save(
            _assign_split(valid_records, "score", "unscored", holdout_from),
            training=f"count_if({_IS_TRAINING})",
            mean=f"avg(IF({_IS_TRAINING}, double(score), NULL))",
        )
        if not records.measures["training"]:
            return Predictions(
                save(
                    records.rows.limit(0).selectExpr(*columns, "0D AS predicted_score")
                ).rows,
                "rmse",
            )

        model = fit_score_model(records.rows.filter(_IS_TRAINING))
        clamped_score_sql = f"bround(least(greatest(prediction, {MIN_SCORE}), {MAX_SCORE}), 4) AS predicted_score"
        evaluated = save(
            model.transform(records.rows.filter(f"NOT {_IS_TRAINING}")).selectExpr(
                *columns, clamped_score_sql
            ),
            holdout_records="count(score)",
            model_value="sqrt(avg(pow(score - predicted_score, 2)))",
            baseline_value=f"sqrt(avg(pow(score - {records.measures['mean']!r}D, 2)))",
        )
    return Predictions(
        evaluated.rows,
        "rmse",
        model,
        records.measures["training"],
        **evaluated.measures,
    )


def fit_score_model(training_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression of `score` on the unigrams of `content`, plus bigrams to capture negation."""
    feature_stages = [
        _build_tokenizer(),
        feature.NGram(n=2, inputCol="words", outputCol="pairs"),
        feature.SQLTransformer(
            statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"
        ),
        feature.HashingTF(
            inputCol="terms", outputCol="counts", numFeatures=_NUM_FEATURES
        ),
        feature.Normalizer(inputCol="counts", outputCol="features"),
    ]
    with ScratchSpace(training_df.sparkSession) as scratch:
        # Checkpoint the features: the regression reads its input three times, and tokenization dominates the cost.
        examples = (
            PipelineModel(feature_stages)
            .transform(training_df)
            .selectExpr("features", "double(score) AS label")
        )
        regression = LinearRegression(solver="l-bfgs", regParam=0.3, maxIter=15).fit(
            scratch.save(examples).rows
        )
    return PipelineModel([*feature_stages, regression])


def predict_areas(staged: DataFrame, holdout_from: datetime) -> Predictions:
    """Predict areas for unlabelled and held-out surveys from text alone.

    The metric is accuracy, and the baseline is the most frequent area in the training set.
    """
    columns = (*RECORD_KEY, "usage", "area")
    surveys = with_metadata_fields(
        get_latest_records(staged).filter(f"source_type = '{SourceType.CSV}'"),
        "area",
        trimmed=True,
    )
    with ScratchSpace(staged.sparkSession) as scratch:
        records = scratch.save(
            _assign_split(surveys, "area", "unlabelled", holdout_from),
            training=f"count_if({_IS_TRAINING})",
        )
        if not records.measures["training"]:
            return Predictions(
                save(
                    records.rows.limit(0).selectExpr(*columns, "area predicted_area")
                ).rows,
                "accuracy",
            )

        model = fit_area_model(records.rows.filter(_IS_TRAINING))
        predictions = model.predict(records.rows.filter(f"NOT {_IS_TRAINING}"), columns)
        evaluated = save(
            predictions.withColumn("commonest", F.lit(model.commonest)),
            holdout_records="count(area)",
            model_value="avg(int(area = predicted_area))",
            baseline_value="avg(int(area = commonest))",
        )
    result_df = evaluated.rows.drop("commonest")
    return Predictions(
        result_df, "accuracy", model, records.measures["training"], **evaluated.measures
    )


def _build_tokenizer() -> Transformer:
    return feature.RegexTokenizer(
        inputCol="content", outputCol="words", pattern=WORD, gaps=False
    )


def _assign_split(
    records: DataFrame, label_column: str, unlabelled_split: str, holdout_from: datetime
) -> DataFrame:
    split = (
        F.when(F.col(label_column).isNull(), unlabelled_split)
        .when(F.col("source_created_at") < as_utc(holdout_from), "training")
        .otherwise("holdout")
    )
    return records.select(*RECORD_KEY, split.alias("usage"), label_column, "content")
