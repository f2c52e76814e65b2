"""Text model tests using holdout metrics and synthetic documents with known topics."""

import random
from decimal import Decimal
from statistics import fmean, mode

import pytest

from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    make_df,
    run_sql,
    make_staged_df,
    staged_row,
    collect_tuples,
)
from voxmart.functions.sql import LATEST, nonblank_metadata_value
from voxmart.models import queries
from voxmart.models.text import predict_areas, predict_scores
from voxmart.models.topics import NO_TOPIC, discover_topics
from voxmart.schema import Table

HOLDOUT_CUTOFF = queries.HOLDOUT_FROM
TEXTS = Table("texts", dict(content="string", score="decimal(5,2)"))


def split(data_dir, label_sql, label_col, unlabelled_usage, filter_sql):
    rows = run_sql(
        data_dir,
        f"""SELECT source_name, external_id, {label_sql} AS {label_col},
                   CASE WHEN {label_col} IS NULL THEN '{unlabelled_usage}'
                        WHEN source_created_at < '{HOLDOUT_CUTOFF}' THEN 'training' ELSE 'holdout' END AS usage
            FROM {LATEST} WHERE {filter_sql}""",
    ).to_pylist()
    training_labels = [row[label_col] for row in rows if row["usage"] == "training"]
    return training_labels, [row for row in rows if row["usage"] != "training"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_score_model_outperforms_mean_baseline(spark, data_root, scale):
    training_labels, expected = split(
        data_root / scale,
        "score",
        "score",
        "unscored",
        "score IS NULL OR score BETWEEN 1 AND 5",
    )
    rows = collect_dicts(queries.comment_score_model(spark, str(data_root / scale)))

    assert_same_rows(rows, expected)
    assert all(1 <= row["predicted_score"] <= 5 for row in rows)
    holdout_rows = [row for row in rows if row["usage"] == "holdout"]
    training_mean = fmean(training_labels)
    rmse = (
        fmean(
            (float(row["score"]) - row["predicted_score"]) ** 2 for row in holdout_rows
        )
        ** 0.5
    )
    assert (
        rmse
        <= 0.85
        * fmean((float(row["score"]) - training_mean) ** 2 for row in holdout_rows)
        ** 0.5
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_area_model_outperforms_majority_class_baseline(spark, data_root, scale):
    area_sql = nonblank_metadata_value("area")
    training_labels, expected = split(
        data_root / scale, area_sql, "area", "unlabelled", "source_type = 'Csv'"
    )
    rows = collect_dicts(queries.survey_area_model(spark, str(data_root / scale)))

    assert_same_rows(rows, expected)
    assert {row["predicted_area"] for row in rows} <= set(training_labels)
    holdout_rows = [row for row in rows if row["usage"] == "holdout"]
    majority_class = mode(training_labels)
    accuracy = fmean(row["area"] == row["predicted_area"] for row in holdout_rows)
    assert accuracy >= 0.25 + fmean(
        row["area"] == majority_class for row in holdout_rows
    )


def make_labelled_row(staging_id, content, label, is_late=False):
    """Build a staged row with both its score and area set to `label`."""
    return staged_row(
        staging_id,
        str(staging_id),
        content=content,
        score=label and Decimal(label),
        metadata={"area": label},
        source_created_at=HOLDOUT_CUTOFF if is_late else at("2026-01-01"),
    )


MODELS = pytest.mark.parametrize(
    ("predict", "column"),
    [(predict_scores, "predicted_score"), (predict_areas, "predicted_area")],
)


@MODELS
def test_predictions_depend_only_on_content_and_training_data(spark, predict, column):
    training_rows = [
        make_labelled_row(i, *[("muy bien", "5"), ("no va nada", "1")][i % 2])
        for i in range(10, 30)
    ]

    def run_model(holdout_label):
        holdout_row = make_labelled_row(1, "muy bien", holdout_label, is_late=True)
        inference_rows = [
            holdout_row,
            make_labelled_row(2, "muy bien", None),
            make_labelled_row(3, "", None),
        ]
        return predict(
            make_staged_df(spark, *training_rows, *inference_rows), HOLDOUT_CUTOFF
        )

    result = run_model("5")
    mislabelled_result = run_model("2")
    predictions = collect_tuples(result.rows, "external_id", column)
    assert predictions == collect_tuples(mislabelled_result.rows, "external_id", column)
    assert (
        predictions[0][1] == predictions[1][1]
        and float(predictions[0][1]) > 4
        and predictions[2][1] is not None
    )
    assert (result.training_records, result.holdout_records) == (20, 1)
    assert result.baseline_value == {"rmse": 2.0, "accuracy": 0.0}[result.metric]


@MODELS
def test_models_handle_empty_and_single_row_training_sets(spark, predict, column):
    unlabelled_row = make_labelled_row(1, "hola", None)
    assert (
        collect_tuples(
            predict(make_staged_df(spark, unlabelled_row), HOLDOUT_CUTOFF).rows, column
        )
        == []
    )
    ((prediction,),) = collect_tuples(
        predict(
            make_staged_df(spark, unlabelled_row, make_labelled_row(2, "", "4")),
            HOLDOUT_CUTOFF,
        ).rows,
        column,
    )
    assert float(prediction) == 4


def test_area_model_distinguishes_10k_classes_by_rare_words(spark):
    training_rows = [
        staged_row(n, str(n), content=f"palabra{n}", metadata={"area": f"zona {n}"})
        for n in range(10_000)
    ]
    unlabelled_rows = [
        staged_row(-n, str(-n), content=f"otra palabra{n}") for n in (1, 9_999)
    ]
    predictions_df = predict_areas(
        make_staged_df(spark, *training_rows, *unlabelled_rows), HOLDOUT_CUTOFF
    ).rows
    assert collect_tuples(predictions_df, "predicted_area") == [
        ("zona 1",),
        ("zona 9999",),
    ]


def test_one_longer_document_does_not_distort_short_document_topics(spark):
    sample = random.Random(2).sample
    topic_words = {
        Decimal(1): ["factura", "recibo", "cuota", "cobro"],
        Decimal(5): ["reparto", "paquete", "ruta", "envío"],
    }
    documents = [
        (" ".join(sample(topic_words[score], 3)), score)
        for score in 300 * list(topic_words)
    ]
    topics_df = discover_topics(
        make_df(spark, TEXTS, [*documents, ("Mala factura. Buen reparto.", None)]),
        topics=2,
    )
    assert collect_tuples(topics_df, "mean_score", "scored_count") == [
        (1, 300),
        (5, 300),
    ]


def test_topics_ignore_boilerplate_phrases(spark):
    choice = random.Random(1).choice
    topic_words = {
        Decimal(1): ["factura", "recibo", "cuota", "cobro"],
        Decimal(5): ["reparto", "paquete", "ruta", "envío"],
    }
    boilerplate = [
        "según cuenta vecina",
        "hablando claro francamente",
        "visto ayer tarde",
    ]
    scores = 300 * list(topic_words)
    documents = [
        (
            " ".join(
                f"{choice(boilerplate)}, {choice(topic_words[score])}."
                for _ in range(4)
            ),
            score,
        )
        for score in scores
    ]
    facts_df = make_df(spark, TEXTS, [*documents, ("", None), ("de la", None)])

    topics_df = discover_topics(facts_df, topics=2, words_shown=4)

    topic_rows = collect_tuples(topics_df, "top_words", "feedback_count", "mean_score")
    topics = {
        frozenset(words.split(", ")): (count, score)
        for words, count, score in topic_rows
    }
    assert topics == {frozenset([""]): (2, None)} | {
        frozenset(words): (300, score) for score, words in topic_words.items()
    }


@pytest.mark.parametrize(
    "contents", [[], ["", "hola"], 2 * ["buen reparto", "mala factura"]]
)
def test_topic_counts_cover_all_documents_in_small_corpus(spark, contents):
    topics = collect_dicts(
        discover_topics(
            make_df(spark, TEXTS, [(content, None) for content in contents]), passes=2
        )
    )
    assert sum(topic["feedback_count"] for topic in topics) == len(contents)


def test_sample_data_topics_are_balanced_and_cover_all_facts(spark, data_root):
    topics = collect_dicts(queries.feedback_topics(spark, str(data_root / "sf0.01")))
    assert sum(topic["feedback_share"] for topic in topics) == pytest.approx(1)
    assert max(topic["feedback_share"] for topic in topics) < 0.3
    assert all(
        bool(topic["top_words"]) == (topic["topic_id"] != NO_TOPIC) for topic in topics
    )
