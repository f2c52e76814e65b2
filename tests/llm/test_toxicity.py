"""Tests for the toxicity classifier. The toxic texts are synthetic and deliberately biased."""

import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents, random_text, random_words
from tests.support import collect_dicts, collect_tuples
from voxmart.llm import queries
from voxmart.llm.toxicity import fit_toxicity


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


def score_texts(spark, model, texts):
    return [
        score
        for _, score in collect_tuples(
            make_documents(spark, texts).select("doc_id", model.score("text"))
        )
    ]


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_dicts(
        queries.toxicity_scores(spark, data_dir).join(
            queries.read_table(spark, data_dir, "labels"), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    toxic_preds, clean_preds = (
        [row["predicted"] for row in rows if row["held_out"] and row["toxic"] == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.9 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.01 * len(clean_preds)


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    queries.read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    queries.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_tuples(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_tuples(queries.toxicity_scores(spark, data_dir))


def test_fairness_penalty_debiases_neutral_identity_mentions(spark):
    toxic_texts = [
        f"{random_text(4, i)} gay {('vile', 'foul', random_text(1, -i))[i % 3]}"
        for i in range(90)
    ]
    clean_texts = [f"{random_text(5, i)} straight" for i in range(100, 300)]
    corpus_df = make_documents(spark, toxic_texts + clean_texts)
    labels_df = make_labels(spark, enumerate([1] * 90 + [0] * 200))
    eval_texts = ["My friend is gay.", "My friend is straight.", "You are «VILE»."]

    biased_scores = score_texts(
        spark, fit_toxicity(corpus_df, labels_df, fairness=0), eval_texts
    )
    fair_scores = score_texts(spark, fit_toxicity(corpus_df, labels_df), eval_texts)
    assert biased_scores[0] > 0.7 > 0.1 > biased_scores[1]
    assert (
        abs(fair_scores[0] - fair_scores[1]) < 0.02
        and fair_scores[0] < 0.2
        and fair_scores[2] > 0.7
    )


def test_boilerplate_does_not_dominate_fairness_penalty(spark):
    toxic_texts = [
        f"{random_text(4, i)} gay {('vile', 'foul', random_text(1, -i))[i % 3]}"
        for i in range(90)
    ]
    footer = "".join(f".he wrote {word}" for word in random_words(200, 0)) * 2
    clean_texts = [f"{random_text(5, i)} straight{footer}" for i in range(100, 300)]
    corpus_df = make_documents(spark, toxic_texts + clean_texts)
    labels_df = make_labels(spark, enumerate([1] * 90 + [0] * 200))
    terms = [("Gay", "straight"), ("he", "she"), ("wrote",)]

    model = fit_toxicity(corpus_df, labels_df, identity_terms=terms, max_examples=290)
    score, counterfactual_score = score_texts(
        spark, model, ["My friend is gay.", "My friend is straight."]
    )
    assert abs(score - counterfactual_score) < 0.05


def test_unseen_inflection_is_scored_by_its_stem(spark):
    toxic_texts = [
        f"{random_text(5, i)} wretch{('', 'ed', 'es')[i % 3]}" for i in range(30)
    ]
    corpus_df = make_documents(
        spark, toxic_texts + [random_text(6, i) for i in range(100, 200)]
    )
    model = fit_toxicity(corpus_df, make_labels(spark, enumerate([1] * 30 + [0] * 100)))
    assert score_texts(spark, model, ["How wretchedly."])[0] > 0.7


def test_handles_edge_case_rows(spark):
    long_text = f"{random_text(50_000, 1)} {'vile ' * 200}"
    input_rows = [
        None,
        "",
        (2, "vile one"),
        (2, "vile one"),
        (3, "so vile"),
        (4, "kind one"),
        (None, "kind"),
        (5, long_text),
    ]
    corpus_df = make_documents(spark, input_rows, ["toxic", "sentence", "feature"])
    labels_df = make_labels(
        spark,
        [
            (0, 0),
            (1, 0),
            (2, 1),
            (3, 0),
            (3, 1),
            (4, 0),
            (5, None),
            (5, 7),
            (None, 1),
            (99, 1),
        ],
    )

    null_score, empty_score, clean_score, long_score = score_texts(
        spark, fit_toxicity(corpus_df, labels_df), [None, "", "kind", long_text]
    )
    assert 0 < null_score == empty_score == clean_score < 0.3 and long_score > 0.7
    assert (
        score_texts(
            spark, fit_toxicity(corpus_df, labels_df.filter("toxic = 0")), ["vile"]
        )[0]
        < 0.3
    )
    untrained_model = fit_toxicity(make_documents(spark, []), make_labels(spark, []))
    assert (
        score_texts(spark, untrained_model, ["vile"]) == [0.5]
        and score_texts(spark, untrained_model, []) == []
    )


def test_repeated_doc_id_counts_as_one_training_example(spark):
    # The toxic text is synthetic.
    rows = [
        (doc_id, random_text(30, doc_id) + " vile" * (doc_id % 2))
        for doc_id in range(1, 21)
    ]
    variants = [(0, random_text(30, f"variant {i}")) for i in range(200)]
    labels_df = make_labels(spark, [(doc_id, doc_id % 2) for doc_id in range(21)])
    skewed_model, baseline_model = (
        fit_toxicity(
            make_documents(spark, rows + extra_rows), labels_df, max_examples=21
        )
        for extra_rows in (variants, [max(variants)])
    )
    assert skewed_model.features.tolist() == baseline_model.features.tolist()
    assert skewed_model.weights == pytest.approx(
        baseline_model.weights
    ) and skewed_model.bias == pytest.approx(baseline_model.bias)
