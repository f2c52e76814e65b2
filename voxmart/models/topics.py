"""Topic modelling for feedback text.

Feedback is short and full of stock phrases, so word co-occurrence models such as LDA mostly find
those phrases. Here a topic is instead the signal shared across a text's sentences. Each text is split
into two views (odd and even sentences, or the two halves of a single sentence), and a classifier is
trained iteratively to predict from one view the topic assigned to the other. This is the co-EM of
Bickel and Scheffer, "Multi-view clustering", ICDM 2004. Each pass is one aggregation over all texts.
Feature hashing gives the model a fixed size and avoids storing a vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxmart.functions.scores import mean_score
from voxmart.runtime.scratch import ScratchSpace, save

# Topic ID for texts with no words left after stop word removal, including empty texts.
NO_TOPIC = -1

_SENTENCE = r"[^\s.!?…][^.!?…\n]*"
_LONG_WORD = r"[\p{L}\p{M}]{3,}"
_NUM_FEATURES = 2**16


def discover_topics(
    facts: DataFrame,
    topics: int = 12,
    passes: int = 8,
    languages: Sequence[str] = ("spanish", "english"),
    words_shown: int = 8,
) -> DataFrame:
    """Assign each fact to one topic based on its `content`, and summarize each non-empty topic.

    Returns `topic_id`, `top_words`, `feedback_count`, `feedback_share`, `scored_count` and
    `mean_score`. The counts add up to the number of facts. There is no sampling and all statistics
    are integer counts, so the result does not depend on the order or partitioning of the input.

    Args:
        languages: Languages whose stop words are removed.
    """
    with ScratchSpace(facts.sparkSession) as scratch:
        texts = scratch.save(
            _split_into_halves(facts, languages), with_words="count_if(size(first) > 0)"
        )
        words = texts.rows.selectExpr("score", "array_union(first, second) AS words")
        assignments = words.withColumn("topic_id", F.lit(NO_TOPIC))
        if texts.measures["with_words"]:
            model = _co_train(texts.rows.filter("size(first) > 0"), topics, passes)
            topic_id = F.expr(
                f"IF(size(words) > 0, int(topic), {NO_TOPIC}) AS topic_id"
            )
            assignments = model.transform(_vectorize(words, words="seen")).select(
                "score", "words", topic_id
            )
        assignments = save(assignments).rows

    totals = assignments.groupBy("topic_id").agg(
        F.expr("count(1) AS feedback_count"),
        F.expr(f"try_divide(count(1), {texts.count}) AS feedback_share"),
        F.expr("count(score) AS scored_count"),
        mean_score().alias("mean_score"),
    )
    summaries = totals.join(
        _describe_topics(assignments, totals, words_shown), "topic_id", "left"
    )
    return summaries.selectExpr(
        "topic_id", "coalesce(top_words, '') AS top_words", *totals.columns[1:]
    )


def _split_into_halves(facts: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return each fact's score and the distinct words of its `first` and `second` half. One-word texts go in both."""
    stop_words = [
        word
        for language in languages
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    sentences = F.transform(
        F.regexp_extract_all(F.lower("content"), F.lit(_SENTENCE), 0),
        lambda text: F.filter(
            F.regexp_extract_all(text, F.lit(_LONG_WORD), 0),
            lambda word: ~word.isin(stop_words),
        ),
    )

    def build_half_sql(parity: int) -> str:
        multi_sentence_sql = (
            f"flatten(filter(sentences, (sentence, index) -> index % 2 = {parity}))"
        )
        single_sentence_sql = f"slice(sentences[0], 1 + {parity} * int(size(sentences[0]) / 2), int((size(sentences[0]) + 1) / 2))"
        return f"array_distinct(IF(size(sentences) = 1, {single_sentence_sql}, {multi_sentence_sql}))"

    tokenized = facts.select(
        "score", F.filter(sentences, lambda words: F.size(words) > 0).alias("sentences")
    )
    return tokenized.selectExpr(
        "score", f"{build_half_sql(0)} AS first", f"{build_half_sql(1)} AS second"
    )


def _vectorize(texts: DataFrame, **vector_columns: str) -> DataFrame:
    for input_column, output_column in vector_columns.items():
        texts = HashingTF(
            numFeatures=_NUM_FEATURES,
            binary=True,
            inputCol=input_column,
            outputCol=output_column,
        ).transform(texts)
    return texts


def _co_train(halves: DataFrame, topics: int, passes: int) -> NaiveBayesModel:
    """Use co-EM to train a model that predicts `topic` from the feature vector `seen`."""
    with ScratchSpace(halves.sparkSession) as scratch:
        vectors = scratch.save(
            _vectorize(halves, first="a", second="b").select("a", "b")
        ).rows
        view_pairs = vectors.selectExpr("stack(2, a, b, b, a) AS (seen, other)")

        # Initialize each view with an arbitrary topic derived from the hash of one of its words.
        indices = F.unwrap_udt("seen")["indices"]
        labelled = view_pairs.withColumn(
            "topic", F.get(indices, (F.size(indices) / 2).cast("int")) % topics
        )
        # Most features are zero in a small corpus, so full Laplace smoothing would dominate the observed counts.
        estimator = NaiveBayes(
            featuresCol="other",
            labelCol="topic",
            probabilityCol="",
            rawPredictionCol="",
            smoothing=1e-3,
        )
        for _ in range(passes):
            model = (
                estimator.fit(labelled).setFeaturesCol("seen").setPredictionCol("topic")
            )
            # Using the priors as thresholds cancels them out; otherwise large topics would absorb small ones.
            labelled = model.setThresholds(
                np.exp(model.pi.toArray()).tolist()
            ).transform(view_pairs)
    return model


def _describe_topics(
    assignments: DataFrame, totals: DataFrame, words_shown: int
) -> DataFrame:
    """Return each topic's `top_words`: those that are frequent in the topic and rarer in others."""
    share_of_word = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    return (
        assignments.selectExpr("topic_id", "explode(words) AS word")
        .groupBy("topic_id", "word")
        .count()
        .join(F.broadcast(totals), "topic_id")
        .withColumn(
            "weight", F.col("count") * F.log(share_of_word / F.col("feedback_share"))
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("topic_id").orderBy(F.desc("weight"), "word")
            ),
        )
        .filter(F.col("rank") <= words_shown)
        .groupBy("topic_id")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(rank, word))).word, ', ') AS top_words"
            )
        )
    )
