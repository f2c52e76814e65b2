"""Complement naive Bayes classifier that predicts a text's area from its words.

It trains in one pass, and unlike standard naive Bayes it does not favour the majority classes. See Rennie
et al., "Tackling the poor assumptions of naive Bayes text classifiers", ICML 2003. The model is a
table and is applied by a join, so there is no limit on vocabulary size or the number of areas.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.operators.skew import lookup
from voxmart.runtime.scratch import Checkpoint, ScratchSpace, save

WORD = r"[\p{L}\p{M}\p{N}]+"

_WORDS = f"array_distinct(regexp_extract_all(lower(content), r'{WORD}', 0))"

# Logarithms are stored as fixed-point integers in this unit, so their sums are order-independent.
_UNIT = "1e-9"


@dataclass(frozen=True)
class AreaModel:
    """A fitted model: each `word` with its weights (`evidence`) for the areas it occurs in, and the majority area."""

    words: Checkpoint
    commonest: str

    def predict(self, texts: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return `key` and the top-scoring area sharing a word with `content`, falling back to the majority area."""
        words = texts.selectExpr(*key, f"explode_outer({_WORDS}) AS word")
        joined = lookup(
            words,
            self.words.rows,
            "word",
            table_size=self.words.size,
            spread_by=key,
            how="left",
        )
        # Each vocabulary word also has a null-area entry, used to count the text's in-vocabulary words.
        area_weights = (
            joined.selectExpr(*key, "inline_outer(evidence)")
            .groupBy(*key, "candidate", "per_word")
            .agg(F.expr("sum(weight) AS weight"))
            .groupBy(*key)
            .agg(
                F.expr("max(IF(candidate IS NULL, weight, NULL)) AS known"),
                F.expr("collect_list(struct(weight, per_word, candidate)) AS areas"),
            )
        )
        best_area_sql = "array_max(transform(areas, a -> struct(a.weight + known * a.per_word, a.candidate AS name))).name"
        return area_weights.select(
            *key,
            F.coalesce(F.expr(best_area_sql), F.lit(self.commonest)).alias(
                "predicted_area"
            ),
        )


def fit_area_model(training_df: DataFrame) -> AreaModel:
    """Fit the classifier on `content` and `area`. Requires at least one row.

    An area's score measures how unlikely a text's words are in all other areas. It combines a `per_word`
    term, which depends only on the area, with a `weight` for each word that occurs in that area.
    """
    majority_area = (
        training_df.groupBy("area")
        .count()
        .orderBy(F.desc("count"), "area")
        .first()
        .area
    )
    with ScratchSpace(training_df.sparkSession) as scratch:
        counts = scratch.save(
            training_df.selectExpr("area", f"explode({_WORDS}) AS word")
            .groupBy("area", "word")
            .count()
        )
        area_totals = scratch.save(
            counts.rows.groupBy("area").agg(F.sum("count").alias("in_area")),
            total="sum(in_area)",
        )
        word_stats = (
            lookup(
                counts.rows,
                area_totals.rows,
                "area",
                table_size=area_totals.size,
                spread_by=["word"],
            )
            .groupBy("word")
            .agg(
                F.expr("sum(count) + 1 AS overall"),
                F.expr("collect_list(struct(area, count, in_area)) AS seen"),
            )
        )
        smoothed_total = (area_totals.measures["total"] or 0) + counts.rows.select(
            "word"
        ).distinct().count()
        evidence_sql = f"""transform(seen, s -> struct(
            s.area AS candidate,
            bigint(ln(overall / (overall - s.count)) / {_UNIT}) AS weight,
            bigint(ln({smoothed_total} - s.in_area) / {_UNIT}) AS per_word))"""
        counter_sql = "array(struct(string(NULL) AS candidate, 1L AS weight, bigint(NULL) AS per_word))"
        return AreaModel(
            save(
                word_stats.selectExpr(
                    "word", f"concat({evidence_sql}, {counter_sql}) AS evidence"
                )
            ),
            majority_area,
        )
