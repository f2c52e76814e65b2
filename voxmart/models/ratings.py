"""Adjust product ratings for author bias, the tendency to score consistently high or low.

A score is modelled as the global mean plus a product effect plus an author bias. The two are
fitted alternately, each regularized towards zero as if it had additional neutral scores. These are the
baseline estimates of Koren, "Factor in the neighbors", TKDD 2010.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.scores import SCORE_IN_RANGE, safe_divide
from voxmart.operators.skew import replicate_for_salts, add_salt, estimate_hot_keys
from voxmart.reports.star import join_facts_to_dimensions
from voxmart.runtime.files import escape_glob
from voxmart.runtime.scratch import Checkpoint, ScratchSpace, save
from voxmart.runtime.session import fits_broadcast, get_shuffle_partitions
from voxmart.schema import DIM_PRODUCT
from voxmart.storage.buckets import read_buckets, write_buckets
from voxmart.storage.tables import TableReader

_CHECKPOINT_INTERVAL = 3
_BYTES_PER_OFFSET = 16


def adjusted_scores(
    tables: TableReader, iterations: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Return each product's score count, raw mean score, and mean adjusted for author bias.

    Uses only in-range scores from facts with an author and a known product.
    """
    facts = join_facts_to_dimensions(
        tables, ["author_key", "score"], product_key=[]
    ).filter(f"{SCORE_IN_RANGE} AND author_key IS NOT NULL")
    pair_totals = save(
        facts.groupBy("author_key", "product_key").agg(
            F.expr("count(1) AS scores"),
            F.expr("sum(bigint(score * 100)) AS hundredths"),
        ),
        mean="try_divide(sum(hundredths), 100 * sum(scores))",
        author_key="approx_count_distinct(author_key)",
        product_key="approx_count_distinct(product_key)",
    )
    global_mean = pair_totals.measures["mean"] or 0.0
    return (
        pair_totals.rows.groupBy("product_key")
        .agg(
            F.expr("sum(scores) AS scored_count"),
            safe_divide("sum(hundredths)", "100 * sum(scores)").alias("mean_score"),
        )
        .join(
            _fit_product_effects(pair_totals, global_mean, iterations, shrinkage),
            "product_key",
        )
        .join(tables.read(DIM_PRODUCT), "product_key")
        .selectExpr(
            "product_name",
            "scored_count",
            "mean_score",
            f"{global_mean!r}D + offset AS adjusted_score",
        )
    )


def _fit_product_effects(
    pair_totals: Checkpoint, global_mean: float, iterations: int, shrinkage: float
) -> DataFrame:
    """Fit each product's `offset` from the global mean, using the score totals per author-product pair."""
    with ScratchSpace(pair_totals.rows.sparkSession) as scratch:
        join_effects, join_biases = (
            _plan_offset_join(pair_totals, key, scratch)
            for key in ("product_key", "author_key")
        )
        residual_sql = f"sum(hundredths / 100 - scores * ({global_mean!r}D + offset))"

        def fit_offsets(key: str, with_other_offset: DataFrame) -> DataFrame:
            return with_other_offset.groupBy(key).agg(
                F.expr(f"{residual_sql} / (sum(scores) + {shrinkage!r}D) AS offset")
            )

        effects = fit_offsets(
            "product_key", pair_totals.rows.selectExpr("*", "0D AS offset")
        )
        for iteration in range(2, iterations + 1):
            biases = fit_offsets("author_key", join_effects(effects))
            effects = fit_offsets("product_key", join_biases(biases))
            if iteration % _CHECKPOINT_INTERVAL == 1 and iteration < iterations:
                effects = scratch.save(effects).rows
        return save(effects).rows


def _plan_offset_join(
    pair_totals: Checkpoint, key: str, scratch: ScratchSpace
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins offsets on `key` without reshuffling `pair_totals` in every iteration.

    The offsets are broadcast if they are small enough. Otherwise `pair_totals` is bucketed by salted key.
    """
    spark = pair_totals.rows.sparkSession
    if fits_broadcast(spark, pair_totals.measures[key] * _BYTES_PER_OFFSET):
        return lambda offsets: pair_totals.rows.join(F.broadcast(offsets), key)
    hot_keys = estimate_hot_keys(pair_totals.rows, key)
    salted_key = [key, "_salt"]
    num_buckets = get_shuffle_partitions(spark)
    path = (scratch / key).uri
    salted = add_salt(pair_totals.rows, key, hot_keys, ["author_key", "product_key"])
    write_buckets(
        salted.repartition(num_buckets, *salted_key), path, salted_key, num_buckets
    )
    bucketed = read_buckets(
        spark,
        escape_glob(path),
        salted.schema.toNullable().toDDL(),
        salted_key,
        num_buckets,
    )
    return lambda offsets: bucketed.join(
        replicate_for_salts(offsets, key, hot_keys), salted_key
    )
