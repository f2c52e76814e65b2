"""One-pass estimates from fixed-size sketches, for histories too large to count exactly every day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.members import with_dimension_attributes
from voxmart.operators.skew import find_frequent_values

_LAG_QUANTILES = dict(p50_lag=0.5, p90_lag=0.9, p99_lag=0.99)


def product_reach(staged: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Return the row count and approximate distinct author count for each product.

    A theta sketch keeps the `2 ** sketch_bits` smallest hashes. It is exact up to that many authors,
    has about 1.1% error beyond that at the default size, and is unaffected by order and duplicates.
    """
    return (
        with_dimension_attributes(staged)
        .groupBy("product_name")
        .agg(
            F.expr("count(1) AS staging_rows"),
            F.expr(
                f"theta_sketch_estimate(theta_sketch_agg(xxhash64(author_name), {sketch_bits})) AS approx_authors"
            ),
        )
    )


def extraction_lag(staged: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Summarize the lag between feedback creation and extraction per source, in whole seconds.

    The minimum and maximum are exact; quantiles have a relative rank error of at most `1 / accuracy`.
    """
    lag_micros = "(unix_micros(extracted_at) - unix_micros(source_created_at))"
    probabilities = ", ".join(map(str, _LAG_QUANTILES.values()))
    return (
        staged.selectExpr(
            "source_name",
            f"({lag_micros} - pmod({lag_micros}, 1000000)) DIV 1000000 AS lag",
        )
        .groupBy("source_name")
        .agg(
            F.expr("count(1) AS staging_rows"),
            F.expr("min(lag) AS min_lag"),
            F.expr(
                f"percentile_approx(lag, array({probabilities}), {accuracy}) AS quantiles"
            ),
            F.expr("max(lag) AS max_lag"),
        )
        .selectExpr(
            "source_name",
            "staging_rows",
            "min_lag",
            *(
                f"quantiles[{index}] AS {name}"
                for index, name in enumerate(_LAG_QUANTILES)
            ),
            "max_lag",
        )
    )


def hot_members(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Find heavy-hitter authors and products: all with at least `share` of staged rows, none below `share / 2`."""
    members = with_dimension_attributes(staged).selectExpr(
        "stack(2, 'author', author_name, 'product', product_name) (kind, value)"
    )
    return (
        find_frequent_values(members, 0.75 * share)
        .drop("total")
        .toDF("member_kind", "member_name", "approx_rows")
    )
