"""Compare sketch estimates with exact results, using data large enough to force approximation."""

import random
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from tests.support import (
    at,
    collect_dicts,
    read_table,
    run_sql,
    staged_row,
    collect_tuples,
    write_tables,
)
from voxmart.functions.sql import CONFORMED
from voxmart.history import estimates, queries
from voxmart.schema import STAGED_FEEDBACK
from voxmart.storage.tables import TableFolder


@pytest.fixture(scope="module", params=["sample", "skewed", "none"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    rng = random.Random(1)
    rows = [
        staged_row(
            index,
            source_name="rare" if index == 1 else "Surveys",
            author_name=(
                " "
                if index % 100 == 0
                else "nearly hot" if index % 201 == 0 else f"author {index}"
            ),
            metadata=rng.choice(
                [{"product": "Lamp"}, {"postId": str(index)}, "unreadable"]
            ),
            source_created_at=at("2026-04-01")
            - timedelta(seconds=rng.expovariate(1e-5) - 5_000),
        )
        for index in range(60_000 if request.param == "skewed" else 0)
    ]
    return write_tables(tmp_path_factory.mktemp("staged"), {STAGED_FEEDBACK: rows})


def test_approx_reach_is_within_tolerance_for_every_product(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"SELECT product, count(*) n, count(DISTINCT author) authors FROM {CONFORMED} GROUP BY 1",
    )
    estimated = {
        row["product_name"]: row
        for row in collect_dicts(queries.approx_product_reach(spark, data_dir))
    }

    assert len(estimated) == len(exact)
    for row in exact.to_pylist():
        assert estimated[row["product"]]["staging_rows"] == row["n"]
        assert estimated[row["product"]]["approx_authors"] == pytest.approx(
            row["authors"], rel=0.05
        )


def test_approx_reach_is_unaffected_by_duplicates_and_partitioning(spark, data_dir):
    staged_df = TableFolder(spark, data_dir).read(STAGED_FEEDBACK)
    baseline_df, duplicated_df = (
        estimates.product_reach(df)
        for df in (staged_df.coalesce(1), staged_df.union(staged_df).repartition(7))
    )
    assert collect_tuples(
        baseline_df, "product_name", "approx_authors"
    ) == collect_tuples(duplicated_df, "product_name", "approx_authors")


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lags_by_source = {}
    for row in read_table(data_dir, STAGED_FEEDBACK):
        lag = (row["extracted_at"] - row["source_created_at"]) // timedelta(seconds=1)
        lags_by_source.setdefault(row["source_name"], []).append(lag)
    estimated = collect_dicts(queries.approx_extraction_lag(spark, data_dir))

    assert len(estimated) == len(lags_by_source)
    for row in estimated:
        exact = sorted(lags_by_source[row["source_name"]])
        assert (row["staging_rows"], row["min_lag"], row["max_lag"]) == (
            len(exact),
            exact[0],
            exact[-1],
        )
        for quantile, lag in [
            (0.5, row["p50_lag"]),
            (0.9, row["p90_lag"]),
            (0.99, row["p99_lag"]),
        ]:
            assert lag in exact
            assert bisect_left(exact, lag) <= (quantile + 0.002) * len(exact) + 1
            assert bisect_right(exact, lag) >= (quantile - 0.002) * len(exact) - 1


def test_hot_members_include_all_above_threshold_and_none_below_half_threshold(
    spark, data_dir
):
    counts_sql = f"SELECT 'author', author, count(*) FROM {CONFORMED} GROUP BY 2"
    counts_sql += (
        f" UNION ALL SELECT 'product', product, count(*) FROM {CONFORMED} GROUP BY 2"
    )
    exact = {
        (dimension, name): count
        for dimension, name, count in map(
            dict.values, run_sql(data_dir, counts_sql).to_pylist()
        )
    }
    total_rows = sum(exact.values()) / 2
    estimated = {
        (dimension, name): count
        for dimension, name, count in collect_tuples(
            queries.approx_hot_members(spark, data_dir)
        )
    }

    assert estimated.keys() >= {
        member for member, count in exact.items() if count >= 0.01 * total_rows
    }
    for member, count in estimated.items():
        assert exact[member] >= 0.005 * total_rows
        assert abs(count - exact[member]) <= 0.005 * total_rows
