"""Tests for the corpus pipeline and the reports that have SQL equivalents. The toxic texts are synthetic."""

import time

import pytest
from pyspark.sql import functions as F
from tests.llm.corpus import make_documents, random_text, random_words
from tests.support import assert_same_rows, collect_dicts, run_sql
from voxmart.llm import queries, sql
from voxmart.runtime.scratch import save

CONFLICTING_COLUMNS = [
    "row",
    "score",
    "size",
    "copies",
    "removed_lines",
    "hit_words",
    "class_id",
    "text_hash",
]
PASSAGE = random_text(60, "passage")
ITEM = random_text(15, "item")
CLEAN_DOCS = {
    doc_id: f"{random_text(120, doc_id)}\n{random_text(80, -doc_id)}"
    for doc_id in range(1, 61)
}
TOXIC_DOCS = {
    doc_id: f"{random_text(50, doc_id)} vile {random_text(9, -doc_id)} vile"
    for doc_id in range(100, 130)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: f"{PASSAGE}\n{random_text(40, 201)}",
    202: f"{random_text(40, 202)}\n{PASSAGE}!",
    203: " ".join(["changed", *CLEAN_DOCS[2].split()[1:]]),
    204: f"{random_text(40, 204)} {ITEM.upper()}",
    205: None,
    206: "",
    207: " ".join(random_words(40_000, "long")),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        *(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(),
        (3, CLEAN_DOCS[3]),
        (None, random_text(30, "unnamed")),
    ]
    columns = {
        "lang": F.lit("en"),
        "source": F.expr("nullif(string(doc_id % 3), '0')"),
        "n_chars": F.length("text"),
    }
    make_documents(spark, rows, CONFLICTING_COLUMNS).withColumns(columns).write.parquet(
        f"{path}/documents.parquet"
    )
    make_documents(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in [*CLEAN_DOCS, *TOXIC_DOCS]
    ]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        pytest.param(
            queries.benchmark_contamination, sql.BENCHMARK_OVERLAP, id="contamination"
        ),
        pytest.param(queries.line_dedup, sql.IDENTICAL_LINE_COUNTS, id="lines"),
        pytest.param(queries.source_mix, sql.SOURCE_TARGETS, id="mix"),
    ],
)
def test_report_matches_reference_sql(spark, data_root, report, statement):
    data_dir = data_root / "sf0.01"
    assert_same_rows(
        collect_dicts(report(spark, str(data_dir))),
        run_sql(data_dir, statement).to_pylist(),
    )
