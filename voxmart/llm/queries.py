"""Run each corpus operator with its production settings on the tables in a directory.

Each query returns a report with one row per document or vector. The underlying operators also preserve
the input columns, for downstream jobs that filter or rewrite the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmart.llm.decontamination import find_benchmark_passages
from voxmart.llm.embedding_dedup import embedding_duplicates
from voxmart.llm.jaccard_join import jaccard_join
from voxmart.llm.licenses import find_licenses
from voxmart.llm.line_dedup import deduplicate_lines
from voxmart.llm.mixing import MixtureConfig, plan_mix
from voxmart.llm.personal_data import SEED_RULES, find_personal_data
from voxmart.llm.secret_scan import BASE_RULES, find_secrets
from voxmart.llm.spans import DetectionRule
from voxmart.llm.token_counts import count_tokens, read_vocabulary
from voxmart.llm.toxicity import ToxicityModel, fit_toxicity

TOXICITY_THRESHOLD = 0.7
MIXTURE = MixtureConfig(weights=(5, 2, 1), budget=1.5, max_repeats=2)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Hold out a third of the labels from training to evaluate the classifier.
_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 = 1"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data: counts and a digest of the rule matches, and all spans."""
    scanned = find_personal_data(read_table(spark, data_dir, "documents"))
    rule_spans = F.filter("spans", lambda span: ~span["learned"])
    n_learned = (F.size("spans") - F.size(rule_spans)).cast("bigint").alias("n_learned")
    return scanned.select(
        "doc_id",
        *_span_report_columns(rule_spans, SEED_RULES, ["rank", "start"]),
        n_learned,
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's same-label matches at cosine similarity >= 0.98, and its connected component."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and which items it matches."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_benchmark_passages(*tables).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials: counts and a digest of the `BASE_RULES` kinds, and all spans."""
    scanned = find_secrets(read_table(spark, data_dir, "documents"))
    base_spans = F.filter(
        "spans", lambda span: span["kind"].isin([rule.kind for rule in BASE_RULES])
    )
    return scanned.select(
        "doc_id", *_span_report_columns(base_spans, BASE_RULES, ["start", "rank"])
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line from each document, allowing one edit per 16 characters."""
    return deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate cluster and matches at Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's words and greedy subword tokens. The default vocabulary is in `TOKENIZER_DIR`."""
    subwords = read_vocabulary(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    with_counts = count_tokens(read_table(spark, data_dir, "documents"), subwords)
    return with_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known licences in each document, matched by full text or by a licence notice."""
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "whole_text_license"
    )


def fit_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in `data_dir`, excluding the holdout set."""
    return fit_toxicity(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(
            f"NOT {_HOLDOUT_CONDITION}"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being toxic, and whether it is in the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    score = fit_toxicity_model(documents, data_dir).score("text")
    scored = documents.select(
        "doc_id", F.expr(_HOLDOUT_CONDITION).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mixture 1.5 times the corpus size."""
    planned = plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def _span_report_columns(
    base_spans: Column, rules: Sequence[DetectionRule], sort_keys: Sequence[str]
) -> list[Column]:
    """Build columns for per-rule counts and a digest of `base_spans`, and a `kind:start:end` list of all spans.

    Spans are ordered by `sort_keys`: `start` is the span's offset and `rank` is the position of its kind in `rules`.
    """
    kinds = [rule.kind for rule in rules]

    def to_sort_struct(span: Column) -> Column:
        key_columns = {
            "start": span["start"],
            "rank": F.array_position(
                F.array_append(F.lit(kinds), span["kind"]), span["kind"]
            ),
        }
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            *(key_columns[key].alias(key) for key in sort_keys), label.alias("label")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sort_struct))["label"], ","
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]
