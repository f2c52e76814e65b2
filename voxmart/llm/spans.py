"""Locate and redact regex matches using only built-in Spark functions.

A span is a struct of `start`, `end` and `kind`. Offsets are zero-based code points, and `end` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxmart.llm.rows import text_hash, unpack_rows, join_findings

CONTEXT_CHARS = 48


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule that detects one kind of finding.

    Attributes:
        pattern: A Java regular expression. It must not match the empty string.
        accept: An optional predicate on the matched text. Rejected matches are dropped, and the
            search resumes after the end of the match.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None


def find_matches(
    texts: DataFrame,
    rules: Sequence[DetectionRule],
    prefilter: Callable[[DetectionRule], Column],
) -> DataFrame:
    """Find each rule's leftmost non-overlapping matches in the texts that pass `prefilter(rule)`.

    Returns `doc_id`, `text_hash`, `kind`, `start`, `end`, the matched `value`, and up to
    `CONTEXT_CHARS` characters `before` and `after` it. Spark does not return match offsets, so they are
    computed as a running sum of match and gap lengths. The texts are not shuffled.
    """

    def dispatch_by_kind(build_expr: Callable[[DetectionRule], Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("kind") == rule.kind, build_expr(rule)) for rule in rules)
        )

    def extract_matches(rule: DetectionRule) -> Column:
        matched_values = F.when(
            prefilter(rule), F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        )
        return F.struct(F.lit(rule.kind).alias("kind"), matched_values.alias("found"))

    key_cols = ["doc_id", "text_hash", "kind"]
    matches = (
        texts.select("doc_id", "text", F.inline(F.array(*map(extract_matches, rules))))
        .filter("size(found) > 0")
        .select(
            "doc_id",
            text_hash(),
            "kind",
            "found",
            dispatch_by_kind(lambda rule: F.split("text", rule.pattern)).alias("gaps"),
        )
        .withColumn("next_gaps", F.expr("slice(gaps, 2, size(found))"))
        .selectExpr(
            *key_cols,
            "posexplode(arrays_zip(gaps, found, next_gaps)) AS (match_no, piece)",
        )
        .filter("piece.found IS NOT NULL")
        .selectExpr(
            *key_cols,
            "match_no",
            "piece.found AS value",
            "length(piece.gaps) + length(piece.found) AS advance",
            f"right(piece.gaps, {CONTEXT_CHARS}) AS before",
            f"left(piece.next_gaps, {CONTEXT_CHARS}) AS after",
        )
        .distinct()
    )
    return (
        matches.withColumn(
            "end",
            F.sum("advance").over(Window.partitionBy(*key_cols).orderBy("match_no")),
        )
        .filter(
            dispatch_by_kind(
                lambda rule: rule.accept(F.col("value")) if rule.accept else F.lit(True)
            )
        )
        .select(
            *key_cols,
            (F.col("end") - F.length("value")).alias("start"),
            "end",
            "value",
            "before",
            "after",
        )
    )


def with_spans(documents: DataFrame, matches: DataFrame, *extra_cols: str) -> DataFrame:
    """Add a `spans` array, sorted by position, to every document. Each span also includes `extra_cols`."""
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "end", "kind", *extra_cols))
    )
    spans_by_document = matches.groupBy("doc_id", "text_hash").agg(
        sorted_spans.alias("spans")
    )
    return unpack_rows(
        join_findings(documents, spans_by_document),
        spans=F.coalesce("spans", F.array()),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a `[KIND]` placeholder. Overlapping spans are merged and use the first one's kind."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc["at"] + 1, span["start"] - acc["at"])
        with_placeholder = F.concat(
            acc["done"], preceding_text, F.lit("["), F.upper(span["kind"]), F.lit("]")
        )
        redacted = F.when(span["start"] >= acc["at"], with_placeholder).otherwise(
            acc["done"]
        )
        return F.struct(
            redacted.alias("done"), F.greatest(acc["at"], span["end"]).alias("at")
        )

    initial = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))
    return F.aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc["done"], F.substr(text, acc["at"] + 1)),
    )
