"""Credentials in texts, found through a trigram index with built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.llm.rows import bloom_semi_join
from voxmart.llm.spans import DetectionRule, find_matches, with_spans
from voxmart.llm.trigrams import (
    MATCH_ALL,
    build_index,
    document_number,
    search_index,
    build_trigram_query,
    get_query_trigrams,
)
from voxmart.runtime.scratch import save

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    DetectionRule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    DetectionRule("access", r"AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of widely used credentials.
FORMAT_RULES = (
    DetectionRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{11,23}-----)?",
    ),
    DetectionRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    DetectionRule("slack_token", r"\bxox[a-s]-[A-Za-z0-9-]{10,}"),
    DetectionRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    DetectionRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    DetectionRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    DetectionRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[DetectionRule] = (*BASE_RULES, *FORMAT_RULES),
    index: DataFrame | None = None,
) -> DataFrame:
    """Add `spans`: structs of `start`, `end` and `kind` for each whole match, in text order.

    A rule's expression only runs on the documents whose trigrams satisfy its query. A rule without
    mandatory trigrams runs on all. Pass the result to `spans.redact` to mask the text.

    Every input row is returned with its other columns; one named `spans` is replaced. Null and empty
    texts have no spans, and long ones are searched whole. Ids may be null or repeated, and repeated
    rows get the same spans. Matches of different rules may overlap; ties are ordered by end and kind.

    Args:
        rules: At least one, each of its own kind.
        index: A stored `trigrams.build_index` of these documents. By default one is built.
    """
    texts = documents.select("doc_id", "text", document_number())
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    matches = []
    if indexed := [rule for rule in rules if rule.kind in queries]:
        if index is None:
            index = build_index(documents, get_query_trigrams(queries.values()))
        candidates = save(search_index(index, queries))
        to_verify = bloom_semi_join(texts, candidates, "number").join(
            candidates.rows, "number"
        )
        matches.append(
            find_matches(
                to_verify, indexed, lambda rule: F.array_contains("names", rule.kind)
            )
        )
    if unindexed := [rule for rule in rules if rule.kind not in queries]:
        matches.append(find_matches(texts, unindexed, lambda rule: F.lit(True)))
    return with_spans(documents, reduce(DataFrame.union, matches))
