"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import assert_columns_preserved, make_documents, random_text
from tests.support import collect_dicts, collect_tuples
from voxmart.llm import queries
from voxmart.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from voxmart.llm.spans import DetectionRule
from voxmart.llm.trigrams import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def find_reference_spans(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [label for *_, label in sorted(spans)]


def test_indexed_scan_matches_full_scan(spark, tmp_path, data_root):
    rng = random.Random(2)
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "passwd",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        "abc",
        "0123456789ab",
        "AKIA",
    ]
    fragments += ["MADEUP00", " ", "😀", "İ", "\n", "password="]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=14)) for _ in range(1500)),
        "AKIA" + "X" * 16,
    ]
    texts += [
        row.text
        for row in queries.read_table(
            spark, data_root / "sf0.01", "documents"
        ).collect()
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    rows = collect_dicts(queries.secret_scan(spark, str(tmp_path)))
    assert len(rows) == len(texts)
    for row in rows:
        expected = find_reference_spans(texts[row["doc_id"]])
        assert row["spans"] == ",".join(expected)
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_RULES
        )


@pytest.mark.parametrize(
    ("pattern", "alternatives"),
    [
        ("AKIA[A-Z0-9]+", ["aki kia"]),
        ("(?i)api_?key", ["api pik ike key", "api pi_ i_k _ke key"]),
        ("abc.*(def|xyz)", ["abc def", "abc xyz"]),
        ("a[bc]d+", [""]),
        ("(abc)*x", [""]),
        ("abc|[0-9]{9}", [""]),
        (r"\p{L}abc", [""]),
        ("[a[b]]cde", [""]),
    ],
)
def test_trigram_query_contains_required_trigrams(pattern, alternatives):
    assert build_trigram_query(pattern) == {
        frozenset(trigrams.split()) for trigrams in alternatives
    }


PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "cabb", ".", "[ab]", "[^a]", "[a-c]"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "{0,3}", "{1,2}", "{2}", "{4}"])
    ),
    max_leaves=6,
)


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcB")).lower()
    assert any(
        all(trigram in text for trigram in trigrams)
        for trigrams in build_trigram_query(pattern)
    )


def test_only_rule_without_literals_requires_full_scan():
    assert [
        rule.kind
        for rule in BASE_RULES + FORMAT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_full_index_supports_rules_added_after_indexing(spark):
    corpus_df = make_documents(
        spark,
        [(-70, "a Badge7 b"), (63, "bad edge adg"), (64, "badger"), (2**40, "nothing")],
    )
    index = build_index(corpus_df)
    assert collect_tuples(
        search_index(index, {"badge": build_trigram_query("badge[0-9]")}), "number"
    ) == [(-70,), (63,), (64,)]
    spans_df = find_secrets(
        corpus_df, [DetectionRule("badge", "(?i)badge[0-9]")], index
    )
    assert collect_tuples(spans_df.selectExpr("doc_id", "inline(spans)")) == [
        (-70, 2, 8, "badge")
    ]


def test_detects_known_secret_formats(spark):
    examples = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----\nXXXX\n-----END MADE UP PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 12,
        "stripe_key": "sk_live_" + "X" * 16,
        "google_key": "AIza" + "X" * 35,
        "web_token": ".".join(["eyJ" + "X" * 9] * 3),
        "url_password": "://nobody:nothing@",
    }
    spans_df = find_secrets(
        make_documents(spark, [f"( {example} )" for example in examples.values()])
    )
    assert collect_tuples(
        spans_df.selectExpr("inline(spans)"), "kind", "start", "end"
    ) == sorted((kind, 2, 2 + len(example)) for kind, example in examples.items())


def test_handles_edge_case_rows(spark):
    long_text = (
        f"{'f' * 300_000} token{' ' * 100_000}{random_text(20_000, 2)} secret=madeup"
    )
    conflicting_columns = ["row", "number", "names", "kind", "folded", "bits"]
    input_rows = [
        (1, None),
        (2, ""),
        (3, "token=madeup"),
        (3, "token=madeup"),
        (3, "none"),
        (None, "secret:madeup"),
    ]
    output_rows = collect_dicts(
        find_secrets(
            make_documents(
                spark, [*input_rows, (4, long_text)], [*conflicting_columns, "spans"]
            )
        )
    )

    assert_columns_preserved(output_rows, conflicting_columns)
    assert len(output_rows) == len(input_rows) + 1
    assert {
        row["text"]: [span["kind"] for span in row["spans"]] for row in output_rows
    } == {
        **dict.fromkeys([None, "", "none"], []),
        **dict.fromkeys(["token=madeup", "secret:madeup"], ["assign"]),
        long_text: ["hex", "assign"],
    }
    assert collect_dicts(find_secrets(make_documents(spark, []))) == []
