"""Tests for personal data (PII) detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from tests.llm.corpus import assert_columns_preserved, make_documents, random_text
from tests.support import collect_dicts, disable_broadcast_joins
from voxmart.llm import queries
from voxmart.llm.personal_data import find_personal_data
from voxmart.llm.spans import redact


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_learned_spans(df):
    return {
        (span["kind"], row["text"][span["start"] : span["end"]])
        for row in collect_dicts(df)
        for span in row["spans"]
        if span["learned"]
    }


def test_rule_spans_match_reference_regexes(spark, tmp_path, data_root):
    rng = random.Random(1)
    fragments = [
        "a.b@c.example",
        "_x@y.z",
        "@",
        "10.0.0.1",
        "256",
        ".",
        "0007",
        " ",
        "-",
        "4111 1111 1111 1111",
        "+1",
    ]
    fragments += [
        "(555) 010-2030",
        "😀",
        "é",
        "\n",
        "378282246310005",
        "9" * 30,
        "٣",
        "+44 20 7946 0000",
    ]
    texts = [None, "", *("".join(rng.choices(fragments, k=12)) for _ in range(600))]
    texts += [
        row.text
        for row in queries.read_table(
            spark, data_root / "sf0.01", "documents"
        ).collect()
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    rows = collect_dicts(queries.personal_data(spark, str(tmp_path)))
    assert len(rows) == len(texts)
    for row in rows:
        expected = find_reference_spans(texts[row["doc_id"]])
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in expected
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_RULES
        )


def test_confidence_propagates_from_seeds_through_patterns_over_multiple_passes(spark):
    local_numbers = [f"555-01{number}0" for number in range(4)]
    texts = [f"Please ring me on +1 202 555 01{number:02} soon" for number in range(20)]
    texts += [f"So ring me on {number} soon" for number in local_numbers]
    texts += [f"Landline: {number}" for number in [*local_numbers, "555-0199"]]
    texts += [
        f"The town counted {number} residents" for number in range(1_000_000, 1_000_030)
    ]
    corpus_df = make_documents(spark, texts)

    assert collect_learned_spans(
        find_personal_data(corpus_df, min_confidence=0.5, max_passes=1)
    ) == {("phone", n) for n in local_numbers}
    with disable_broadcast_joins(spark):
        assert collect_learned_spans(
            find_personal_data(corpus_df, min_confidence=0.5)
        ) == {("phone", n) for n in [*local_numbers, "555-0199"]}


def test_learns_new_kind_from_custom_seeds_and_detects_obfuscated_emails(spark):
    texts = [f"customer number KD-{number}" for number in range(1000, 1006)] + [
        "model XR-2000"
    ]
    texts += [f"write to user{number}@mail.example" for number in range(5)] + [
        "write to kim [at] mail [dot] example"
    ]
    seeds_df = spark.createDataFrame(
        [("customer", f"kd-{number}") for number in range(1000, 1005)],
        ["kind", "value"],
    )
    assert collect_learned_spans(
        find_personal_data(make_documents(spark, texts), seeds_df)
    ) == {
        *(("customer", f"KD-{number}") for number in range(1000, 1006)),
        ("email", "kim [at] mail [dot] example"),
    }


def test_duplicate_documents_do_not_add_evidence(spark):
    assert not collect_learned_spans(
        find_personal_data(
            make_documents(spark, ["ring +1 202 555 0100"] * 30 + ["ring 555-0199"])
        )
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{'a' * 200_000} {'1' * 200_000} {'1.' * 50_000}x {random_text(20_000, 1)} z@z.example"
    conflicting_columns = ["row", "kind", "start", "text_hash", "found_id", "odd.name"]
    input_rows = [
        (1, None),
        (2, ""),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (3, "x a@b.c"),
        (None, "1.2.3.4"),
        (4, long_text),
    ]
    output_rows = collect_dicts(
        find_personal_data(
            make_documents(spark, input_rows, [*conflicting_columns, "SPANS"])
        )
    )

    assert_columns_preserved(output_rows, conflicting_columns)
    assert len(output_rows) == len(input_rows) and "SPANS" not in output_rows[0]
    last_span_starts = {
        row["text"]: [span["start"] for span in row["spans"][-1:]]
        for row in output_rows
    }
    assert last_span_starts == {
        None: [],
        "": [],
        "a@b.c": [0],
        "x a@b.c": [2],
        "1.2.3.4": [0],
        long_text: [len(long_text) - 11],
    }
    assert collect_dicts(find_personal_data(make_documents(spark, []))) == []


def test_redaction_masks_overlapping_spans_once(spark):
    spans_df = find_personal_data(
        make_documents(spark, ["😀 root@10.0.0.1 or +1 202 555 0100!", "clean", None])
    )
    redacted_df = spans_df.orderBy("doc_id").select(
        redact(spans_df.text, spans_df.spans)
    )
    assert [row[0] for row in redacted_df.collect()] == [
        "😀 [EMAIL] or [PHONE]!",
        "clean",
        None,
    ]
