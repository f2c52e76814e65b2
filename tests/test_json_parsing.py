"""Fuzz the JSON parsers against Python's json module using randomly corrupted synthetic input."""

import json
import random

from tests import by_hand
from tests.support import assert_same_rows, at, collect_dicts, make_df, collect_tuples
from voxmart.functions.parsing import with_json_fields
from voxmart.schema import COMMENT_RESPONSES, Table
from voxmart.sources.comments import extract_all_comments, response_verdicts

TEXTS = Table("texts", dict(id="bigint", text="string"))

JSON_FRAGMENTS = [
    *"\"'{}[],: \t\n\\07-xñ",
    "null",
    "true",
    '"area": null,',
    '"ID": "5",',
    '"Name": "",',
    "\\u0041",
    "/**/",
]


def corrupt_texts(originals: list[str], count: int) -> list[str]:
    rng, texts = random.Random(7), []
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.choice([0, 1, 1, 2])):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *JSON_FRAGMENTS])
                + text[offset + rng.choice([0, 0, 1, 2]) :]
            )
        texts.append(text)
    return texts


def test_metadata_fields_match_strict_parser(spark):
    def get_expected_field(text: str, key: str) -> str | None:
        try:
            value = json.loads(text).get(key)
        except (ValueError, AttributeError):
            return None
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    originals = [
        '{"area": "a", "postId": 7}',
        '{"area":"a\\"b","area":"c"}',
        '{"postId": "1", "x": {"area": "inner"}}',
        '{"area": "O\'Hara", "area": null}',
    ]
    texts = list(enumerate(corrupt_texts(originals, 6_000)))
    parsed_df = with_json_fields(
        make_df(spark, TEXTS, texts), "text", ["area", "postId"]
    )
    assert collect_tuples(parsed_df) == [
        (n, text, get_expected_field(text, "area"), get_expected_field(text, "postId"))
        for n, text in texts
    ]


def test_non_string_values_are_normalized_on_both_parsing_paths(spark):
    texts = [
        (1, '{"a": 1.50, "b": [1, true]}'),
        (2, '{"a": 1.50, "b": [1, true], "c": null}'),
    ]
    parsed_df = with_json_fields(make_df(spark, TEXTS, texts), "text", ["a", "b"])
    assert collect_tuples(parsed_df, "a", "b") == [("1.5", "[1,true]")] * 2


def test_injected_suffix_cannot_escape_json_wrapper(spark):
    suffixes = [
        ",null]}",
        ",null]} junk",
        "]}}",
        '],"x":[null',
        ']},"x":{"y":[null',
        ']},"sealed":{"y":[null',
        ",null",
    ]
    bodies = ['[{"name":"a","body":"b"}]' + suffix for suffix in suffixes]
    responses = [
        (response_id, at("2026-08-02"), "", 200, body)
        for response_id, body in enumerate(bodies)
    ]
    assert set(
        collect_tuples(
            response_verdicts(make_df(spark, COMMENT_RESPONSES, responses)), "verdict"
        )
    ) == {("bad_body",)}
    texts_df = make_df(
        spark, TEXTS, enumerate('{"product":"X"}' + suffix for suffix in suffixes)
    )
    assert set(
        collect_tuples(with_json_fields(texts_df, "text", ["product"]), "product")
    ) == {(None,)}


def test_comments_match_strict_parser(spark):
    originals = [
        '[{"postId":1,"id":"2","name":"a","email":null,"body":"b"}]',
        '[{"ID": 3, "Body": "\\"NAME\\": x", "more": {"id": [1]}}, {"name": "c", "body": ""}]',
    ]
    responses = [
        dict(
            response_id=response_id,
            run_at=at("2026-08-02"),
            url="",
            http_status=200,
            body=body,
        )
        for response_id, body in enumerate(corrupt_texts(originals, 12_000))
    ]
    expected = [
        comment
        for response in responses
        for comment in by_hand.parse_response_comments(response) or []
    ]
    actual = collect_dicts(
        extract_all_comments(make_df(spark, COMMENT_RESPONSES, responses))
    )

    mismatched_ids = {row["response_id"] for row in actual} ^ {
        row["response_id"] for row in expected
    }
    assert [
        responses[response_id]["body"] for response_id in sorted(mismatched_ids)
    ] == []
    assert_same_rows(actual, expected)
