"""Tests for the comment API source. All responses are synthetic, and no test opens a network connection."""

import io
import json
from email.message import Message
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from tests import by_hand
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    sort_rows,
    read_table,
    make_staged_df,
    staged_row,
    collect_tuples,
    write_tables,
)
from voxmart.schema import COMMENT_RESPONSES, SURVEY_FILES
from voxmart.settings import api_source
from voxmart.sources import endpoints
from voxmart.sources.queries import (
    comment_response_scan,
    comment_response_validation,
    delivery_errors,
)
from voxmart.storage.staging import Staging
from voxmart.streaming.queries import stream_comment_ingest

VALID_COMMENT = {
    "postId": 1,
    "id": 2,
    "name": "Kai",
    "email": "kai@mail.example",
    "body": "bien",
}


def with_property(text: str) -> str:
    return f"[{json.dumps(VALID_COMMENT)[:-1]}, {text}}}]"


BODIES_BY_VERDICT = {
    "ok": [
        "null",
        " [ ]\n",
        '[{"name": "", "body": ""}]',
        r'[{"POSTID": "-7", "\u0049d": "2147483647", "Name": "~\"Kai\"\\",'
        r' "BODY": "\ud83d\ude42\n\u00f1", "email": null}]',
        json.dumps(
            [{**VALID_COMMENT, "id": comment_id} for comment_id in range(25)]
            + [{"id": 25, "name": None}] * 5
        ),
        json.dumps([{**VALID_COMMENT, "body": 'a"\\\n' * 8_000}]),
        *map(
            with_property,
            [
                '"ID": "x", "id": 9',
                '"id": 3, "Id": 4, "id": 5',
                '"name": "null"',
                '"name": "12"',
            ],
        ),
        with_property('"more": {"id": "x", "id": [1e400], "name": 1}'),
        *map(with_property, ['"~id": "x"', '"": 1', '"id": -2147483648']),
    ],
    "missing_text": [
        "[{}]",
        with_property('"NAME": null'),
        json.dumps([VALID_COMMENT] * 24 + [{"name": "Kai"}]),
    ],
    "bad_body": [
        *[
            None,
            "",
            " ",
            "<html>",
            "7",
            '"[]"',
            "true",
            "NULL",
            json.dumps(VALID_COMMENT),
            json.dumps([VALID_COMMENT])[:-3],
        ],
        *[
            "[null]",
            "[7]",
            "[[]]",
            '[""]',
            "[] x",
            "[]]",
            "[],[]",
            "[{},]",
            "[{'id': 1}]",
            '[{"name": "a\tb"}]',
        ],
        *(
            with_property(f'"id": {value}')
            for value in ["null", '""', '"x"', '" 1"', "1.0", "1e2", "true", "[1]"]
        ),
        *map(
            with_property, ['"id": NaN', '"postId": 2147483648', '"id": "-2147483649"']
        ),
        *map(with_property, ['"name": 12', '"body": {}', '"email": false']),
        json.dumps([VALID_COMMENT] * 30 + [{"id": "x"}]),
    ],
}
RESPONSE_CASES = [
    (verdict, 200, body)
    for verdict, bodies in BODIES_BY_VERDICT.items()
    for body in bodies
]
RESPONSE_CASES += [
    ("ok", 299, "[]"),
    ("no_answer", None, None),
    ("no_answer", None, json.dumps([VALID_COMMENT])),
]
RESPONSE_CASES += [
    ("http_error", status, json.dumps([VALID_COMMENT])) for status in (199, 300, 503)
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    rows = [
        (index, at(f"2026-08-0{9 - index % 3}"), "u", *response)
        for index, (_, *response) in enumerate(RESPONSE_CASES)
    ]
    return write_tables(tmp_path_factory.mktemp("responses"), {COMMENT_RESPONSES: rows})


@pytest.fixture(scope="module", params=["sample", "odd", "none"])
def data_dir(request, data_root, odd_dir, tmp_path_factory):
    if request.param == "none":
        return write_tables(
            tmp_path_factory.mktemp("responses"), {COMMENT_RESPONSES: []}
        )
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def test_validation_classifies_edge_case_responses(spark, odd_dir):
    verdicts = collect_tuples(
        comment_response_validation(spark, odd_dir), "response_id", "verdict"
    )
    assert verdicts == [
        (index, verdict) for index, (verdict, *_) in enumerate(RESPONSE_CASES)
    ]


def test_scan_matches_reference_parser(spark, data_dir):
    responses = read_table(data_dir, COMMENT_RESPONSES)
    expected = [
        comment
        for response in responses
        for comment in by_hand.parse_response_comments(response) or []
    ]
    assert_same_rows(collect_dicts(comment_response_scan(spark, data_dir)), expected)


def test_validation_counts_match_reference_parser(spark, data_dir):
    def count_comments(response):
        comments = by_hand.parse_response_comments(response)
        accepted = by_hand.comment_records(response)
        return dict(
            response_id=response["response_id"],
            comment_count=None if comments is None else len(comments),
            kept_count=len(accepted or []),
            cut_count=0 if accepted is None else len(comments) - len(accepted),
        )

    expected = [
        count_comments(response) for response in read_table(data_dir, COMMENT_RESPONSES)
    ]
    assert_same_rows(
        collect_dicts(comment_response_validation(spark, data_dir)), expected
    )


def test_stream_keeps_latest_version_of_each_comment(spark, data_dir):
    expected = by_hand.get_latest_comments(read_table(data_dir, COMMENT_RESPONSES))
    assert_same_rows(collect_dicts(stream_comment_ingest(spark, data_dir)), expected)


def test_delivery_errors_lists_every_rejected_delivery(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    expected = []
    for file in read_table(sample_dir, SURVEY_FILES):
        if by_hand.survey_records(file) is None:
            rows = by_hand.parse_survey_file(file)
            parsed = [
                (
                    by_hand.parse_raw_score(row["score"]),
                    by_hand.typed_time(row["created_at"]),
                )
                for row in rows
            ]
            first_bad_record = next(
                (
                    record_no
                    for record_no, values in enumerate(parsed, 1)
                    if None in values
                ),
                None,
            )
            expected.append(
                (
                    file["file_id"],
                    file["file_name"],
                    "bad_records" if parsed else "missing_file",
                    first_bad_record,
                    None,
                )
            )
    verdicts = dict(
        collect_tuples(
            comment_response_validation(spark, sample_dir), "response_id", "verdict"
        )
    )
    for response in read_table(sample_dir, COMMENT_RESPONSES):
        if by_hand.comment_records(response) is None:
            bad_record_numbers = (
                c["record_no"]
                for c in by_hand.parse_response_comments(response) or []
                if None in (c["name"], c["body"])
            )
            response_id = response["response_id"]
            expected.append(
                (
                    response_id,
                    response["url"],
                    verdicts[response_id],
                    next(bad_record_numbers, None),
                    response["http_status"],
                )
            )

    errors_df = delivery_errors(spark, sample_dir).filter("error_message != ''")
    columns = (
        "delivery_id",
        "location",
        "error_kind",
        "first_bad_record",
        "http_status",
    )
    assert collect_tuples(errors_df, *columns) == sort_rows(expected)


def test_each_endpoint_is_fetched_once_across_multiple_actions(spark, tmp_path):
    call_log_path = str(tmp_path / "calls")

    def fake_transport(endpoint, timeout):
        with open(call_log_path, "a") as log:
            log.write(f"{endpoint['url']} {timeout}\n")
        return (
            (None, None) if endpoint["url"] == "u0" else (200, endpoint["url"].upper())
        )

    urls_df = spark.range(40).selectExpr("'u' || (id % 10) AS url")
    responses_df = endpoints.fetch_responses(
        endpoints.number_endpoints(urls_df, at("2026-08-02")), fake_transport, tasks=2
    )

    expected = [(1, at("2026-08-02"), "u0", None, None)]
    expected += [
        (index + 1, at("2026-08-02"), f"u{index}", 200, f"U{index}")
        for index in range(1, 10)
    ]
    assert collect_tuples(responses_df) == collect_tuples(responses_df) == expected
    assert sorted((tmp_path / "calls").read_text().splitlines()) == [
        f"u{index} 30.0" for index in range(10)
    ]


def _headers(content_type):
    headers = Message()
    headers["Content-Type"] = content_type
    return headers


@pytest.mark.parametrize(
    ("outcome", "timeout", "answer"),
    [
        (
            addinfourl(
                io.BytesIO("ñ".encode("utf-8-sig")),
                _headers("application/json"),
                "",
                200,
            ),
            30,
            (200, "ñ"),
        ),
        (
            addinfourl(
                io.BytesIO(b"\xf1"), _headers("text/json; charset=latin-1"), "", 203
            ),
            30,
            (203, "ñ"),
        ),
        (
            HTTPError("", 503, "busy", _headers("text/html"), io.BytesIO(b"later")),
            30,
            (503, "later"),
        ),
        (
            addinfourl(io.BytesIO(b"too slow"), _headers("application/json"), "", 200),
            -1,
            (None, None),
        ),
        (TimeoutError(), 30, (None, None)),
        (URLError("no route"), 30, (None, None)),
    ],
)
def test_http_get_sends_one_request_and_never_raises(
    monkeypatch, outcome, timeout, answer
):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append((request.get_method(), request.full_url, timeout))
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(endpoints, "urlopen", fake_urlopen)
    assert endpoints.http_get({"url": "https://forum.example/c"}, timeout) == answer
    assert requests == [("GET", "https://forum.example/c", timeout)]


def test_http_get_does_not_read_local_files(tmp_path):
    (tmp_path / "private").write_text("[]")
    assert endpoints.http_get({"url": (tmp_path / "private").as_uri()}, 30) == (
        None,
        None,
    )


def test_http_get_sends_user_agent_and_extra_headers(monkeypatch):
    sent_headers = {}

    def fake_urlopen(request, timeout):
        sent_headers.update(request.header_items())
        raise TimeoutError

    monkeypatch.setattr(endpoints, "urlopen", fake_urlopen)
    endpoints.http_get(
        {"url": "https://forum.example/c", "user_agent": "nightly"},
        30,
        {"Accept-Language": "es"},
    )
    assert sent_headers == {
        "Accept": "application/json",
        "User-agent": "nightly",
        "Accept-language": "es",
    }


def test_endpoints_and_staged_posts_are_resolved_against_base_url(spark, tmp_path):
    staged_rows = [
        staged_row(n, source_name="RestApiComments", metadata={"postId": post_id})
        for n, post_id in enumerate([" 7", "7", "x"])
    ]
    Staging(spark, tmp_path / "staging").create_from(
        make_staged_df(spark, *staged_rows)
    )
    source = api_source(
        spark,
        urls=["../all", "https://other.example/c"],
        base_url="https://forum.example/v2/index",
        post_endpoint="posts/{post_id}",
        staging=str(tmp_path / "staging"),
        client_name="nightly",
        transport=lambda endpoint, _: (200, endpoint["user_agent"]),
    )
    expected_urls = [
        "https://forum.example/all",
        "https://forum.example/v2/posts/7",
        "https://other.example/c",
    ]
    assert collect_tuples(source.read(at("2026-08-02")), "url", "body") == [
        (url, "nightly") for url in expected_urls
    ]
    with pytest.raises(ValueError, match="absolute"):
        api_source(spark, base_url="/v2/index")
