"""Simple, unoptimised Python reference implementations of the source rules, used as test oracles."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

from tests.support import at
from voxmart.schema import SURVEY_FIELDS


def split_csv(text: str, delimiter: str) -> list[list[str]]:
    text, position, records = text.removeprefix("\N{BYTE ORDER MARK}"), 0, []

    def consume(*tokens):
        nonlocal position
        matched = next(
            (token for token in tokens if text.startswith(token, position)), ""
        )
        position += len(matched)
        return matched

    while position < len(text):
        if consume("\n", "\r\n"):
            continue
        record = []
        while not record or consume(delimiter):
            while consume(" "):
                pass
            quoted = unquoted = ""
            if consume('"'):
                while (token := consume('""', text[position])) != '"':
                    quoted += token[0]
            while position < len(text) and not text.startswith(
                (delimiter, "\n", "\r\n"), position
            ):
                unquoted += consume(text[position])
            record.append(quoted + unquoted.rstrip(" "))
        records.append(record)
    return records


def parse_survey_file(file: dict) -> list[dict]:
    header, *records = split_csv(file["content"] or "", file["field_delimiter"]) or [[]]

    def get_field(record, name):
        return (
            (record + [""] * len(header))[header.index(name)]
            if name in header
            else None
        )

    return [
        dict(
            file_id=file["file_id"],
            record_no=record_no,
            **{name: get_field(record, name) for name in SURVEY_FIELDS},
        )
        for record_no, record in enumerate(records, 1)
    ]


def parse_raw_score(text: str | None) -> Decimal | None:
    if text is None:
        return Decimal(0)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text, re.ASCII) or abs(
        Decimal(text)
    ) >= Decimal("999.995"):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def typed_time(text: str | None):
    if text is None:
        return at("0001-01-01")
    try:
        return re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?", text, re.ASCII
        ) and at(text)
    except ValueError:
        return None


def survey_records(file: dict) -> list[dict] | None:
    """Return a survey file's records in the common schema, or None if the file is invalid."""
    records = [
        dict(
            file_id=row["file_id"],
            record_no=row["record_no"],
            source_type="Csv",
            source_name="InternalSurveyCsv",
            external_id=row["survey_id"] or "",
            author_name=row["participant"] or "",
            content=row["comment"] or "",
            score=parse_raw_score(row["score"]),
            source_created_at=typed_time(row["created_at"]),
            extracted_at=file["run_at"],
            area=row["area"] or "",
            channel=row["channel"] or "",
        )
        for row in parse_survey_file(file)
    ]
    has_invalid_record = any(
        record["score"] is None or record["source_created_at"] is None
        for record in records
    )
    return None if has_invalid_record or file["content"] is None else records


def parse_response_comments(response: dict) -> list[dict] | None:
    """Return all comments in an API response, or None if the request failed or the body cannot be parsed."""

    def raise_invalid(_):
        raise ValueError

    def parse_int(value):
        is_integer = type(value) is int or (
            type(value) is str and re.fullmatch(r"[+-]?\d+", value, re.ASCII)
        )
        return (
            int(value)
            if is_integer and -(2**31) <= int(value) < 2**31
            else raise_invalid(value)
        )

    def parse_string(value):
        return value if value is None or type(value) is str else raise_invalid(value)

    if not 200 <= (response["http_status"] or 0) <= 299 or response["body"] is None:
        return None
    try:
        items = json.loads(
            response["body"],
            parse_constant=raise_invalid,
            object_pairs_hook=lambda pairs: {k.lower(): v for k, v in pairs},
        )
        if items is not None and not (
            type(items) is list and all(type(item) is dict for item in items)
        ):
            return None
        return [
            dict(
                response_id=response["response_id"],
                record_no=record_no,
                post_id=parse_int(item.get("postid", 0)),
                comment_id=parse_int(item.get("id", 0)),
                **{
                    name: parse_string(item.get(name))
                    for name in ("name", "email", "body")
                },
                within_limit=record_no <= 25,
            )
            for record_no, item in enumerate(items or [], 1)
        ]
    except ValueError:
        return None


def comment_records(response: dict) -> list[dict] | None:
    """Return a response's first 25 comments in the common schema, or None if the response is invalid."""
    comments = parse_response_comments(response)
    if comments is None or any(
        comment["name"] is None or comment["body"] is None for comment in comments[:25]
    ):
        return None
    return [
        dict(
            response_id=comment["response_id"],
            record_no=comment["record_no"],
            source_type="RestApi",
            source_name="RestApiComments",
            external_id=str(comment["comment_id"]),
            author_name=comment["name"],
            content=comment["body"],
            score=None,
            source_created_at=response["run_at"],
            extracted_at=response["run_at"],
            post_id=str(comment["post_id"]),
            contact=comment["email"],
        )
        for comment in comments[:25]
    ]


def get_latest_comments(responses: list[dict]) -> list[dict]:
    latest_by_id = {}
    for response in sorted(
        responses, key=lambda response: (response["run_at"], response["response_id"])
    ):
        for record in comment_records(response) or []:
            latest = latest_by_id.setdefault(
                record["external_id"],
                dict(times_staged=0, first_seen_at=response["run_at"]),
            )
            latest.update(
                {
                    name: record[name]
                    for name in ("external_id", "author_name", "content", "post_id")
                }
            )
            latest.update(
                times_staged=latest["times_staged"] + 1, last_seen_at=response["run_at"]
            )
    return list(latest_by_id.values())


def normalize_review(review: dict) -> dict:
    return dict(
        source_type="RelationalDatabase",
        source_name="PostgreSqlReviews",
        external_id=review["review_id"],
        author_name=review["author_name"],
        content=review["review_text"],
        score=review["score"],
        source_created_at=review["created_at"],
        product=review["product_name"],
    )


def to_fact_row(record: dict, loaded_at) -> dict:
    event_date = record["source_created_at"].date()
    product_name = (
        f"Publicación {record['post_id']}"
        if "post_id" in record
        else record.get("product", record.get("area"))
    )
    return dict(
        **{
            name: record[name]
            for name in (
                "source_name",
                "external_id",
                "source_type",
                "content",
                "score",
            )
        },
        event_date=event_date,
        date_key=event_date.year * 10_000 + event_date.month * 100 + event_date.day,
        loaded_at=loaded_at,
        author_name=record["author_name"].strip(" ") or "Autor desconocido",
        product_name=product_name.strip(" ") or "No especificado",
    )
