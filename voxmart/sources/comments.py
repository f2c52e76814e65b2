"""Parse comments from stored comment API responses.

A parseable body is JSON null or an array of objects. Property names are case-insensitive, the last
duplicate takes precedence and unknown properties are ignored. `id` and `postId` are 32-bit integers,
optionally quoted, and default to 0. `name`, `email` and `body` are strings, null or absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.parsing import parse_json
from voxmart.sources.records import SourceMapping, SourceType

# Default limit on the number of comments staged per response.
MAX_RECORDS = 25

# Maps the output of `kept_comments`. Comments have no timestamp, so the extraction time is used.
COMMENT_MAPPING = SourceMapping(
    name="RestApiComments",
    type=SourceType.API,
    external_id="comment_id",
    author_name="name",
    content="body",
    metadata={"postId": "post_id", "contact": "email"},
    delivery_id="response_id",
    record_no="record_no",
    fault="IF(verdict = 'ok', NULL, verdict || ' in response ' || response_id)",
)

HAS_MISSING_TEXT = "comment -> comment.name IS NULL OR comment.body IS NULL"

_ID_PROPERTIES = ("postId", "id")
_TEXT_PROPERTIES = ("name", "email", "body")
_PROPERTIES = (*_ID_PROPERTIES, *_TEXT_PROPERTIES)

# Detects the few response bodies whose property names need normalizing.
_KNOWN_NAME = f"(?:{'|'.join(_PROPERTIES)})"
_NON_CANONICAL_NAME_PATTERN = rf"""(?x)
    " (?! {_KNOWN_NAME}" )                # not a known name in its usual spelling,
    (?= [\w\\]++ " \s*+ : )               # but the name of a property,
    (?: (?i:{_KNOWN_NAME})" | \w*+ \\u )  # which is a known one in another case, or holds an escape
"""


def parse_responses(responses: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Parse and validate each response without a shuffle.

    Replaces `body` with a `comments` array (null if the response failed or cannot be parsed)
    and the first matching `verdict`: no_answer, http_error, bad_body, missing_text
    (a comment within the record limit has no name or body) or ok.
    """
    # Parse twice: strings supply the values and variants supply the JSON types. Strings cannot
    # distinguish 12 from "12" or null from an absent property, and variants are slow to convert.
    parsed_df = responses.withColumn(
        "body", F.expr(_normalize_property_names("body"))
    ).withColumns(
        {
            "texts": parse_json("body", _comment_array_type("string")),
            "types": parse_json("body", _comment_array_type("variant")),
        }
    )
    verdict_sql = f"""CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
        WHEN NOT types.is_valid OR exists(types.value, comment -> {_has_wrong_type("comment")}) THEN 'bad_body'
        WHEN exists(texts.value, comment -> {_has_bad_id("comment")}) THEN 'bad_body'
        WHEN exists(slice(texts.value, 1, {max_records}), {HAS_MISSING_TEXT}) THEN 'missing_text'
        ELSE 'ok' END"""
    return parsed_df.withColumn("verdict", F.expr(verdict_sql)).selectExpr(
        "* EXCEPT (body, texts, types)",
        "IF(verdict IN ('ok', 'missing_text'), coalesce(texts.value, array()), NULL) AS comments",
    )


def extract_all_comments(
    responses: DataFrame, max_records: int = MAX_RECORDS
) -> DataFrame:
    """Return all comments from parseable responses, each with a `within_limit` flag."""
    return (
        _explode_comments(parse_responses(responses, max_records), "comments")
        .filter("record_no IS NOT NULL")
        .selectExpr(
            "* EXCEPT (run_at, verdict)", f"record_no <= {max_records} AS within_limit"
        )
    )


def kept_comments(responses: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Return the comments to stage. A failed or empty response yields one row with a null `record_no`."""
    comments_sql = f"IF(verdict = 'ok', slice(comments, 1, {max_records}), NULL)"
    return _explode_comments(parse_responses(responses, max_records), comments_sql)


def response_verdicts(
    responses: DataFrame, max_records: int = MAX_RECORDS
) -> DataFrame:
    """Return each response's validation status and the number of comments kept and dropped by the record limit."""
    return parse_responses(responses, max_records).selectExpr(
        "response_id",
        "verdict",
        "bigint(array_size(comments)) AS comment_count",
        f"bigint(IF(verdict = 'ok', least(array_size(comments), {max_records}), 0)) AS kept_count",
        f"bigint(IF(verdict = 'ok', greatest(array_size(comments) - {max_records}, 0), 0)) AS cut_count",
    )


def _explode_comments(df: DataFrame, comments_sql: str) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (comments)",
        f"posexplode_outer({comments_sql}) AS (position, comment)",
    ).selectExpr(
        "response_id",
        "run_at",
        "verdict",
        "position + 1L AS record_no",
        "coalesce(bigint(comment.postId), 0) AS post_id",
        "coalesce(bigint(comment.id), 0) AS comment_id",
        *(f"comment.{name}" for name in _TEXT_PROPERTIES),
    )


def _comment_array_type(value_type: str) -> str:
    return (
        f"array<struct<{', '.join(f'{name}: {value_type}' for name in _PROPERTIES)}>>"
    )


def _has_wrong_type(variant_struct: str) -> str:
    """Build a SQL predicate matching a comment that is null, has a null ID or has a non-string text property."""
    null_id_checks = [
        f"is_variant_null({variant_struct}.{name})" for name in _ID_PROPERTIES
    ]
    type_checks = [
        f"schema_of_variant({variant_struct}.{name}) NOT IN ('STRING', 'VOID')"
        for name in _TEXT_PROPERTIES
    ]
    return " OR ".join([f"{variant_struct} IS NULL", *null_id_checks, *type_checks])


def _has_bad_id(string_struct: str) -> str:
    """Build a SQL predicate matching a comment with an ID that is not a 32-bit integer."""
    return " OR ".join(
        rf"{id_sql} IS NOT NULL AND ({id_sql} NOT RLIKE r'\A[+-]?[0-9]+\z' OR try_cast({id_sql} AS int) IS NULL)"
        for id_sql in (f"{string_struct}.{name}" for name in _ID_PROPERTIES)
    )


def _normalize_property_names(body_sql: str) -> str:
    """Build SQL that normalizes property names to match the schema, since Spark requires an exact match."""
    normalized_sql = body_sql
    for name in _PROPERTIES:
        normalized_sql = rf"""regexp_replace({normalized_sql}, r'(?i)"{_json_escaped_name_pattern(name)}"(?=\s*:)', '"{name}"')"""
    return f"IF({body_sql} RLIKE r'{_NON_CANONICAL_NAME_PATTERN}', {normalized_sql}, {body_sql})"


def _json_escaped_name_pattern(name: str) -> str:
    """Build a regex matching `name` with each letter written literally or as a JSON Unicode escape."""
    return "".join(
        rf"(?:{letter}|\\u{ord(letter.upper()):04x}|\\u{ord(letter.lower()):04x})"
        for letter in name
    )
