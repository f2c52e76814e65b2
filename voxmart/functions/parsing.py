"""Strict parsers for raw source strings. Each returns null for invalid input, regardless of ANSI mode.

Spark's casts and JSON readers are lenient: they accept `1e2` as a score and `2024` as a timestamp,
and ignore trailing content after a JSON value. These functions validate the format first. The `expr`
argument is a column name or a SQL expression.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmart.schema import SCORE

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_LOCAL_DATETIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
)
_UTC_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                      'columnNameOfCorruptRecord', 'corrupt')"""

_SENTINEL = secrets.token_hex(8)

# No single quotes, no control characters, and nothing after the first closing brace.
_FLAT_JSON_PATTERN = r"\A[^}\x27\x00-\x1f]*+\}\z"


def is_number(expr: str) -> Column:
    """Check whether a string consists of digits with an optional sign and decimal point."""
    return F.expr(f"{expr} RLIKE r'{_NUMBER_PATTERN}'")


def parse_score(expr: str) -> Column:
    """Parse a score, rounding half away from zero to two decimals; null if malformed or outside +/-999.99."""
    return F.expr(
        f"CASE WHEN {expr} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({expr} AS {SCORE}) END"
    )


def parse_iso_timestamp(expr: str) -> Column:
    """Parse an ISO 8601 timestamp, truncating to microseconds and defaulting to UTC; null if invalid."""
    return F.expr(
        rf"""CASE
        WHEN {expr} RLIKE r'{_LOCAL_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN try_cast({expr} AS timestamp)
        WHEN {expr} RLIKE r'{_LOCAL_DATETIME_PATTERN}\z' THEN try_cast({expr} || 'Z' AS timestamp) END"""
    )


def parse_formatted_timestamp(expr: str, pattern: str) -> Column:
    """Parse a timestamp with a Spark datetime pattern, assuming UTC unless the pattern has a zone or offset."""
    has_timezone = re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern))
    if has_timezone:
        return F.try_to_timestamp(F.expr(expr), F.lit(pattern))
    return F.try_to_timestamp(F.expr(f"{expr} || ' Z'"), F.lit(f"{pattern} X"))


def parse_json(expr: str, data_type: str) -> Column:
    """Parse a complete JSON document as the SQL type `data_type`, returning a struct of `is_valid` and `value`.

    `value` is null both for the JSON literal `null` and for invalid input. The input is wrapped as the
    only element of an array between two random sentinel keys. Checking those keys and the array length
    rejects anything other than a single value, including input that closes or reopens the wrapper. When
    Spark returns a partial result for malformed input, it also sets the corrupt record column.
    """
    start_key = f"{_SENTINEL}<"
    end_key = f"{_SENTINEL}>"
    wrapped = (
        f"""'{{"sealed":{{"{start_key}":[' || {expr} || '],"{end_key}":null}}}}'"""
    )
    schema = f"sealed map<string, array<{data_type}>>, corrupt string"
    values = "map_values(json.sealed)[0]"
    is_wrapper_intact = f"json.corrupt IS NULL AND map_keys(json.sealed) = array('{start_key}', '{end_key}')"
    is_valid = f"IF({is_wrapper_intact}, array_size({values}) = 1, false)"
    # Bind the result to a lambda variable so Spark does not reparse the JSON for each reference.
    unwrap = f"json -> struct({is_valid} AS is_valid, IF({is_valid}, {values}[0], NULL) AS value)"
    return F.expr(
        f"transform(array(from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})), {unwrap})[0]"
    )


def with_json_fields(df: DataFrame, json_col: str, keys: Sequence[str]) -> DataFrame:
    """Extract the given case-sensitive keys from the JSON object in `json_col` into string columns.

    A column is null if its key is missing or the input is not a JSON object.

    `json_tuple` is several times faster than a strict parse, but it accepts some invalid JSON and
    ignores a null that overrides an earlier value for the same key. The rare inputs that could be
    affected are therefore parsed strictly and reserialized first.
    """
    fields = ", ".join(f"`{key}`: string" for key in keys)
    use_fast_path = F.expr(
        f"{json_col} RLIKE r'{_FLAT_JSON_PATTERN}' AND NOT contains({json_col}, 'null')"
    )
    normalized_json = F.to_json(parse_json(json_col, f"struct<{fields}>")["value"])
    return (
        df.withColumn(
            "_json", F.when(use_fast_path, F.col(json_col)).otherwise(normalized_json)
        )
        .select("*", F.json_tuple("_json", *keys).alias(*keys))
        .drop("_json")
    )


def ascii_lower(expr: str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.expr(f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')")
