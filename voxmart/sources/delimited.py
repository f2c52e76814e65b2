"""Parse CSV files with per-file delimiters and headers using built-in Spark expressions.

Spark's CSV reader does not suit the delivered files: it applies one header and one delimiter to
all files in a read, cannot parse a file stored in a column, and trims tabs as well as spaces.

Records end in LF or CRLF and empty lines are skipped. Double-quoted fields may contain delimiters,
line breaks and doubled quotes; backslash is not an escape character. Spaces around a field are
trimmed. A quote is treated as a literal unless it starts a field and has a matching closing quote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voxmart.functions.encodings import BYTE_ORDER_MARK

# Regex templates, with %1$s for the delimiter. Possessive quantifiers keep matching linear on long fields.
# Quoted text with optional leading spaces.
_QUOTED = r' *+"(?:[^"]++|"")*+"'
# Text up to the delimiter or end of line. A lone CR or partial multi-character delimiter is a literal.
_UNQUOTED = r"(?:[^%1$s\r\n]++|\r(?!\n)|(?!%1$s)[%1$s])*+"
_FIELD = f"(?:{_QUOTED})?+{_UNQUOTED}"
# All fields of a non-empty record.
_RECORD = rf"(?!\r?\n|\z)({_FIELD}(?:%1$s{_FIELD})*+)"
# An unterminated quoted field, and a line that ends with one.
_UNCLOSED_QUOTE = r' *+"(?:[^"]++|"")*+\z'
_UNCLOSED_QUOTE_LINE = rf"\A(?:(?!{_UNCLOSED_QUOTE}){_FIELD}%1$s)*+{_UNCLOSED_QUOTE}"

# An odd number of consecutive quotes, which a line must contain to close a quoted field.
HAS_UNESCAPED_QUOTE = '(?<!")(?:"")*+"'

_DELIMITER = "coalesce(nullif(field_delimiter, ''), ',')"


def scan_contents(files: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse CSV files stored as rows of `file_id`, `field_delimiter` and `content`, without a shuffle.

    Returns one row per data record with the other input columns, `missing_columns`, a 1-based
    `record_no` and the requested fields as strings. A file with no data records yields one row
    with a null `record_no`; if its content is null, `missing_columns` is also null.
    """
    content_sql = (
        f"IF(startswith(content, '{BYTE_ORDER_MARK}'), substr(content, 2), content)"
    )
    split_df = files.selectExpr(
        "* EXCEPT (content)",
        f"regexp_extract_all({content_sql}, {_delimiter_pattern_sql(_RECORD)}) AS _records",
    )
    with_header_df = bind_header(
        split_df,
        "IF(_records IS NULL, NULL, coalesce(get(_records, 0), ''))",
        field_names,
    )
    records_df = with_header_df.selectExpr(
        "* EXCEPT (_records)",
        "posexplode_outer(slice(_records, 2, array_size(_records))) AS (_index, record)",
    ).selectExpr("* EXCEPT (_index)", "_index + 1L AS record_no")
    return split_fields(records_df, field_names)


def bind_header(
    files: DataFrame, header_sql: str, field_names: Sequence[str]
) -> DataFrame:
    """Resolve `field_names` to header positions once per file, and add `missing_columns`.

    Matching is case-sensitive and uses the first occurrence of a duplicate column name.
    """
    names_sql = ", ".join(f"'{name}'" for name in field_names)
    return (
        files.selectExpr(
            "*", f"{_delimiter_pattern_sql(f'({_FIELD})%1$s')} AS _field_pattern"
        )
        .selectExpr("*", f"{_split_record_sql(header_sql)} AS _header")
        .selectExpr(
            "* EXCEPT (_header)",
            f"transform(array({names_sql}), name -> int(array_position(_header, name)) - 1) AS _positions",
            f"array_join(array_sort(array_except(array({names_sql}), _header)), ',') AS missing_columns",
        )
    )


def split_fields(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Replace the raw `record` with one column per field name. Requires the columns added by `bind_header`.

    A field is null if it is missing from the header, and an empty string if the record is too short.
    """
    passthrough_columns = [
        column
        for column in records.columns
        if column not in ("record", "_field_pattern", "_positions")
    ]
    field_exprs = [
        f"IF(_positions[{index}] >= 0, coalesce(get(_fields, _positions[{index}]), ''), NULL) AS {name}"
        for index, name in enumerate(field_names)
    ]
    return records.selectExpr(
        "*", f"{_split_record_sql('record')} AS _fields"
    ).selectExpr(*passthrough_columns, *field_exprs)


def ends_inside_quotes(line_sql: str) -> str:
    """Build a SQL predicate for whether a line, parsed as the start of a record, ends inside a quoted field."""
    return f"({line_sql}) RLIKE {_delimiter_pattern_sql(_UNCLOSED_QUOTE_LINE)}"


def _delimiter_pattern_sql(template: str) -> str:
    """Build SQL that substitutes each row's escaped delimiter into a regex template."""
    return rf"format_string(r'{template}', regexp_replace({_DELIMITER}, '[^A-Za-z0-9]', r'\\$0'))"


def _split_record_sql(record_sql: str) -> str:
    """Build SQL that splits a record into an array of trimmed, unquoted fields."""
    raw_fields_sql = (
        f"regexp_extract_all({record_sql} || {_DELIMITER}, _field_pattern, 1)"
    )
    unquoted_sql = """IF(startswith(field, '"') AND endswith(field, '"') AND field != '"',
                     replace(substr(field, 2, length(field) - 2), '""', '"'),
                     field)"""
    return f"transform(transform({raw_fields_sql}, field -> trim(field)), field -> {unquoted_sql})"
