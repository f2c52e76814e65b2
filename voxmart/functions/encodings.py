"""Detect a file's Unicode encoding from its byte order mark (BOM) and decode its contents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
DEFAULT_ENCODING = "UTF-8"

# Check UTF-32LE first because its BOM starts with the UTF-16LE BOM.
_WIDE_ENCODINGS = ("UTF-32LE", "UTF-32BE", "UTF-16LE", "UTF-16BE")


def detect_bom_encoding(binary_col: str) -> Column:
    """Detect the encoding of a binary column from its BOM, defaulting to UTF-8."""
    matches = (
        F.when(F.startswith(binary_col, F.lit(BYTE_ORDER_MARK.encode(enc))), enc)
        for enc in _WIDE_ENCODINGS
    )
    return F.coalesce(*matches, F.lit(DEFAULT_ENCODING))


def decode(binary_col: str, encoding_col: str) -> Column:
    """Decode a binary column, substituting the replacement character for malformed bytes.

    Spark's built-in `decode` would fail the job on a malformed byte, so UTF-16 and UTF-32 use a Python UDF.
    """

    @F.arrow_udf("string")
    def decode_wide(values: pa.Array, encodings: pa.Array) -> pa.Array:
        pairs = zip(values.to_pylist(), encodings.to_pylist(), strict=True)
        return pa.array(
            [
                None if value is None else value.decode(enc, "replace")
                for value, enc in pairs
            ],
            pa.string(),
        )

    is_wide = F.col(encoding_col) != DEFAULT_ENCODING
    return F.coalesce(
        decode_wide(F.when(is_wide, F.col(binary_col)), encoding_col),
        F.make_valid_utf8(F.col(binary_col).cast("string")),
    )
