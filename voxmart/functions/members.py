"""Derive the conformed date, author and product attributes of staged rows.

Names are trimmed of spaces and otherwise compared exactly: case, tabs and accents are significant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmart.functions.dates import utc_date
from voxmart.functions.parsing import with_json_fields

# Default labels for blank authors and missing attributes, and the label prefix for post IDs.
UNKNOWN_AUTHOR = "Autor desconocido"
UNSPECIFIED = "No especificado"
POST_PREFIX = "Publicación "

# Metadata keys that can supply the product name, most specific first.
PRODUCT_KEYS = ("product", "area", "postId")


def conform_author_name(name_col: str = "author_name") -> Column:
    """Trim the author name, replacing null or blank values with `UNKNOWN_AUTHOR`."""
    return F.expr(f"coalesce(nullif(trim({name_col}), ''), '{UNKNOWN_AUTHOR}')")


def with_metadata_fields(df: DataFrame, *keys: str, trimmed: bool = False) -> DataFrame:
    """Extract the given case-sensitive keys from the JSON column `metadata` into string columns.

    A column is null if its key is missing or the metadata is malformed. With `trimmed`, values
    are trimmed of spaces and blank ones also become null. The JSON is parsed once per row.
    """
    parsed = with_json_fields(df, "metadata", keys)
    return (
        parsed.withColumns({key: F.expr(f"nullif(trim(`{key}`), '')") for key in keys})
        if trimmed
        else parsed
    )


def with_product(df: DataFrame) -> DataFrame:
    """Add `product_name` (the row's product, area or post) and `taken_from` (the metadata key that supplied it)."""
    name_expr = f"coalesce(product, area, '{POST_PREFIX}' || postId, '{UNSPECIFIED}')"
    when_clauses = " ".join(
        f"WHEN {key} IS NOT NULL THEN '{key}'" for key in PRODUCT_KEYS
    )
    return (
        with_metadata_fields(df, *PRODUCT_KEYS, trimmed=True)
        .withColumns(
            {
                "product_name": F.expr(name_expr),
                "taken_from": F.expr(f"CASE {when_clauses} ELSE 'none' END"),
            }
        )
        .drop(*PRODUCT_KEYS)
    )


def with_dimension_attributes(staged: DataFrame) -> DataFrame:
    """Conform `author_name`, and add `product_name` and `event_date`."""
    return with_product(staged).withColumns(
        {
            "author_name": conform_author_name(),
            "event_date": utc_date("source_created_at"),
        }
    )
