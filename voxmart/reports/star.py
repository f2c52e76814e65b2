"""Join facts to their dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxmart.operators.skew import flag_unmatched_keys, lookup
from voxmart.runtime.session import fits_broadcast
from voxmart.schema import DIM_DATE, DIMENSIONS, FEEDBACK_FACT, RECORD_KEY, Table
from voxmart.storage.tables import TableReader

SAMPLE_ROWS = 25
EXCERPT_LENGTH = 80

_DISPLAY_DIMENSION_COLUMNS = dict(
    date_key=["full_date"],
    source_key=["source_name", "source_type"],
    author_key=["author_name"],
    product_key=["product_name"],
)
_DISPLAY_FACT_COLUMNS = ("score", f"left(content, {EXCERPT_LENGTH}) AS feedback")
_FLAT_COLUMNS = (
    "feedback_key",
    *chain(*_DISPLAY_DIMENSION_COLUMNS.values()),
    "score",
    "feedback",
)
_SAMPLE_ORDER = ("full_date", "feedback_key")

MISSING_FLAGS = {key: f"missing_{key.removesuffix('_key')}" for key in DIMENSIONS}


def join_facts_to_dimensions(
    tables: TableReader,
    columns: Sequence[str],
    how: str = "inner",
    fact: Table = FEEDBACK_FACT,
    **dim_cols: Sequence[str],
) -> DataFrame:
    """Return `feedback_key` and the fact `columns`, joined to the columns requested for each dimension key.

        join_facts_to_dimensions(tables, ["score"], product_key=["product_name"])

    Small dimensions are broadcast; larger ones are joined with their hot keys salted.
    """
    fact_df = tables.read(fact)
    dim_sizes = {key: tables.size(fact.foreign_keys[key]) for key in dim_cols}
    num_shuffle_joins = sum(
        not fits_broadcast(fact_df.sparkSession, size) for size in dim_sizes.values()
    )
    # `content` dominates the row size, so leave it out of the shuffle joins when rejoining it is cheaper.
    # Rejoining shuffles it once, or not at all if the table is bucketed.
    use_bucketed_join = (
        "content" in columns and num_shuffle_joins > 0 and tables.is_bucketed(fact)
    )
    if use_bucketed_join:
        row_key_expr = f"struct({', '.join(fact.key)}, feedback_key) AS _address"
        columns = [
            row_key_expr if column == "content" else column for column in columns
        ]
    deferred_cols = [
        column for column in columns if column == "content" and num_shuffle_joins > 1
    ]
    df = fact_df.selectExpr(
        "feedback_key",
        *dim_cols,
        *(column for column in columns if column not in deferred_cols),
    )
    for key, select_exprs in dim_cols.items():
        dim_df = tables.read(fact.foreign_keys[key]).selectExpr(key, *select_exprs)
        df = lookup(
            df,
            dim_df,
            key,
            table_size=dim_sizes[key],
            spread_by=["feedback_key"],
            how=how,
            skew_of=fact_df,
        )
    if use_bucketed_join:
        return _with_bucketed_text(df, fact_df, fact.key)
    return (
        df.join(fact_df.select("feedback_key", *deferred_cols), "feedback_key")
        if deferred_cols
        else df
    )


def _with_bucketed_text(
    df: DataFrame, fact_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Replace `_address` with the matching fact's `content`, without shuffling the bucketed fact table."""
    content_df = fact_df.selectExpr(
        *(f"{column} AS _{column}" for column in (*key_cols, "feedback_key")), "content"
    )
    bucket_key_condition = " AND ".join(
        f"_{column} = _address.{column}" for column in key_cols
    )
    # Older tables may contain duplicate records, so also match on feedback_key. Use a range predicate,
    # because an equality would add a join key that is not a bucket column.
    feedback_key_condition = "_feedback_key >= _address.feedback_key AND _feedback_key <= _address.feedback_key"
    output_cols = [
        "content" if column == "_address" else column for column in df.columns
    ]
    return df.join(
        content_df, F.expr(f"{bucket_key_condition} AND {feedback_key_condition}")
    ).select(*output_cols)


def denormalize_facts(tables: TableReader) -> DataFrame:
    """Return every fact with `date_key`, source type, author and product from its dimensions (null if unmatched)."""
    joined_df = join_facts_to_dimensions(
        tables,
        [*RECORD_KEY, "content", "score", "event_date", "loaded_at"],
        "left",
        date_key=["date_key AS found_date_key"],
        source_key=["source_type"],
        product_key=["product_name"],
        author_key=["author_name", "created_at AS author_created_at"],
    )
    return joined_df.drop(*DIMENSIONS).withColumnRenamed("found_date_key", "date_key")


def flat_facts(tables: TableReader) -> DataFrame:
    """Return one denormalized row, with a text excerpt, for each fact that matches all four dimensions."""
    return join_facts_to_dimensions(
        tables, _DISPLAY_FACT_COLUMNS, **_DISPLAY_DIMENSION_COLUMNS
    ).select(*_FLAT_COLUMNS)


def facts_with_missing_flags(
    tables: TableReader,
    keys: Sequence[str] = tuple(DIMENSIONS),
    fact: Table = FEEDBACK_FACT,
) -> DataFrame:
    """Return all facts with a `MISSING_FLAGS` column per key, true if the key is null or not in its dimension."""
    flagged_df = fact_df = tables.read(fact)
    for key in keys:
        dim_df = tables.read(DIMENSIONS[key])
        dim_size = tables.size(DIMENSIONS[key])
        flag_col = MISSING_FLAGS[key]
        flagged_df = flag_unmatched_keys(
            flagged_df,
            dim_df,
            key,
            flag_col,
            table_size=dim_size,
            spread_by=["feedback_key"],
            keys_of=fact_df,
        )
    return flagged_df


def earliest_facts(tables: TableReader, num_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return the first `num_rows` rows of `flat_facts` by date and feedback key, with a `sample_rank` column.

    The sample is taken from facts with valid foreign keys, then joined to the remaining dimensions.
    """
    non_date_keys = [key for key in DIMENSIONS if key != "date_key"]
    all_keys_match = " AND ".join(f"NOT {MISSING_FLAGS[key]}" for key in non_date_keys)
    matched_df = facts_with_missing_flags(tables, non_date_keys).filter(all_keys_match)
    fact_df = matched_df.selectExpr("feedback_key", *DIMENSIONS, *_DISPLAY_FACT_COLUMNS)
    date_df = tables.read(DIM_DATE)
    joined_df = lookup(
        fact_df,
        date_df,
        "date_key",
        table_size=tables.size(DIM_DATE),
        spread_by=["feedback_key"],
    )
    sample_df = joined_df.orderBy(*_SAMPLE_ORDER).limit(num_rows)
    for key in non_date_keys:
        sample_df = sample_df.join(
            tables.read(DIMENSIONS[key]).select(key, *_DISPLAY_DIMENSION_COLUMNS[key]),
            key,
        )
    rank = F.row_number().over(Window.orderBy(*_SAMPLE_ORDER))
    return (
        sample_df.select(*_FLAT_COLUMNS)
        .orderBy(*_SAMPLE_ORDER)
        .limit(num_rows)
        .withColumn("sample_rank", rank)
    )
