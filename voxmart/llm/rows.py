"""Helpers that preserve input columns through joins and avoid shuffling document text unnecessarily."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmart.runtime.scratch import Checkpoint

_MAX_FILTER_WORDS = 2**20


def pack_rows(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Pack all columns into a `row` struct alongside `keys`, avoiding name collisions with intermediate columns."""
    return rows.select(F.struct("*").alias("row"), *keys)


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct into columns. `results` overwrite columns of the same name or are appended."""
    input_columns = {
        name: F.col("row")[name] for name in rows.schema["row"].dataType.names
    }
    columns = {
        name.lower() if name.lower() in results else name: column
        for name, column in input_columns.items()
    } | results
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def text_hash() -> Column:
    """Hash `text` to distinguish rows whose `doc_id` is duplicated or null."""
    return F.xxhash64("text").alias("text_hash")


def join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Pack the documents and left join `findings` on `doc_id` (null-safe) and `text_hash`."""
    renamed_findings = findings.withColumnsRenamed(
        {"doc_id": "found_id", "text_hash": "found_hash"}
    )
    join_condition = F.expr("doc_id <=> found_id AND text_hash = found_hash")
    return pack_rows(documents, "doc_id", text_hash()).join(
        renamed_findings, join_condition, "left"
    )


def deduplicate_by_key(rows: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Keep the last row for each `key`, sorted by `order_by`. Rows with a null key are all kept.

    The key column is checked for duplicates first, so full rows are not shuffled if there are none.
    """
    keyed_rows = rows.filter(F.col(key).isNotNull())
    if keyed_rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    deduplicated = (
        pack_rows(keyed_rows, key, F.struct(*order_by).alias("rank"))
        .groupBy(key)
        .agg(F.max_by("row", "rank").alias("row"))
    )
    return unpack_rows(deduplicated).union(rows.filter(F.col(key).isNull()))


def bloom_semi_join(rows: DataFrame, filter_keys: Checkpoint, key: str) -> DataFrame:
    """Return all rows whose `key` is in `filter_keys`, plus some false positives, without shuffling `rows`."""
    return _bloom_join(rows, filter_keys, key, "left_semi")


def bloom_anti_join(rows: DataFrame, filter_keys: Checkpoint, key: str) -> DataFrame:
    """Return exactly the rows that `bloom_semi_join` filters out."""
    return _bloom_join(rows, filter_keys, key, "left_anti")


def prefiltered_anti_join(
    rows: DataFrame, excluded: Checkpoint, key: str, *extra_keys: str
) -> DataFrame:
    """Anti join on an integer `key` and any `extra_keys`, shuffling only the rows that match a Bloom filter."""
    candidates = bloom_semi_join(rows, excluded, key)
    join_conditions = [
        candidates[column] == excluded.rows[column] for column in (key, *extra_keys)
    ]
    false_positives = candidates.join(excluded.rows, join_conditions, "left_anti")
    return bloom_anti_join(rows, excluded, key).union(false_positives)


def _bloom_join(
    rows: DataFrame, filter_keys: Checkpoint, key: str, how: str
) -> DataFrame:
    """Join to a Bloom filter of integer keys, stored as a table of at most `_MAX_FILTER_WORDS` longs.

    The size cap makes the filter safe to broadcast. Many more keys than that only raise the false positive rate.
    """
    num_words = min(filter_keys.count // 2 + 1, _MAX_FILTER_WORDS)

    def get_word_and_mask(column: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(column.cast("bigint"))
        first_bit, second_bit = (
            F.call_function(
                "shiftleft",
                F.lit(1).cast("bigint"),
                F.pmod(F.shiftright(hashed, bit_offset), F.lit(64)).cast("int"),
            )
            for bit_offset in (0, 6)
        )
        return F.pmod(F.shiftright(hashed, 12), F.lit(num_words)), first_bit.bitwiseOR(
            second_bit
        )

    word_index, mask = get_word_and_mask(filter_keys.rows[key])
    bloom = filter_keys.rows.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    word_index, mask = get_word_and_mask(rows[key])
    return rows.join(
        F.broadcast(bloom),
        (word_index == bloom["word"]) & (bloom["bits"].bitwiseAND(mask) == mask),
        how,
    )
