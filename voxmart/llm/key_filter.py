"""Blocked Bloom filters for millions of hashes, stored as arrays of longs and probed with built-in functions.

A key sets one bit in each of seven words of its block; the eighth word marks flagged keys. A filter
is either broadcast in pages, or built for one group of rows and probed in that group's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmart.runtime.scratch import ScratchSpace
from voxmart.runtime.session import get_driver_heap_bytes

_BIT_WORDS = 7
_BLOCK_WORDS = _BIT_WORDS + 1
_PAGE_BLOCKS = 512
_PAGE_BYTES = 8 * _BLOCK_WORDS * _PAGE_BLOCKS

# Two bytes per key gives a false positive rate of about 1 in 500.
_KEYS_PER_PAGE = _PAGE_BYTES // 2
_KEYS_PER_TASK = 250_000

# A broadcast is copied several times while it is built, so limit it to a small fraction of the heap.
_HEAP_FRACTION = 1 / 48
_MAX_BYTES = 62 * 1024**2


def _block_offset(key: str, num_blocks: int) -> str:
    """Return SQL for the word offset of a key's block. `num_blocks` must be a power of two."""
    return f"int(shiftright({key}, 31) & {(num_blocks - 1) * _BLOCK_WORDS})"


def _bit_mask(key: str, word: int) -> str:
    return f"shiftleft(1L, int(shiftright({key}, {4 * word}) & 63))"


def num_blocks_for(num_keys: int) -> int:
    """Return the number of blocks a filter needs for `num_keys` keys."""
    return 2 ** (num_keys * _PAGE_BLOCKS // _KEYS_PER_PAGE).bit_length()


def build_bloom_filters(
    rows: DataFrame, group: str, key: str, num_blocks: int, flag: str = "false"
) -> DataFrame:
    """Build one Bloom filter per `group` over the 64-bit hashes in `key`, stored in the `words` column.

    The filter also marks keys that satisfy the SQL predicate `flag`. Trailing empty blocks are omitted.
    """
    bit_aggs = ", ".join(
        f"bit_or({_bit_mask(key, word)})" for word in range(_BIT_WORDS)
    )
    gap_sql = f"used.first_word - coalesce(get(filled, at - 1).first_word + {_BLOCK_WORDS}, 0)"
    dense_sql = f"flatten(transform(filled, (used, at) -> concat(array_repeat(0L, {gap_sql}), used.bits)))"
    return (
        rows.groupBy(group, F.expr(f"{_block_offset(key, num_blocks)} AS first_word"))
        .agg(
            F.expr(
                f"array({bit_aggs}, bit_or(IF({flag}, {_bit_mask(key, _BIT_WORDS)}, 0L))) AS bits"
            )
        )
        .groupBy(group)
        .agg(F.expr("sort_array(collect_list(struct(first_word, bits))) AS filled"))
        .selectExpr(group, f"{dense_sql} AS words")
    )


def might_contain(key: str, num_blocks: int) -> str:
    """Return SQL that tests whether the filter in `words` contains `key`, with rare false positives."""
    missing_bits = [
        f"~get(words, {_block_offset(key, num_blocks)} | {word}) & {_bit_mask(key, word)}"
        for word in range(_BIT_WORDS)
    ]
    return (
        f"({' | '.join(missing_bits[:3])}) = 0 AND ({' | '.join(missing_bits[3:])}) = 0"
    )


def might_be_flagged(key: str, num_blocks: int) -> str:
    """Return SQL that tests whether the filter in `words` has flagged `key`, with rare false positives."""
    return f"(get(words, {_block_offset(key, num_blocks)} | {_BIT_WORDS}) & {_bit_mask(key, _BIT_WORDS)}) != 0"


def filter_capacity(spark: SparkSession) -> int:
    """Return how many keys fit in a filter that is safe to broadcast. More keys only raise the false positive rate."""
    return (
        int(min(get_driver_heap_bytes(spark) * _HEAP_FRACTION, _MAX_BYTES))
        // _PAGE_BYTES
        * _KEYS_PER_PAGE
    )


def prefilter_shared_keys(
    rows: DataFrame, build_df: DataFrame, num_keys: int, scratch: ScratchSpace
) -> DataFrame:
    """Keep `rows` whose 64-bit hash `key` is in `build_df`, plus a few false positives, without shuffling `rows`.

    `num_keys` is the approximate number of keys in `build_df`.
    """
    num_pages = (
        min(num_keys + _KEYS_PER_PAGE, filter_capacity(rows.sparkSession))
        // _KEYS_PER_PAGE
    )
    page = F.expr(f"shiftright(shiftrightunsigned(key, 43) * {num_pages}, 21)")
    keys = (
        build_df.select("key")
        .repartition(num_keys // _KEYS_PER_TASK + 2, page)
        .withColumn("page", page)
    )
    pages = scratch.save(build_bloom_filters(keys, "page", "key", _PAGE_BLOCKS))
    join_condition = (page == F.col("page")) & F.expr(
        might_contain("key", _PAGE_BLOCKS)
    )
    return rows.join(F.broadcast(pages.rows), join_condition).drop("page", "words")
