"""Detect benchmark passages in a corpus, so that a model is not evaluated on its training data.

The benchmark index is broadcast and the corpus is scanned once, without a shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmart.llm.rows import pack_rows, unpack_rows
from voxmart.llm.tasks import pickle_by_value
from voxmart.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    expand_ranges,
    counts_to_offsets,
    chunk_texts,
    split_words,
)
from voxmart.llm.wu_manber import WuManber
from voxmart.runtime.scratch import save

_HITS_SCHEMA = "struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>"


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Search documents for benchmark n-grams and add `n_words`, `hit_words` and `item_ids`.

    Words are runs of digits, ASCII letters (case-insensitive) and any non-ASCII characters. An n-gram is
    `window` consecutive words of a benchmark item (`item_id`, `text`), or the whole item if it is shorter.
    `hit_words` holds the zero-based positions of the words covered by any match. `item_ids` holds the ids
    of the items with a matching n-gram, as sorted strings.

    All input rows and columns are preserved, except for columns that the results overwrite. Document ids
    are not used, so duplicate rows get identical results. Null and empty texts and items have no words,
    and long ones are not truncated. Items that share a matching n-gram are all listed, each id once. An item
    with a null id contributes to `hit_words` but is not listed. An empty benchmark matches nothing.

    Args:
        shard_bytes: Approximate size of the benchmark text per broadcast. A larger benchmark is
            split into shards, each of which costs one pass over the corpus.
    """
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)

    def match_shard(shard: int) -> Column:
        return _match_benchmark(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
            ),
            window,
        )

    df = pack_rows(documents).withColumn("hits", match_shard(0)).select("row", "hits.*")
    for shard in range(1, n_shards):
        df = save(df).rows.withColumn("hits", match_shard(shard))
        merged_cols = (
            F.array_union(name, f"hits.{name}").alias(name)
            for name in ("hit_words", "item_ids")
        )
        df = df.select("row", "n_words", *merged_cols)
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    return unpack_rows(
        df,
        n_words=F.col("n_words"),
        hit_words=F.sort_array("hit_words"),
        item_ids=item_ids,
    )


def _match_benchmark(items: DataFrame, window: int) -> Column:
    index_bc = items.sparkSession.sparkContext.broadcast(
        pickle_by_value(_BenchmarkIndex(items.toArrow(), window))
    )

    @F.arrow_udf(_HITS_SCHEMA)
    def benchmark_hits(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index_bc.value.hits(chunk) for chunk in chunk_texts(texts)]
        )

    return benchmark_hits("row.text")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


class _NgramIndex:
    """Inverted index from the distinct n-grams of one length to the items that contain them."""

    def __init__(self, words: TokenizedTexts, items: np.ndarray, length: int):
        range_idx, starts = expand_ranges(
            words.offsets[items], words.counts[items] - length + 1
        )
        vocabulary_ids = (
            words.spelled(np.arange(len(words))).dictionary_encode().indices.to_numpy()
        )
        ngrams = np.lib.stride_tricks.sliding_window_view(vocabulary_ids, length)[
            starts
        ]
        _, first_idx, ngram_ids = np.unique(
            ngrams, axis=0, return_index=True, return_inverse=True
        )
        self.matcher = WuManber(words, starts[first_idx], length)
        ngram_ids, self.items = np.divmod(
            np.unique(ngram_ids * len(words.counts) + items[range_idx]),
            len(words.counts),
        )
        self.offsets = counts_to_offsets(np.bincount(ngram_ids))


class _BenchmarkIndex:
    """One index per n-gram length, so that short items do not reduce the Wu-Manber shifts of longer patterns."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].combine_chunks()
        words = _tokenize(items["text"].combine_chunks())
        lengths = np.minimum(words.counts, window)
        self.windows = [
            _NgramIndex(words, np.flatnonzero(lengths == length), length)
            for length in set(lengths.tolist()) - {0}
        ]

    def hits(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        hashes, word_to_text = words.hashes(), words.texts
        is_hit = np.zeros(len(words), bool)
        matches = [np.empty(0, np.int64)]
        for index in self.windows:
            starts, ngram_ids = index.matcher.search(words, hashes)
            is_hit[starts[:, None] + np.arange(index.matcher.length)] = True
            text_idx, ngram_ids = np.divmod(
                np.unique(word_to_text[starts] << 32 | ngram_ids), 2**32
            )
            range_idx, positions = expand_ranges(
                index.offsets[ngram_ids], np.diff(index.offsets)[ngram_ids]
            )
            matches.append(text_idx[range_idx] << 32 | index.items[positions])

        def group_by_text(parent_idx: np.ndarray, values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(
                counts_to_offsets(np.bincount(parent_idx, minlength=len(texts))).astype(
                    "int32"
                ),
                values,
            )

        hit_idx = np.flatnonzero(is_hit)
        text_idx, item_idx = np.divmod(np.unique(np.concatenate(matches)), 2**32)
        hit_words = group_by_text(
            word_to_text[hit_idx],
            pa.array(hit_idx - words.offsets[word_to_text[hit_idx]], pa.int32()),
        )
        item_ids = group_by_text(text_idx, self.item_ids.take(item_idx))
        return pa.StructArray.from_arrays(
            [words.counts, hit_words, item_ids], ["n_words", "hit_words", "item_ids"]
        )
