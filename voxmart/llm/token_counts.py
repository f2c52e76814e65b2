"""Count greedy WordPiece tokens in linear time without materialising them.

The vocabulary is stored as a trie. When the next byte has no transition, a failure link gives the state
to resume from, along with the number of tokens that longest-match-first would emit at that point. No
byte is read twice. See Song et al., "Fast WordPiece tokenization", EMNLP 2021.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.llm.rows import pack_rows, unpack_rows
from voxmart.llm.tasks import pickle_by_value
from voxmart.llm.words import (
    NON_WHITESPACE,
    counts_to_offsets,
    chunk_texts,
    split_words,
)

_ROOT, _NO_STATE = 0, -1

# Each distinct word is tokenized once per chunk, so larger chunks reduce repeated work.
_CHUNK_BYTES = 2**23


def read_vocabulary(path: str) -> list[bytes]:
    """Read a vocabulary from a local file. Word-initial tokens are returned with a leading space.

    A `.tiktoken` file already uses this convention, with tokens encoded in base64. Any other file is
    read as a WordPiece vocabulary with one token per line, where `##` marks a continuation token.
    """
    lines = [line for line in Path(path).read_bytes().splitlines() if line]
    if str(path).endswith(".tiktoken"):
        return [base64.b64decode(line.split()[0]) for line in lines]
    return [line[2:] if line.startswith(b"##") else b" " + line for line in lines]


class SubwordCounter:
    """A trie automaton that counts subword tokens.

    Each state is a token prefix. `steps` is the transition table, keyed by `state << 8 | byte`.
    """

    def __init__(self, vocab: Iterable[bytes]):
        vocab = set(vocab)
        prefixes = sorted(
            {token[:end] for token in vocab for end in range(1, len(token) + 1)},
            key=len,
        )
        states = {prefix: state for state, prefix in enumerate([b"", *prefixes])}
        self.steps = {
            states[prefix[:-1]] << 8 | prefix[-1]: states[prefix] for prefix in prefixes
        }
        self.links, self.pops = [_NO_STATE], [0]
        for prefix in prefixes:
            failure_link, n_tokens = _ROOT, 1
            if prefix not in vocab:
                parent = states[prefix[:-1]]
                failure_link, n_tokens = self._read(prefix[-1:], self.links[parent])
                n_tokens += self.pops[parent]
            self.links.append(failure_link)
            self.pops.append(n_tokens)

    def count(self, word: bytes) -> int:
        """Return the number of tokens in `word`, or 0 if it cannot be tokenized with this vocabulary."""
        state, n_tokens = self._read(b" " + word, _ROOT)
        while state > _ROOT:
            state, n_tokens = self.links[state], n_tokens + self.pops[state]
        return n_tokens if state == _ROOT else 0

    def _read(self, data: bytes, state: int) -> tuple[int, int]:
        transitions, n_tokens = self.steps, 0
        for byte in data:
            while (next_state := transitions.get(state << 8 | byte)) is None:
                if state == _NO_STATE:
                    return state, n_tokens
                state, n_tokens = self.links[state], n_tokens + self.pops[state]
            state = next_state
        return state, n_tokens


def count_tokens(documents: DataFrame, vocab: Iterable[bytes]) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` columns in a single pass with no shuffle.

    Words are split on ASCII whitespace and are not normalised. A word that cannot be tokenized counts
    as one unknown token. Only the automaton is broadcast, and its size is proportional to the
    vocabulary.

    All input rows and columns are preserved, except that existing count columns are replaced. IDs are
    not used, so duplicate rows get the same counts. Null and empty texts get counts of 0, and long texts
    and words are not truncated. The longest match is unique, so there are no ties.
    """
    counter = documents.sparkSession.sparkContext.broadcast(
        pickle_by_value(SubwordCounter(vocab))
    )
    count_cols = ["n_words", "n_tokens", "n_unknown"]

    def count_chunk(texts: pa.Array) -> pa.Array:
        words = split_words(texts, NON_WHITESPACE)
        encoded = words.spelled(np.arange(len(words))).dictionary_encode()
        counts = np.fromiter(
            map(counter.value.count, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        counts = counts[encoded.indices.to_numpy()]
        totals = (
            np.diff(counts_to_offsets(values)[words.offsets])
            for values in (np.maximum(counts, 1), counts == 0)
        )
        return pa.StructArray.from_arrays([words.counts, *totals], count_cols)

    @F.arrow_udf(", ".join(f"{name} bigint" for name in count_cols))
    def token_counts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [count_chunk(chunk) for chunk in chunk_texts(texts, _CHUNK_BYTES)]
        )

    with_counts = pack_rows(documents, token_counts("text").alias("counts"))
    return unpack_rows(
        with_counts, **{name: F.col("counts")[name] for name in count_cols}
    )
