"""Wu-Manber multi-pattern search, run by a single task on a batch of texts.

Matches words rather than characters. See Wu and Manber, "A fast algorithm for multi-pattern searching", 1994.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from voxmart.llm.words import TokenizedTexts, expand_ranges, hash_ngrams

_BLOCK_WORDS = 2

# Words per lane. The text is split into lanes so that one vectorized operation advances all their cursors.
_LANE_WORDS = 128


class WuManber:
    """Shift and hash tables for patterns of `length` words, located at offsets `starts` in `words`."""

    def __init__(self, words: TokenizedTexts, starts: np.ndarray, length: int):
        self.words = words
        self.length = length
        self.block = min(_BLOCK_WORDS, length)
        hashes = words.hashes()
        max_shift = length - self.block + 1

        # Shift table: the minimum distance from each block to a pattern end, which is safe to skip.
        self.bits = max(16, (16 * len(words)).bit_length())
        self.shifts = np.full(2**self.bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self.shifts[self._slot(hashes, starts + length - 1 - shift)] = shift

        buckets = self._bucket(hashes, starts)
        self.patterns = np.argsort(buckets)
        self.buckets = buckets[self.patterns]
        self.starts = starts

    def search(
        self, texts: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of every match that lies within a single text."""
        starts = self._possible_ends(hashes) - self.length + 1
        starts = starts[
            texts.offsets[np.searchsorted(texts.offsets, starts, "right")]
            >= starts + self.length
        ]

        buckets = self._bucket(hashes, starts)
        bucket_starts = np.searchsorted(self.buckets, buckets)
        candidate_indices, positions = expand_ranges(
            bucket_starts,
            np.searchsorted(self.buckets, buckets, "right") - bucket_starts,
        )
        starts = starts[candidate_indices]
        patterns = self.patterns[positions]

        for offset in range(self.length if len(starts) else 0):
            is_match = pc.equal(
                texts.spelled(starts + offset),
                self.words.spelled(self.starts[patterns] + offset),
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            starts = starts[is_match]
            patterns = patterns[is_match]
        return starts, patterns

    def _possible_ends(self, hashes: np.ndarray) -> np.ndarray:
        cursors = np.arange(self.length - 1, len(hashes), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(hashes))
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slot(hashes, cursors)]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(ends)

    def _slot(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hash_ngrams(hashes, ends - self.block + 1, self.block) >> np.uint64(
            64 - self.bits
        )

    def _bucket(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix block hash (high bits) with the prefix hash, which orders patterns within a bucket."""
        prefix = hash_ngrams(hashes, starts, self.length - self.block) >> np.uint64(
            self.bits
        )
        return (
            self._slot(hashes, starts + self.length - 1) << np.uint64(64 - self.bits)
            | prefix
        )
