"""Task-local word shingle sets, with MinHash sketches and exact Jaccard similarity."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from voxmart.llm.words import (
    GOLDEN_RATIO,
    expand_ranges,
    mix64,
    counts_to_offsets,
    split_normalized_words,
    hash_ngrams,
)

MIN_HASHES = 128
SKETCH_COLUMNS = (
    "size bigint, fingerprint binary, tokens binary, sketch binary, signature bigint"
)

_PERMUTATIONS = mix64(
    np.arange(1, MIN_HASHES + 1, dtype=np.uint64) * GOLDEN_RATIO
).astype(np.uint32) | np.uint32(1)
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of each text, stored as a flat array with offsets. No set is empty."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sketches(self) -> dict[str, pa.Array]:
        """Compute `SKETCH_COLUMNS`: each set's size, 128-bit `fingerprint` and MinHash values at three widths.

        `tokens` stores four bytes per value, `sketch` one byte, and `signature` one bit for each of the first 64.
        """
        starts = self.offsets[:-1]
        hashes32 = (self.hashes >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.column_stack(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in _PERMUTATIONS]
        )
        sketch = mix64(min_hashes.astype(np.uint64)).astype(np.uint8)
        fingerprint = np.column_stack(
            [
                np.add.reduceat(values, starts)
                for values in (self.hashes, mix64(self.hashes))
            ]
        )
        return {
            "size": pa.array(self.sizes),
            "fingerprint": _matrix_to_binary(fingerprint),
            "tokens": _matrix_to_binary(min_hashes),
            "sketch": _matrix_to_binary(sketch),
            "signature": pa.array(np.packbits(sketch[:, :64] & 1).view(np.int64)),
        }

    def similarities(self, left: slice, right: slice) -> np.ndarray:
        """Compute pairwise Jaccard similarity between the `left` and `right` sets using matrix products.

        Entries that compare a set with itself are not meaningful.
        """
        sizes = self.sizes
        order = np.argsort(self.hashes)
        is_duplicate = np.diff(self.hashes[order]) == 0
        equals_prev = np.append(False, is_duplicate)
        equals_next = np.append(is_duplicate, False)
        # Only shingles that occur in more than one set get a column.
        columns = (np.cumsum(equals_next & ~equals_prev) - 1)[equals_next | equals_prev]
        rows = np.repeat(np.arange(len(sizes)), sizes)[order[equals_next | equals_prev]]

        intersection = np.zeros((len(sizes[left]), len(sizes[right])))
        block_width = max(1, _MAX_MATRIX_CELLS // len(sizes))
        for block_start in range(
            0, columns[-1] + 1 if len(columns) else 0, block_width
        ):
            entries = slice(
                *np.searchsorted(columns, [block_start, block_start + block_width])
            )
            membership = np.zeros(
                (len(sizes), columns[entries][-1] - block_start + 1), np.float32
            )
            membership[rows[entries], columns[entries] - block_start] = 1
            intersection += membership[left] @ membership[right].T
        return intersection / (sizes[left, None] + sizes[right] - intersection)

    def core(self, sample_size: int, threshold: float) -> np.ndarray:
        """Return a mask of sets close enough to the centroid to guarantee pairwise similarity >= `threshold`.

        The centroid contains the shingles found in a majority of the first `sample_size` sets. For any
        two sets, the intersection is at least the centroid minus the shingles either is missing, and
        the union is at most the centroid plus their extra shingles.
        """
        shingles, frequencies = np.unique(
            self.hashes[: self.offsets[sample_size]], return_counts=True
        )
        centroid = shingles[2 * frequencies > sample_size]
        intersection = np.add.reduceat(
            np.isin(self.hashes, centroid), self.offsets[:-1], dtype=np.int64
        )
        n_missing = len(centroid) - intersection
        n_extra = self.sizes - intersection
        return 2 * (n_missing + threshold * n_extra) < (1 - threshold) * len(centroid)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Build the set of hashed word shingles for each text.

    A text with fewer than `shingle_size` words yields a single shingle. A text with no words yields
    one shingle hashed from its raw bytes.
    """
    words = split_normalized_words(texts)
    starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    padded = np.zeros(len(words) + shingle_size * len(texts), np.uint64)
    padded[expand_ranges(starts, words.counts)[1]] = words.hashes()
    for text_index in np.flatnonzero(words.counts == 0):
        digest = hashlib.blake2b(texts[text_index].as_buffer(), digest_size=8).digest()
        padded[starts[text_index]] = int.from_bytes(digest)

    counts = np.maximum(words.counts - shingle_size + 1, 1)
    hashes = mix64(hash_ngrams(padded, expand_ranges(starts, counts)[1], shingle_size))
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.append(True, hashes[1:] != hashes[:-1])
    is_first[offsets[:-1]] = True
    return ShingleSets(hashes[is_first], counts_to_offsets(is_first)[offsets])


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    """Convert a `sketch` column to a byte matrix with one row per sketch."""
    return np.frombuffer(
        b"".join(sketches.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(-1, MIN_HASHES)
