"""Vectorized word tokenization for batches of text within a task, operating directly on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables that flag which UTF-8 bytes are part of a word.
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (start, count) ranges into two flat arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - counts_to_offsets(counts)[:-1])[range_indices],
    )


def hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram of `ngram_size` words that begins at each index in `starts`."""
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes = ngram_hashes * GOLDEN_RATIO + word_hashes[offset:][starts]
    return ngram_hashes


def chunk_texts(texts: pa.Array, chunk_bytes: int = 2**20) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, about `chunk_bytes` each, to keep working memory independent of batch size."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(counts_to_offsets(lengths)[:-1] // chunk_bytes)) + 1),
        len(texts),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts.slice(start, end - start)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: The concatenated text bytes, separated and right-padded with spaces.
        bounds: The interleaved start and end offsets of each word in `data`.
        offsets: The index of each text's first word, followed by the total word count.
    """

    data: bytes
    bounds: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) // 2

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        return self.bounds[1::2] - self.bounds[::2]

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at `indices`."""
        if not len(indices):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        )
        return words_and_gaps.take(2 * indices)

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Return each word's prefix of up to `n_bytes` bytes (at most 8), packed into an integer."""
        return self._load(self.bounds[::2], np.minimum(self.lengths, n_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        starts, lengths = self.bounds[::2], self.lengths
        hashes = self.beginnings(8) + lengths.astype(np.uint64) * GOLDEN_RATIO
        long_word_indices = np.flatnonzero(lengths > 8)
        range_indices, block_indices = expand_ranges(
            np.ones_like(long_word_indices), (lengths[long_word_indices] - 1) // 8
        )
        word_indices = long_word_indices[range_indices]
        blocks = self._load(
            starts[word_indices] + 8 * block_indices,
            np.minimum(lengths[word_indices] - 8 * block_indices, 8),
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(blocks + block_indices.astype(np.uint64) * GOLDEN_RATIO),
        )
        return mix64(hashes)

    def _load(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned_view[starts] & _LOW_BYTE_MASKS[sizes]


def split_words(texts: pa.Array, alphabet: bytes) -> TokenizedTexts:
    """Split texts into maximal runs of bytes flagged in the `alphabet` lookup table. Null texts have no words."""
    return _tokenize_buffer(*_concat_texts(texts), alphabet)


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase texts and split them on ASCII, Latin-1, typographic and CJK punctuation and whitespace."""
    data, starts = _concat_texts(pc.utf8_lower(texts))
    raw = np.frombuffer(data, np.uint8).copy()
    # Find the UTF-8 encodings of U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
    two_byte = np.flatnonzero(raw == 0xC2)
    three_byte = np.flatnonzero((raw[:-1] | 1 == 0xE3) & (raw[1:] == 0x80))
    raw[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = ord(" ")
    return _tokenize_buffer(raw.tobytes(), starts, ALPHANUMERIC)


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    delimited = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    starts = counts_to_offsets(pc.binary_length(delimited).to_numpy())
    return (
        b"".join(
            [delimited.buffers()[2][: starts[-1]] if len(texts) else b"", b" " * 8]
        ),
        starts,
    )


def _tokenize_buffer(
    data: bytes, text_starts: np.ndarray, alphabet: bytes
) -> TokenizedTexts:
    is_word_byte = np.frombuffer(data.translate(alphabet), np.bool_)
    bounds = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    return TokenizedTexts(data, bounds, np.searchsorted(bounds, text_starts) // 2)
