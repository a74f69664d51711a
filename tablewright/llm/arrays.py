"""Executor-side helpers for ragged arrays, text buffers, tokenization and hashing.

A ragged array is a flat array plus offsets: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_IDEOGRAPH_OR_SYMBOL = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]"


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts, lengths) + positions_in_row(lengths_to_offsets(lengths))


def as_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), as_arrow(values))


def as_arrow(values: np.ndarray | pa.Array | list) -> pa.Array:
    """Convert to an Arrow array for Spark: uint64 becomes int64 and matrix rows become lists."""
    if isinstance(values, np.ndarray):
        if values.ndim == 2:
            return as_list_array(
                values.ravel(), np.arange(len(values) + 1) * values.shape[1]
            )
        return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)
    return pa.array(values) if isinstance(values, list) else values


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    array = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def row_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each row. Rows must be non-empty."""
    return np.add.reduceat(
        mix64(values + positions_in_row(offsets).view(np.uint64) * GOLDEN_GAMMA),
        offsets[:-1],
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    blocks = uint64_windows(data)[
        np.repeat(starts - 8 * offsets[:-1], block_counts) + 8 * np.arange(offsets[-1])
    ]
    blocks[offsets[1:] - 1] &= _LOW_BYTE_MASKS[lengths - 8 * (block_counts - 1)]
    return mix64(row_hashes(blocks, offsets) + lengths.view(np.uint64))


class WordSpans(NamedTuple):
    """Words of a batch of texts, as byte spans into ``data``, where a newline ends each text."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def grams(self, mask: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each n-gram defined by ``mask`` within a text.

        Only positions marked ``1`` are hashed: ``"11"`` gives bigrams and ``"101"`` skip-grams.
        """
        n_windows = max(len(self.hashes) - len(mask) + 1, 0)
        gram_hashes = np.full(n_windows, int(mask, 2) % 2**64, np.uint64)
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            gram_hashes *= GOLDEN_GAMMA
            gram_hashes += self.hashes[offset : offset + n_windows]
        start_indices = concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - len(mask) + 1, 0)
        )
        return start_indices, mix64(gram_hashes[start_indices])

    def stems(self, prefix_length: int) -> WordSpans:
        """Truncate each word to ``prefix_length`` characters so inflected forms share a stem."""
        char_starts = np.flatnonzero(self.data & 0xC0 != 0x80)
        prefix_ends = char_starts.take(
            np.searchsorted(char_starts, self.starts) + prefix_length, mode="clip"
        )
        ends = np.minimum(self.ends, prefix_ends)
        return self._replace(
            ends=ends, hashes=span_hashes(self.data, self.starts, ends)
        )


def _tokenize(texts: pa.Array, word_byte_table: bytes) -> WordSpans:
    lines = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    data, offsets = texts_to_bytes(lines)
    is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    hashes = span_hashes(data, starts, ends)
    return WordSpans(
        data, offsets[:-1], starts, ends, hashes, np.searchsorted(starts, offsets)
    )


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase A-Z and split on ASCII whitespace, preserving byte offsets within each text."""
    return _tokenize(pc.ascii_lower(texts), _NOT_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split into lowercase alphanumeric tokens. Each Chinese or Japanese character is one token."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _IDEOGRAPH_OR_SYMBOL, r" \1 "
    )
    return _tokenize(normalized, _ALPHANUMERIC)


def sorted_unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the new values and offsets."""
    sorted_values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_new[offsets] = True
    unique_indices = np.flatnonzero(is_new[:-1])
    return sorted_values[unique_indices], np.searchsorted(unique_indices, offsets)
