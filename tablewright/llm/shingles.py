"""Word shingle sets encoded as sorted 64-bit keys, globally ordered with rare shingles first.

A key consists of an 8-bit *tier* and a 55-bit hash. Shingles observed to repeat in the corpus get
the highest tiers. Among the rest, shingles with longer words sort first, since long words are rare.
The ordering affects only the cost of a similarity join, never its result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from tablewright.llm.arrays import (
    as_list_array,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    row_hashes,
    sorted_unique_per_row,
    tokenize_whitespace,
)
from tablewright.llm.frames import map_slices

HASH_BITS = 55
LENGTH_TIERS = 32

# Repeats are counted in a fixed-size hash table, regardless of corpus size.
_CELLS = 1 << 22
_CELL_MASK = np.uint64(_CELLS - 1)
_FREQUENCY_CLASSES = 8


def _shingle_keys(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle keys in text order, tiered by word length only, and per-text offsets."""
    words = tokenize_whitespace(texts)
    starts, hashes = words.grams("1" * shingle_size)
    cum_lengths = lengths_to_offsets(words.ends - words.starts)
    scaled_mean_lengths = (
        (cum_lengths[starts + shingle_size] - cum_lengths[starts]) * 3 // shingle_size
    )
    tiers = np.maximum(LENGTH_TIERS - 1 - scaled_mean_lengths, 0).view(np.uint64)
    keys = tiers << np.uint64(HASH_BITS) | hashes >> np.uint64(64 - HASH_BITS)

    n_words = np.diff(words.bounds)
    short_rows = np.flatnonzero((n_words > 0) & (n_words < shingle_size))
    word_hashes = words.hashes[
        concat_ranges(words.bounds[short_rows], n_words[short_rows])
    ]
    short_keys = mix64(
        row_hashes(word_hashes, lengths_to_offsets(n_words[short_rows]))
    ) >> np.uint64(64 - HASH_BITS)
    keys = np.insert(
        keys, np.searchsorted(starts, words.bounds[short_rows]), short_keys
    )
    return keys, lengths_to_offsets(np.maximum(n_words - shingle_size + 1, n_words > 0))


def fingerprints(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an order-independent 128-bit fingerprint of each set."""
    hashes = mix64(keys << np.uint64(64 - HASH_BITS) | np.uint64(1))
    sums = [
        np.cumulative_sum(part, include_initial=True)[offsets]
        for part in (hashes, mix64(hashes))
    ]
    packed = pa.py_buffer(np.diff(sums).T.tobytes())
    return pa.Array.from_buffers(pa.binary(16), len(offsets) - 1, [None, packed])


def summarise_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``doc_id, size, fingerprint, repeats`` for each text's shingle set.

    ``repeats`` is used to fit a ``ShingleOrder``. It lists the hash table cells of shingles shared
    by texts in the same batch, and is populated only on the first row of each batch.
    """

    def summarise_batch(batch: pa.RecordBatch) -> tuple:
        keys, offsets = sorted_unique_per_row(
            *_shingle_keys(batch["text"], shingle_size)
        )
        sorted_keys = np.sort(keys)
        cells = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] & _CELL_MASK
        repeats = as_list_array(
            cells, np.minimum(np.arange(len(offsets)), 1) * len(cells)
        )
        return batch["doc_id"], np.diff(offsets), fingerprints(keys, offsets), repeats

    return map_slices(
        texts,
        summarise_batch,
        "doc_id BIGINT, size INT, fingerprint BINARY, repeats ARRAY<INT>",
    )


@dataclass(frozen=True)
class ShingleOrder:
    size: int
    frequency_classes: np.ndarray

    @classmethod
    def fit(cls, summaries: DataFrame, shingle_size: int) -> ShingleOrder:
        """Assign each cell a frequency class by how far its repeat count exceeds the average."""
        cells = summaries.select(explode("repeats").alias("cell"))
        cell_counts = cells.groupBy("cell").count().toArrow()
        counts = cell_counts["count"].to_numpy()
        classes = np.zeros(_CELLS, np.uint8)
        excess = np.log2(counts / max(4 * counts.sum() / _CELLS, 1)) // 2 + 1
        classes[cell_counts["cell"].to_numpy()] = excess.clip(0, _FREQUENCY_CLASSES - 1)
        return cls(shingle_size, classes)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct keys in global order, and per-text offsets."""
        keys, offsets = _shingle_keys(texts, self.size)
        classes = self.frequency_classes[(keys & _CELL_MASK).view(np.int64)]
        return sorted_unique_per_row(
            keys + classes * np.uint64(LENGTH_TIERS << HASH_BITS), offsets
        )
