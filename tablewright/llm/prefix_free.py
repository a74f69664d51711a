"""Suffix array construction by prefix-free parsing (Boucher et al., 2019).

A byte window is a trigger if its minimum rolling hash is its first or last one (a closed syncmer;
Edgar, 2021). This depends only on the window's contents and bounds the gap between triggers. A
phrase runs from just after the start of one trigger to the end of the next. Because a phrase
contains a trigger only at its end, the phrase suffixes that contain it are prefix-free. Text
suffixes can therefore be sorted by phrase suffix, with ties broken by the phrases that follow.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    uint64_windows,
    positions_in_row,
    concat_ranges,
    row_indices,
)

ROLLING_BYTES = 8


def trigger_width(min_length: int) -> int:
    """Return the largest width that guarantees a trigger in any string of ``min_length`` bytes."""
    return (min_length + ROLLING_BYTES + 1) // 2


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


class Parse(NamedTuple):
    """Phrases in text order. The last phrase of each text ends without a trigger."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def long_suffixes(self, bounds: np.ndarray, min_length: int) -> np.ndarray:
        """Count the suffixes of at least ``min_length`` bytes that start in each phrase, excluding
        its overlap with the next phrase.
        """
        last_starts = np.minimum(
            self.ends - trigger_width(min_length), bounds[self.rows + 1] - min_length
        )
        return np.maximum(last_starts - self.starts + 1, 0)


def parse(data: np.ndarray, bounds: np.ndarray, min_length: int) -> Parse:
    width = trigger_width(min_length)
    hashes_per_window = width - ROLLING_BYTES + 1
    hashes = (uint64_windows(data) * GOLDEN_GAMMA >> np.uint64(32)).astype(np.uint32)
    minima = _sliding_minimum(hashes, hashes_per_window)
    triggers = np.flatnonzero(
        (minima == hashes[: len(minima)]) | (minima == hashes[hashes_per_window - 1 :])
    )
    triggers = triggers[
        triggers + width <= bounds[np.searchsorted(bounds, triggers, "right")]
    ]
    trigger_bounds = np.searchsorted(triggers, bounds)
    return Parse(
        row_indices(trigger_bounds + np.arange(len(bounds))),
        np.insert(triggers + 1, trigger_bounds[:-1], bounds[:-1]),
        np.insert(triggers + width, trigger_bounds[1:], bounds[1:]),
    )


def strings_at(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a matrix with one row of ``length`` bytes per start, zero-padded past the end."""
    return sliding_window_view(np.append(data, np.zeros(length, np.uint8)), length)[
        starts
    ]


def _string_ranks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the dense lexicographic ranks of short spans.

    Each span's length is appended to distinguish zero bytes from padding.
    """
    lengths = (ends - starts).astype(np.uint16)
    width = int(lengths.max(initial=0)) + 2
    strings = strings_at(data, starts, width)
    strings *= np.arange(width, dtype=np.uint16) < lengths[:, None]
    strings[:, -2:] = lengths.astype(">u2")[:, None].view(np.uint8)
    return np.unique(strings.view(f"S{width}").ravel(), return_inverse=True)[1]


def _parse_suffix_ranks(phrase_ranks: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute the parse's inverse suffix array by prefix doubling, stopping at text boundaries."""
    suffix_lengths = np.searchsorted(rows, rows, "right") - np.arange(len(rows))
    ranks, step = phrase_ranks, 1
    while step < suffix_lengths.max(initial=0):
        next_ranks = np.where(suffix_lengths > step, np.roll(ranks, -step) + 1, 0)
        ranks = np.unique(ranks * (len(rows) + 1) + next_ranks, return_inverse=True)[1]
        step *= 2
    return ranks


def suffix_array(data: np.ndarray, bounds: np.ndarray, min_length: int) -> np.ndarray:
    """Return the offsets of all suffixes of at least ``min_length`` bytes, in lexicographic order.

    Bytes are compared only within the dictionary of distinct phrases.
    """
    phrases = parse(data, bounds, min_length)
    counts = phrases.long_suffixes(bounds, min_length)
    phrase_ranks = _string_ranks(data, phrases.starts, phrases.ends)
    parse_ranks = _parse_suffix_ranks(phrase_ranks, phrases.rows)

    dictionary = np.unique(phrase_ranks, return_index=True)[1]
    max_counts = np.zeros(len(dictionary), np.int64)
    np.maximum.at(max_counts, phrase_ranks, counts)
    dictionary_ranks = _string_ranks(
        data,
        concat_ranges(phrases.starts[dictionary], max_counts),
        np.repeat(phrases.ends[dictionary], max_counts),
    )

    phrase_idx = row_indices(lengths_to_offsets(counts))
    offset = positions_in_row(lengths_to_offsets(counts))
    phrase_suffix_ranks = dictionary_ranks[
        lengths_to_offsets(max_counts)[phrase_ranks[phrase_idx]] + offset
    ]
    order = np.argsort(
        phrase_suffix_ranks * len(parse_ranks) + parse_ranks[phrase_idx + 1]
    )
    return (phrases.starts[phrase_idx] + offset)[order]
