"""Deduplicate passages using sliding spans of sentences (Raffel et al., 2020).

Words are split on whitespace and compared ignoring ASCII case. A sentence ends at a line break, or
at a word ending in ``.``, ``!`` or ``?``, optionally followed by one closing quote or bracket.

A long passage may start and end mid-sentence, so sliding windows of words are compared as well.
Each window's seed is its minimizer, the word n-gram with the smallest hash (Schleimer, Wilkerson
and Aiken, 2003), and consecutive windows with the same seed form a seed region. Equal windows have
equal seeds, so regions are compared as a whole, and window by window only when they share a seed
but differ in content. This still finds every duplicate window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    make_valid_utf8,
    size,
    sort_array,
    struct,
)

from tablewright.functions.expressions import quote_identifier
from tablewright.llm.arrays import (
    WordSpans,
    lengths_to_offsets,
    concat_ranges,
    row_hashes,
    tokenize_whitespace,
)
from tablewright.llm.frames import (
    Store,
    as_long_id,
    map_slices,
    filter_by_ids,
    stored,
    as_valid_utf8,
    temp_table_store,
)
from tablewright.llm.spans import (
    NO_SPANS,
    TEXT_KEY,
    total_span_length,
    merge_spans,
    text_key,
    remove_spans,
)
from tablewright.runtime import spread

_STOPS, _CLOSERS = list(b".!?"), list(b"\"')]")

# A 96-bit fingerprint avoids collisions even across trillions of spans.
_FINGERPRINT_COLS = ["hash", "word_sum"]

_SPANS_SCHEMA = "key BIGINT, checksum INT, start INT, end INT, hash BIGINT, word_sum INT, again BOOLEAN"
_LOCATION_COLS = [*TEXT_KEY, "start", "end"]
_IS_DUPLICATE_SQL = "again OR key > owner"


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that define which sequences of sentences count as spans.

    A span needs at least ``sentences`` sentences and ``min_words`` words, since shorter ones repeat
    by chance. Fewer sentences qualify if they total ``enough_words`` words, which catches run-on
    passages. Any ``passage_words`` consecutive words also qualify, ignoring sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 40
    passage_words: int = 51

    def __post_init__(self) -> None:
        if (
            min(self.sentences, self.min_words, self.enough_words, self.passage_words)
            < 1
        ):
            raise ValueError("A span needs at least one sentence and one word.")

    def shortest_ends(self, boundaries: np.ndarray) -> np.ndarray:
        """Return the exclusive end sentence index of the shortest span starting at each sentence.

        ``boundaries`` holds the index of each sentence's first word, followed by the word count.
        """
        sentence_count_ends = np.arange(len(boundaries) - 1) + self.sentences
        min_word_ends = np.searchsorted(boundaries, boundaries[:-1] + self.min_words)
        run_on_ends = np.searchsorted(boundaries, boundaries[:-1] + self.enough_words)
        return np.minimum(np.maximum(sentence_count_ends, min_word_ends), run_on_ends)


def _sentence_boundaries(words: WordSpans) -> np.ndarray:
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[words.ends - 2]
    ends_sentence = np.isin(last_byte, _STOPS) | (
        np.isin(last_byte, _CLOSERS) & np.isin(prev_byte, _STOPS)
    )
    is_boundary = np.concatenate([[True], ends_sentence])
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    return np.flatnonzero(is_boundary)


def _word_sums(words: WordSpans, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    prefix_sums = np.cumulative_sum(words.hashes, include_initial=True)
    return (prefix_sums[end] - prefix_sums[first]).astype(np.int32)


def _locate_word_runs(words: WordSpans, first: np.ndarray, end: np.ndarray) -> tuple:
    """Return the row index and byte offsets of each word range, including trailing whitespace."""
    row = np.searchsorted(words.bounds, first, "right") - 1
    word_starts = np.append(words.starts, len(words.data))
    text_ends = np.append(words.text_starts[1:], len(words.data)) - 1
    text_start = words.text_starts[row]
    return (
        row,
        word_starts[first] - text_start,
        np.minimum(word_starts[end], text_ends[row]) - text_start,
    )


def _is_duplicate_in_row(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return pd.DataFrame({"row": row, "hash": hashes}).duplicated().to_numpy()


def _sentence_spans(words: WordSpans, rule: SpanRule) -> tuple:
    """Return the shortest span starting at each sentence and the shortest ending at each.

    Together these cover every longer span, so longer spans don't need to be hashed.
    """
    boundaries = _sentence_boundaries(words)
    n_sentences = len(boundaries) - 1
    forward = rule.shortest_ends(boundaries)
    backward = n_sentences - rule.shortest_ends(boundaries[-1] - boundaries[::-1])[::-1]
    backward_only = np.flatnonzero(
        (backward >= 0) & (forward[backward.clip(0)] != np.arange(1, n_sentences + 1))
    )
    first = np.concatenate([np.arange(n_sentences), backward[backward_only]])
    end = np.concatenate([forward, backward_only + 1])

    text_offsets = np.searchsorted(boundaries, words.bounds)
    row = np.searchsorted(text_offsets, first, "right") - 1
    in_bounds = end <= text_offsets[row + 1]
    first, end = first[in_bounds], end[in_bounds]

    sentence_hashes = row_hashes(words.hashes, boundaries)
    hashes = row_hashes(
        sentence_hashes[concat_ranges(first, end - first)],
        lengths_to_offsets(end - first),
    )
    row, start, stop = _locate_word_runs(words, boundaries[first], boundaries[end])
    sums = _word_sums(words, boundaries[first], boundaries[end])
    return row, start, stop, hashes, sums, _is_duplicate_in_row(row, hashes)


def _seed_regions(words: WordSpans, window_size: int) -> tuple:
    """Return each seed region as a span with its seed's fingerprint, plus a hash of its windows."""
    seed_length = (window_size + 2) // 3
    seeds, seed_hashes = words.grams("1" * seed_length)
    windows, window_hashes = words.grams("1" * window_size)

    # Pack the seed index into the low bits so that the minimum rank also identifies its seed.
    index_mask = np.uint64(2**32 - 1)
    min_ranks = np.zeros(len(words.hashes), np.uint64)
    min_ranks[seeds] = seed_hashes & ~index_mask | np.arange(
        len(seeds), dtype=np.uint64
    )
    width = 1
    while step := min(width, window_size - seed_length + 1 - width):
        min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
        width = width + step
    minimizers = (min_ranks[windows] & index_mask).astype(np.int64)

    offsets = np.append(np.flatnonzero(np.diff(minimizers, prepend=-1)), len(windows))
    seed_idx = minimizers[offsets[:-1]]
    hashes = row_hashes(window_hashes, offsets)
    row, start, stop = _locate_word_runs(
        words, windows[offsets[:-1]], windows[offsets[1:] - 1] + window_size
    )
    sums = _word_sums(words, seeds[seed_idx], seeds[seed_idx] + seed_length)
    return (
        row,
        start,
        stop,
        seed_hashes[seed_idx],
        sums,
        _is_duplicate_in_row(row, hashes),
        hashes,
    )


def _hash_spans(batch: pa.RecordBatch, rule: SpanRule) -> tuple:
    """Hash the sentence spans and seed regions. ``stretch`` is null for sentence spans."""
    words = tokenize_whitespace(batch["text"])
    *regions, hashes = _seed_regions(words, rule.passage_words)
    row, *columns = map(np.concatenate, zip(_sentence_spans(words, rule), regions))
    region_hashes = [
        pa.nulls(len(row) - len(hashes), pa.int64()),
        pa.array(hashes.view(np.int64)),
    ]
    return (
        batch["key"].take(row),
        batch["checksum"].take(row),
        *columns,
        pa.concat_arrays(region_hashes),
    )


def _hash_windows(batch: pa.RecordBatch, window_size: int) -> tuple:
    """Hash every ``window_size``-word window in each text's ``stretches``, which must be sorted."""
    words = tokenize_whitespace(batch["text"])
    regions = batch["stretches"].flatten()
    text_start = np.repeat(
        words.text_starts, batch["stretches"].value_lengths().to_numpy()
    )
    begin, end = (
        np.searchsorted(words.starts, text_start + regions.field(name).to_numpy())
        for name in ("start", "end")
    )
    first = concat_ranges(begin, end - begin - window_size + 1)
    windows, hashes = words.grams("1" * window_size)
    hashes = hashes[np.searchsorted(windows, first)]
    row, start, stop = _locate_word_runs(words, first, first + window_size)
    sums = _word_sums(words, first, first + window_size)
    is_duplicate = _is_duplicate_in_row(row, hashes)
    return (
        batch["key"].take(row),
        batch["checksum"].take(row),
        start,
        stop,
        hashes,
        sums,
        is_duplicate,
    )


def _find_duplicate_keys(
    spans: DataFrame, key_cols: list[str], store: Store
) -> DataFrame:
    """Return duplicated ``key_cols`` values, with the smallest document key as their ``owner``."""
    counts = spans.groupBy(*key_cols).agg(
        F.min("key").alias("owner"), count("*").alias("n")
    )
    return store(counts.where("n > 1").drop("n"))


def _repeated_passages(
    texts: DataFrame, regions: DataFrame, window_size: int, store: Store
) -> DataFrame:
    """Return byte spans covering every previously seen window, given regions that share a seed."""
    region_key = [*_FINGERPRINT_COLS, "stretch"]
    flagged = regions.join(
        _find_duplicate_keys(regions, region_key, store), region_key, "left"
    )
    flagged = store(
        flagged.withColumn("is_later", expr(f"({_IS_DUPLICATE_SQL}) IS TRUE"))
    )
    ambiguous_seeds = store(
        regions.groupBy(*_FINGERPRINT_COLS)
        .agg((F.min("stretch") < F.max("stretch")).alias("differs"))
        .where("differs")
    )
    candidate_regions = store(
        flagged.where("NOT is_later")
        .join(ambiguous_seeds, _FINGERPRINT_COLS)
        .groupBy(*TEXT_KEY)
        .agg(sort_array(collect_set(struct("start", "end"))).alias("stretches"))
    )
    candidate_texts = filter_by_ids(
        texts, candidate_regions.selectExpr("key AS doc_id"), id_col="key"
    )
    candidates = candidate_texts.join(candidate_regions.hint("merge"), TEXT_KEY)
    windows = store(
        map_slices(
            candidates, lambda batch: _hash_windows(batch, window_size), _SPANS_SCHEMA
        )
    )
    duplicates = windows.join(
        _find_duplicate_keys(windows, _FINGERPRINT_COLS, store), _FINGERPRINT_COLS
    ).where(_IS_DUPLICATE_SQL)
    return (
        flagged.where("is_later")
        .select(_LOCATION_COLS)
        .union(duplicates.select(_LOCATION_COLS))
    )


def _repeated_spans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return merged byte spans of all but the first occurrences, omitting texts with none."""
    spans = map_slices(
        spread(texts),
        lambda batch: _hash_spans(batch, rule),
        f"{_SPANS_SCHEMA}, stretch BIGINT",
    )
    with temp_table_store(texts.sparkSession, "sentence-spans") as store:
        shared_spans = store(
            spans.join(
                _find_duplicate_keys(spans, _FINGERPRINT_COLS, store), _FINGERPRINT_COLS
            )
        )
        sentences = (
            shared_spans.where("stretch IS NULL")
            .where(_IS_DUPLICATE_SQL)
            .select(_LOCATION_COLS)
        )
        regions = shared_spans.where("stretch IS NOT NULL").drop("owner")
        passages = _repeated_passages(texts, regions, rule.passage_words, store)
        return stored(
            merge_spans(sentences.union(passages), TEXT_KEY), "repeated-sentences"
        )


def _with_deduplicated_text(
    docs: DataFrame, rule: SpanRule, id_col: str, text_col: str
) -> DataFrame:
    """Return each input ``row`` as a struct, with its duplicate ``spans`` and ``kept`` text."""
    key_cols = text_key(as_long_id(id_col), as_valid_utf8(text_col))
    duplicate_spans = _repeated_spans(
        docs.select(*key_cols, as_valid_utf8(text_col).alias("text")), rule
    )
    text_bytes = make_valid_utf8(col("row")[text_col].cast("string")).cast("binary")
    # Avoid a broadcast join: the spans grow with the corpus and are much larger in memory than
    # on disk.
    return (
        docs.select(*key_cols, struct("*").alias("row"))
        .join(duplicate_spans.hint("merge"), TEXT_KEY, "left")
        .select(
            "row",
            text_bytes.alias("data"),
            coalesce("spans", expr(NO_SPANS)).alias("spans"),
        )
        .withColumn("kept", remove_spans(col("data"), col("spans")).cast("string"))
    )


def remove_repeated_sentences(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate spans and their trailing whitespace, keeping the first occurrence.

    If a long passage starts or ends mid-sentence, the rest of that sentence is kept.

    Returns ``doc_id``, the remaining ``text``, the ``removed`` spans as byte offsets, and the byte
    count ``n_removed`` for every row. Occurrences are ordered by id (nulls last), then by position
    in the text. Rows that share an id are not deduplicated against each other. Null and empty texts
    are returned unchanged, and long texts are never truncated.

    The first occurrence of each span is found with map-side partial aggregation, and adaptive query
    execution handles the join skew from passages shared by many documents.
    """
    texts = docs.select(
        as_long_id(id_col).alias("id"), col(quote_identifier(text_col)).alias("text")
    )
    return _with_deduplicated_text(texts, rule, "id", "text").select(
        col("row.id").alias("doc_id"),
        col("kept").alias("text"),
        col("spans").alias("removed"),
        total_span_length(col("spans")).alias("n_removed"),
    )


def deduplicate_sentences(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate text as in ``remove_repeated_sentences``, preserving all columns of ``docs``.

    Documents whose sentences are all removed are dropped.
    """
    deduplicated = _with_deduplicated_text(docs, rule, id_col, text_col)
    columns = [
        col("kept") if name == text_col else col("row")[name] for name in docs.columns
    ]
    remaining = deduplicated.where((size("spans") == 0) | col("kept").rlike(r"\S"))
    return remaining.select(columns).toDF(*docs.columns)
