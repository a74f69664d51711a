"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random +1/-1 vector. A trigram is encoded by rotating its letter vectors by
position and multiplying them (binding). A text's profile is the sum of its trigram vectors
(bundling), and a language's prototype is the same sum over all its texts. The prediction is the
prototype with the highest cosine similarity. Trigrams are weighted by the square root of their
count, so that repeated phrases and duplicate documents don't dominate a profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from tablewright.functions.expressions import quote_identifier
from tablewright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    texts_to_bytes,
    mix64,
    concat_ranges,
)
from tablewright.llm.frames import (
    arrow_schema,
    as_table,
    select_id_and_text,
    map_slices,
    as_valid_utf8,
)
from tablewright.runtime import spread

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1000

_SPACE = ord(" ")
_LETTER_BITS = 21

# Number of texts and trigrams per block when summing vectors.
_BLOCK_ROWS, _BLOCK_GRAMS = 256, 1024


def _trigram_counts(texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return group id, trigram and count arrays. Runs of non-letters collapse to a single space."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    codepoints = np.frombuffer(
        texts_to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).fill_null(0).to_numpy())
    char_map = np.full(codepoints.max(initial=0) + 1, _SPACE)
    alphabet = [
        cp for cp in np.flatnonzero(np.bincount(codepoints)) if chr(cp).isalpha()
    ]
    char_map[alphabet] = alphabet
    codepoints = char_map[codepoints]

    keep_mask = np.append(codepoints != _SPACE, True)
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets] = True
    keep_idx = np.flatnonzero(keep_mask[:-1])
    codepoints, offsets = codepoints[keep_idx], np.searchsorted(keep_idx, offsets)

    lengths = np.maximum(np.diff(offsets) - 2, 0)
    packed = (
        codepoints[:-2] << 2 * _LETTER_BITS
        | codepoints[1:-1] << _LETTER_BITS
        | codepoints[2:]
    )
    codes, trigrams = pd.factorize(packed[concat_ranges(offsets[:-1], lengths)])
    pairs, counts = np.unique(
        codes * len(texts) + np.repeat(group_ids, lengths), return_counts=True
    )
    return pairs % len(texts), trigrams[pairs // len(texts)], counts


def trigram_bits(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode packed trigrams as bit vectors. A set bit represents -1, so XOR acts as multiplication."""
    word_seeds = np.arange(1, dimensions // 64 + 1, dtype=np.uint64) * GOLDEN_GAMMA
    vectors = np.zeros((len(trigrams), len(word_seeds)), np.uint64)
    for pos in range(3):
        letters = (trigrams >> pos * _LETTER_BITS & (1 << _LETTER_BITS) - 1).astype(
            np.uint64
        )
        vectors ^= np.roll(mix64(mix64(letters)[:, None] + word_seeds), pos, axis=1)
    return np.unpackbits(vectors.view(np.uint8), axis=1)


def _sum_trigram_vectors(
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    n_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Sum the weighted trigram vectors per group. Integer weights make the sum order-independent."""
    weights = np.rint(4 * np.sqrt(counts))
    codes, unique_trigrams = pd.factorize(trigrams)
    negative_sums = np.zeros((n_groups, dimensions))
    for start in range(0, len(unique_trigrams), _BLOCK_GRAMS):
        bits = trigram_bits(unique_trigrams[start : start + _BLOCK_GRAMS], dimensions)
        in_block = np.flatnonzero((codes >= start) & (codes < start + _BLOCK_GRAMS))
        block_weights = np.zeros((n_groups, len(bits)), np.float32)
        block_weights[group_ids[in_block], codes[in_block] - start] = weights[in_block]
        negative_sums += block_weights @ bits.astype(np.float32)
    return np.bincount(group_ids, weights, n_groups)[:, None] - 2 * negative_sums


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted model with one prototype vector per language, in alphabetical order."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def _cosines(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield text-to-prototype cosine similarities per block; NaN for texts without letters."""
        for start in range(0, len(texts), _BLOCK_ROWS):
            block = texts.slice(start, _BLOCK_ROWS)
            counts = _trigram_counts(block, np.arange(len(block)))
            profiles = _sum_trigram_vectors(
                *counts, len(block), self.prototypes.shape[1]
            )
            norms = np.outer(
                np.linalg.norm(profiles, axis=1),
                np.linalg.norm(self.prototypes, axis=1),
            )
            yield profiles @ self.prototypes.T / np.where(norms > 0, norms, np.nan)

    def _classify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        cosines = np.nan_to_num(np.vstack(list(self._cosines(texts))), nan=-np.inf)
        cosines = np.column_stack([cosines, np.full(len(texts), -2.0)])
        labels = pa.array([*self.languages, UNDETERMINED])
        return labels.take(cosines.argmax(axis=1)), cosines.max(axis=1).clip(0, 1)

    def predict(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id, lang_pred, score`` for every row, including duplicates, using its full text.

        The score is the highest cosine similarity, clipped at 0. Ties are broken alphabetically.
        Null texts and texts without letters get ``und`` with score 0, as does every text if the
        model has no languages.
        """
        return map_slices(
            select_id_and_text(docs, id_col, text_col),
            lambda batch: (batch["doc_id"], *self._classify(batch["text"])),
            "doc_id BIGINT, lang_pred STRING, score DOUBLE",
        )

    def keep_recognised(
        self, docs: DataFrame, min_score: float, text_col: str = "text"
    ) -> DataFrame:
        """Keep rows scoring at least ``min_score``, which must be positive. Preserves all columns."""
        rows = spread(
            docs.select(struct("*").alias("row"), as_valid_utf8(text_col).alias("text"))
        )
        recognised = map_slices(
            rows,
            lambda batch: [
                batch["row"].filter(self._classify(batch["text"])[1] >= min_score)
            ],
            rows.select("row").schema,
        )
        return recognised.select("row.*")


def fit_language_profiles(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    dimensions: int = DIMENSIONS,
) -> LanguageProfiles:
    """Fit one prototype per language from all of its rows. Rows with a null language or no letters
    are ignored; duplicate rows count each time.

    Trigram counts are pre-aggregated and shuffled by language and trigram, so a dominant language
    doesn't cause skew. Only the prototypes are collected, for at most ``MAX_LANGUAGES`` languages.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 192.")

    def count_trigrams(batch: pa.RecordBatch) -> tuple:
        languages = batch["lang"].dictionary_encode()
        lang_idx, trigrams, counts = _trigram_counts(
            batch["text"], languages.indices.to_numpy()
        )
        return languages.dictionary.take(lang_idx), trigrams, counts

    sums_ddl = "lang STRING, dimension INT, total DOUBLE"
    sums_schema = arrow_schema(sums_ddl)

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            columns = (
                column.to_numpy()
                for column in (languages.indices, batch["gram"], batch["n"])
            )
            totals = _sum_trigram_vectors(
                *columns, len(languages.dictionary), dimensions
            )
            lang_idx, dim_idx = np.indices(totals.shape).reshape(2, -1)
            labels = languages.dictionary.take(lang_idx)
            yield from as_table(
                (labels, dim_idx, totals.ravel()), sums_schema
            ).to_batches()

    labelled = docs.select(
        col(quote_identifier(lang_col)).cast("string").alias("lang"),
        as_valid_utf8(text_col).alias("text"),
    ).where("lang IS NOT NULL")
    prototype_rows = (
        map_slices(
            spread(labelled), count_trigrams, "lang STRING, gram BIGINT, n BIGINT"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(sum_vectors, sums_ddl)
        .groupBy("lang", "dimension")
        .agg(F.sum("total").alias("total"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "total"))).total.alias(
                "prototype"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {lang_col!r} holds more than {MAX_LANGUAGES} languages."
        )
    prototypes = np.array([row.prototype for row in prototype_rows]).reshape(
        len(prototype_rows), dimensions
    )
    return LanguageProfiles(tuple(row.lang for row in prototype_rows), prototypes)
