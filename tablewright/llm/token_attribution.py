"""Count tokens by field or section from a single encoding of the whole document.

Tokens can cross part boundaries, so encoding each part separately would not match what a model
sees. Instead, each document is encoded once, the tokens' character spans are joined with the parts'
intervals, and a rule assigns each boundary-crossing token to one part. The per-part counts
therefore sum to the document total.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    split,
    struct,
    transform,
    when,
)

from tablewright.llm.arrays import (
    lengths_to_offsets,
    positions_in_row,
    concat_ranges,
    row_indices,
)
from tablewright.llm.frames import as_long_id, map_slices, as_valid_utf8
from tablewright.llm.vocabularies import resolve_vocabulary_path
from tablewright.runtime import spread

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used by the published byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Assign a boundary-crossing token to the part containing its first character, its last character,
# or the largest share of its characters.
RULES = ("first", "last", "majority")

LINES = r"(?<=\n)(?=[^\n])"
SENTENCES = r"(?<=[.!?]\s|\n)(?=\S)"


class OffsetEncoder:
    """A byte-level BPE encoder that reports each token's character offsets."""

    def __init__(self, path: str | None = None, pattern: str = SPLIT_PATTERN) -> None:
        lines = resolve_vocabulary_path(path, DEFAULT_RANKS).read_bytes().splitlines()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self._encoding = tiktoken.Encoding(
            "offsets", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._characters_begun, self._continues = np.zeros(
            (2, max(ranks.values()) + 1), np.int64
        )
        for token, rank in ranks.items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self._characters_begun[rank] = is_continuation.count(False)
            self._continues[rank] = any(is_continuation[:1])

    def spans(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets in the concatenated texts."""
        encode = self._encoding.encode_to_numpy
        token_ids = np.concatenate(
            [encode(text, disallowed_special=()) for text in texts], dtype=int
        )
        offsets = lengths_to_offsets(self._characters_begun[token_ids])
        return offsets[:-1] - self._continues[token_ids], offsets[1:]


def fields(columns: Sequence[str], separator: str = "\n") -> Column:
    """Build the parts of a document formed by concatenating ``columns``. Each separator belongs to
    the preceding field. Null fields are treated as empty and get no separator."""
    texts = [as_valid_utf8(name) for name in columns]
    parts = [
        struct(
            lit(name).alias("name"),
            when(coalesce(*texts[index + 1 :], lit(None)).isNull(), texts[index])
            .otherwise(concat(texts[index], lit(separator)))
            .alias("text"),
        )
        for index, name in enumerate(columns)
    ]
    return array(*parts)


def sections(text_col: str = "text", boundary: str = LINES) -> Column:
    """Split a text into unnamed parts at each match of the zero-width pattern ``boundary``."""
    return transform(
        split(coalesce(as_valid_utf8(text_col), lit("")), boundary),
        lambda text: struct(lit(None).cast("string").alias("name"), text.alias("text")),
    )


def _allocate(
    starts: np.ndarray, ends: np.ndarray, part_offsets: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Join token spans with part intervals and count each part's assigned and crossing tokens."""
    n_parts = len(part_offsets) - 1
    # Both sides are sorted, so this is a merge join.
    first_part = row_indices(np.searchsorted(starts, part_offsets))
    last_part = row_indices(np.searchsorted(ends, part_offsets, "right"))
    crossing = np.flatnonzero(first_part != last_part)
    parts_spanned = last_part[crossing] - first_part[crossing] + 1
    token = np.repeat(crossing, parts_spanned)
    part = concat_ranges(first_part[crossing], parts_spanned)
    overlap = np.minimum(ends[token], part_offsets[part + 1]) - np.maximum(
        starts[token], part_offsets[part]
    )

    assignments = last_part if rule == "last" else first_part
    if rule == "majority":
        assignments[crossing] = part[
            np.lexsort((part, -overlap, token))[lengths_to_offsets(parts_spanned)[:-1]]
        ]
    return np.bincount(assignments, minlength=n_parts), np.bincount(
        part[overlap > 0], minlength=n_parts
    )


def attribute_tokens(
    docs: DataFrame,
    parts: Column,
    encoder: OffsetEncoder,
    rule: str = "majority",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per part: ``doc_id, part_no, name``, the ``start, end`` character offsets,
    ``n_tokens``, ``n_crossing`` (tokens shared with another part) and ``doc_tokens``.

    ``parts`` is an array of ``name, text`` structs whose texts concatenate to the document, as
    returned by ``fields`` and ``sections``. With ``majority``, ties go to the earlier part. Null or
    empty parts have no tokens, and documents without parts produce no rows. Ids may be null or
    duplicated. Special token strings are treated as ordinary text. Texts are encoded in full, and
    no shuffle is needed.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}.")

    def attribute_batch(batch: pa.RecordBatch) -> tuple:
        doc_offsets = lengths_to_offsets(
            pc.list_value_length(batch["lengths"]).fill_null(0).to_numpy()
        )
        row = row_indices(doc_offsets)
        part_offsets = lengths_to_offsets(
            batch["lengths"].flatten().fill_null(0).to_numpy()
        )
        spans = encoder.spans(batch["text"].fill_null("").to_pylist())
        n_tokens, n_crossing = _allocate(*spans, part_offsets, rule)
        return (
            batch["doc_id"].take(row),
            positions_in_row(doc_offsets),
            batch["names"].flatten(),
            part_offsets[:-1] - part_offsets[doc_offsets[row]],
            part_offsets[1:] - part_offsets[doc_offsets[row]],
            n_tokens,
            n_crossing,
            np.diff(lengths_to_offsets(n_tokens)[doc_offsets])[row],
        )

    concatenated = spread(
        docs.select(as_long_id(id_col).alias("doc_id"), parts.alias("parts"))
    ).select(
        "doc_id",
        array_join("parts.text", "").alias("text"),
        col("parts.name").alias("names"),
        transform("parts.text", lambda text: length(text)).alias("lengths"),
    )
    return map_slices(
        concatenated,
        attribute_batch,
        """doc_id BIGINT, part_no INT, name STRING, start INT, end INT,
        n_tokens BIGINT, n_crossing BIGINT, doc_tokens BIGINT""",
    )
