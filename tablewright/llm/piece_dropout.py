"""SentencePiece BPE with seeded merge dropout (Provilkov, Emelianenko and Voita, 2020).

Candidate merges of adjacent symbols are processed by rank, then from left to right. A merge is
skipped if a hash of the seed, document id, offset and merge falls below the dropout rate. There is
no RNG state, so the output is deterministic across retries and repartitioning. A different seed
gives a different segmentation, and a rate of 0 gives the model's standard one.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64
from pyspark.sql.types import BinaryType, StructType
from sentencepiece import SentencePieceProcessor

from tablewright.functions.expressions import quote_identifier
from tablewright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    texts_to_bytes,
    mix64,
    positions_in_row,
    concat_ranges,
)
from tablewright.llm.frames import select_id_and_text, map_slices
from tablewright.llm.vocabularies import resolve_vocabulary_path

DEFAULT_MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1

SPACE_MARK = "▁"

# Segments up to this length are merged in vectorised steps; each longer one uses its own heap.
SHORT_SEGMENT = 48

_NO_MERGE = np.iinfo(np.int64).max
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a BPE model. Arrays paired with an index end in a "not found" sentinel."""

    surfaces: pa.Array
    byte_ids: np.ndarray
    characters: pd.Index
    character_ids: np.ndarray
    joinable: pd.Index
    pairs: pd.Index
    merged_ids: np.ndarray
    ranks: np.ndarray

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, removing the leading space added during encoding."""
        ids = (
            id_lists.flatten().cast(pa.int32()).fill_null(-1).to_numpy().view(np.uint32)
        )
        data, piece_offsets = texts_to_bytes(
            self.surfaces.take(np.minimum(ids, len(self.surfaces) - 1))
        )
        bounds = piece_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = [
            data[start:end].tobytes().removeprefix(b" ")
            for start, end in pairwise(bounds)
        ]
        return pa.array(
            texts, pa.binary(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece BPE model, which must use byte fallback and no text normalisation."""
    processor = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(path, DEFAULT_MODEL))
    )
    vocab_size = processor.get_piece_size()
    surfaces = [b""] * vocab_size
    ids = {}
    byte_ids = {}
    for index, piece in enumerate(map(processor.id_to_piece, range(vocab_size))):
        if processor.is_byte(index):
            surfaces[index] = bytes.fromhex(piece[3:5])
            byte_ids[surfaces[index][0]] = index
        elif not (
            processor.is_control(index)
            or processor.is_unknown(index)
            or processor.is_unused(index)
        ):
            text = piece.replace(SPACE_MARK, " ")
            surfaces[index], ids[text] = text.encode(), index
    if len(byte_ids) < 256:
        raise ValueError("Lossless encoding needs a model with byte fallback.")

    merges = {
        ids[text[:split]] << _POSITION_BITS | ids[text[split:]]: index
        for text, index in ids.items()
        for split in range(1, len(text))
        if text[:split] in ids and text[split:] in ids
    }
    characters = {ord(text): index for text, index in ids.items() if len(text) == 1}
    joinable = {
        ord(a) << _POSITION_BITS | ord(b)
        for text in ids
        for a, b in zip(text, text[1:])
    }
    scores = np.array([processor.get_score(index) for index in range(vocab_size)])
    return PieceModel(
        pa.array([*surfaces, b""], pa.binary()),
        np.array([byte_ids[byte] for byte in range(256)]),
        pd.Index(list(characters)),
        np.array([*characters.values(), -1]),
        pd.Index(sorted(joinable)),
        pd.Index(list(merges)),
        np.array([*merges.values(), -1]),
        np.unique(-scores, return_inverse=True)[1],
    )


def is_merge_dropped(
    keys: np.ndarray,
    offsets: np.ndarray,
    left_ids: np.ndarray,
    merged_ids: np.ndarray,
    dropout: float,
) -> np.ndarray:
    """Return a mask of the merges to drop, given their document keys and character offsets."""
    hashes = mix64(
        mix64(keys + offsets.view(np.uint64) * GOLDEN_GAMMA)
        + (left_ids << 32 | merged_ids).view(np.uint64)
    )
    return hashes >> np.uint64(11) < np.uint64(dropout * 2**53)


class _MergeState:
    """Linked list of the symbols in a batch of texts, with the pending merge per adjacent pair."""

    def __init__(
        self, model: PieceModel, texts: pa.Array, keys: np.ndarray, dropout: float
    ) -> None:
        self.model, self.dropout = model, dropout
        self.data = texts_to_bytes(texts)[0]
        self.bounds = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        self.keys, self.offsets = np.repeat(
            keys, np.diff(self.bounds)
        ), positions_in_row(self.bounds)
        codepoints = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        codepoints = codepoints.astype(np.int64)
        self.symbols = np.append(
            model.character_ids[model.characters.get_indexer(codepoints)], -1
        )

        # A merge cannot cross a character bigram that appears in no piece, so splitting at those
        # bigrams gives segments that can be merged independently.
        self.opens = np.ones(len(codepoints) + 1, bool)
        self.opens[1:-1] = (
            model.joinable.get_indexer(
                codepoints[:-1] << _POSITION_BITS | codepoints[1:]
            )
            < 0
        )
        self.opens[self.bounds] = True
        self.following = np.arange(1, len(codepoints) + 2)
        self.preceding = self.following - 2
        self.merged = np.empty(len(codepoints), np.int64)
        self.pending = np.full(len(codepoints), _NO_MERGE)
        self._propose(np.flatnonzero(~self.opens[1:]))

    def _propose(self, left: np.ndarray) -> None:
        right = self.following[left]
        pairs = self.symbols[left] << _POSITION_BITS | self.symbols[right]
        self.merged[left] = merged_ids = self.model.merged_ids[
            self.model.pairs.get_indexer(pairs)
        ]
        entries = self.model.ranks[merged_ids] << _POSITION_BITS | left
        self.pending[left] = np.where(
            (merged_ids < 0) | self.opens[right], _NO_MERGE, entries
        )

    def _take(self, left: np.ndarray) -> np.ndarray:
        """Apply or drop these merges (at most one per segment) and return the updated positions."""
        self.pending[left] = _NO_MERGE
        merge = (
            self.keys[left],
            self.offsets[left],
            self.symbols[left],
            self.merged[left],
        )
        left = left[~is_merge_dropped(*merge, self.dropout)]
        right = self.following[left]
        self.symbols[left], self.pending[right] = self.merged[left], _NO_MERGE
        self.following[left] = successors = self.following[right]
        self.following[right], self.preceding[successors] = 0, left
        changed = np.concatenate([left, self.preceding[left[~self.opens[left]]]])
        self._propose(changed)
        return changed

    def _work_off_long(self, start: int, end: int) -> None:
        heap = sorted(self.pending[start:end].tolist())
        while (entry := heapq.heappop(heap)) != _NO_MERGE:
            if self.pending[entry & _POSITION_MASK] == entry:
                for new_entry in self.pending[
                    self._take(np.array([entry & _POSITION_MASK]))
                ].tolist():
                    heapq.heappush(heap, new_entry)

    def work_off(self) -> None:
        segment_bounds = np.flatnonzero(self.opens)
        for segment in np.flatnonzero(np.diff(segment_bounds) > SHORT_SEGMENT):
            self._work_off_long(segment_bounds[segment], segment_bounds[segment + 1])
        starts = segment_bounds[:-1]
        while len(starts):
            best_merges = np.minimum.reduceat(self.pending, starts)
            active = np.flatnonzero(best_merges != _NO_MERGE)
            starts = starts[active]
            self._take(best_merges[active] & _POSITION_MASK)

    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and per-text bounds, using byte fallback for unknown characters."""
        live_positions = np.flatnonzero(self.following[:-1])
        ids = self.symbols[live_positions]
        bounds = np.searchsorted(live_positions, self.bounds)
        if (ids >= 0).all():
            return ids, bounds
        byte_starts = np.append(
            np.flatnonzero(self.data & 0xC0 != 0x80), len(self.data)
        )
        counts = np.where(ids < 0, np.diff(byte_starts)[live_positions], 1)
        fallback_ids = self.model.byte_ids[
            self.data[concat_ranges(byte_starts[live_positions], counts)]
        ]
        ids = np.repeat(ids, counts)
        return np.where(ids < 0, fallback_ids, ids), lengths_to_offsets(counts)[bounds]


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = DROPOUT,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Return ``doc_id, piece_ids`` for every row. If ``verify`` is set, decode the ids in the same
    pass and add a ``lossless`` column with the result of the round-trip check.

    Null text gives null ids and empty text gives an empty array. Rows with the same id (including
    null) and text are encoded identically. A literal ``SPACE_MARK`` is encoded as bytes so that it
    doesn't decode to a space. Texts and words are never truncated. No shuffle is required.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1.")

    def encode_batch(rows: pa.RecordBatch) -> tuple:
        texts = rows["text"].cast(pa.string()).fill_null("")
        texts = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        state = _MergeState(
            model, texts, rows["key"].to_numpy().view(np.uint64), dropout
        )
        state.work_off()
        ids, bounds = state.pieces()
        id_lists = pa.ListArray.from_arrays(
            bounds.astype(np.int32), ids, mask=rows["text"].is_null()
        )
        if not verify:
            return rows["doc_id"], id_lists
        is_lossless = pc.equal(model.spell(id_lists), rows["text"].cast(pa.binary()))
        return rows["doc_id"], id_lists, is_lossless.fill_null(True)

    keyed_docs = select_id_and_text(docs, id_col, text_col).withColumn(
        "key", xxhash64(lit(seed), "doc_id")
    )
    schema = "doc_id BIGINT, piece_ids ARRAY<INT>"
    return map_slices(
        keyed_docs, encode_batch, f"{schema}, lossless BOOLEAN" if verify else schema
    )


def decode_pieces(
    encoded: DataFrame,
    model: PieceModel,
    ids_col: str = "piece_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode the piece ids into ``text_col``, replacing any existing column with that name.

    A null array decodes to null. Control pieces and null or unknown ids are skipped, and invalid
    UTF-8 sequences become the Unicode replacement character.
    """

    def decode_batch(rows: pa.RecordBatch) -> tuple:
        return *rows.columns, model.spell(rows["ids"])

    other_cols = [name for name in encoded.columns if name not in (ids_col, text_col)]
    rows = encoded.select(
        *(
            col(quote_identifier(name)).alias(f"other_{i}")
            for i, name in enumerate(other_cols)
        ),
        col(quote_identifier(ids_col)).cast("array<int>").alias("ids"),
    )
    decoded = map_slices(
        rows,
        decode_batch,
        StructType([*rows.schema]).add("data", BinaryType()),
        by="ids",
    )
    text = make_valid_utf8(col("data").cast("string"))
    return decoded.withColumn("data", text).toDF(*other_cols, ids_col, text_col)
