"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes only the words selected by a mask, so a substituted word changes only some seeds.
Documents and benchmark items are joined on seed, and each hit is verified against the surrounding
words. Words are case-insensitive alphanumeric tokens, so punctuation and formatting are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, collect_list, expr, sort_array

from tablewright.llm.arrays import tokenize_alphanumeric
from tablewright.llm.frames import (
    select_id_and_text,
    as_long_id,
    map_slices,
    filter_by_ids,
    stored,
    temp_table_store,
)
from tablewright.llm.spans import total_span_length, merge_spans

# Maximum Bloom filter size in 64-bit words. Each benchmark seed sets two bits. Saturating the
# filter only lets more false positives through to the join.
MAX_FILTER_WORDS = 1 << 22


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    The ``masks`` must detect every such overlap, which is validated on construction. Items shorter
    than the window must match exactly and in full. Items shorter than ``min_words`` are ignored,
    because they could match by chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1011111", "1110001101")
    min_words: int = 8

    def __post_init__(self) -> None:
        if not min(map(len, self.masks)) <= self.min_words <= self.window <= 31:
            raise ValueError(
                "min_words must hold a mask and fit the window, of at most 31 words."
            )
        placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}."
                )


def _extract_seeds(
    texts: DataFrame, rule: OverlapRule, seed_filter: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return the seeds that pass ``seed_filter``, with the context words for any enclosing window."""

    def extract_batch_seeds(batch: pa.RecordBatch) -> tuple:
        words = tokenize_alphanumeric(batch["text"])
        starts, hashes = map(np.concatenate, zip(*map(words.grams, rule.masks)))
        selected = np.flatnonzero(seed_filter(hashes))
        starts = starts[selected]
        hashes = hashes[selected]
        row_idx = np.searchsorted(words.bounds, starts, "right") - 1
        context_idx = starts[:, None] + np.arange(1 - rule.window, rule.window)
        return (
            batch["doc_id"].take(row_idx),
            hashes,
            starts - words.bounds[row_idx],
            words.bounds[row_idx + 1] - starts,
            words.hashes.astype(np.int32).take(context_idx, mode="clip"),
        )

    schema = "id BIGINT, seed BIGINT, before INT, ahead INT, context ARRAY<INT>"
    return map_slices(texts, extract_batch_seeds, schema)


def _build_seed_bloom_filter(
    item_seeds: DataFrame,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a blocked Bloom filter so that only document seeds that might match are shuffled."""
    size = min(1 << (8 * item_seeds.count()).bit_length(), MAX_FILTER_WORDS)
    bits_sql = (
        "shiftleft(1L, int(seed >> 32 & 63)) | shiftleft(1L, int(seed >> 40 & 63))"
    )
    nonzero_words = (
        item_seeds.groupBy(expr(f"seed & {size - 1}").alias("word"))
        .agg(bit_or(expr(bits_sql)).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(size, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        seeds = hashes.view(np.int64)
        words = bitset[seeds & size - 1]
        return words >> (seeds >> 32 & 63) & words >> (seeds >> 40 & 63) & 1

    return might_contain


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep the hits inside a valid overlap, and return the document word span each one covers."""
    radius = rule.window - 1
    match_mask_sql = " + ".join(
        f"if(doc.context[{pos}] = item.context[{pos}], {1 << pos}L, 0L)"
        for pos in range(2 * radius + 1)
    )
    aligned = hits.selectExpr(
        "doc.id AS doc_id",
        "item.id AS item_id",
        "doc.before",
        f"{match_mask_sql} AS agreeing",
        f"-least(doc.before, item.before, {radius}) AS earliest",
        "least(doc.ahead, item.ahead) AS ahead",
        f"least(item.before + item.ahead, {rule.window}) AS width",
    )
    shifts_sql = f"""filter(sequence(earliest, 0), shift -> shift + width <= ahead
        AND bit_count(shiftright(agreeing, shift + {radius}) & (shiftleft(1L, width) - 1))
            >= if(width = {rule.window}, width - {rule.substitutions}, width))"""
    return (
        aligned.withColumn("shifts", expr(shifts_sql))
        .filter("size(shifts) > 0")
        .selectExpr(
            "doc_id",
            "item_id",
            "before + array_min(shifts) AS start",
            "before + array_max(shifts) + width AS end",
        )
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, item_id, spans, n_words`` for each overlapping document and benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns and may be of any size. Spans are zero-based
    word offsets into the document. Items with identical text are reported under their smallest id.
    Null and empty texts never match, duplicate rows count once, and documents with a null id are
    skipped.
    """
    items = (
        select_id_and_text(benchmark, "item_id", "text")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    texts = select_id_and_text(docs, id_col, text_col).filter("doc_id IS NOT NULL")
    with temp_table_store(docs.sparkSession, "benchmark-seeds") as store:
        all_seeds = _extract_seeds(
            items, rule, lambda hashes: np.ones(len(hashes), bool)
        )
        item_seeds = store(all_seeds.filter(f"before + ahead >= {rule.min_words}"))
        doc_seeds = _extract_seeds(texts, rule, _build_seed_bloom_filter(item_seeds))
        hits = doc_seeds.alias("doc").join(item_seeds.alias("item"), "seed")
        overlaps = merge_spans(_verify_hits(hits, rule), ["doc_id", "item_id"])
        return stored(
            overlaps.withColumn("n_words", total_span_length(col("spans"))),
            "benchmark-overlaps",
        )


def flag_contaminated(
    docs: DataFrame, overlaps: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return ``doc_id, contaminated, item_ids`` and the maximum ``overlap_words`` for every row."""
    overlaps_by_doc = overlaps.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("n_words").alias("longest"),
    )
    return (
        docs.select(as_long_id(id_col).alias("doc_id"))
        .join(overlaps_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "longest IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(longest, 0) AS overlap_words",
        )
    )


def drop_contaminated(
    docs: DataFrame, overlaps: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Drop rows with a benchmark overlap or a null id, preserving all columns."""
    return filter_by_ids(
        docs.filter(as_long_id(id_col).isNotNull()), overlaps, "left_anti", id_col
    )
