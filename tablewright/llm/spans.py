"""Utilities for merging half-open document spans and removing them from text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

# Offsets are keyed by id and text checksum so that they are never applied to a different text.
TEXT_KEY = ["key", "checksum"]
NULL_ID_KEY = 2**63 - 1

NO_SPANS = "CAST(array() AS ARRAY<STRUCT<start: INT, end: INT>>)"


def text_key(doc_id: Column, text: Column) -> list[Column]:
    """Build the non-null ``TEXT_KEY`` columns. A null id maps to the largest key."""
    return [
        coalesce(doc_id, lit(NULL_ID_KEY)).alias("key"),
        F.hash(text).alias("checksum"),
    ]


def merge_spans(spans: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` intervals into one ``spans`` array per key.

    Each key identifies one document, so its row count is bounded by the document's length.
    """
    window = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span_start = when(col("start") <= col("reached"), None).otherwise(
        struct("start", "reached")
    )
    starts_by_key = (
        spans.withColumn("reached", prev_max_end)
        .groupBy(*key_cols)
        .agg(
            sort_array(collect_list(span_start)).alias("opens"),
            F.max("end").alias("last"),
        )
    )
    # Each merged span ends at the maximum end seen before the next one starts.
    return starts_by_key.selectExpr(
        *key_cols,
        """transform(opens, (run, i) -> named_struct(
            'start', run.start, 'end', coalesce(get(opens, i + 1).reached, last))) AS spans""",
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of merged spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by the merged ``spans`` from the binary column ``data``."""

    def extract_gap(index: Column) -> Column:
        start = coalesce(get(spans, index - 1).end, lit(0))
        end = coalesce(get(spans, index).start, length(data))
        return substring(data, start + 1, end - start).cast("string")

    gaps = transform(sequence(lit(0), size(spans)), extract_gap)
    return when(size(spans) > 0, array_join(gaps, "").cast("binary")).otherwise(data)
