"""Exact substring deduplication (Lee et al., 2022) using prefix-free parsing.

Equal substrings are adjacent in the corpus suffix array and share their first trigger. The array is
therefore built in independent partitions by trigger, and only where duplicates are possible:

1. Parse the texts. A phrase's *excerpt* is the parse suffix starting at that phrase, truncated at
   the end of the last substring that starts in the phrase. Only fingerprints are shuffled at first.
2. Drop triggers that occur only once, as they can't be part of a duplicate. An excerpt that occurs
   more than once is a duplicate in full, and only one copy is passed on, however many documents
   share it.
3. Group the distinct excerpts of each shared trigger into a bucket. Within it, combine the suffix
   arrays of their dictionary and parse into corpus suffix order, and compare adjacent entries byte
   by byte.
4. Split triggers with too many excerpts across several buckets, then compare distinct substrings
   across those buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    nullif,
    pmod,
    struct,
    xxhash64,
)

from tablewright.functions.expressions import quote_identifier
from tablewright.llm.arrays import as_list_array, texts_to_bytes, span_hashes
from tablewright.llm.frames import (
    arrow_schema,
    as_table,
    as_long_id,
    map_slices,
    stored,
    temp_table_store,
)
from tablewright.llm.prefix_free import parse, strings_at, suffix_array, trigger_width
from tablewright.llm.spans import (
    NO_SPANS,
    NULL_ID_KEY,
    TEXT_KEY,
    merge_spans,
    text_key,
    remove_spans,
)
from tablewright.runtime import spread, union_all

MIN_LENGTH = 200

# Target number of substring bytes to compare per bucket. Each excerpt contributes about
# ``min_length / 4`` substrings.
BUCKET_BYTES = 8 << 20

_SPAN_COLS = [*TEXT_KEY, "start", "end"]


def _extract_excerpts(batch: pa.RecordBatch, min_length: int) -> tuple:
    data, offsets = texts_to_bytes(batch["data"])
    phrases = parse(data, offsets, min_length)
    counts = phrases.long_suffixes(offsets, min_length)
    row, starts, trigger_ends, counts = (
        values[counts > 0] for values in (*phrases, counts)
    )
    ends = starts + counts + min_length - 1
    return (
        batch["key"].take(row),
        batch["checksum"].take(row),
        starts - offsets[row],
        ends - offsets[row],
        span_hashes(data, trigger_ends - trigger_width(min_length), trigger_ends),
        span_hashes(data, starts, ends),
    )


def _compare_neighbours(bucket: pa.Table, min_length: int) -> tuple:
    """Return the span covered by each excerpt's duplicate substrings, which may be empty.

    For triggers split across buckets, also return one start offset and hash per distinct substring.
    """
    data, offsets = texts_to_bytes(bucket["data"].combine_chunks())
    suffix_order = suffix_array(data, offsets, min_length)
    substrings = (
        strings_at(data, suffix_order, min_length).view(f"V{min_length}").ravel()
    )
    equals_prev = np.concatenate([[False], substrings[1:] == substrings[:-1], [False]])

    duplicate_starts = np.sort(suffix_order[equals_prev[:-1] | equals_prev[1:]])
    row_offsets = np.searchsorted(duplicate_starts, offsets)
    matched_rows = np.flatnonzero(np.diff(row_offsets))
    shift = bucket["start"].to_numpy() - offsets[:-1]
    starts, ends = np.zeros((2, len(bucket)), np.int64)
    starts[matched_rows] = (
        duplicate_starts[row_offsets[matched_rows]] + shift[matched_rows]
    )
    ends[matched_rows] = (
        duplicate_starts[row_offsets[matched_rows + 1] - 1]
        + shift[matched_rows]
        + min_length
    )

    distinct_starts = np.sort(suffix_order[~equals_prev[:-1]])
    distinct_starts = distinct_starts[
        np.repeat(bucket["is_split"].to_numpy(), np.diff(offsets))[distinct_starts]
    ]
    row_offsets = np.searchsorted(distinct_starts, offsets)
    return (
        *(bucket[name] for name in ("key", "checksum", "trigger")),
        starts,
        ends,
        as_list_array(
            distinct_starts + np.repeat(shift, np.diff(row_offsets)), row_offsets
        ),
        as_list_array(
            span_hashes(data, distinct_starts, distinct_starts + min_length),
            row_offsets,
        ),
    )


def _plan_buckets(
    texts: DataFrame, min_length: int, rows_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate excerpts, and the distinct excerpts assigned to buckets."""
    excerpts = map_slices(
        spread(texts.select(*TEXT_KEY, "data")),
        lambda batch: _extract_excerpts(batch, min_length),
        "key BIGINT, checksum INT, start INT, end INT, trigger BIGINT, excerpt BIGINT",
        by="data",
    )
    with temp_table_store(texts.sparkSession, "prefix-free-parse") as store:
        shared_triggers = store(
            excerpts.groupBy("trigger").count().filter("count > 1").select("trigger")
        )
        candidates = store(excerpts.join(shared_triggers, "trigger", "left_semi"))
        distinct_excerpts = store(
            candidates.groupBy("trigger", "excerpt")
            .agg(count("*").alias("n"), F.min(struct(*_SPAN_COLS)).alias("first"))
            .select("trigger", "excerpt", "n", "first.*")
        )
        duplicates = candidates.join(
            distinct_excerpts.filter("n = 1"), _SPAN_COLS, "left_anti"
        ).select(*_SPAN_COLS)
        unresolved_triggers = store(
            distinct_excerpts.groupBy("trigger")
            .agg(count("*").alias("excerpts"), F.min("n").alias("rarest"))
            .filter("rarest = 1")
        )
        n_buckets = (
            unresolved_triggers.agg(F.sum("excerpts")).first()[0] or 0
        ) // rows_per_bucket + 1
        n_salts = ceil(col("excerpts") / rows_per_bucket)
        bucketed = distinct_excerpts.join(unresolved_triggers, "trigger").select(
            *_SPAN_COLS,
            "trigger",
            (n_salts > 1).alias("is_split"),
            pmod(xxhash64("trigger", pmod("excerpt", n_salts)), lit(n_buckets)).alias(
                "bucket"
            ),
        )
        return stored(duplicates, "copied-excerpts"), stored(
            bucketed, "distinct-excerpts"
        )


def remove_repeated_strings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the merged ``removed`` spans and the ``kept`` bytes for every
    row. ``kept`` is binary because a span may split a multi-byte character. All occurrences are
    removed, including the first; they may overlap or be in the same text, but never cross texts.
    Null text is treated as empty. Ids don't affect matching and may be null, so duplicate rows
    match each other like any other copies. Whole excerpts are compared by 128-bit fingerprint.
    """
    if not 16 <= min_length <= 10_000:
        raise ValueError("min_length must lie between 16 and 10,000 bytes.")
    text_bytes = coalesce(
        col(quote_identifier(text_col)).cast("string").cast("binary"), lit(b"")
    )
    texts = docs.select(
        *text_key(as_long_id(id_col), text_bytes), text_bytes.alias("data")
    )
    duplicates, bucketed = _plan_buckets(
        texts, min_length, max(4 * bucket_bytes // min_length**2, 1)
    )

    schema = """key BIGINT, checksum INT, trigger BIGINT, start INT, end INT,
        starts ARRAY<INT>, strings ARRAY<BIGINT>"""
    pa_schema = arrow_schema(schema)
    bucket_results = (
        bucketed.join(texts, TEXT_KEY)
        .withColumn("data", expr("substring(data, start + 1, end - start)"))
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: as_table(_compare_neighbours(bucket, min_length), pa_schema),
            schema,
        )
    )
    # Spans matched within a bucket have a null ``string``, and each gets its own window partition.
    # A substring has at most one row from each of its trigger's buckets.
    candidate_spans = bucket_results.selectExpr(
        *TEXT_KEY,
        "trigger",
        f"""inline(array_append(
            zip_with(starts, strings, (at, string) ->
                named_struct('start', at, 'end', at + {min_length}, 'string', string)),
            named_struct('start', start, 'end', end, 'string', CAST(NULL AS BIGINT))))""",
    ).filter("end > start")
    substring_window = Window.partitionBy(
        "trigger", coalesce("string", xxhash64(*_SPAN_COLS))
    )
    confirmed_spans = (
        candidate_spans.withColumn("buckets", count("*").over(substring_window))
        .filter("string IS NULL OR buckets > 1")
        .select(*_SPAN_COLS)
    )
    # Keep both joins with the texts in one plan so that Spark shuffles the texts only once.
    return (
        texts.join(
            merge_spans(union_all([duplicates, confirmed_spans]), TEXT_KEY),
            TEXT_KEY,
            "left",
        )
        .withColumn("removed", coalesce("spans", expr(NO_SPANS)))
        .select(
            nullif("key", lit(NULL_ID_KEY)).alias("doc_id"),
            length("data").cast("long").alias("n_bytes"),
            "removed",
            remove_spans(col("data"), col("removed")).alias("kept"),
        )
    )
