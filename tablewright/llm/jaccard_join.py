"""Exact Jaccard similarity join of shingle sets using vertical partitioning (Rong et al., 2017).

The global shingle order is partitioned into fragments, which splits each set into segments. Overlap
is counted per fragment and summed per pair, so no joined row holds a whole set. A link is a pair
whose similarity meets the threshold.

Only candidate pairs are verified. They must pass the prefix and positional filters (Xiao et al.,
2008) and the parity bitmap filter (Sandes et al., 2020), none of which has false negatives. When
finding components, a near-duplicate cluster isn't expanded into all of its pairs: members are first
compared with a hub, and then only across different components. Counting each document's links also
requires verifying the pairs within each component.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tablewright.functions.expressions import quote_identifier
from tablewright.llm.arrays import (
    as_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
)
from tablewright.llm.components import connected_components
from tablewright.llm.frames import (
    Store,
    select_id_and_text,
    map_slices,
    filter_by_ids,
    stored,
    temp_table_store,
)
from tablewright.llm.shingles import (
    HASH_BITS,
    LENGTH_TIERS,
    ShingleOrder,
    fingerprints,
    summarise_sets,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Consecutive tiers of the shingle order per fragment. All common shingles go in the last fragment.
FRAGMENT_TIERS = 4
FRAGMENTS = LENGTH_TIERS // FRAGMENT_TIERS + 1

# Size, in 64-bit words, of the bitmap attached to each set's postings. Each set also has a long
# bitmap with one or two bits per two shingles, which stays selective for long texts.
BITMAP_WORDS = 16

# Extend each prefix by EXTRA_SHINGLES, plus one per EXTRA_ONE_IN shingles in the set. Linked sets
# must then share that many more prefix shingles (Wang, Li and Feng, 2012), pruning chance matches.
EXTRA_SHINGLES, EXTRA_ONE_IN = 3, 100

# Repeat hub pairing while a posting list has more than this many sets outside its main component.
OUTSIDE_COMPONENT_THRESHOLD = 32

# Approximate number of sets per block when comparing the sets in a posting list.
BLOCK_SETS = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Result of ``jaccard_join``.

    Attributes:
        members: ``doc_id, n_shingles, component_id`` and ``copy_of``, the canonical (smallest) id
            with an identical shingle set.
        links: ``left, right, overlap, jaccard`` between canonical ids. Not exhaustive, but enough
            to connect every component.
        link_counts: Each member's ``doc_id`` and ``n_links``, the exact number of other documents
            it links with, including exact duplicates. None if ``count_links`` was False.
    """

    members: DataFrame
    links: DataFrame
    link_counts: DataFrame | None


def _shared_postings(
    texts: DataFrame, sets: DataFrame, order: ShingleOrder, threshold: Fraction
) -> DataFrame:
    """Return ``shingle, doc_id, size, reach`` for prefix shingles that may occur in another set,
    skipping sets with too few of them.

    ``reach`` is the maximum size of a linked set, assuming this is the first shingle they share.
    """
    num = threshold.numerator
    denom = threshold.denominator

    def extract_prefixes(batch: pa.RecordBatch) -> tuple:
        keys, offsets = order.sets(batch["text"])
        sizes = np.diff(offsets)
        extra = EXTRA_SHINGLES + sizes // EXTRA_ONE_IN
        lengths = np.minimum(sizes * (denom - num) // denom + 1 + extra, sizes)
        prefix = as_list_array(
            keys[concat_ranges(offsets[:-1], lengths)], lengths_to_offsets(lengths)
        )
        return batch["doc_id"], fingerprints(keys, offsets), prefix

    postings = (
        map_slices(
            texts,
            extract_prefixes,
            "doc_id BIGINT, fingerprint BINARY, prefix ARRAY<BIGINT>",
        )
        .join(sets, ["doc_id", "fingerprint"])
        .dropDuplicates(["doc_id", "fingerprint"])
        .select("doc_id", "size", posexplode("prefix").alias("place", "shingle"))
    )
    # Common shingles are known to be shared, so their postings needn't be counted in one partition.
    is_common = col("shingle") >= LENGTH_TIERS << HASH_BITS
    doc_count = count("*").over(
        Window.partitionBy("shingle", when(is_common, col("doc_id")))
    )
    min_match_size = f"(size * {num}L div {denom})"
    min_shared = f"least(1 + {EXTRA_SHINGLES} + {min_match_size} div {EXTRA_ONE_IN}, {min_match_size})"
    return (
        postings.withColumn("is_shared", is_common | (doc_count > 1))
        .filter("is_shared")
        .withColumn("n_shared", count("*").over(Window.partitionBy("doc_id")))
        .filter(f"n_shared >= {min_shared} AND place <= size - {min_match_size}")
        .selectExpr(
            "shingle",
            "doc_id",
            "size",
            f"(size - place) * {num + denom}L div {num} - size AS reach",
        )
    )


def _prune_postings_by_size(postings: DataFrame, store: Store) -> DataFrame:
    """Keep postings whose ``reach`` covers the smallest set in their list with ``reach >= size``.

    In a linked pair, both sets have a ``reach`` of at least the smaller set's size. Posting lists
    with identical sets, such as those from one shared passage, are deduplicated to the earliest.
    """
    eligible_size = when(col("reach") >= col("size"), col("size"))
    doc_ids_hash = struct(
        *(bit_xor(xxhash64("doc_id", lit(seed))) for seed in range(2))
    )
    list_stats = store(
        postings.groupBy("shingle")
        .agg(
            F.min(eligible_size).alias("smallest"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
            doc_ids_hash.alias("holders"),
        )
        .filter("is_shared AND smallest IS NOT NULL")
        .groupBy("holders")
        .agg(F.min("shingle").alias("shingle"), F.min("smallest").alias("smallest"))
        .drop("holders")
    )
    return (
        postings.join(list_stats, "shingle")
        .filter("reach >= smallest")
        .select(*postings.columns)
    )


def _parity_bitmaps(
    keys: np.ndarray, row_idx: np.ndarray, n_words: np.ndarray
) -> pa.ListArray:
    offsets = lengths_to_offsets(n_words)
    bitmaps = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        bitmaps, offsets[row_idx] + (keys >> 6) % n_words[row_idx], 1 << (keys & 63)
    )
    return as_list_array(bitmaps, offsets)


def _build_segments(
    texts: DataFrame, sets: DataFrame, order: ShingleOrder
) -> DataFrame:
    """Return ``doc_id, size, bitmap, long_bitmap, segments``, with one segment per fragment."""

    def segment_batch(batch: pa.RecordBatch) -> tuple:
        keys, offsets = order.sets(batch["text"])
        row_idx = row_indices(offsets)
        signed_keys = keys.view(np.int64)
        fragments = np.minimum(
            (signed_keys >> HASH_BITS) // FRAGMENT_TIERS, FRAGMENTS - 1
        )
        lengths = np.bincount(
            row_idx * FRAGMENTS + fragments, minlength=len(batch) * FRAGMENTS
        )
        # Use a power of two so that a longer bitmap can be XOR-folded to the size of a shorter one.
        n_words = 1 << np.frexp(np.diff(offsets) // 128)[1]
        return (
            batch["doc_id"],
            fingerprints(keys, offsets),
            _parity_bitmaps(signed_keys, row_idx, np.full(len(batch), BITMAP_WORDS)),
            _parity_bitmaps(signed_keys, row_idx, np.maximum(n_words, BITMAP_WORDS)),
            as_list_array(
                as_list_array(keys, lengths_to_offsets(lengths)),
                np.arange(len(offsets)) * FRAGMENTS,
            ),
        )

    schema = """doc_id BIGINT, fingerprint BINARY,
        bitmap ARRAY<BIGINT>, long_bitmap ARRAY<BIGINT>, segments ARRAY<ARRAY<BIGINT>>"""
    join_keys = ["doc_id", "fingerprint"]
    return (
        map_slices(texts, segment_batch, schema)
        .join(sets, join_keys)
        .dropDuplicates(join_keys)
        .drop("fingerprint")
    )


def _bitmap_filter_sql(hamming_sql: str, threshold: Fraction) -> str:
    """Build the bitmap filter predicate for sets ``a`` and ``b``.

    The Hamming distance of their bitmaps is a lower bound on the size of their symmetric difference.
    """
    num = threshold.numerator
    denom = threshold.denominator
    return f"({hamming_sql}) * {denom + num}L <= (0L + a.size + b.size) * {denom - num}"


def _filter_by_bitmap(
    pairs: DataFrame, segments: DataFrame, threshold: Fraction
) -> DataFrame:
    bitmaps = segments.select("doc_id", "size", "long_bitmap")
    xor_fold_sql = "aggregate(sequence(i, size(words) - 1, width), 0L, (word, j) -> word ^ words[j])"
    hamming_sql = f"aggregate(sequence(0, width - 1), 0, (bits, i) -> bits + bit_count({xor_fold_sql}))"
    bitmap_pair_sql = """named_struct('words', a.long_bitmap || b.long_bitmap,
        'width', least(size(a.long_bitmap), size(b.long_bitmap)))"""
    return (
        pairs.join(bitmaps.alias("a"), expr("a.doc_id = left"))
        .join(bitmaps.alias("b"), expr("b.doc_id = right"))
        .selectExpr("*", f"inline(array({bitmap_pair_sql}))")
        .filter(_bitmap_filter_sql(hamming_sql, threshold))
        .select("left", "right")
    )


def _verify_pairs(
    pairs: DataFrame, segments: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Sum each ``left, right`` pair's per-fragment overlap and keep pairs that meet the threshold."""
    pairs = store(_filter_by_bitmap(pairs.distinct(), segments, threshold))

    def explode_segments(side: str) -> DataFrame:
        side_segments = filter_by_ids(segments, pairs.select(col(side).alias("doc_id")))
        return side_segments.select(
            col("doc_id").alias(side),
            col("size").cast("long").alias(f"{side}_size"),
            posexplode("segments").alias("fragment", f"{side}_segment"),
        ).filter(size(f"{side}_segment") > 0)

    # Hubs can skew the right join key. Join the left segments first so that adaptive query
    # execution sees the true partition sizes and splits the skewed ones.
    segment_pairs = pairs.join(explode_segments("left"), "left").join(
        explode_segments("right"), ["right", "fragment"]
    )
    return store(
        segment_pairs.groupBy(
            "left", "right", expr("left_size + right_size").alias("sizes")
        )
        .agg(
            F.sum(size(array_intersect("left_segment", "right_segment"))).alias(
                "overlap"
            )
        )
        .filter(
            f"overlap * {threshold.denominator} >= (sizes - overlap) * {threshold.numerator}"
        )
        .selectExpr(
            "left", "right", "overlap", "overlap / (sizes - overlap) AS jaccard"
        )
    )


def _hub_pairs(postings: DataFrame, threshold: Fraction, store: Store) -> DataFrame:
    """Pick a hub per posting list and size band, and pair each set with its best-ranked hub.

    The hub has the lowest proportion of rarer shingles, as the original in a near-duplicate
    cluster does.
    """
    banded = postings.withColumn("band", floor(log(2 / float(threshold), "size")))
    rank = struct(col("size") / col("reach"), "doc_id", "size", "reach")
    hubs = store(banded.groupBy("shingle", "band").agg(F.min(rank).alias("hub")))
    return (
        banded.join(hubs, ["shingle", "band"])
        .filter("doc_id != hub.doc_id AND size <= hub.reach AND hub.size <= reach")
        .groupBy(col("doc_id").alias("left"))
        .agg(F.min("hub").doc_id.alias("right"))
    )


def _label_postings(postings: DataFrame, roots: DataFrame, store: Store) -> DataFrame:
    return store(
        postings.join(roots, col("doc_id") == col("node"), "left").select(
            "shingle",
            "doc_id",
            "size",
            "reach",
            coalesce("root", "doc_id").alias("component"),
        )
    )


def _multi_component_postings(
    postings: DataFrame, roots: DataFrame, store: Store
) -> tuple[DataFrame, int]:
    """Return the postings of lists that span multiple components, and the maximum number of sets
    that any list has outside its main (largest) component."""
    labelled = _label_postings(postings, roots, store)
    list_stats = store(
        labelled.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            max_by("component", "count").alias("main"),
            ceil(F.sum("count") / BLOCK_SETS).alias("blocks"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    return (
        labelled.join(list_stats, "shingle"),
        list_stats.agg(F.max("outsiders")).first()[0] or 0,
    )


def _filter_candidate_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``left, right`` for the posting pairs ``a, b`` that pass the size and bitmap filters."""
    hamming_sql = " + ".join(
        f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(BITMAP_WORDS)
    )
    return (
        pairs.filter("a.size <= b.reach AND b.size <= a.reach")
        .filter(_bitmap_filter_sql(hamming_sql, threshold))
        .selectExpr(
            "least(a.doc_id, b.doc_id) AS left", "greatest(a.doc_id, b.doc_id) AS right"
        )
    )


def _cross_component_pairs(
    unresolved: DataFrame, segments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the filtered candidate pairs that share a posting list but not a component."""
    sets = unresolved.join(segments.select("doc_id", "bitmap"), "doc_id")
    members = sets.withColumn("block", pmod(xxhash64("doc_id"), "blocks"))
    outside_main = sets.filter("component != main").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    pairs = members.alias("a").join(outside_main.alias("b"), ["shingle", "block"])
    return _filter_candidate_pairs(
        pairs.filter("a.component = a.main OR a.component < b.component"), threshold
    )


def _link_sets(
    postings: DataFrame, segments: DataFrame, threshold: Fraction, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return enough links to connect every component, and the root of each non-root set."""
    links = _verify_pairs(
        _hub_pairs(postings, threshold, store), segments, threshold, store
    )
    roots = connected_components(links, store)

    def merge_components(new_links: DataFrame) -> DataFrame:
        root_edges = roots.selectExpr("node AS left", "root AS right")
        return connected_components(
            root_edges.union(new_links.select("left", "right")), store
        )

    unresolved, max_outside = _multi_component_postings(postings, roots, store)
    while max_outside > OUTSIDE_COMPONENT_THRESHOLD:
        pairs = _hub_pairs(unresolved.filter("component != main"), threshold, store)
        new_links = _verify_pairs(pairs, segments, threshold, store)
        if new_links.count() <= OUTSIDE_COMPONENT_THRESHOLD:
            break
        links, roots, prev_max_outside = (
            links.union(new_links),
            merge_components(new_links),
            max_outside,
        )
        unresolved, max_outside = _multi_component_postings(postings, roots, store)
        if max_outside >= prev_max_outside:
            break
    if max_outside:
        new_links = _verify_pairs(
            _cross_component_pairs(store(unresolved), segments, threshold),
            segments,
            threshold,
            store,
        )
        links, roots = links.union(new_links), merge_components(new_links)
    return links, roots


def _intra_component_pairs(
    postings: DataFrame,
    roots: DataFrame,
    segments: DataFrame,
    threshold: Fraction,
    store: Store,
) -> DataFrame:
    """Return the filtered candidate pairs that share both a posting list and a component."""
    group_keys = ["shingle", "component"]
    labelled = _label_postings(postings, roots, store)
    groups = store(
        labelled.groupBy(group_keys)
        .count()
        .filter("count > 1")
        .select(*group_keys, ceil(col("count") / BLOCK_SETS).alias("blocks"))
    )
    sets = store(
        labelled.join(groups, group_keys).join(
            segments.select("doc_id", "bitmap"), "doc_id"
        )
    )
    hash_block = pmod(xxhash64("doc_id"), "blocks")
    all_blocks = explode(expr("sequence(0, blocks - 1)"))
    a = sets.select(
        "*", hash_block.alias("a_block"), all_blocks.alias("b_block")
    ).alias("a")
    b = sets.select(
        "*", all_blocks.alias("a_block"), hash_block.alias("b_block")
    ).alias("b")
    pairs = a.join(b.hint("merge"), [*group_keys, "a_block", "b_block"])
    return _filter_candidate_pairs(pairs.filter("a.doc_id < b.doc_id"), threshold)


def _link_counts(members: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """Compute ``doc_id, n_links`` from all links between distinct sets.

    Exact duplicates are counted without being expanded into pairs.
    """
    duplicate_counts = store(members.groupBy("copy_of").agg(count("*").alias("n")))
    directed_links = links.selectExpr(
        "stack(2, left, right, right, left) AS (own, copy_of)"
    )
    totals = store(
        directed_links.join(duplicate_counts, "copy_of")
        .selectExpr("own AS copy_of", "n")
        .union(duplicate_counts.selectExpr("copy_of", "n - 1"))
        .groupBy("copy_of")
        .agg(F.sum("n").alias("n_links"))
    )
    return members.join(totals, "copy_of").select("doc_id", "n_links")


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = True,
) -> JaccardJoin:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``threshold``,
    and label each connected component with its smallest id.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words becomes a single shingle. A text that is null or has no words has an
    empty set and never links. The threshold is inclusive. There is one member per id: rows with a
    null id are dropped, and for duplicate ids the largest set is used.

    Counting links takes quadratic time in the number of distinct sets in a near-duplicate cluster.
    Pass ``count_links=False`` if only the components are needed; they are the same either way.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and a shingle needs at least one word."
        )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = select_id_and_text(docs, id_col, text_col).filter("doc_id IS NOT NULL")
    with temp_table_store(docs.sparkSession, "jaccard-join") as store:
        summaries = store(summarise_sets(texts, shingle_words))
        order = ShingleOrder.fit(summaries, shingle_words)
        doc_sets = store(
            summaries.groupBy("doc_id")
            .agg(F.max(struct("size", "fingerprint")).alias("set"))
            .select("doc_id", "set.*")
        )
        sets = store(
            doc_sets.filter("size > 0")
            .groupBy("fingerprint", "size")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        postings = store(
            _prune_postings_by_size(
                store(_shared_postings(texts, sets, order, min_jaccard)), store
            )
        )
        candidates = store(postings.select("doc_id").distinct())
        segments = store(_build_segments(filter_by_ids(texts, candidates), sets, order))
        links, roots = _link_sets(postings, segments, min_jaccard, store)

        set_components = store(
            sets.join(roots, col("doc_id") == col("node"), "left").select(
                "fingerprint", col("doc_id").alias("copy_of"), "root"
            )
        )
        members = doc_sets.join(set_components, "fingerprint", "left").select(
            "doc_id",
            col("size").cast("long").alias("n_shingles"),
            coalesce("root", "copy_of", "doc_id").alias("component_id"),
            coalesce("copy_of", "doc_id").alias("copy_of"),
        )
        members, counts = stored(members, "jaccard-members"), None
        if count_links:
            pairs = _intra_component_pairs(
                postings, roots, segments, min_jaccard, store
            )
            all_links = _verify_pairs(pairs, segments, min_jaccard, store)
            counts = stored(
                _link_counts(members, all_links, store), "jaccard-link-counts"
            )
        return JaccardJoin(members, stored(links, "jaccard-links"), counts)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, preserving all columns.

    Rows with a null id are dropped. For duplicate ids, one row with the longest text is kept.
    """
    result = jaccard_join(
        docs, shingle_words, threshold, id_col, text_col, count_links=False
    )
    members = result.members
    doc_id = col(quote_identifier(id_col))
    text = col(quote_identifier(text_col))
    docs_with_id = docs.filter(doc_id.isNotNull())
    deduplicated = filter_by_ids(
        docs_with_id, members.filter("doc_id != component_id"), "left_anti", id_col
    )
    if docs_with_id.count() == members.count():
        return deduplicated
    longest_row = max_by(struct("*"), struct(length(text), text))
    return (
        deduplicated.groupBy(doc_id.alias("id"))
        .agg(longest_row.alias("row"))
        .select("row.*")
    )
