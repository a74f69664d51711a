"""Approximate nearest neighbours by inner product with a permutation index (Amato and Savino, 2008).

Each vector is represented by its nearest pivots in order (a permutation prefix) and added to the
posting lists of the first few. A query probes the lists of its own nearest pivots, ranks their
entries by Spearman's footrule distance, and reranks the top candidates by exact inner product. The
number of probes is calibrated against the exact neighbours of a sample of the rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tablewright.functions.expressions import quote_identifier
from tablewright.llm.arrays import as_list_array, as_matrix, lengths_to_offsets
from tablewright.llm.frames import (
    arrow_schema,
    as_table,
    as_long_id,
    map_slices,
    stored,
)
from tablewright.runtime import create_small_df

# Maximum sample sizes for the pivots and for the rows used to calibrate the probe count. Both are
# sampled by id hash. These limits do not affect how many rows are indexed.
MAX_PIVOTS = 16_384
CALIBRATION_ROWS = 256

ORDER_LENGTH = 128
POSTINGS = 8

# Approximate limits on the posting list entries and queries per tile, scaled down for vectors with
# more than _TILE_DIMENSIONS dimensions. Each side is shuffled once per tile of the other side, so
# tiles are large and each task processes them in small batches.
TILE_ENTRIES, TILE_QUERIES = 32_768, 16_384
STEP_ENTRIES, STEP_QUERIES = 2048, 512
_TILE_DIMENSIONS = 128

# Rerank an entry unless its estimate is this many standard errors below the current top scores.
RERANK_MARGIN = 2.5

_MATRIX_CELLS = 1 << 21
_SCORES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


def filter_valid_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``vec_id, embedding``, dropping rows with a null id and vectors that are null, empty,
    all zero, or contain a null or non-finite component.

    Float vectors are stored and shuffled as floats; other types are cast to double. Arithmetic
    always uses doubles.
    """
    vector = col(quote_identifier(vector_col))
    if df.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    return df.select(
        as_long_id(id_col).alias("vec_id"), vector.alias("embedding")
    ).filter(
        """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('inf'))"""
    )


def _entry_schema(vectors: DataFrame) -> str:
    return f"vec_id BIGINT, embedding {dict(vectors.dtypes)['embedding']}, order ARRAY<SMALLINT>"


def _embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return as_matrix(rows["embedding"]).astype(float, copy=False)


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per query. Spark applies the limit per task before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _top_k_per_query(
    query_keys: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple:
    """Return the ``k`` highest scores per query, breaking ties by smallest id."""
    order = np.lexsort((ids, -scores, query_keys))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_keys[order], query_keys[order])
        < k
    ]
    return query_keys[top_idx], ids[top_idx], scores[top_idx]


def _score_top_k_pairs(
    queries: pa.Table, entries: pa.Table, pair_mask: np.ndarray, k: int
) -> tuple:
    """Compute exact scores for the pairs in ``pair_mask`` and return the top ``k`` per query.

    The summation order is deterministic, so duplicates of a pair get identical scores.
    """
    query_idx, entry_idx = np.nonzero(pair_mask)
    left = _embedding_matrix(queries)
    right = _embedding_matrix(entries)
    batch_size = max(_MATRIX_CELLS // 128 // left.shape[1], 1)
    scores = np.zeros(len(query_idx))
    for start in range(0, len(query_idx), batch_size):
        pairs = slice(start, start + batch_size)
        scores[pairs] = (
            left.take(query_idx[pairs], 0) * right.take(entry_idx[pairs], 0)
        ).sum(axis=1)
    score_matrix = np.full(pair_mask.shape, -np.inf)
    score_matrix[pair_mask] = scores
    top_idx = np.flatnonzero(
        scores >= np.sort(score_matrix)[:, -min(k, len(entries))][query_idx]
    )
    ids = entries["vec_id"].to_numpy()[entry_idx[top_idx]]
    return _top_k_per_query(query_idx[top_idx], ids, scores[top_idx], k)


def exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Run a brute-force top-``k`` search over the output of ``filter_valid_vectors``.

    ``queries`` is sent to every task, so it must be small.
    """

    def score_batch(rows: pa.RecordBatch) -> tuple:
        query_ids = queries["vec_id"].to_numpy()
        scores = _embedding_matrix(queries) @ _embedding_matrix(rows).T
        not_self = query_ids[:, None] != rows["vec_id"].to_numpy()
        cutoff = np.sort(scores, axis=1)[:, -min(k + 1, len(rows)), None]
        query_idx, *matches = _score_top_k_pairs(
            queries, rows, not_self & (scores >= cutoff - 1e-9 * abs(cutoff)), k
        )
        return query_ids[query_idx], *matches

    size = _MATRIX_CELLS // len(queries) * len(queries["embedding"][0])
    return _rank_top_k(
        map_slices(vectors, score_batch, _SCORES_SCHEMA, by="embedding", size=size), k
    )


def sample_rows(vectors: DataFrame, count: int, seed: int = 0) -> pa.Table:
    return (
        vectors.orderBy(xxhash64("vec_id", lit(seed)), "embedding")
        .limit(count)
        .toArrow()
    )


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    sample_size: int = 1000,
) -> float:
    """Return the recall@k of ``results``, measured on up to ``sample_size`` queries."""
    sample = sample_rows(queries, sample_size, seed=2)
    if not len(sample):
        return 1.0
    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    ground_truth = exact_neighbours(vectors, sample, k).join(
        hits, ["query_id", "vec_id"], "left"
    )
    return ground_truth.selectExpr(
        "coalesce(try_divide(count(hit), count(*)), 1D)"
    ).first()[0]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def footrule_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Spearman's footrule distances between two sets of permutation prefixes.

    A pivot missing from a prefix is ranked just past its end. With weights that decrease from the
    prefix length to 1, the distance is the maximum possible minus twice the smaller weight of each
    shared pivot.
    """
    length = left.shape[1]
    weights = np.arange(length, 0, -1, dtype=np.int16)
    left_weights = np.zeros((max(left.max(), right.max()) + 1, len(left)), np.int16)
    left_weights[left, np.arange(len(left))[:, None]] = weights
    overlap = np.zeros((len(right), len(left)), np.int16)
    for position, weight in enumerate(weights):
        overlap += np.minimum(left_weights[right[:, position]], weight)
    return length * (length + 1) - 2 * overlap.T


@dataclass(frozen=True)
class Pivots:
    """Unit pivots, with a linear fit of cosine on footrule distance and its standard error."""

    directions: np.ndarray
    intercept: float = 0.0
    slope: float = 0.0
    error: float = 1.0

    @classmethod
    def fit(cls, pivots: np.ndarray, sample: np.ndarray) -> Pivots:
        uncalibrated = cls(_l2_normalize(pivots))
        prefixes = uncalibrated.by_nearness(sample)[:, : uncalibrated.length]
        pairs = np.triu_indices(len(sample), 1)
        distances = footrule_distance(prefixes, prefixes)[pairs].astype(float)
        if len(distances) < 100 or not np.ptp(distances):
            return uncalibrated
        cosines = (_l2_normalize(sample) @ _l2_normalize(sample).T)[pairs]
        slope, intercept = np.polyfit(distances, cosines, 1)
        return cls(
            uncalibrated.directions,
            intercept,
            slope,
            np.std(cosines - slope * distances),
        )

    @property
    def length(self) -> int:
        return min(ORDER_LENGTH, len(self.directions))

    @property
    def slice_size(self) -> int:
        """Batch size, in vector components, for comparing vectors with all pivots at once."""
        return _MATRIX_CELLS // len(self.directions) * self.directions.shape[1]

    def by_nearness(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-_l2_normalize(vectors) @ self.directions.T, axis=1).astype(
            np.int16
        )


def _search_step(queries: pa.Table, entries: pa.Table, pivots: Pivots, k: int) -> tuple:
    """Estimate scores by footrule, then rerank the top ``k`` and any that may outscore them."""
    query_ids = queries["vec_id"].to_numpy()
    not_self = query_ids[:, None] != entries["vec_id"].to_numpy()
    distances = footrule_distance(
        as_matrix(queries["order"]), as_matrix(entries["order"])
    )
    cosines = pivots.intercept + pivots.slope * distances + RERANK_MARGIN * pivots.error
    norms = np.outer(
        *(
            np.linalg.norm(_embedding_matrix(rows), axis=1)
            for rows in (queries, entries)
        )
    )
    upper_bounds = np.where(not_self, cosines * norms, -np.inf)

    kth = min(k, len(entries))
    initial_cutoff = np.partition(upper_bounds, -kth, axis=1)[:, -kth]
    query_idx, _, scores = _score_top_k_pairs(
        queries, entries, not_self & (upper_bounds >= initial_cutoff[:, None]), k
    )
    # The regression is fitted on typical pairs and may underestimate close ones, so always rerank
    # entries whose footrule distance is similar to that of the initial candidates.
    cutoff = initial_cutoff - pivots.error * norms.max(axis=1)
    np.minimum.at(cutoff, query_idx, scores)
    query_idx, *matches = _score_top_k_pairs(
        queries, entries, not_self & (upper_bounds >= cutoff[:, None]), k
    )
    return query_ids[query_idx], *matches


def _chunk_rows(rows: pa.Table, size: int) -> list[pa.Table]:
    return [rows.slice(start, size) for start in range(0, len(rows), size)]


def _search_tile(queries: pa.Table, entries: pa.Table, pivots: Pivots, k: int) -> tuple:
    """Return the top ``k`` entries per query within one tile."""
    if not len(queries) or not len(entries):
        return [], [], []

    def search_batch(query_batch: pa.Table) -> tuple:
        matches = [
            _search_step(query_batch, entry_batch, pivots, k)
            for entry_batch in _chunk_rows(entries, STEP_ENTRIES)
        ]
        return _top_k_per_query(*map(np.concatenate, zip(*matches)), k)

    return tuple(
        map(np.concatenate, zip(*map(search_batch, _chunk_rows(queries, STEP_QUERIES))))
    )


@dataclass(frozen=True)
class PermutationIndex:
    """A permutation index whose ``entries`` hold ``vec_id, embedding, order`` per valid row."""

    pivots: Pivots | None
    entries: DataFrame

    def _postings(self) -> DataFrame:
        return self.entries.withColumn("pivot", explode(F.slice("order", 1, POSTINGS)))

    def _visits_needed(self, k: int, coverage: float) -> int:
        """Return the probe count needed to reach ``coverage`` of a sample's exact neighbours."""
        vectors = self.entries.select("vec_id", "embedding")
        sample = sample_rows(vectors, CALIBRATION_ROWS, seed=1)
        pivot_ranks = np.argsort(
            self.pivots.by_nearness(_embedding_matrix(sample)), axis=1
        )
        ranks_by_id = dict(zip(sample["vec_id"].to_pylist(), pivot_ranks))
        ground_truth = broadcast(exact_neighbours(vectors, sample, k))
        postings = self.entries.join(ground_truth, "vec_id").select(
            "query_id", F.slice("order", 1, POSTINGS)
        )
        first_hit_ranks = [
            ranks_by_id[query_id][pivot_ids].min()
            for query_id, pivot_ids in postings.collect()
        ]
        return math.ceil(np.quantile(first_hit_ranks or [0], coverage)) + 1

    def search(
        self,
        queries: DataFrame,
        k: int,
        coverage: float = 0.97,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for up to ``k`` nearest entries found per query.

        Scores are exact, ties are broken by smallest id, and self-matches are excluded. Queries
        that are invalid or have a different dimension are dropped; the rest are deduplicated by id.
        Posting lists and their queries are split into tiles, which spreads a skewed pivot across
        tasks without truncating either side.
        """
        spark, pivots = queries.sparkSession, self.pivots
        if pivots is None:
            return _rank_top_k(create_small_df(spark, [], _SCORES_SCHEMA), k)
        list_sizes = np.zeros(len(pivots.directions), np.int64)
        for pivot, size in self._postings().groupBy("pivot").count().collect():
            list_sizes[pivot] = size
        min_probes = self._visits_needed(k, coverage)

        def assign_probes(rows: pa.RecordBatch) -> tuple:
            nearest = pivots.by_nearness(_embedding_matrix(rows))
            prior_postings = (
                np.cumsum(list_sizes[nearest], axis=1) - list_sizes[nearest]
            )
            is_probed = (prior_postings <= POSTINGS * k) | (
                np.arange(len(list_sizes)) < min_probes
            )
            probed_pivots = as_list_array(
                nearest[is_probed], lengths_to_offsets(is_probed.sum(axis=1))
            )
            return *rows.columns, nearest[:, : pivots.length], probed_pivots

        valid_queries = _deduplicate_vectors(
            filter_valid_vectors(queries, id_col, vector_col),
            pivots.directions.shape[1],
        )
        schema = f"{_entry_schema(valid_queries)}, files ARRAY<SMALLINT>"
        routed = stored(
            map_slices(
                valid_queries, assign_probes, schema, "embedding", pivots.slice_size
            ),
            "routes",
        )
        probes = routed.select(
            "vec_id", "embedding", "order", explode("files").alias("pivot")
        )
        dim_factor = math.ceil(pivots.directions.shape[1] / _TILE_DIMENSIONS)
        # One row per pivot, so the broadcast size is bounded.
        tile_counts = [
            (
                pivot,
                int(list_sizes[pivot]) * dim_factor // TILE_ENTRIES + 1,
                n * dim_factor // TILE_QUERIES + 1,
            )
            for pivot, n in probes.groupBy("pivot").count().collect()
        ]
        tiles = broadcast(
            create_small_df(spark, tile_counts, "pivot SMALLINT, part INT, block INT")
        )

        def group_by_tile(
            rows: DataFrame, salt_col: str, replicate_col: str
        ) -> GroupedData:
            return (
                rows.join(tiles, "pivot")
                .withColumn(salt_col, pmod(F.hash("vec_id"), salt_col))
                .withColumn(
                    replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
                )
                .select(
                    *(
                        col(name).alias(name)
                        for name in (*rows.columns, "part", "block")
                    )
                )
                .groupBy("pivot", "part", "block")
            )

        fields = arrow_schema(_SCORES_SCHEMA)
        scores = (
            group_by_tile(probes, "block", "part")
            .cogroup(group_by_tile(self._postings(), "part", "block"))
            .applyInArrow(
                lambda a, b: as_table(_search_tile(a, b, pivots, k), fields),
                _SCORES_SCHEMA,
            )
        )
        return _rank_top_k(scores, k)


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    same_dim_vectors = vectors.filter(F.size("embedding") == dimensions)
    return same_dim_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def build_permutation_index(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> PermutationIndex:
    """Index the rows from ``filter_valid_vectors`` that have the most common dimension.

    Rows are deduplicated by id, keeping the lexicographically greatest vector. The pivot count
    scales with the square root of the row count. An empty index returns no matches.
    """
    valid_vectors = filter_valid_vectors(df, id_col, vector_col)
    dim_counts = valid_vectors.groupBy(F.size("embedding").alias("dimensions")).count()
    most_common = dim_counts.orderBy(desc("count"), "dimensions").first()
    if most_common is None:
        return PermutationIndex(
            None, create_small_df(df.sparkSession, [], _entry_schema(valid_vectors))
        )
    dimensions, count = most_common
    same_dim_vectors = valid_vectors.filter(F.size("embedding") == dimensions)
    pivot_sample = sample_rows(same_dim_vectors, min(4 * math.isqrt(count), MAX_PIVOTS))
    calibration_sample = sample_rows(same_dim_vectors, CALIBRATION_ROWS, seed=1)
    pivots = Pivots.fit(
        _embedding_matrix(pivot_sample), _embedding_matrix(calibration_sample)
    )

    def add_pivot_order(rows: pa.RecordBatch) -> tuple:
        return (
            *rows.columns,
            pivots.by_nearness(_embedding_matrix(rows))[:, : pivots.length],
        )

    deduplicated = _deduplicate_vectors(valid_vectors, dimensions)
    entries = map_slices(
        deduplicated,
        add_pivot_order,
        _entry_schema(valid_vectors),
        "embedding",
        pivots.slice_size,
    )
    return PermutationIndex(pivots, stored(entries, "permutation-index"))
