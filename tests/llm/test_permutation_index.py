import math

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import permutation_index, queries
from tablewright.llm.permutation_index import (
    Pivots,
    build_permutation_index,
    footrule_distance,
    measure_recall,
    filter_valid_vectors,
)

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def validate_and_compute_recall(neighbours_df, vectors: np.ndarray, k: int) -> float:
    """Validate scores and ranks, then return recall@k against NumPy. IDs are row indices."""
    rows = neighbours_df.toArrow().to_pandas().sort_values("rank")
    hits = []
    assert sorted(set(rows.query_id)) == list(range(0, len(vectors), 20))
    for query_id, neighbours in rows.groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert list(neighbours["rank"]) == list(range(1, k + 1))
        assert list(neighbours.score) == pytest.approx(
            list(scores[neighbours.vec_id]), rel=1e-12
        )
        assert list(neighbours.vec_id) == sorted(
            neighbours.vec_id, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        hits += list(np.isin(np.argsort(-scores, kind="stable")[:k], neighbours.vec_id))
    return np.mean(hits)


def test_footrule_distance_matches_definition():
    orders = np.array(
        [np.random.default_rng(seed).permutation(30)[:8] for seed in range(9)]
    )
    ranks = np.array(
        [[[*order, pivot].index(pivot) for pivot in range(30)] for order in orders]
    )
    expected = np.abs(ranks[:4, None] - ranks[None]).sum(axis=2)
    assert (footrule_distance(orders[:4], orders) == expected).all()


@pytest.mark.parametrize("shape", ["uneven norms", "clusters", "crowded"])
def test_meets_recall_target_across_data_distributions(frame, monkeypatch, shape):
    monkeypatch.setattr(permutation_index, "TILE_ENTRIES", 300)
    monkeypatch.setattr(permutation_index, "TILE_QUERIES", 30)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2400, 24))
    if shape == "uneven norms":
        vectors = (vectors + 1) * rng.lognormal(size=(2400, 1))
    elif shape == "clusters":
        vectors += 3 * rng.normal(size=(31, 24))[np.arange(2400) % 31]
    else:
        vectors[:400], vectors[400:800] = (
            vectors[0],
            vectors[400] + vectors[800:1200] / 1000,
        )
    vectors_df = frame(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    neighbours_df = build_permutation_index(vectors_df).search(queries_df, k=10).cache()
    recall = validate_and_compute_recall(neighbours_df, vectors, 10)
    assert recall >= 0.9
    assert measure_recall(
        neighbours_df, filter_valid_vectors(vectors_df), queries_df, 10
    ) == pytest.approx(recall)


def test_tile_search_merges_batches_into_top_k(monkeypatch):
    monkeypatch.setattr(permutation_index, "STEP_ENTRIES", 4)
    monkeypatch.setattr(permutation_index, "STEP_QUERIES", 7)
    vectors = np.random.default_rng(2).integers(1, 4, (30, 3)).astype(float)
    pivots = Pivots.fit(vectors[:9], vectors)
    columns = {
        "embedding": vectors.tolist(),
        "order": list(pivots.by_nearness(vectors)),
    }
    rows = pa.table({"vec_id": np.arange(30), **columns})[::-1]
    actual = permutation_index._search_tile(rows, rows, pivots, 4)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    top_k = np.argsort(-scores, kind="stable")[:, :4]
    expected = [
        (query_id, vec_id, scores[query_id, vec_id])
        for query_id in range(30)
        for vec_id in top_k[query_id]
    ]
    assert sorted(zip(*actual)) == sorted(expected)


def test_preserves_float32_embeddings_and_scores_in_float64(frame):
    large = float(np.float32(1e30))
    vectors_df = frame(
        "vec_id BIGINT, embedding ARRAY<FLOAT>", [(0, [large, 1.0]), (1, [large, 0.0])]
    )
    index = build_permutation_index(vectors_df)
    assert dict(index.entries.dtypes)["embedding"] == "array<float>"
    assert index.search(vectors_df.where("vec_id = 0"), k=2).collect() == [
        (0, 1, 1, large * large)
    ]


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(cluttered):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0, 0.0]),
    ]
    vectors_df = cluttered(
        VECTORS_SCHEMA, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = build_permutation_index(vectors_df).search(
        vectors_df.where("vec_id NOT IN (1, 2, 3)"), k=20
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize(
    "rows, asked", [([], "true"), ([(0, [1.0])], "true"), ([(1, [1.0])], "false")]
)
def test_returns_empty_result_without_candidates_or_queries(frame, rows, asked):
    vectors_df = frame(VECTORS_SCHEMA, rows)
    neighbours_df = build_permutation_index(vectors_df).search(
        vectors_df.where(asked), k=3
    )
    assert (
        neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
        and neighbours_df.count() == 0
    )


def test_job_meets_recall_target(spark, corpus, corpus_dir):
    vectors = np.stack(corpus("embeddings").sort_values("vec_id").embedding).astype(
        float
    )
    assert (
        validate_and_compute_recall(
            queries.nearest_neighbours(spark, corpus_dir), vectors, 20
        )
        >= 0.9
    )
