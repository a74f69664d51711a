import random
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from tablewright.llm import frames, queries
from tablewright.llm.components import connected_components
from tablewright.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.compare import assert_same_rows
from tests.llm.made_up import replace_words, make_text, make_words


def brute_force_components(
    texts: list[str], size: int, threshold: str
) -> tuple[list[tuple], dict]:
    tokenised = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[pos : pos + size]) for pos in range(max(len(w) - size + 1, bool(w)))}
        for w in tokenised
    ]
    labels, edges = list(range(len(texts))), {}
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(threshold) * len(shingles[a] | shingles[b]):
            edges[a, b] = overlap
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(i, len(shingles[i]), labels[i]) for i in range(len(texts))], edges


def make_near_duplicate_chains(seed: int) -> list[str]:
    """Edit or trim earlier texts to form near-duplicate chains and pairs just below threshold."""
    rng = random.Random(seed)
    texts = [make_words(length, length) for length in (4, 12, 30, 60, 100, 400)]
    for i in range(250):
        source = rng.choice(texts)
        source = source[rng.choice([0, 0, 1, len(source) // 8]) :] or source
        positions = rng.choices(range(len(source)), k=rng.choice([0, 1, 1, 2]))
        texts.append(replace_words(source, positions, i % 40).split())
    rng.shuffle(texts)
    return list(map(" ".join, texts))


@pytest.mark.parametrize("size, threshold", [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_components_and_overlaps_match_brute_force(docs, monkeypatch, size, threshold):
    monkeypatch.setattr("tablewright.llm.jaccard_join.BLOCK_SETS", 8)
    texts = make_near_duplicate_chains(size)
    expected, edges = brute_force_components(texts, size, threshold)
    result = jaccard_join(docs(enumerate(texts)), size, float(threshold))
    assert_same_rows(result.members.drop("copy_of"), expected)
    assert all(
        edges[min(r[:2]), max(r[:2])] == r.overlap for r in result.links.collect()
    )
    degrees = [(i, sum(i in pair for pair in edges)) for i in range(len(texts))]
    assert_same_rows(result.link_counts, degrees)


def test_link_counts_include_non_hub_edges_and_exact_duplicates(docs):
    near_duplicates = [
        replace_words(make_words(100, seed=1), [50], seed) for seed in range(3)
    ]
    texts = [*near_duplicates, near_duplicates[0], make_text(100, seed=2), "", "", None]
    result = jaccard_join(docs(enumerate(texts)), 3, 0.9)
    assert_same_rows(result.link_counts, enumerate([3, 3, 3, 3, 0, 0, 0, 0]))


def test_large_clusters_avoid_pair_explosion_even_with_false_positive_hub(docs):
    original = make_words(100, seed=1)
    near_duplicates = [replace_words(original, [50], seed) for seed in range(600)]
    false_positive_hub = " ".join(original[:80])
    result = jaccard_join(
        docs(
            enumerate(
                [false_positive_hub] + near_duplicates + near_duplicates[:1] * 600
            )
        ),
        3,
        0.9,
    )
    assert_same_rows(
        result.members.groupBy("component_id").count(), [(0, 1), (1, 1200)]
    )
    assert result.links.count() < 1500


def test_handles_edge_case_rows_and_similarity_at_threshold(docs):
    long_words = make_words(120_000, seed=2)
    short_words = make_words(12, seed=3)
    texts = [None, None, "", " \t", "Two Words", "two\nwords", "two", "É a b", "é a b"]
    texts += [
        " ".join(short_words),
        " ".join(short_words[:11]),
        " ".join(long_words),
        replace_words(long_words, [9, 99_999], 1),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (9, "a b"), (None, "two")]
    shingle_counts = [0, 0, 0, 0, 1, 1, 1, 1, 1, 10, 9, 119_998, 119_998]
    components = [0, 1, 2, 3, 4, 4, 6, 7, 8, 9, 9, 11, 11]
    members_df = jaccard_join(docs(rows), 3, 0.9).members.drop("copy_of")
    assert_same_rows(members_df, zip(range(13), shingle_counts, components))
    assert jaccard_join(docs([])).members.count() == 0


def test_deduplicates_to_one_row_per_component_without_broadcast(docs, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    text = make_text(200, seed=1)
    docs_df = docs(
        [(3, text), (2, text + " more"), (2, text + " more"), (4, None), (None, "lost")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(2, text + " more"), (4, None)]
    )


def test_connected_components_of_long_shuffled_chains(spark, frame, monkeypatch):
    monkeypatch.setattr("tablewright.llm.components.EDGES_PER_TASK", 50)
    nodes = random.Random(1).sample(range(-100, 100), 120)
    chains = [nodes[:100], nodes[100:]]
    edges_df = frame(
        "left BIGINT, right BIGINT", [pair for c in chains for pair in zip(c, c[1:])]
    )
    with frames.temp_table_store(spark, "test") as store:
        actual = connected_components(edges_df, store).collect()
    assert_same_rows(
        actual, [(node, min(c)) for c in chains for node in c if node != min(c)]
    )


def test_job_matches_reference_sql(spark, corpus, corpus_dir):
    connection = duckdb.connect()
    connection.register("documents", corpus("documents"))
    expected = connection.sql(queries.NEAR_DUPLICATE_COMPONENTS_SQL).fetchall()
    assert_same_rows(queries.near_duplicate_components(spark, corpus_dir), expected)
