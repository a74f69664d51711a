"""Tests for the toxicity classifier, using nonsense words in place of real insults."""

import math
import zlib
from pathlib import Path

import pandas as pd
import pytest

from tablewright.llm import queries, toxicity
from tablewright.llm.toxicity import FtrlSettings, fit_toxicity
from tests.llm.made_up import EDGE_CASE_TEXTS, make_text, make_words

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def make_skip_gram_text(doc_id: int) -> str:
    """Build a text whose class depends only on the order of two marker words one word apart."""
    first, second = ("zorp", "quux") if doc_id % 4 == 0 else ("quux", "zorp")
    filler_words = make_words(9, doc_id)
    return " ".join(
        [*filler_words[:4], first, filler_words[4], second, *filler_words[5:]]
    )


def test_learns_sparse_skip_gram_weights_across_shards(docs, cluttered, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 10_000)
    docs_df = docs((n, make_skip_gram_text(n)) for n in range(500))
    labels_df = cluttered(LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)])
    model = fit_toxicity(docs_df, labels_df)
    assert all(
        (r.score >= 0.7) == (r.doc_id % 4 == 0) for r in model.score(docs_df).collect()
    )
    assert len(model.weights) < 30
    repartitioned_model = fit_toxicity(docs_df.repartition(5), labels_df.repartition(2))
    assert repartitioned_model.weights.equals(model.weights)


def test_generalizes_to_unseen_variants_of_toxic_words(docs, frame):
    def make_variant_text(n: int) -> str:
        stem = "zörpa" if n % 4 == 0 else "zörma"
        return " ".join([*make_words(9, n), f"{stem}{n}"])

    docs_df = docs((n, make_variant_text(n)) for n in range(300))
    model = fit_toxicity(
        docs_df, frame(LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(200)])
    )
    assert all(
        (r.score >= 0.7) == (r.doc_id % 4 == 0) for r in model.score(docs_df).collect()
    )


def test_weights_match_published_ftrl_update_rule(docs, frame):
    settings = FtrlSettings(alpha=0.5, beta=1, l1=0.1, l2=0.2, epochs=3, rounds=2)
    z = n = weight = 0.0
    for _ in range(6):
        gradient = 1 / (1 + math.exp(-2 * weight)) - 1
        z += gradient - (math.sqrt(n + gradient**2) - math.sqrt(n)) / 0.5 * weight
        n += gradient**2
        weight = -(z + 0.1) / ((1 + math.sqrt(n)) / 0.5 + 0.2)
    model = fit_toxicity(docs([(1, "zorp")]), frame(LABELS_SCHEMA, [(1, 1)]), settings)
    assert list(model.weights) == pytest.approx([weight, weight])


def test_handles_edge_case_rows_and_labels(docs, frame):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "zorp"),
        (20, "zorp"),
        (20, "zorp"),
        (21, make_text(120_000, 1)),
    ]
    labels = [
        (0, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (20, 1),
        (20, 0),
        (21, 0),
        (99, 1),
    ]
    actual = (
        fit_toxicity(docs(rows), frame(LABELS_SCHEMA, labels))
        .score(docs(rows))
        .collect()
    )
    scores = dict(actual)
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[20] == scores[None]


def test_empty_training_set_gives_neutral_scores(docs, frame):
    model = fit_toxicity(docs([]), frame(LABELS_SCHEMA, []))
    assert model.score(docs([(1, "text"), (2, None)])).collect() == [(1, 0.5), (2, 0.5)]
    assert model.score(docs([])).count() == 0


def test_job_is_accurate_on_held_out_documents(spark, corpus_dir):
    data_dir = Path(corpus_dir).with_name("sf0.1")
    scores_pdf = queries.toxicity_scores(spark, str(data_dir)).toArrow().to_pandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(data_dir / "labels.parquet")
    )
    assert holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() > 0.8
    assert holdout_pdf.predicted[holdout_pdf.toxic == 0].mean() < 0.01
