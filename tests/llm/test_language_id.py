import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import queries
from tablewright.llm.language_id import DIMENSIONS, fit_language_profiles, trigram_bits
from tests.llm.made_up import make_text

LABELLED_DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
EARLY, LATE = "abcdefé", "uvwxyzñ"


def encode_trigram(trigram: str) -> np.ndarray:
    packed = ord(trigram[0]) << 42 | ord(trigram[1]) << 21 | ord(trigram[2])
    return 1 - 2.0 * trigram_bits(np.array([packed]), DIMENSIONS)[0]


def build_trigram_profile(*texts: str) -> np.ndarray:
    normalised = [re.sub(r"[\W\d_]+", " ", f" {text.lower()} ") for text in texts]
    counts = Counter(
        text[pos : pos + 3] for text in normalised for pos in range(len(text) - 2)
    )
    return sum(
        round(4 * count**0.5) * encode_trigram(trigram)
        for trigram, count in counts.items()
    )


def cosine_similarity(a: np.ndarray, b: np.ndarray) -> float:
    return a @ b / np.linalg.norm(a) / np.linalg.norm(b)


def test_trigram_encoding_is_order_sensitive():
    assert all(
        abs(cosine_similarity(encode_trigram("abc"), encode_trigram(other))) < 0.1
        for other in ("acb", "cba", "abd")
    )


def test_prototypes_and_scores_match_reference_profiles(cluttered, docs):
    texts = [make_text(50, 1, EARLY), "Abe, 12 CAFÉ!", make_text(50, 2, LATE)]
    profiles = fit_language_profiles(
        cluttered(LABELLED_DOCUMENTS_SCHEMA, zip(range(3), texts, ["aa", "aa", "zz"]))
    )
    assert profiles.languages == ("aa", "zz")
    assert (
        profiles.prototypes
        == [build_trigram_profile(*texts[:2]), build_trigram_profile(texts[2])]
    ).all()
    unseen_text = make_text(30, 3, LATE)
    (prediction,) = profiles.predict(docs([(1, unseen_text)])).collect()
    assert prediction == (
        1,
        "zz",
        pytest.approx(
            cosine_similarity(
                build_trigram_profile(unseen_text), build_trigram_profile(texts[2])
            )
        ),
    )


def test_handles_edge_case_rows_ties_and_unknown_languages(cluttered):
    training_text = make_text(300, 1, EARLY)
    rows = [
        (0, None, "aa"),
        (1, "", "none"),
        (2, "12 + 3 …", None),
        (3, make_text(300, 2, LATE), None),
    ]
    rows += [(4, training_text, "bb"), (None, training_text, "aa")] + [
        (5, make_text(120_000, 3, EARLY), None)
    ] * 2
    docs_df = cluttered(LABELLED_DOCUMENTS_SCHEMA, rows)
    profiles = fit_language_profiles(docs_df)
    predictions = profiles.predict(docs_df).orderBy("doc_id").collect()
    assert profiles.languages == ("aa", "bb")
    assert [row[1:] for row in predictions[1:4]] == [("und", 0.0)] * 3
    assert [row.lang_pred for row in (predictions[0], *predictions[5:])] == ["aa"] * 4
    recognised_df = profiles.keep_recognised(docs_df, 0.1)
    assert recognised_df.columns == docs_df.columns
    assert [row.doc_id for row in recognised_df.orderBy("doc_id").collect()] == [
        None,
        4,
        5,
        5,
    ]


def test_empty_training_set(frame, docs):
    profiles = fit_language_profiles(frame(LABELLED_DOCUMENTS_SCHEMA, []))
    assert profiles.predict(docs([(1, "text")])).collect() == [(1, "und", 0.0)]
    assert profiles.predict(docs([])).count() == 0


def test_job_is_accurate_on_held_out_documents(spark, corpus, corpus_dir):
    predictions = queries.language_predictions(spark, corpus_dir).toArrow().to_pandas()
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    holdout = predictions[predictions.held_out].merge(corpus("documents"))
    assert (
        holdout.lang_pred == holdout.lang
    ).mean() > 0.98 and predictions.score.between(0, 1).all()
