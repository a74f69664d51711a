import json

import pandas as pd
import pytest

from tablewright.queries import serving
from tests import brute_force as brute
from tests.compare import assert_same_rows

FEATURES = ["amount", "credit_score", "debt_ratio", "fee_share"]


@pytest.fixture(scope="module")
def scores(table):
    """Return the ID, latest revision and probability of default for each application."""
    loans, x, y = brute.labelled(table("loans"), "defaulted", FEATURES)
    latest = (
        table("applications").sort_values("revision").groupby("application_id").tail(1)
    )
    imputed = brute.replace_inf_with_nan(latest[FEATURES]).fillna(
        brute.replace_inf_with_nan(loans[FEATURES]).median()
    )
    scaled = (imputed.to_numpy() - x.mean(axis=0)) / x.std(axis=0)
    probabilities = brute.predict_logistic_probabilities(
        scaled, brute.logistic(brute.standardise(x), y)
    )
    return list(zip(latest.application_id, latest.revision, probabilities))


def test_saved_model_scores_are_written_to_csv(
    spark, data_dir, table, scores, tmp_path
):
    expected = [(*score, int(score[-1] > 0.5)) for score in scores]
    assert_same_rows(
        serving.score_saved_model_to_csv(spark, data_dir, str(tmp_path)), expected
    )
    written = pd.concat(map(pd.read_csv, (tmp_path / "scores.csv").glob("*.csv")))
    assert list(written) == ["application_id", "revision", "probability", "predicted"]
    assert_same_rows(written.itertuples(index=False), expected)
    metadata = json.loads((tmp_path / "model/metadata.json").read_text())
    assert (
        metadata["source"].endswith("loans.parquet")
        and list(metadata["features"]) == FEATURES
    )
    assert (
        metadata["n_rows"] == table("loans").defaulted.count()
        and metadata["trained_at"]
    )


def test_streaming_scores_match_batch_before_and_after_restart(
    spark, data_dir, scores, tmp_path
):
    for _ in range(2):
        assert_same_rows(
            serving.stream_score_applications(spark, data_dir, str(tmp_path)), scores
        )
