import re

import numpy as np
import pandas as pd
import pytest

from tablewright.queries import leakage
from tests import brute_force as brute
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def loans(table):
    df = (
        table("loans")
        .query("defaulted in (0, 1)")
        .drop(columns=["loan_id", "issued_at"])
    )
    numeric_df = brute.replace_inf_with_nan(df.select_dtypes("number"))
    return df.assign(**numeric_df)


@pytest.fixture(scope="module")
def number_scores(loans):
    """Compute each numeric column's target correlation, single-feature accuracy and log loss."""
    y, scores = loans.defaulted.to_numpy(), {}
    for name, values in loans.select_dtypes("number").drop(columns="defaulted").items():
        x = values.fillna(values.mean()).to_numpy()[:, None]
        p = brute.predict_logistic_probabilities(x, brute.logistic(x, y))
        r = np.corrcoef(x[:, 0], y)[0, 1] if values.nunique() > 1 else None
        scores[name] = (r, ((p > 0.5) == y).mean(), brute.log_loss(y, p))
    return scores


def test_point_biserial(spark, data_dir, loans, number_scores):
    n = len(loans)
    expected = [
        (
            name,
            n,
            r,
            r and brute.f_test_p_value((n - 2) * r * r / max(1 - r * r, 1e-30), n - 2),
        )
        + (abs(r or 0) > 0.9,)
        for name, (r, _, _) in number_scores.items()
    ]
    assert_same_rows(
        leakage.point_biserial_leakage(spark, data_dir), expected, relative=1e-6
    )


def test_single_feature_logistic(spark, data_dir, number_scores):
    expected = [
        (c, accuracy, loss, accuracy >= 0.99)
        for c, (_, accuracy, loss) in number_scores.items()
    ]
    assert_same_rows(leakage.single_feature_logistic(spark, data_dir), expected)


def test_binary_audit_triggers_exactly_the_expected_checks(
    spark, data_dir, table, loans, number_scores, tmp_path
):
    expected = []
    for name in loans.columns.drop("defaulted"):
        by_value = loans.groupby(name).defaulted.agg(["size", "mean"])
        scores = {"purity": (by_value["mean"][by_value["size"] >= 100].max(), 0.95)}
        if name in number_scores:
            r, accuracy, _ = number_scores[name]
            scores |= {
                "point_biserial": (abs(r or 0), 0.9),
                "accuracy": (accuracy, 0.99),
            }
        elif loans[name].notna().any():
            joint = pd.crosstab(
                loans[name].map(repr), loans.defaulted, normalize=True
            ).to_numpy()
            lift = joint / np.outer(joint.sum(axis=1), joint.sum(axis=0))
            mutual_info = (joint[joint > 0] * np.log(lift[joint > 0])).sum()
            scores |= {
                "mutual_info": (mutual_info, 0.1),
                "accuracy": (joint.max(axis=1).sum(), 0.99),
            }
        expected += [
            (name, check, s)
            for check, (s, threshold) in scores.items()
            if s >= threshold
        ]
        if re.search("status|outcome|label|final|result|decision|paid|closed", name):
            expected.append((name, "name", None))
    assert_same_rows(
        leakage.leakage_audit_binary(spark, data_dir, str(tmp_path)), expected
    )
    output_df = pd.read_parquet(tmp_path / "without_leaks.parquet")
    assert set(output_df) == set(table("loans")) - {name for name, _, _ in expected}
    assert "defaulted" in output_df and len(output_df) == len(table("loans"))


def test_single_feature_softmax(run, table):
    cases = table("dunning_cases").dropna(subset="resolution")
    numeric_df = brute.replace_inf_with_nan(
        cases.select_dtypes("number").drop(columns=["case_id", "loan_id"])
    )
    result = run(leakage.single_feature_multiclass).set_index("column_name")
    assert list(result.index) == list(numeric_df)
    labels = np.unique(cases.resolution, return_inverse=True)[1]
    for name, values in numeric_df.items():
        probs = brute.fit_softmax_probabilities(
            (values - values.mean()).fillna(0).to_numpy()[:, None], labels
        )
        accuracy = (probs.argmax(axis=1) == labels).mean()
        loss = -np.log(probs[np.arange(len(labels)), labels]).mean()
        assert result.loc[name].tolist() == pytest.approx(
            [accuracy, loss, accuracy >= 0.99]
        )
