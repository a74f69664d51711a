import json
import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tablewright.queries import classification
from tests import brute_force as brute
from tests.brute_force import CREDIT_FEATURES
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def credit(table):
    return brute.labelled(table("credit_files"), "delinquent", CREDIT_FEATURES)


def test_logistic_baseline(spark, data_dir, credit, tmp_path):
    rows, x, y = credit
    coefficients = brute.logistic(x[:, :16], y)
    p = brute.predict_logistic_probabilities(x[:, :16], coefficients)
    pearson = (y - p) / np.sqrt(p * (1 - p))
    root_residuals = np.sign(pearson) * np.sqrt(np.abs(pearson))
    loss = [brute.log_loss(y, p)] * len(y)
    result = classification.logistic_baseline(spark, data_dir, str(tmp_path))
    assert_same_rows(result, zip(rows.file_id, p, pearson, root_residuals, loss))
    saved_coefficients = json.loads((tmp_path / "coefficients.json").read_text())
    assert list(saved_coefficients.values()) == pytest.approx(coefficients)
    histogram = pd.read_parquet(
        tmp_path / "root_residual_histogram.parquet"
    ).sort_values("bin_no")
    assert np.array_equal(histogram.n_rows, np.histogram(root_residuals, 30)[0])


def test_variance_inflation(spark, data_dir, credit):
    vif_pairs = zip(
        brute.variance_inflation_factors(credit[1]),
        brute.variance_inflation_factors(credit[1], centred=False),
    )
    expected = [
        (
            name,
            *(None if vif == math.inf else vif for vif in vif_pair),
            (vif_pair[0] or 0) > 10,
        )
        for name, vif_pair in zip(CREDIT_FEATURES, vif_pairs)
    ]
    assert_same_rows(
        classification.variance_inflation(spark, data_dir), expected, relative=1e-7
    )


def test_perfect_correlation_pairs(spark, data_dir, credit):
    _, x, y = credit
    r = pd.DataFrame(x, columns=CREDIT_FEATURES).assign(y=y).corr()
    relevance = r.y.abs()
    expected = [
        (
            a,
            b,
            r[a][b],
            relevance[a],
            relevance[b],
            a if relevance[a] < relevance[b] - 1e-9 else b,
        )
        for a, b in combinations(CREDIT_FEATURES, 2)
        if abs(r[a][b]) >= 0.9999
    ]
    assert_same_rows(
        classification.perfect_correlation_pairs(spark, data_dir), expected
    )


def test_condition_number_and_dependencies(spark, data_dir, credit, tmp_path):
    expected = []
    design = brute.add_intercept(credit[1])
    normalised = design / np.linalg.norm(design, axis=0)
    for n_features in (8, 16, 24):
        eigenvalues = np.linalg.svd(design[:, : n_features + 1], compute_uv=False) ** 2
        near_singular = eigenvalues[0] > 1e12 * eigenvalues[-1]
        condition_number = None if near_singular else eigenvalues[0] / eigenvalues[-1]
        rank_deficiency = (
            n_features
            + 1
            - np.linalg.matrix_rank(normalised[:, : n_features + 1], tol=1e-6)
        )
        expected.append(
            (
                n_features,
                eigenvalues[0],
                condition_number,
                near_singular,
                rank_deficiency,
            )
        )
    result = classification.design_condition_number(spark, data_dir, str(tmp_path))
    assert_same_rows(result, expected)
    for names in json.loads((tmp_path / "dependencies.json").read_text())["24"]:
        dependent_columns = normalised[
            :, np.isin(["intercept", *CREDIT_FEATURES], names)
        ]
        assert np.linalg.matrix_rank(dependent_columns, tol=1e-6) == len(names) - 1


def test_prune_and_refit(spark, data_dir, credit):
    _, x, y = credit
    statuses = [
        "constant" if vif is None else "collinear" if vif > 10 else "kept"
        for vif in brute.variance_inflation_factors(x)
    ]
    x_pruned = x[:, np.equal(statuses, "kept")]
    losses = [
        brute.log_loss(y, brute.predict_logistic_probabilities(m, brute.logistic(m, y)))
        for m in (x, x_pruned)
    ]
    coefficients = iter(brute.logistic(x_pruned, y)[1:])
    expected = [
        (name, status, next(coefficients) if status == "kept" else None, *losses)
        for name, status in zip(CREDIT_FEATURES, statuses)
    ]
    assert_same_rows(
        classification.prune_collinear_and_refit(spark, data_dir), expected
    )


def test_recommendation(spark, data_dir, table, many_partitions):
    features = (
        "amount funded_amount credit_score months_since_arrears fee_share policy_code"
    )
    loans = table("loans").sort_values(["issued_at", "loan_id"])
    _, x, y = brute.labelled(loans, "defaulted", features.split())
    vifs = np.array(brute.variance_inflation_factors(x), float)
    x_pruned = x[:, vifs <= 10]
    p = brute.predict_logistic_probabilities(
        x_pruned, brute.logistic(x_pruned, y, l2=0)
    )
    statistic = brute.durbin_watson((y - p) / np.sqrt(p * (1 - p)))
    counts = len(y), np.isnan(vifs).sum(), (vifs > 10).sum()
    recommendation = (
        "parametric" if not counts[2] and 1.5 <= statistic <= 2.5 else "non-parametric"
    )
    expected = [(*counts, brute.log_loss(y, p), statistic, recommendation)]
    assert_same_rows(
        classification.classification_recommendation(spark, data_dir), expected
    )


def test_separability_vote(spark, data_dir, credit):
    _, x, y = credit
    auc = brute.roc_auc(
        y, brute.predict_logistic_probabilities(x, brute.logistic(x, y))
    )
    expected = [(len(y), auc, "linear" if auc > 0.8 else "non-linear")]
    assert_same_rows(classification.separability_vote(spark, data_dir), expected)
