import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tablewright.functions.schema import (
    FEATURES,
    LABEL,
    PREDICTION,
    PROBABILITY,
    RESIDUAL,
)
from tablewright.functions.vectors import with_sparse_features
from tablewright.models import logistic, newton
from tablewright.models.grouped import fit_by_group, problem_sql
from tablewright.models.linear import fit_least_squares
from tablewright.models.logistic import fit_logistic, fit_logistic_models
from tablewright.models.newton import Problem
from tablewright.operators import metrics
from tablewright.operators.selection import forward_select_features
from tablewright.operators.splits import filter_by_split
from tablewright.operators.target import Target
from tests import brute_force as brute
from tests.compare import assert_same_rows

BINARY = Target.binary("y")
THREE_CLASSES = Target("y", (0, 1, 2))
NUMBER = Target("y")
X = np.random.default_rng(6).normal(size=(600, 4))
NOISE = np.random.default_rng(7).logistic(size=600)
SIGNAL = X @ [2, -1, 0, 0.3] + NOISE


@pytest.fixture
def matrix(frame):
    def build(x, y):
        rows = zip(range(len(y)), np.asarray(x, float).tolist(), np.asarray(y, float))
        return frame(f"id BIGINT, {FEATURES} ARRAY<DOUBLE>, {LABEL} DOUBLE", rows)

    return build


def test_least_squares_splits_coefficient_across_collinear_columns(matrix):
    x = np.column_stack([X[:, 0], 2 * X[:, 0], np.full(600, 5.0), 1e6 + X[:, 1]])
    fit = fit_least_squares(matrix(x, SIGNAL), 4)
    assert fit.coefficients == pytest.approx(brute.fit_linear_regression(x, SIGNAL))


def test_perfect_fit_has_zero_residuals_and_constant_target_has_no_r2(matrix):
    perfect_fit = fit_least_squares(matrix(X, X @ [0.1, 0.2, 0.3, 0.4] + 7), 4)
    assert (
        perfect_fit.r2 == 1
        and perfect_fit.residuals().filter(f"{RESIDUAL} <> 0").isEmpty()
    )
    assert fit_least_squares(matrix(X, np.full(600, 0.1)), 4).r2 is None


@pytest.mark.parametrize(
    ("x", "y"),
    [
        pytest.param(X * [1e-3, 1, 1e3, 1] + [0, 0, 0, 1e7], SIGNAL > 0, id="scales"),
        pytest.param(X, X[:, 0] > 0, id="separable"),
        pytest.param(X[np.argsort(SIGNAL)], np.sort(SIGNAL) > 2, id="sorted by class"),
        pytest.param(X[:, [0, 0, 1, 1]] * [1, 2, 1, 0], SIGNAL > 0, id="collinear"),
    ],
)
def test_logistic_fit_converges_to_optimum(matrix, x, y):
    fit = fit_logistic(matrix(x, y), 4)
    expected = brute.logistic(x, y)
    assert fit.model.coefficients[0] == pytest.approx(expected, rel=1e-6, abs=1e-9)
    assert fit.log_loss == pytest.approx(
        brute.log_loss(y, brute.predict_logistic_probabilities(x, expected))
    )


@pytest.mark.parametrize("most_parameters", [256, 0], ids=["newton", "spark ml"])
def test_both_solvers_fit_softmax_and_lasso_models(
    matrix, monkeypatch, most_parameters
):
    monkeypatch.setattr(logistic, "MAX_NEWTON_PARAMETERS", most_parameters)
    classes = np.digitize(SIGNAL, [-1, 1])
    softmax = fit_logistic(matrix(X, classes), 4, n_classes=3).model
    assert np.allclose(
        softmax.coefficients[:, 1:].T,
        brute.fit_softmax_coefficients(X, classes),
        atol=1e-5,
    )
    (lasso,) = fit_logistic_models(
        matrix(X, SIGNAL > 0), 4, [Problem([0, 1, 2], l2=0, l1=25)]
    )
    expected = [*brute.fit_lasso_logistic(X[:, :3], SIGNAL > 0, 25), 0]
    assert (
        np.allclose(lasso.model.coefficients, expected, atol=1e-5) and expected[3] == 0
    )


def test_logistic_fit_returns_no_model_for_single_class_or_empty_input(matrix):
    assert fit_logistic(matrix(X, np.ones(600)), 4) == logistic.LogisticFit(
        600, 0.0, 1.0
    )
    assert fit_logistic(matrix([], []), 4) == logistic.LogisticFit(0)


def test_sparse_vectors_sum_duplicate_indices_and_skip_invalid_entries(frame):
    entries = [
        (3, 1.0),
        (0, 2.5),
        (3, 0.5),
        (1, 1.0),
        (1, -1.0),
        (9, 1.0),
        (-1, 1.0),
        (None, 1.0),
    ]
    entries += [(2, np.nan), (2, np.inf), (2, None), None]
    df = frame(
        "e ARRAY<STRUCT<slot: INT, weight: DOUBLE>>", [(entries,), ([],), (None,)]
    )
    actual = with_sparse_features(df, "e", 5).select(FEATURES, "n_features").collect()
    assert (
        actual
        == [(Vectors.sparse(5, {0: 2.5, 3: 1.5}), 2)] + [(Vectors.sparse(5, {}), 0)] * 2
    )


def test_forward_selection_skips_collinear_features_and_falls_back_to_all_non_constant(
    matrix,
):
    x = X[:, [0, 0, 1, 2]] * [1, 3, 1, 0]
    names = ["a", "copy", "b", "constant"]
    scores = forward_select_features(matrix(x, SIGNAL), names, NUMBER)
    assert [score.selected for score in scores] == [True, False, True, False]
    fallback_scores = forward_select_features(matrix(x, np.ones(600)), names, NUMBER)
    assert [score.selected for score in fallback_scores] == [True, True, True, False]


def test_metrics_handle_ties_invalid_scores_and_unpredicted_class(
    frame, many_partitions
):
    labels = (SIGNAL > 0).astype(int)
    scores = brute.predict_logistic_probabilities(X, np.ones(5)).round(2)
    rows = [("a", y, 0, [1 - s, s]) for y, s in zip(labels, scores)]
    rows += [("a", 1, 0, invalid) for invalid in (None, [0.5], [0, np.nan], [0, 1.5])]
    rows += [("b", 1, 1, [1, 0])]
    schema = f"model STRING, {LABEL} INT, {PREDICTION} INT, {PROBABILITY} ARRAY<DOUBLE>"
    loss = -np.log(np.where(labels, scores, 1 - scores).clip(1e-15)).mean()
    auc = brute.roc_auc(labels, scores)
    expected = [
        ("a", 604, (labels == 0).sum() / 604, 0.0, 0.0, 0.0, 600, auc, loss),
        ("b", 1, 1.0, 1.0, 1.0, 1.0, 1, None, -np.log(1e-15)),
    ]
    assert_same_rows(metrics.binary_metrics(frame(schema, rows), ["model"]), expected)
    multiclass_df = frame(
        schema, [("c", 0, 0, None), ("c", 0, 7, []), ("c", 2, 2, None)]
    )
    assert_same_rows(
        metrics.multiclass_metrics(multiclass_df),
        [(3, 2 / 3, 2 / 3, 1 / 2, 5 / 9, None)],
    )


def test_non_convergence_is_logged_and_falls_back_to_spark_ml(
    matrix, monkeypatch, caplog
):
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    fit = fit_logistic(matrix(X, SIGNAL > 0), 4)
    assert "didn't converge" in caplog.text
    assert np.allclose(fit.model.coefficients, brute.logistic(X, SIGNAL > 0), atol=1e-5)
    with pytest.raises(ArithmeticError, match="converge"):
        fit_logistic(matrix(X * 1e300, SIGNAL > 0), 4).checked()


def test_grouped_fits_are_independent_of_partitioning(frame):
    y_3_classes = np.digitize(SIGNAL, [-1, 1])
    y_60_classes = np.argsort(np.argsort(SIGNAL)) // 10
    labels = {
        1: SIGNAL > 0,
        2: SIGNAL > 0,
        3: y_3_classes,
        4: np.ones(600),
        5: y_60_classes,
    }
    partition_counts = {1: 1, 2: 7, 3: 2, 4: 1, 5: 1}
    rows = [
        (group, i % partition_counts[group], [float(y[i]), 0.0, *X[i]])
        for group, y in labels.items()
        for i in range(600)
    ]
    tasks = frame("g BIGINT, n_classes INT", zip(labels, [2, 2, 3, 2, 60]))
    tasks = tasks.selectExpr("*", f"array({problem_sql('sequence(0, 3)')}) AS problems")
    fits_df = fit_by_group(
        frame("g BIGINT, p INT, v ARRAY<DOUBLE>", rows), "g", "p", "v", tasks
    )
    fits = {group: np.array(fit.coefficients) for group, (fit,) in fits_df.collect()}
    assert np.allclose([fits[1][1], fits[2][1]], brute.logistic(X, SIGNAL > 0))
    assert np.allclose(
        fits[3][:, 1:].T, brute.fit_softmax_coefficients(X, y_3_classes), atol=1e-6
    )
    assert np.allclose(
        fits[5][:, 1:].T, brute.fit_softmax_coefficients(X, y_60_classes), atol=0.02
    )
    assert fits[4].item() is None
