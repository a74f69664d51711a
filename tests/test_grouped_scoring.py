"""Tests that grouped fitting and scoring avoid redundant work per row or solver iteration."""

import numpy as np
import pytest

from tablewright.functions.schema import FEATURES, FOLD
from tablewright.models import grouped, newton


@pytest.mark.parametrize("keys", [["g"], ["g", FOLD]])
def test_batched_margins_exactly_match_row_wise_margins(frame, keys):
    rng = np.random.default_rng(1)
    shapes = {1: (1, 5), 2: (3, 40), 3: (2, 0)}
    feature_counts = {
        group: n_features for group, (_, n_features) in shapes.items()
    } | {4: 2}
    feature_rows = [
        (group, i % 3, i, i % 2, rng.normal(size=n_features).tolist())
        for group, n_features in feature_counts.items()
        for i in range(20)
    ]
    model_rows = [
        (
            group,
            f"fit {fold}",
            fold,
            rng.normal(size=(n_outputs, n_features + 1)).tolist(),
        )
        for group, (n_outputs, n_features) in (shapes | {5: (1, 1)}).items()
        for fold in range(3)
    ]
    df = frame(
        f"g BIGINT, p INT, id INT, {FOLD} INT, {FEATURES} ARRAY<DOUBLE>",
        feature_rows * 2,
    )
    models = frame(
        f"g BIGINT, name STRING, {FOLD} INT, coefficients ARRAY<ARRAY<DOUBLE>>",
        model_rows,
    )
    models = models.select(*keys, "name", "coefficients")
    columns = ["g", "id", "name"]
    actual = (
        grouped.with_margins(df, "g", "p", models)
        .select(*columns, grouped.MARGINS)
        .collect()
    )
    row_wise_sql = grouped.margins_sql("coefficients", FEATURES)
    assert actual and sorted(actual) == sorted(
        df.join(models, keys).selectExpr(*columns, row_wise_sql).collect()
    )


def test_fold_rows_are_selected_once_across_iterations_and_penalties():
    array_index_flags = []

    class IndexTrackingArray(np.ndarray):
        def __getitem__(self, index):
            array_index_flags.append(isinstance(index, np.ndarray))
            return np.asarray(self)[index]

    x = np.random.default_rng(2).normal(size=(200, 3))
    block = np.c_[x.sum(axis=1) > 0, np.arange(200) % 2, x[:, :2]]
    problems = [
        newton.Problem([0, 1], l2, held_out=fold) for fold in (0, 1) for l2 in (1, 10)
    ]
    _, solutions, _ = newton.fit_subsample(
        block.view(IndexTrackingArray), 1, problems, 1
    )
    assert all((solution.coefficients[0, 1:] > 0).all() for solution in solutions)
    assert sum(array_index_flags) == 2
