"""Feature selection using univariate ANOVA scores and forward selection."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tablewright.functions.expressions import (
    aggregate,
    with_sql_columns,
    over,
    quote_identifier,
)
from tablewright.functions.schema import FEATURES, LABEL
from tablewright.operators.cells import COLUMN_KEY, cells
from tablewright.operators.scatter import compute_scatter, normalise_columns
from tablewright.operators.target import Target
from tablewright.runtime import create_small_df

# A feature or target is fully explained once its residual share of variance falls below this.
_RESIDUAL_TOLERANCE = 1e-9


def anova_scores(df: DataFrame, features: Sequence[str], target_col: str) -> DataFrame:
    """Rank numeric features by one-way ANOVA F-statistic across the classes of ``target_col``."""
    labelled_df = with_sql_columns(df, **{LABEL: quote_identifier(target_col)}).filter(
        f"{LABEL} IS NOT NULL"
    )
    cells_df = cells(labelled_df, features, [LABEL])
    class_stats_df = aggregate(
        cells_df.filter("number IS NOT NULL"),
        [*COLUMN_KEY, LABEL],
        n="count(*)",
        mean="avg(number)",
        within="IF(min(number) < max(number), var_pop(number) * count(*), 0)",
    )
    centred_df = with_sql_columns(
        class_stats_df,
        gap=f"mean - sum(n * mean) {over(COLUMN_KEY)} / sum(n) {over(COLUMN_KEY)}",
    )
    f_stat_sql = "try_divide(sum(n * gap * gap) * (sum(n) - count(*)), sum(within) * (count(*) - 1))"
    score_rows = aggregate(
        centred_df, COLUMN_KEY, n="sum(n)", n_classes="count(*)", f=f_stat_sql
    ).collect()
    scores = dict.fromkeys(features, (0, 0, None)) | {
        row.column_name: row[1:] for row in score_rows
    }

    def sort_key(name: str) -> tuple:
        f_stat = scores[name][-1]
        return f_stat is None, -(f_stat or 0.0), name

    ranked = enumerate(sorted(features, key=sort_key), 1)
    schema = (
        "feature STRING, n BIGINT, n_classes INT, f_statistic DOUBLE, feature_rank INT"
    )
    return create_small_df(
        df.sparkSession, [(c, *scores[c], rank) for rank, c in ranked], schema
    )


class FeatureScore(NamedTuple):
    feature: str
    score: float
    selected: bool


def forward_select_features(
    df: DataFrame, features: Sequence[str], target: Target, most: int | None = None
) -> list[FeatureScore]:
    """Run forward selection on the named ``FEATURES``, for up to ``most`` steps if specified.

    Each step adds the feature that explains the most residual variance in the target, or in its
    one-hot class indicators, until the gain no longer improves the Akaike information criterion
    (AIC). Features nearly collinear with a selected one add nothing and are skipped. Each score is
    the additional share of target variance that the feature explains. If no feature improves the
    fit, all non-constant features are selected. The data is scanned once.
    """
    target_exprs = [f"double({LABEL} = {k})" for k in range(target.n_classes)] or [
        LABEL
    ]
    moments = compute_scatter(
        df, [FEATURES, *target_exprs], len(features) + len(target_exprs)
    )
    predictors, residuals = np.hsplit(
        normalise_columns(moments.centred), [len(features)]
    )
    scores = np.zeros(len(features))
    for _ in features[:most]:
        squared_norms = (predictors**2).sum(axis=0)
        is_candidate = squared_norms > _RESIDUAL_TOLERANCE
        gains = (
            is_candidate
            * ((predictors.T @ residuals) ** 2).sum(axis=1)
            / np.where(is_candidate, squared_norms, 1.0)
        )
        best_idx = int(np.argmax(gains >= gains.max() * (1 - _RESIDUAL_TOLERANCE)))
        if gains[best_idx] <= max(
            2 * (residuals**2).sum() / max(moments.n, 1), _RESIDUAL_TOLERANCE
        ):
            break
        scores[best_idx] = gains[best_idx] / len(target_exprs)
        direction = predictors[:, [best_idx]] / np.sqrt(squared_norms[best_idx])
        predictors, residuals = (
            matrix - direction @ (direction.T @ matrix)
            for matrix in (predictors, residuals)
        )
    is_selected = scores > 0 if scores.any() else ~moments.is_constant[: len(features)]
    return list(map(FeatureScore, features, scores.tolist(), is_selected.tolist()))
