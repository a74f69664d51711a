"""Batched logistic regression.

Audits and hyperparameter searches fit dozens of small models to the same data: one per column, or
per fold and penalty. A single aggregation computes the gradients and Hessians of all of them, so
Newton's method needs only a few passes in total, whereas Spark ML takes dozens per model. The
Hessian grows quadratically with the feature count, so wide and sparse matrices use Spark ML instead.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from tablewright.functions.expressions import with_sql_columns, literal, select
from tablewright.functions.schema import (
    FEATURES,
    FOLD,
    LABEL,
    PREDICTION,
    PROBABILITY,
    RESIDUAL,
)
from tablewright.functions.vectors import (
    as_arrays,
    as_vectors,
    with_class_count,
    with_features,
)
from tablewright.models.linear import LOGIT, SOFTMAX, LinearModel, with_probabilities
from tablewright.models.newton import (
    MAX_JOINT_PARAMETERS,
    Problem,
    Solution,
    relative_margins,
    solve,
)
from tablewright.operators.blocks import cached_blocks, iter_matrix_blocks
from tablewright.operators.metrics import ACCURACY
from tablewright.runtime import run_concurrently, spread

MAX_NEWTON_PARAMETERS = MAX_JOINT_PARAMETERS
CLASS = "__class"

_EFFORT_PER_MODEL = 1 / 8
_NEGLIGIBLE_WEIGHT = 1e-24

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticFit:
    """A model with its mean log loss and accuracy on its ``n`` training rows.

    ``model`` is None if there are fewer than two classes. If the fit failed, so are the metrics.
    """

    n: int
    log_loss: float | None = None
    accuracy: float | None = None
    model: LinearModel | None = None

    @staticmethod
    def of_one_class(n: int) -> LogisticFit:
        return LogisticFit(n, 0.0, 1.0) if n else LogisticFit(0)

    def checked(self) -> LogisticFit:
        """Return this fit, or raise ``ArithmeticError`` if it failed."""
        if self.n and self.log_loss is None:
            raise ArithmeticError(
                "The logistic fit didn't converge; a feature may be too large."
            )
        return self


def n_outputs(n_classes: int) -> int:
    return n_classes if n_classes > 2 else 1


def is_wide(width: int, n_classes: int) -> bool:
    """Return whether a model has too many parameters for Newton's method."""
    return n_outputs(n_classes) * (1 + width) > MAX_NEWTON_PARAMETERS


def _as_model(coefficients: np.ndarray, problem: Problem, width: int) -> LinearModel:
    padded = np.zeros((len(coefficients), width + 1))
    padded[:, [0, *(column + 1 for column in problem.columns)]] = coefficients
    return LinearModel.of(padded, LOGIT if len(padded) == 1 else SOFTMAX)


def _fit_jointly(
    rows: DataFrame, width: int, n_classes: int, problems: Sequence[Problem]
) -> list[LogisticFit]:
    matrix = as_arrays(spread(rows, len(problems) * _EFFORT_PER_MODEL))
    with cached_blocks(
        matrix, [LABEL, FOLD if FOLD in rows.columns else "0", FEATURES]
    ) as blocks:
        solutions = solve(blocks, problems, n_outputs(n_classes))

    def build_fit(problem: Problem, solution: Solution) -> LogisticFit:
        n = int(solution.class_sizes.sum())
        if solution.class_sizes.max() == n:
            return LogisticFit.of_one_class(n)
        if solution.out_of_passes:
            logger.warning(
                "Newton's method didn't converge, so Spark ML fits the model instead."
            )
            return _fit_wide(rows, width, n_classes, problem)
        if solution.coefficients is None:
            return LogisticFit(n)
        model = _as_model(solution.coefficients, problem, width)
        return LogisticFit(n, float(solution.loss) / n, solution.n_right / n, model)

    return list(map(build_fit, problems, solutions))


def _with_scale_floor(weighted_df: DataFrame, width: int, l2: float) -> DataFrame:
    """Append a synthetic row with negligible weight to speed up Spark ML's solver.

    The solver divides each feature by its standard deviation. This is tiny for rare features, which
    inflates their penalty and stalls convergence. The extra row adds to every variance what the
    penalty adds to the Hessian, and shifts the optimum by less than rounding error. It is for binary
    classification only, because it overflows Spark's softmax loss.
    """
    value = literal(math.sqrt(4 * l2 / _NEGLIGIBLE_WEIGHT))
    floor_exprs = {FEATURES: f"array_repeat({value}, {width})", LABEL: "0D"}
    floor_df = select(
        weighted_df.sparkSession.range(0, 1, 1, 1),
        **floor_exprs,
        weight=literal(_NEGLIGIBLE_WEIGHT),
    )
    return weighted_df.union(as_vectors(floor_df))


def fit_with_spark_ml(
    rows: DataFrame,
    width: int,
    n_classes: int = 2,
    l2: float = 1.0,
    l1: float = 0.0,
    tolerance: float = 1e-12,
) -> LogisticRegressionModel | None:
    """Minimise the Newton solver's objective with Spark ML, which keeps vectors sparse.

    Return None if there are fewer than two classes.
    """
    n, has_two_classes = rows.selectExpr(
        "count(*)", f"min({LABEL}) < max({LABEL})"
    ).first()
    if not has_two_classes:
        return None
    estimator = LogisticRegression(
        featuresCol=FEATURES,
        labelCol=LABEL,
        weightCol="weight",
        regParam=(l1 + l2) / n,
        elasticNetParam=l1 / (l1 + l2) if l1 else 0.0,
        standardization=False,
        tol=tolerance,
        maxIter=1000,
    )
    weighted_df = select(as_vectors(rows), [FEATURES, LABEL], weight="1D")
    if n_classes == 2:
        weighted_df = _with_scale_floor(weighted_df, width, l2)
    model = estimator.fit(with_class_count(weighted_df, n_classes))
    if model.summary.totalIterations >= estimator.getMaxIter():
        logger.warning(
            "A logistic fit was still improving after %d steps.", estimator.getMaxIter()
        )
    return model


def _fit_wide(
    rows: DataFrame, width: int, n_classes: int, problem: Problem
) -> LogisticFit:
    train_df = (
        rows
        if problem.held_out is None
        else rows.filter(f"{FOLD} <> {problem.held_out}")
    )
    projected_df = train_df
    if list(problem.columns) != list(range(width)):
        projected_df = with_features(
            as_arrays(train_df), [f"{FEATURES}[{c}]" for c in problem.columns]
        )
    spark_model = fit_with_spark_ml(
        projected_df, len(problem.columns), n_classes, problem.l2, problem.l1
    )
    if spark_model is None:
        return LogisticFit.of_one_class(train_df.count())
    parameters = (
        spark_model.interceptVector.toArray(),
        spark_model.coefficientMatrix.toArray(),
    )
    model = _as_model(np.column_stack(parameters), problem, width)
    metric_exprs = "count(*)", f"avg(-ln({PROBABILITY}[int({LABEL})]))", ACCURACY
    return LogisticFit(
        *model.transform(train_df).selectExpr(*metric_exprs).first(), model
    )


def fit_logistic_models(
    rows: DataFrame, width: int, problems: Sequence[Problem], n_classes: int = 2
) -> list[LogisticFit]:
    """Fit one model per problem to labelled rows whose ``FEATURES`` have length ``width``."""
    if not problems:
        return []
    if not is_wide(max(len(problem.columns) for problem in problems), n_classes):
        return _fit_jointly(rows, width, n_classes, problems)
    return run_concurrently(
        *(partial(_fit_wide, rows, width, n_classes, p) for p in problems)
    )


def fit_logistic(
    rows: DataFrame, width: int, n_classes: int = 2, l2: float = 1.0
) -> LogisticFit:
    """Fit a single model using all features."""
    return fit_logistic_models(rows, width, [Problem(range(width), l2)], n_classes)[0]


def score_folds(
    rows: DataFrame, models: Mapping[tuple[int, int], LinearModel]
) -> DataFrame:
    """Score each row with its fold's models in one pass; ``models`` is keyed by ``(fold, trial)``."""
    coefficients = {key: model.coefficients for key, model in models.items()}

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_matrix_blocks(batches):
            for (fold, trial), weights in coefficients.items():
                fold_rows = block[block[:, 1] == fold]
                odds = np.exp(
                    relative_margins(
                        weights[:, :1] + weights[:, 1:] @ fold_rows[:, 2:].T
                    )
                )
                offsets = np.arange(len(fold_rows) + 1, dtype=np.int32) * len(odds)
                probabilities = pa.ListArray.from_arrays(
                    offsets, (odds / odds.sum(axis=0)).T.ravel()
                )
                keys = {
                    "trial": np.full(len(fold_rows), trial),
                    FOLD: np.full(len(fold_rows), fold),
                }
                yield pa.record_batch(
                    keys | {LABEL: fold_rows[:, 0], "chances": probabilities}
                )

    schema = f"trial BIGINT, {FOLD} BIGINT, {LABEL} DOUBLE, chances ARRAY<DOUBLE>"
    matrix = select(as_arrays(spread(rows, len(models) / 8)), [LABEL, FOLD, FEATURES])
    return with_probabilities(matrix.mapInArrow(score_batches, schema), "chances")


def with_pearson_residuals(scored_df: DataFrame) -> DataFrame:
    """Explode rows by ``CLASS`` and add Pearson residuals.

    ``PREDICTION`` is the class probability p, and ``RESIDUAL`` is (y - p) / sqrt(p * (1 - p)). For
    binary models only the positive class is emitted, since the two residuals differ only in sign.
    """
    classes = f"sequence(int(size({PROBABILITY}) = 2), size({PROBABILITY}) - 1)"
    prob = f"{PROBABILITY}[{CLASS}]"
    # 1 - p loses precision when p is near 1, so sum the other probabilities instead.
    smaller_sum = (
        f"aggregate({PROBABILITY}, 0D, (so_far, p) -> so_far + IF(p < {prob}, p, 0))"
    )
    complement = f"IF({prob} > 0.5, {smaller_sum}, 1 - {prob})"
    positive = f"sqrt(try_divide({complement}, {prob}))"
    negative = f"-sqrt(try_divide({prob}, {complement}))"
    exploded_df = with_sql_columns(scored_df, **{CLASS: f"explode({classes})"})
    return with_sql_columns(
        exploded_df,
        **{
            PREDICTION: prob,
            RESIDUAL: f"IF({LABEL} = {CLASS}, {positive}, {negative})",
        },
    )
