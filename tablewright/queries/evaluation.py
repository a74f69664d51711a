"""Model evaluation jobs based on logged predictions and archived leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.expressions import aggregate, numeric_sql, select
from tablewright.functions.schema import LABEL, PREDICTION, PROBABILITY
from tablewright.operators import leaderboards, metrics
from tablewright.queries.tables import read

_RUN_KEY = ["run_id"]
_MODEL_KEY = ["model"]

IS_BINARY_OUTCOME = (
    "task = 'binary' AND actual_class IN (0, 1) AND predicted_class IN (0, 1)"
)
CLASS_OUTCOME = {LABEL: "actual_class", PREDICTION: "predicted_class"}
_VALUE_OUTCOME = {
    LABEL: numeric_sql("actual_value"),
    PREDICTION: numeric_sql("predicted_value"),
}


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, condition: str, **columns: str
) -> DataFrame:
    """Load deduplicated predictions matching ``condition`` with a non-null label and prediction."""
    predictions = read(spark, data_dir, "predictions").filter(condition)
    projected_df = select(predictions, ["prediction_id", *_MODEL_KEY], **columns)
    return projected_df.filter(
        f"{LABEL} IS NOT NULL AND {PREDICTION} IS NOT NULL"
    ).distinct()


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1, exact ROC AUC and log loss per binary classifier."""
    columns = CLASS_OUTCOME | {PROBABILITY: "probabilities"}
    return metrics.binary_metrics(
        _load_labelled_predictions(spark, data_dir, IS_BINARY_OUTCOME, **columns),
        _MODEL_KEY,
    )


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro-averaged metrics and one-vs-rest ROC AUC per multiclass model."""
    columns = CLASS_OUTCOME | {PROBABILITY: "probabilities"}
    predictions = _load_labelled_predictions(
        spark, data_dir, "task = 'multiclass'", **columns
    )
    return metrics.multiclass_metrics(predictions, _MODEL_KEY)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared and RMSE per regression model."""
    predictions = _load_labelled_predictions(
        spark, data_dir, "task = 'regression'", **_VALUE_OUTCOME
    )
    return metrics.regression_metrics(predictions, _MODEL_KEY)


def status_quo_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's accuracy or R-squared with the ``status_quo`` baseline.

    The training and validation splits are compared separately.
    """
    condition = "data_split IN ('train', 'validation') AND task IN ('binary', 'multiclass', 'regression')"
    outcome_exprs = {
        name: f"IF(task = 'regression', {_VALUE_OUTCOME[name]}, {CLASS_OUTCOME[name]})"
        for name in CLASS_OUTCOME
    }
    predictions = _load_labelled_predictions(
        spark,
        data_dir,
        condition,
        task="task",
        data_split="data_split",
        **outcome_exprs,
    )
    score_expr = f"IF(task = 'regression', {metrics.R_SQUARED}, {metrics.ACCURACY})"
    scores = aggregate(
        predictions, ["task", "data_split", *_MODEL_KEY], n="count(*)", score=score_expr
    )
    return metrics.compare_to_baseline(
        scores, "status_quo", within=["task", "data_split"]
    )


def best_model_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model in each archived run, ranked by the run's first recorded metric."""
    return leaderboards.best_per_run(read(spark, data_dir, "leaderboards"), _RUN_KEY)


def best_model_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model per family in each archived run."""
    return leaderboards.best_per_family(read(spark, data_dir, "leaderboards"), _RUN_KEY)


def leaderboard_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the archived leaderboards to one row per model and metric, for comparison charts."""
    return leaderboards.metric_rows(read(spark, data_dir, "leaderboards"), _RUN_KEY)
