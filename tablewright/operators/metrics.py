"""Evaluation metrics, computed for any number of models or folds at once.

The metrics read the reserved columns that the library's models write: ``LABEL``, ``PREDICTION``
and, for classification, the ``PROBABILITY`` array. ``by`` lists the grouping columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewright.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    over,
    quote_identifier,
    safe_divide,
    select,
)
from tablewright.functions.schema import LABEL, PREDICTION, PROBABILITY
from tablewright.operators.ordering import (
    RANGE_ID,
    repartition_by_range_id,
    with_range_id,
)
from tablewright.operators.target import Target

PROBABILITY_EPSILON = 1e-15

ACCURACY = f"avg(int({LABEL} = {PREDICTION}))"
_SQUARED_ERROR = f"avg(pow({LABEL} - {PREDICTION}, 2))"
R_SQUARED = f"IF(min({LABEL}) < max({LABEL}), 1 - try_divide({_SQUARED_ERROR}, var_pop({LABEL})), NULL)"

# Per-class metrics, derived from the confusion counts.
PRECISION = safe_divide("tp", "tp + fp")
RECALL = safe_divide("tp", "tp + fn")
F1 = safe_divide("2 * tp", "2 * tp + fp + fn")


def confusion_counts(positive_label: str = "1") -> dict[str, str]:
    """Return the SQL aggregates ``tp``, ``fp``, ``fn`` and ``tn`` for ``positive_label``."""
    actual = f"{LABEL} = {positive_label}"
    predicted = f"{PREDICTION} = {positive_label}"
    return {
        "tp": f"count_if({actual} AND {predicted})",
        "fp": f"count_if(NOT {actual} AND {predicted})",
        "fn": f"count_if({actual} AND NOT {predicted})",
        "tn": f"count_if(NOT {actual} AND NOT {predicted})",
    }


def _one_vs_rest_metrics(
    df: DataFrame, by: Sequence[str], classes_sql: str
) -> DataFrame:
    """Compute confusion counts, log loss and exact ROC AUC per group and class in ``classes_sql``.

    AUC counts the negatives ranked below each positive. Rows are aggregated by score and range
    partitioned. Counts are computed within each range and then combined using the range totals, so
    no task has to hold an entire group.
    """
    group_keys = [*by, "__class"]
    probability_sql = f"get({PROBABILITY}, __class)"
    scored_df = with_sql_columns(
        with_sql_columns(df, __class=f"explode({classes_sql})"),
        __score=f"IF({probability_sql} >= 0 AND {probability_sql} <= 1, {probability_sql}, NULL)",
    )
    count_exprs = confusion_counts("__class")
    by_score_df = aggregate(scored_df, [*group_keys, "__score"], **count_exprs)
    counts_df = with_sql_columns(
        repartition_by_range_id(with_range_id(by_score_df, [*group_keys, "__score"])),
        positives="IF(__score IS NULL, 0, tp + fn)",
        negatives="IF(__score IS NULL, 0, fp + tn)",
    )
    sum_exprs = {
        name: f"sum({name})" for name in (*count_exprs, "positives", "negatives")
    }
    epsilon = literal(PROBABILITY_EPSILON)
    range_totals_df = aggregate(
        with_sql_columns(
            counts_df,
            through=f"sum(negatives) {over([*group_keys, RANGE_ID], '__score')}",
        ),
        [*group_keys, RANGE_ID],
        wins="sum(positives * (through - negatives / 2))",
        loss=f"sum(0 - positives * ln(greatest(__score, {epsilon}))"
        f" - negatives * ln(greatest(1 - __score, {epsilon})))",
        **sum_exprs,
    )
    return aggregate(
        with_sql_columns(
            range_totals_df, through=f"sum(negatives) {over(group_keys, RANGE_ID)}"
        ),
        group_keys,
        roc_auc="try_divide(sum(wins + double(positives) * (through - negatives)),"
        " double(sum(positives)) * sum(negatives))",
        log_loss="try_divide(sum(loss), sum(positives + negatives))",
        **sum_exprs,
    )


def binary_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, class 1 precision, recall and F1, and ROC AUC and log loss of scored rows."""
    return select(
        _one_vs_rest_metrics(df, by, "array(1)"),
        by,
        n="tp + fp + fn + tn",
        accuracy="(tp + tn) / (tp + fp + fn + tn)",
        precision_score=PRECISION,
        recall_score=RECALL,
        f1=F1,
        n_scored="positives + negatives",
        roc_auc="roc_auc",
        log_loss="log_loss",
    )


def multiclass_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, macro averages over the observed classes, and mean one-vs-rest ROC AUC."""
    scored_classes_sql = f"sequence(0, greatest(size({PROBABILITY}) - 1, 0))"
    classes_sql = (
        f"array_union({scored_classes_sql}, array(int({LABEL}), int({PREDICTION})))"
    )
    observed_filter = "FILTER (WHERE tp + fp + fn > 0)"
    return aggregate(
        _one_vs_rest_metrics(df, by, classes_sql),
        by,
        n="sum(tp + fn)",
        accuracy="sum(tp) / sum(tp + fn)",
        precision_macro=f"avg({PRECISION}) {observed_filter}",
        recall_macro=f"avg({RECALL}) {observed_filter}",
        f1_macro=f"avg({F1}) {observed_filter}",
        roc_auc_ovr="avg(roc_auc)",
    )


def regression_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute R-squared, relative to each group's own mean, and RMSE."""
    return aggregate(df, by, n="count(*)", r2=R_SQUARED, rmse=f"sqrt({_SQUARED_ERROR})")


def compute_metrics(target: Target, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute regression, binary or multiclass metrics, depending on the target type."""
    if target.is_regression:
        return regression_metrics(df, by)
    return binary_metrics(df, by) if target.is_binary else multiclass_metrics(df, by)


def get_primary_metric(target: Target) -> str:
    """Return the name of the ``compute_metrics`` column used for model tuning."""
    if target.is_regression:
        return "r2"
    return "roc_auc" if target.is_binary else "roc_auc_ovr"


def compare_to_baseline(
    scores_df: DataFrame, baseline: str, within: Sequence[str]
) -> DataFrame:
    """Compare each ``model``'s ``score`` with that of the baseline model in the same group.

    ``scores_df`` has one row per model and group. Baseline rows are excluded from the result.
    """
    is_baseline = f"model = {literal(baseline)}"
    baseline_column = f"{baseline}_score"
    compared_df = with_sql_columns(
        scores_df,
        **{baseline_column: f"max(IF({is_baseline}, score, NULL)) {over(within)}"},
    )
    return with_sql_columns(
        compared_df.filter(f"NOT {is_baseline}"),
        gain=f"score - {quote_identifier(baseline_column)}",
    )
