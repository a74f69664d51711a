"""End-to-end training pipeline for all uploads in one batch: holdout split, profiling,
preprocessing, tuning, scoring and reporting."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tablewright.functions.expressions import (
    aggregate,
    array_of,
    with_sql_columns,
    literal,
    deterministic_uniform,
    select,
)
from tablewright.functions.schema import (
    FEATURES,
    FOLD,
    LABEL,
    PREDICTION,
    PROBABILITY,
    SPLIT,
)
from tablewright.models.families import Logistic, Ridge
from tablewright.models.grouped import MARGINS, fit_by_group, problem_sql, with_margins
from tablewright.models.linear import (
    IDENTITY,
    SOFTMAX,
    least_squares,
    r_squared,
    with_predictions,
)
from tablewright.operators import splits
from tablewright.operators.leakage import DEFAULT_THRESHOLDS, LeakageThresholds
from tablewright.operators.metrics import multiclass_metrics, regression_metrics
from tablewright.operators.scatter import ScatterMatrix, scatter_by_group
from tablewright.operators.splits import HOLDOUT, N_FOLDS, WORK, filter_by_split
from tablewright.plans.upload_examination import (
    IS_REGRESSION,
    REPORTED_COLUMNS,
    profile_uploads,
    infer_upload_schemas,
    parse_uploads,
    with_parsed_cells,
    with_encoded_features,
)
from tablewright.runtime import checkpoint, run_concurrently, union_all
from tablewright.sources.outputs import OutputWriter
from tablewright.sources.uploads import SLICE_KEY, UPLOAD_KEY, join_upload_metadata

MIN_LINES = 50

_LINE_KEY = [*UPLOAD_KEY, "line_no"]
_LOGISTIC_C_GRID = Logistic.grid["c"]
(_RIDGE_PENALTY,) = Ridge.grid["alpha"]


def _fit_ridge(moments: ScatterMatrix) -> dict:
    """Fit ridge regression, falling back to the target mean if the sums of squares overflow."""
    if not np.isfinite(moments.squares).all():
        return {
            "coefficients": [np.r_[moments.mean[-1], np.zeros(len(moments.mean) - 1)]]
        }
    coefficients = least_squares(moments, _RIDGE_PENALTY)
    return {"coefficients": [coefficients], "r2": r_squared(moments, coefficients)}


def _fit_regressors(train_df: DataFrame) -> DataFrame:
    schema = "coefficients ARRAY<ARRAY<DOUBLE>>, r2 DOUBLE"
    fits = scatter_by_group(
        train_df, "upload_id", f"array_append({FEATURES}, {LABEL})", _fit_ridge, schema
    )
    leaderboard_entry = f"struct({literal(_RIDGE_PENALTY)} AS setting, 'work_r2' AS metric, r2 AS score)"
    return select(
        fits,
        [*UPLOAD_KEY, "coefficients"],
        model=literal(Ridge.name),
        setting=literal(_RIDGE_PENALTY),
        leaderboard=f"array({leaderboard_entry})",
    )


def _fit_classifiers(train_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fit a logistic model per upload, selecting C by mean cross-validated ROC AUC.

    Each C is fitted once per held-out fold and once on all training rows. Falls back to the
    weakest regularisation if no score is defined, and to the class priors if no fit succeeds.
    """
    uniform_expr = deterministic_uniform("fold", _LINE_KEY, splits.TRAINING_SEED)
    train_df = with_sql_columns(train_df, **{FOLD: f"int({uniform_expr} * {N_FOLDS})"})
    grid_size = len(_LOGISTIC_C_GRID)
    all_feature_indices = "transform(sources, (source, position) -> position)"
    problems = ", ".join(
        problem_sql(all_feature_indices, literal(1 / c), f"int({literal(fold)})")
        for fold in (*range(N_FOLDS), None)
        for c in _LOGISTIC_C_GRID
    )
    tasks = with_sql_columns(profiles, problems=f"array({problems})")
    fits = fit_by_group(
        train_df, *SLICE_KEY, f"array({LABEL}, {FOLD}) || {FEATURES}", tasks
    )
    fits = select(
        fits.selectExpr(
            *UPLOAD_KEY, "posexplode(fits.coefficients) AS (position, coefficients)"
        ),
        [*UPLOAD_KEY, "coefficients"],
        held_out=f"position div {grid_size}",
        setting=f"{array_of(_LOGISTIC_C_GRID, 'DOUBLE')}[position % {grid_size}]",
    ).filter("coefficients IS NOT NULL")

    trial_key = [*UPLOAD_KEY, "setting"]
    fold_models = select(fits, [*trial_key, "coefficients"], **{FOLD: "int(held_out)"})
    validation_df = with_margins(
        select(train_df, [*SLICE_KEY, FOLD, LABEL, FEATURES]),
        *SLICE_KEY,
        fold_models.filter(f"{FOLD} < {N_FOLDS}"),
    )
    scored_df = with_predictions(validation_df, MARGINS, SOFTMAX)
    scored_df = checkpoint(
        select(scored_df, [*trial_key, FOLD, LABEL, PREDICTION, PROBABILITY])
    )
    cv_scores = aggregate(
        multiclass_metrics(scored_df, [*trial_key, FOLD]),
        trial_key,
        score="avg(roc_auc_ovr)",
    )
    rank_expr = "struct(round(score, 12), IF(score IS NULL, setting, -setting), setting, coefficients)"
    best_models = aggregate(
        fits.filter(f"held_out = {N_FOLDS}").join(cv_scores, trial_key, "left"),
        UPLOAD_KEY,
        best=f"max({rank_expr})",
        leaderboard="sort_array(collect_list(struct(setting, 'cv_roc_auc' AS metric, score)))",
    )
    prior_coefficients = (
        "transform(classes, c -> array(ln(c.n)) || array_repeat(0D, size(sources)))"
    )
    return select(
        profiles.join(best_models, UPLOAD_KEY, "left"),
        [*UPLOAD_KEY, "leaderboard"],
        coefficients=f"coalesce(best.coefficients, {prior_coefficients})",
        model=literal(Logistic.name),
        setting="best.setting",
    )


def _score_rows(design_df: DataFrame, models: DataFrame) -> DataFrame:
    model_columns = [*UPLOAD_KEY, "task", "model", "coefficients"]
    scoring_models = select(
        models, model_columns, features="features.name", names="classes.name"
    )
    regression_df, classification_df = (
        with_predictions(
            with_margins(design_df.filter(condition), *SLICE_KEY, scoring_models),
            MARGINS,
            link,
        )
        for condition, link in (("n_classes = 0", IDENTITY), ("n_classes > 0", SOFTMAX))
    )
    prediction_dfs = [
        with_sql_columns(regression_df, predicted=f"string({PREDICTION})"),
        with_sql_columns(classification_df, predicted=f"names[int({PREDICTION})]"),
    ]
    return union_all(prediction_dfs).drop("names")


def _build_reports(
    upload_statuses: DataFrame, models: DataFrame, scored_df: DataFrame
) -> DataFrame:
    holdout_df = filter_by_split(scored_df, HOLDOUT)
    metrics = union_all(
        [
            regression_metrics(holdout_df.filter(IS_REGRESSION), UPLOAD_KEY),
            multiclass_metrics(holdout_df.filter(f"NOT {IS_REGRESSION}"), UPLOAD_KEY),
        ]
    )
    holdout_metrics = select(
        metrics, UPLOAD_KEY, holdout=f"struct({', '.join(metrics.columns[1:])})"
    )
    model_summaries = select(
        models,
        [*UPLOAD_KEY, "model", "setting", "leaderboard"],
        n_work="n_labelled",
        profile=REPORTED_COLUMNS,
        features="features.name",
    )
    return (
        upload_statuses.drop("names")
        .join(model_summaries, UPLOAD_KEY, "left")
        .join(holdout_metrics, UPLOAD_KEY, "left")
    )


def run_uploads(
    uploads: DataFrame,
    upload_lines: DataFrame,
    writer: OutputWriter,
    thresholds: LeakageThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Hold out 10% of each upload, fit preprocessing and a model on the rest, and score both splits.

    Writes ``models``, including the fitted preprocessing, and ``predictions``, which is also
    returned. ``run_reports`` has one JSON document per upload, with a ``reason`` if no model was
    trained. ``run_lines`` lists the line numbers in the work (training) and holdout splits; a large
    upload spans several documents.
    """
    upload_statuses, records = parse_uploads(uploads, upload_lines)
    min_lines_reason = f"IF(n_present < {MIN_LINES}, 'Fewer than {MIN_LINES} lines have a target.', NULL)"
    upload_statuses = with_sql_columns(
        upload_statuses, reason=f"coalesce(reason, {min_lines_reason})"
    )
    valid_records = join_upload_metadata(
        records, select(upload_statuses.filter("reason IS NULL"), UPLOAD_KEY)
    )
    split_df = checkpoint(
        splits.with_stratified_holdout(
            valid_records, _LINE_KEY, UPLOAD_KEY, round_up=True
        )
    )

    schemas = infer_upload_schemas(filter_by_split(split_df, WORK), upload_statuses)
    parsed_df = checkpoint(with_parsed_cells(split_df, schemas))
    profiles = profile_uploads(filter_by_split(parsed_df, WORK), schemas, thresholds)
    design_df = checkpoint(with_encoded_features(parsed_df, profiles, standardise=True))
    train_df = filter_by_split(design_df, WORK)
    fits = run_concurrently(
        lambda: checkpoint(_fit_regressors(train_df.filter("n_classes = 0"))),
        lambda: _fit_classifiers(
            train_df.filter("n_classes > 0"), profiles.filter("n_classes > 0")
        ),
    )
    models = writer.table("models", profiles.join(union_all(fits), UPLOAD_KEY))

    scored_df = checkpoint(_score_rows(design_df, models))
    line_number_aggs = {
        split: f"sort_array(collect_list(IF({SPLIT} = '{split}', line_no, NULL)))"
        for split in (WORK, HOLDOUT)
    }
    passthrough_columns = {
        name: name for name in ("features", "model", "actual", "predicted")
    }
    predictions = select(
        scored_df, [*_LINE_KEY, "task"], data_split=SPLIT, **passthrough_columns
    )
    return run_concurrently(
        lambda: writer.table("predictions", predictions),
        lambda: _build_reports(upload_statuses, models, scored_df).write.json(
            writer.path("run_reports.json")
        ),
        lambda: aggregate(scored_df, SLICE_KEY, **line_number_aggs).write.json(
            writer.path("run_lines.json")
        ),
    )[0]
