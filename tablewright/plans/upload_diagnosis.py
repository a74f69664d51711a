"""Diagnose all uploads in shared Spark jobs, each against its own target.

Column kinds, flags and recommendations match running ``diagnose`` on each file individually, with
rows ordered by line number.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from tablewright.functions.distributions import SIGNIFICANCE_LEVEL, shapiro_wilk
from tablewright.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    deterministic_uniform,
    select,
)
from tablewright.functions.schema import FEATURES, LABEL, PREDICTION, RESIDUAL
from tablewright.models.grouped import fit_by_group, margins_sql, problem_sql
from tablewright.models.linear import (
    SOFTMAX,
    least_squares,
    r_squared,
    with_predictions,
)
from tablewright.models.logistic import CLASS, with_pearson_residuals
from tablewright.operators.collinearity import (
    COLLINEAR,
    KEPT,
    collinearity_verdicts,
    inflation_by_other_sources,
)
from tablewright.operators.leakage import DEFAULT_THRESHOLDS, LeakageThresholds
from tablewright.operators.residuals import (
    RESIDUAL_SAMPLE_SIZE,
    BREUSCH_PAGAN_R_SQUARED,
    BreuschPaganResult,
    durbin_watson_by_group,
)
from tablewright.operators.scatter import MAX_COLUMNS, ScatterMatrix, scatter_by_group
from tablewright.operators.splits import SEED
from tablewright.plans.assumptions import (
    WORST_DURBIN_WATSON,
    DURBIN_WATSON_BOUNDS,
    NON_PARAMETRIC,
    PARAMETRIC,
)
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
from tablewright.sources.uploads import (
    STATUS_ACCEPTED,
    SLICE_KEY,
    UPLOAD_KEY,
    join_upload_metadata,
)

DIAGNOSED, FAILED = "diagnosed", "failed"

_MOMENT_FIT_SCHEMA = (
    "coefficients ARRAY<ARRAY<DOUBLE>>, r2 DOUBLE, n_collinear INT, kept ARRAY<INT>"
)


def _fit_from_moments(
    moments: ScatterMatrix, n_classes: int, sources: Sequence[int]
) -> dict:
    """Fit least squares (regression) or check collinearity (classification) for one upload.
    Return an empty dict if its moments overflow."""
    if not np.isfinite(moments.squares).all():
        return {}
    if not n_classes:
        coefficients = least_squares(moments)
        return {"coefficients": [coefficients], "r2": r_squared(moments, coefficients)}
    vifs = inflation_by_other_sources(moments.select(range(len(sources))), sources)
    statuses = collinearity_verdicts(vifs)
    retained_indices = [
        index for index, status in enumerate(statuses) if status == KEPT
    ]
    return {"n_collinear": statuses.count(COLLINEAR), "kept": retained_indices}


def _compute_p_values(
    samples: pd.Series, counts: pd.Series, explained: pd.Series
) -> pd.DataFrame:
    shapiro_p = [shapiro_wilk(sample)[1] for sample in samples]
    breusch_pagan_p = [
        BreuschPaganResult.of(*stats).f_p for stats in zip(counts, explained)
    ]
    return pd.DataFrame(
        {"shapiro_p": shapiro_p, "breusch_pagan_f_p": breusch_pagan_p}, dtype=float
    )


def _run_regression_tests(features_df: DataFrame, fits_df: DataFrame) -> DataFrame:
    predictions_df = with_sql_columns(
        join_upload_metadata(features_df, fits_df.where("r2 < 1")),
        **{PREDICTION: f"{margins_sql('coefficients', FEATURES)}[0]"},
    )
    residuals_df = with_sql_columns(
        predictions_df, **{RESIDUAL: f"{LABEL} - {PREDICTION}"}
    )
    # Pre-sample so that collect_list holds only slightly more residuals than the sample size.
    random_expr = deterministic_uniform("normality", ["line_no"], SEED)
    sample_expr = f"IF({random_expr} * n_labelled < {1.2 * RESIDUAL_SAMPLE_SIZE}, struct({random_expr}, {RESIDUAL}), NULL)"
    stats_df = aggregate(
        residuals_df,
        UPLOAD_KEY,
        sample=f"slice(sort_array(collect_list({sample_expr})), 1, {RESIDUAL_SAMPLE_SIZE}).{RESIDUAL}",
        n="count(*)",
        explained=BREUSCH_PAGAN_R_SQUARED,
    )
    p_values_udf = pandas_udf(
        _compute_p_values, "shapiro_p DOUBLE, breusch_pagan_f_p DOUBLE"
    )
    p_values_df = stats_df.select(
        *UPLOAD_KEY, p_values_udf("sample", "n", "explained").alias("p")
    )
    return p_values_df.select(*UPLOAD_KEY, "p.*").join(
        durbin_watson_by_group(residuals_df, UPLOAD_KEY, ["line_no"]), UPLOAD_KEY
    )


def _run_classification_tests(
    features_df: DataFrame, collinearity_df: DataFrame
) -> DataFrame:
    all_indices_expr = "transform(sources, (source, position) -> position)"
    tasks_df = with_sql_columns(
        collinearity_df,
        problems=f"array({problem_sql(all_indices_expr)}, {problem_sql('kept')})",
    )
    fits_df = select(
        fit_by_group(
            features_df, *SLICE_KEY, f"array({LABEL}, 0D) || {FEATURES}", tasks_df
        ),
        UPLOAD_KEY,
        log_loss="fits[0].log_loss",
        log_loss_after_pruning="fits[1].log_loss",
        weights="fits[1].coefficients",
    )
    with_weights_df = join_upload_metadata(
        features_df, fits_df.where("weights IS NOT NULL")
    )
    scored_df = with_pearson_residuals(
        with_predictions(with_weights_df, margins_sql("weights", FEATURES), SOFTMAX)
    )
    residuals_df = checkpoint(
        select(scored_df, [*UPLOAD_KEY, CLASS, "line_no", RESIDUAL])
    )
    class_stats_df = durbin_watson_by_group(
        residuals_df, [*UPLOAD_KEY, CLASS], ["line_no"]
    )
    autocorrelation_df = aggregate(
        class_stats_df, UPLOAD_KEY, durbin_watson=WORST_DURBIN_WATSON
    )
    return fits_df.drop("weights").join(autocorrelation_df, UPLOAD_KEY, "left")


def _diagnose_baselines(labelled_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Fit and diagnose a least squares or logistic baseline on each upload's usable features."""
    eligible_df = profiles_df.where(f"size(sources) < {MAX_COLUMNS}")
    features_df = checkpoint(
        with_encoded_features(
            labelled_df.drop("actual"), eligible_df, standardise=False
        )
    )
    with_sources_df = join_upload_metadata(
        features_df, select(eligible_df, [*UPLOAD_KEY, "sources"])
    )
    values_expr = f"array_append({FEATURES}, {LABEL})"
    metadata_columns = ["n_classes", "sources"]
    fits_df = scatter_by_group(
        with_sources_df,
        "upload_id",
        values_expr,
        _fit_from_moments,
        _MOMENT_FIT_SCHEMA,
        metadata_columns,
    )
    fits_df = checkpoint(
        fits_df.join(
            select(eligible_df, [*UPLOAD_KEY, "n_labelled", *metadata_columns]),
            UPLOAD_KEY,
        )
    )
    test_results = run_concurrently(
        lambda: checkpoint(
            _run_regression_tests(features_df, fits_df.drop(*metadata_columns))
        ),
        lambda: _run_classification_tests(
            features_df.where("n_classes > 0"), fits_df.dropna(subset="kept")
        ),
    )
    return select(fits_df, [*UPLOAD_KEY, "r2", "n_collinear"]).join(
        union_all(test_results), UPLOAD_KEY, "left"
    )


def _build_reports(diagnostics_df: DataFrame) -> DataFrame:
    """Build the status, JSON report and text summary for each upload."""
    reason_expr = "coalesce(reason, IF(columns IS NULL, 'The file has no column but its target.', NULL))"
    violates_assumptions = f"""durbin_watson NOT BETWEEN {DURBIN_WATSON_BOUNDS[0]} AND {DURBIN_WATSON_BOUNDS[1]}
        OR shapiro_p < {SIGNIFICANCE_LEVEL} OR breusch_pagan_f_p < {SIGNIFICANCE_LEVEL} OR n_collinear > 0"""
    is_fitted = (
        "coalesce(r2, log_loss_after_pruning) IS NOT NULL AND columns IS NOT NULL"
    )
    results_df = with_sql_columns(
        diagnostics_df,
        status=f"""CASE WHEN status <> '{STATUS_ACCEPTED}' THEN status
            WHEN {reason_expr} IS NULL THEN '{DIAGNOSED}' ELSE '{FAILED}' END""",
        reason=reason_expr,
        leaking="filter(columns, c -> size(c.leaks) > 0)",
        recommendation=f"IF({is_fitted}, IF({violates_assumptions}, '{NON_PARAMETRIC}', '{PARAMETRIC}'), NULL)",
        baseline=f"""CASE WHEN {reason_expr} IS NOT NULL THEN NULL
            WHEN {is_fitted} THEN IF({IS_REGRESSION}, 'least squares', 'logistic regression')
            WHEN size(sources) >= {
                MAX_COLUMNS
            } THEN 'none, as it has {MAX_COLUMNS} features or more'
            ELSE 'none, as its fit did not converge' END""",
    )
    summary_template = literal(
        "%s of %s on %d rows and %d columns. Suspected leaks: %s. Advice: %s."
    )
    leaks_expr = "transform(leaking, c -> format_string('%s (%.1f rows a value)', c.name, c.support))"
    summary_expr = f"""format_string({summary_template}, initcap(task), target_column, n_labelled, size(columns),
        coalesce(nullif(array_join({leaks_expr}, ', '), ''), 'none'),
        coalesce(recommendation, baseline))"""
    diagnostics_expr = """struct(r2, shapiro_p, breusch_pagan_f_p, log_loss, log_loss_after_pruning,
        n_collinear, durbin_watson)"""
    return select(
        results_df,
        [*UPLOAD_KEY, "status", "task", "n_labelled"],
        leaking_columns="leaking.name",
        recommendation="recommendation",
        summary=f"coalesce(reason, {summary_expr})",
        report=f"""to_json(struct(status, reason, target_column, task, n_labelled,
            {REPORTED_COLUMNS} AS columns, baseline, {
                diagnostics_expr
            } AS diagnostics, recommendation))""",
    )


def diagnose_uploads(
    uploads_df: DataFrame,
    upload_lines_df: DataFrame,
    thresholds: LeakageThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per upload with its ``status``, a JSON ``report`` and a readable ``summary``.

    If an upload is rejected or cannot be diagnosed, its report includes the reason.
    """
    validation_df, records_df = parse_uploads(uploads_df, upload_lines_df)
    schemas_df = infer_upload_schemas(records_df, validation_df)
    labelled_df = checkpoint(with_parsed_cells(records_df, schemas_df))
    profiles_df = profile_uploads(labelled_df, schemas_df, thresholds)
    metadata_df = validation_df.join(
        select(profiles_df, [*UPLOAD_KEY, "n_labelled", "columns", "sources"]),
        UPLOAD_KEY,
        "left",
    )
    return _build_reports(
        metadata_df.join(
            _diagnose_baselines(labelled_df, profiles_df), UPLOAD_KEY, "left"
        )
    )
