"""Target leakage detection jobs: full audits and individual checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.distributions import correlation_p_value
from tablewright.functions.expressions import with_sql_columns, literal, select
from tablewright.functions.schema import CATEGORICAL, NUMERIC, TEXT, data_columns
from tablewright.operators import leakage
from tablewright.operators.cells import COLUMN_KEY
from tablewright.operators.leakage import DEFAULT_THRESHOLDS as LIMITS
from tablewright.queries.tables import (
    APPRAISAL_KEY,
    DEFAULTED_TARGET,
    LOAN_ORDER_COLUMNS,
    SALE_PRICE,
    read,
    get_resolution_target,
)
from tablewright.runtime import create_small_df
from tablewright.sources.outputs import OutputWriter

_CASE_KEYS = ["case_id", "loan_id"]


def _write_audit_outputs(
    df: DataFrame, flags: Sequence[leakage.LeakageFlag], writer: OutputWriter
) -> DataFrame:
    writer.table("without_leaks", leakage.drop_flagged_columns(df, flags))
    return create_small_df(df.sparkSession, flags, leakage.FLAG_SCHEMA)


def leakage_audit_binary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all leakage flags for the loans and write the table without flagged columns."""
    loans = read(spark, data_dir, "loans")
    writer = OutputWriter(spark, "leakage_audit_binary", output)
    flags = leakage.audit_leakage(loans, DEFAULTED_TARGET, LOAN_ORDER_COLUMNS)
    return _write_audit_outputs(loans, flags, writer).drop("class_name")


def leakage_audit_multiclass(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all leakage flags for the dunning cases and write the table without flagged columns."""
    cases = read(spark, data_dir, "dunning_cases")
    flags = leakage.audit_value_leakage(cases, "resolution", _CASE_KEYS)
    return _write_audit_outputs(
        cases, flags, OutputWriter(spark, "leakage_audit_multiclass", output)
    )


def leakage_audit_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each numeric column's univariate R-squared against sale price and its leakage flag.

    Also writes the appraisals without the flagged columns.
    """
    appraisals = read(spark, data_dir, "appraisals")
    labelled_df = SALE_PRICE.labelled(appraisals)
    columns = data_columns(
        labelled_df, *NUMERIC, exclude=[*APPRAISAL_KEY, SALE_PRICE.column]
    )
    correlations = leakage.target_correlations(labelled_df, columns)
    flags = leakage.check_numeric_leakage(labelled_df, correlations, SALE_PRICE)
    writer = OutputWriter(spark, "leakage_audit_regression", output)
    retained_columns = writer.table(
        "without_leaks", leakage.drop_flagged_columns(appraisals, flags)
    ).columns
    results = [
        (name, corr.n_filled, corr.r2, name not in retained_columns)
        for name, corr in correlations.items()
    ]
    schema = "column_name STRING, n_filled BIGINT, r2 DOUBLE, flagged BOOLEAN"
    return create_small_df(spark, results, schema)


def _load_labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load loans with a known outcome, keeping only the label and feature columns."""
    return DEFAULTED_TARGET.labelled(read(spark, data_dir, "loans")).drop(
        *LOAN_ORDER_COLUMNS, DEFAULTED_TARGET.column
    )


def target_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the value with the highest default rate in each loan column, subject to minimum support."""
    labelled_df = _load_labelled_loans(spark, data_dir)
    column_stats = leakage.compute_purity_and_information(
        leakage.compute_class_stats_by_value(labelled_df, data_columns(labelled_df)),
        "true",
    )
    return select(
        column_stats.filter("purity IS NOT NULL"),
        COLUMN_KEY,
        number_value="number",
        text_value="IF(number IS NULL, text, NULL)",
        n="n",
        purity="purity",
        flagged=f"purity >= {LIMITS.purity}",
    )


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information, in nats, between each categorical loan column and defaults."""
    labelled_df = _load_labelled_loans(spark, data_dir)
    (entropy,) = leakage.label_entropy(labelled_df).first()
    class_stats = leakage.compute_class_stats_by_value(
        labelled_df, data_columns(labelled_df, *CATEGORICAL)
    )
    column_stats = leakage.compute_purity_and_information(class_stats, "true").filter(
        "has_value"
    )
    mutual_info_expr = leakage.mutual_info(literal(entropy))
    flagged_expr = f"{mutual_info_expr} > {LIMITS.mutual_info}"
    return select(
        column_stats,
        [*COLUMN_KEY, "n_categories"],
        mutual_info=mutual_info_expr,
        flagged=flagged_expr,
    )


def point_biserial_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric loan column's point-biserial correlation with defaults and its p-value."""
    labelled_df = _load_labelled_loans(spark, data_dir)
    results = []
    for name, corr in leakage.target_correlations(
        labelled_df, data_columns(labelled_df, *NUMERIC)
    ).items():
        r = corr.r if corr.n > 2 else None
        flagged = abs(r or 0) > LIMITS.correlation
        results.append((name, corr.n, r, correlation_p_value(r, corr.n), flagged))
    schema = "column_name STRING, n BIGINT, r DOUBLE, p_value DOUBLE, flagged BOOLEAN"
    return create_small_df(spark, results, schema)


def _fit_single_feature_models(labelled_df: DataFrame, n_classes: int) -> DataFrame:
    correlations = leakage.target_correlations(
        labelled_df, data_columns(labelled_df, *NUMERIC)
    )
    results = [
        (name, fit.accuracy, fit.log_loss, (fit.accuracy or 0) >= LIMITS.accuracy)
        for name, fit in leakage.fit_univariate_models(
            labelled_df, correlations, n_classes
        ).items()
    ]
    schema = "column_name STRING, accuracy DOUBLE, log_loss DOUBLE, flagged BOOLEAN"
    return create_small_df(labelled_df.sparkSession, results, schema)


def single_feature_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a univariate logistic model of defaults for each numeric loan column."""
    return _fit_single_feature_models(
        _load_labelled_loans(spark, data_dir), DEFAULTED_TARGET.n_classes
    )


def single_feature_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a univariate softmax model of resolution for each numeric dunning case column."""
    cases = read(spark, data_dir, "dunning_cases").drop(*_CASE_KEYS)
    target = get_resolution_target(cases)
    return _fit_single_feature_models(target.labelled(cases), target.n_classes)


def category_stump_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each string column's decision stump and category lookup accuracy on case resolution."""
    cases = read(spark, data_dir, "dunning_cases")
    target = get_resolution_target(cases)
    columns = data_columns(cases, TEXT, exclude=[target.column])
    accuracies = leakage.stump_accuracies(
        target.labelled(cases), columns, target.n_classes
    )
    return with_sql_columns(accuracies, flagged=f"stump_accuracy >= {LIMITS.accuracy}")
