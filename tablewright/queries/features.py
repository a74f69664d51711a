"""Feature encoding, scaling and selection jobs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.expressions import array_of, is_one_of, select
from tablewright.functions.schema import FEATURES
from tablewright.functions.vectors import as_arrays
from tablewright.models.preparation import (
    CODE,
    EVERY_COLUMN,
    IMPUTE_AND_STANDARDISE_CONFIG,
    IMPUTE_ONLY_CONFIG,
    HASH,
    HIGH_CARDINALITY,
    INDICATOR,
    NUMBER,
    Preprocessor,
    PreprocessingConfig,
    infer_column_roles,
    fit_preprocessor,
)
from tablewright.operators import encoding, selection
from tablewright.operators.cells import cells
from tablewright.operators.imputation import INDICATOR_SUFFIX
from tablewright.operators.scatter import compute_scatter
from tablewright.plans.analysis_table import build_analysis_table
from tablewright.plans.assumptions import (
    NON_PARAMETRIC,
    PARAMETRIC,
    get_preprocessing_config,
)
from tablewright.queries.tables import (
    APPLICATION_KEY,
    APPRAISAL_KEY,
    CREDIT_FEATURES,
    CASE_KEY,
    DELINQUENT_TARGET,
    LOAN_KEY,
    PROPERTY_FEATURES,
    SALE_PRICE,
    build_credit_design_matrix,
    read,
)
from tablewright.runtime import run_concurrently, create_small_df
from tablewright.sources.files import materialise_to_parquet
from tablewright.sources.outputs import OutputWriter

_LOW_CARDINALITY_COLUMNS = ["grade", "housing", "purpose"]
_HIGH_CARDINALITY_COLUMNS = ["broker_code", "job_title"]


def preprocessor_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan column's inferred preprocessing role and the feature hashing width."""
    roles, _ = infer_column_roles(read(spark, data_dir, "loans"), exclude=["defaulted"])
    hash_width = PreprocessingConfig().hash_width(
        sum(n_distinct for _, role, n_distinct in roles if role == HIGH_CARDINALITY)
    )
    schema = "column_name STRING, role STRING, n_distinct BIGINT, hash_width INT"
    return create_small_df(spark, [(*role, hash_width) for role in roles], schema)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the low-cardinality loan columns and return the non-zero entries."""
    return encoding.one_hot_cells(read(spark, data_dir, "loans"), LOAN_KEY)


def rare_category_grouping(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group the applications' rare broker codes and job titles into one category per column.

    Frequencies come from historical loans. Also writes the frequent values.
    """
    grouper = encoding.fit_rare_category_grouper(
        read(spark, data_dir, "loans"), _HIGH_CARDINALITY_COLUMNS
    )
    OutputWriter(spark, "rare_category_grouping", output).json(
        "frequent_values", grouper.frequent
    )
    grouped_df = grouper.transform(read(spark, data_dir, "applications"))
    groups = select(
        grouped_df, APPLICATION_KEY, broker_group="broker_code", job_group="job_title"
    )
    return groups.distinct()


def feature_hashing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the hash bucket and weight of each dunning case's categorical values.

    Also writes each case's feature vector.
    """
    columns = ["channel", "agent_code", "activity_history", "exit_code"]
    hashed = encoding.hash_features(
        read(spark, data_dir, "dunning_cases"), CASE_KEY, columns
    )
    OutputWriter(spark, "feature_hashing", output).table("vectors", hashed.vectors)
    return hashed.cells


def standard_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute and standardise the property features, and save the fitted preprocessor for reuse."""
    features_df = select(
        read(spark, data_dir, "appraisals"), [*APPRAISAL_KEY, *PROPERTY_FEATURES]
    )
    preprocessor = fit_preprocessor(
        features_df, PROPERTY_FEATURES, IMPUTE_AND_STANDARDISE_CONFIG
    )
    OutputWriter(spark, "standard_scale", output).stage("preparation", preprocessor)
    return preprocessor.as_table(features_df)


def _write_feature_outputs(
    preprocessor: Preprocessor,
    df: DataFrame,
    key_columns: Sequence[str],
    writer: OutputWriter,
) -> DataFrame:
    """Write the preprocessor, feature names and kinds, and feature vectors; return the vectors."""
    vectors, *_ = run_concurrently(
        lambda: writer.table(
            "vectors", preprocessor.transform(df).select(*key_columns, FEATURES)
        ),
        lambda: writer.stage("preparation", preprocessor),
        lambda: writer.json(
            "features", {f.name: f.kind for f in preprocessor.features}
        ),
    )
    return vectors


def _explode_features(
    preprocessor: Preprocessor, vectors: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Explode vectors to one row per feature, keeping zeros only for numeric features."""
    numeric_indices = [
        i for i, feature in enumerate(preprocessor.features) if feature.kind == NUMBER
    ]
    exploded_df = as_arrays(vectors).selectExpr(
        *key_columns, f"posexplode({FEATURES}) AS (position, value)"
    )
    filtered_df = exploded_df.filter(
        f"value <> 0 OR {is_one_of('position', numeric_indices)}"
    )
    names_expr = array_of(preprocessor.feature_names, "STRING")
    return select(
        filtered_df, key_columns, feature=f"{names_expr}[position]", value="value"
    )


def preprocess_for_linear(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build application features for linear models, fitting preprocessing on historical loans."""
    numeric_columns = ["amount", "credit_score", "debt_ratio", "months_since_arrears"]
    columns = [*numeric_columns, *_LOW_CARDINALITY_COLUMNS, *_HIGH_CARDINALITY_COLUMNS]
    preprocessor = fit_preprocessor(
        read(spark, data_dir, "loans"), columns, get_preprocessing_config(PARAMETRIC)
    )
    applications = select(
        read(spark, data_dir, "applications"), [*APPLICATION_KEY, *columns]
    ).distinct()
    writer = OutputWriter(spark, "preprocess_for_linear", output)
    vectors = _write_feature_outputs(
        preprocessor, applications, APPLICATION_KEY, writer
    )
    return _explode_features(preprocessor, vectors, APPLICATION_KEY)


def preprocess_for_trees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build application features for tree models, fitting preprocessing on historical loans."""
    numeric_columns = ["amount", "credit_score", "debt_ratio"]
    config = replace(
        get_preprocessing_config(NON_PARAMETRIC),
        overrides=dict.fromkeys(_LOW_CARDINALITY_COLUMNS, CODE)
        | dict.fromkeys(_HIGH_CARDINALITY_COLUMNS, HASH),
        indicators=EVERY_COLUMN,
        keep_empty=True,
    )
    columns = [*numeric_columns, *config.overrides]
    loans = read(spark, data_dir, "loans")
    writer = OutputWriter(spark, "preprocess_for_trees", output)
    preprocessor = fit_preprocessor(loans, columns, config, folder=writer.folder)
    applications = select(
        read(spark, data_dir, "applications"), [*APPLICATION_KEY, *columns]
    ).distinct()
    _write_feature_outputs(preprocessor, applications, APPLICATION_KEY, writer)
    indicator_columns = [name + INDICATOR_SUFFIX for name in numeric_columns]
    code_columns = preprocessor.names_of(CODE)
    hash_columns = preprocessor.names_of(HASH)
    output_columns = [
        *APPLICATION_KEY,
        *numeric_columns,
        *indicator_columns,
        *code_columns,
    ]
    return select(
        preprocessor.as_table(applications),
        output_columns,
        hashed=f"array({', '.join(hash_columns)})",
    )


def prepare_raw_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build application features with automatically inferred column roles.

    Uses the columns common to loans and applications. Dates and identifiers are excluded, numeric
    strings are parsed, and categorical columns are one-hot encoded or hashed depending on
    cardinality. Loans are deduplicated first, since duplicates would prevent identifier detection.
    """
    loans = read(spark, data_dir, "loans")
    applications = read(spark, data_dir, "applications")
    loan_only_columns = set(loans.columns) - set(applications.columns)
    train_df = materialise_to_parquet(loans.distinct().drop(*loan_only_columns))
    preprocessor = fit_preprocessor(train_df, recipe=PreprocessingConfig(sparse=True))
    writer = OutputWriter(spark, "prepare_raw_table", output)
    vectors = _write_feature_outputs(
        preprocessor, applications.distinct(), APPLICATION_KEY, writer
    )
    return _explode_features(preprocessor, vectors, APPLICATION_KEY)


def analysis_ready_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute and flag missing appraisal values, drop leaking columns and unpivot the result.

    Also writes the wide table with identifiers, dates and encoded categories, and the reason each
    column was dropped.
    """
    passthrough_columns = ["appraisal_id", "parcel_ref", "deed_no", "sold_at"]
    result = build_analysis_table(
        read(spark, data_dir, "appraisals"), SALE_PRICE, passthrough_columns
    )
    writer = OutputWriter(spark, "analysis_ready_table", output)
    writer.json("removed_columns", result.removed)
    wide_df = writer.table("appraisals", result.table)
    indicator_columns = result.preparation.names_of(INDICATOR)
    long_df = cells(
        wide_df,
        [*result.preparation.columns, *indicator_columns, SALE_PRICE.column],
        APPRAISAL_KEY,
    )
    return select(
        long_df,
        [*APPRAISAL_KEY, "column_name"],
        number_value="number",
        text_value="text",
    )


def anova_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric dunning case features by ANOVA score across the resolution classes."""
    features = ["days_overdue", "balance", "contacts", "promises", "unpaid_total"]
    return selection.anova_scores(
        read(spark, data_dir, "dunning_cases"), features, "resolution"
    )


def leading_singular_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit feature's mean and standard deviation, with the leading singular value.

    The singular value is that of the standardised matrix, divided by sqrt(n). It bounds the step
    size of gradient-based feature selection.
    """
    rows = read(spark, data_dir, "credit_files").filter("delinquent IS NOT NULL")
    imputed_df = fit_preprocessor(rows, CREDIT_FEATURES, IMPUTE_ONLY_CONFIG).as_arrays(
        rows
    )
    moments = compute_scatter(imputed_df, [FEATURES], len(CREDIT_FEATURES))
    stddevs, singular_value = [None] * len(CREDIT_FEATURES), None
    if moments.n > 1:
        stddevs = moments.deviation(lost_degrees=1)
        singular_value = np.linalg.norm(
            moments.centred / (stddevs + 1e-8), 2
        ) / math.sqrt(moments.n)
    rows = [
        (*feature_stats, singular_value)
        for feature_stats in zip(CREDIT_FEATURES, moments.mean, stddevs)
    ]
    schema = "feature STRING, mean DOUBLE, deviation DOUBLE, singular_value DOUBLE"
    return create_small_df(spark, rows, schema)


def select_features_jointly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-select up to 12 credit features that predict delinquency about as well as the full set."""
    design_df = build_credit_design_matrix(spark, data_dir, CREDIT_FEATURES)
    scores = selection.forward_select_features(
        design_df, CREDIT_FEATURES, DELINQUENT_TARGET, most=12
    )
    return create_small_df(
        spark, scores, "feature STRING, score DOUBLE, selected BOOLEAN"
    )
