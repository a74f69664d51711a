"""Data profiling jobs that do not require a target column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import correlation, kendall, normality, profile
from tablewright.plans.description import profile_table
from tablewright.queries.tables import (
    APPRAISAL_KEY,
    CREDIT_FEATURES,
    LOAN_KEY,
    PROPERTY_FEATURES,
    analyse_tables,
    read,
)
from tablewright.runtime import create_small_df
from tablewright.sources.outputs import OutputWriter


def describe_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the missing values, uniqueness and range of each loan column.

    Also writes every category value, the Pearson and Kendall matrices and normality tests.
    """
    writer = OutputWriter(spark, "describe_table", output)
    return profile_table(read(spark, data_dir, "loans"), writer, LOAN_KEY).columns


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each loan column's distinct count and median, avoiding costly exact aggregates."""
    return profile.approximate_profile(read(spark, data_dir, "loans"))


def category_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and relative frequencies for each string or boolean loan column."""
    return profile.category_frequencies(read(spark, data_dir, "loans"))


def identifier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag identifier columns, which a model could only use to memorise rows."""
    tables = ["loans", "appraisals", "dunning_cases"]
    return analyse_tables(spark, data_dir, tables, profile.identifier_flags)


def task_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the task type (regression or classification) for each column as a candidate target."""
    return analyse_tables(
        spark, data_dir, ["dunning_cases", "credit_files"], profile.infer_task_types
    )


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations for the credit features and the delinquency label."""
    credit_files = read(spark, data_dir, "credit_files")
    return correlation.pearson_matrix(credit_files, [*CREDIT_FEATURES, "delinquent"])


def kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact pairwise Kendall's tau-b for the property features and sale price."""
    appraisals = read(spark, data_dir, "appraisals")
    return kendall.kendall_matrix(appraisals, [*PROPERTY_FEATURES, "sale_price"])


def kendall_matrix_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate pairwise Kendall's tau-b for the credit features, to within 0.02."""
    return kendall.approximate_kendall_matrix(
        read(spark, data_dir, "credit_files"), CREDIT_FEATURES
    )


def shapiro_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Shapiro-Wilk tests on selected appraisal columns, up to the test's maximum sample size."""
    columns = ["floor_area", "lot_area", "age_years", "distance_km", "energy_index"]
    columns += ["monthly_rent", "sale_price"]
    appraisals = read(spark, data_dir, "appraisals")
    results = normality.shapiro_tests(appraisals, columns, APPRAISAL_KEY)
    return create_small_df(spark, results, normality.SHAPIRO_SCHEMA)


def moment_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skewness, kurtosis and the Jarque-Bera test for each credit feature over all rows."""
    return normality.jarque_bera(read(spark, data_dir, "credit_files"), CREDIT_FEATURES)
