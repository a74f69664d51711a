"""Keys, targets, feature lists and shared helpers for the lending tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.expressions import literal
from tablewright.models.preparation import (
    IMPUTE_ONLY_CONFIG,
    PreprocessingConfig,
    fit_preprocessor,
)
from tablewright.operators.target import MULTICLASS, Target
from tablewright.runtime import union_all
from tablewright.sources.files import load_table

LOAN_KEY = ["loan_id"]
LOAN_ORDER_COLUMNS = ["issued_at", "loan_id"]
DEFAULTED_TARGET = Target.binary("defaulted")

APPLICATION_KEY = ["application_id", "revision"]

APPRAISAL_KEY = ["appraisal_id"]
SALE_ORDER_COLUMNS = ["sold_at", "appraisal_id"]
SALE_PRICE = Target("sale_price")
MONTHLY_RENT = Target("monthly_rent")
PROPERTY_FEATURES = ["floor_area", "lot_area", "rooms", "age_years", "distance_km"]

CASE_KEY = ["case_id"]
CASE_ORDER_COLUMNS = ["opened_on", "case_id"]

CREDIT_FILE_KEY = ["file_id"]
DELINQUENT_TARGET = Target.binary("delinquent")
CREDIT_FEATURES = [f"x{number:02}" for number in range(1, 25)]

# The remaining credit bureau features include duplicates and combinations of these.
CORE_CREDIT_FEATURES = CREDIT_FEATURES[:16]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, table_path(data_dir, name))


def get_resolution_target(cases: DataFrame) -> Target:
    """Return the multiclass target for case resolution, with classes inferred from the data."""
    return Target.infer(cases, "resolution", MULTICLASS)


def analyse_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    analyse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``analyse`` to each table and union the results, tagged by ``table_name``."""
    return union_all(
        analyse(read(spark, data_dir, name)).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name in table_names
    )


def build_design_matrix(
    df: DataFrame,
    target: Target,
    features: Sequence[str],
    config: PreprocessingConfig = IMPUTE_ONLY_CONFIG,
) -> DataFrame:
    """Build ``FEATURES`` for the labelled rows, imputing missing values with their medians."""
    labelled_df = target.labelled(df)
    return fit_preprocessor(labelled_df, features, config).as_arrays(labelled_df)


def build_credit_design_matrix(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str],
    config: PreprocessingConfig = IMPUTE_ONLY_CONFIG,
) -> DataFrame:
    """Build the design matrix for the labelled credit files."""
    return build_design_matrix(
        read(spark, data_dir, "credit_files"), DELINQUENT_TARGET, features, config
    )
