"""Row indexing and reproducible data splits for training and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.expressions import select
from tablewright.functions.schema import FOLD, ROW_INDEX, SPLIT
from tablewright.operators import splits
from tablewright.operators.ordering import with_row_index
from tablewright.queries.tables import CASE_KEY, LOAN_KEY, LOAN_ORDER_COLUMNS, read
from tablewright.runtime import run_concurrently
from tablewright.sources.outputs import OutputWriter


def attach_row_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign a consecutive row index to the loans, ordered by issue time.

    Also writes the full indexed table. The index uses a reserved name that downstream steps ignore.
    """
    indexed_df = with_row_index(read(spark, data_dir, "loans"), LOAN_ORDER_COLUMNS)
    output_df = OutputWriter(spark, "attach_row_index", output).table(
        "loans", indexed_df
    )
    return select(output_df, row_index=ROW_INDEX, loan_id="loan_id")


def holdout_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out 10% of the loans, write both splits and return each loan's split assignment."""
    split_df = splits.with_holdout(read(spark, data_dir, "loans"), LOAN_KEY)
    writer = OutputWriter(spark, "holdout_split", output)
    run_concurrently(
        lambda: writer.table(
            "work", splits.filter_by_split(split_df, splits.WORK).drop(SPLIT)
        ),
        lambda: writer.table(
            "holdout", splits.filter_by_split(split_df, splits.HOLDOUT).drop(SPLIT)
        ),
    )
    return select(split_df, LOAN_KEY, data_split=SPLIT).distinct()


def stratified_three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cases to stratified train, validation and test splits, with five folds for tuning."""
    cases = read(spark, data_dir, "dunning_cases").filter("resolution IS NOT NULL")
    split_df = splits.with_training_split(cases, CASE_KEY, strata=["resolution"])
    return select(split_df, [*CASE_KEY, "resolution"], data_split=SPLIT, fold=FOLD)


def profile_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 5,000 loans for quick profiling."""
    loans = select(
        read(spark, data_dir, "loans"), [*LOAN_KEY, "broker_code", "grade", "defaulted"]
    )
    return splits.sample_rows(loans, LOAN_KEY)


def holdout_identifier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants who also appear as borrowers in the loan training data."""
    applications = read(spark, data_dir, "applications")
    loans = read(spark, data_dir, "loans")
    overlap = splits.identifier_overlap(
        applications, "application_id", loans, "loan_id", identifier="borrower_ref"
    )
    return overlap.withColumnsRenamed(
        {"n_held_out": "n_applications", "n_training": "n_loans"}
    )
