"""Data cleaning jobs: detect and convert incorrectly encoded values, and impute missing ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.expressions import select
from tablewright.functions.schema import data_columns
from tablewright.operators import repair
from tablewright.operators.cells import unpivot_columns
from tablewright.operators.imputation import fit_imputer
from tablewright.queries.tables import CASE_KEY, LOAN_KEY, analyse_tables, read
from tablewright.runtime import create_small_df, spread
from tablewright.sources.outputs import OutputWriter


def encoding_issue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loan columns with symbols, units, numeric strings or an ambiguous percent scale."""
    return repair.detect_encoding_issues(
        read(spark, data_dir, "loans"), exclude=["defaulted"]
    )


def date_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching date format and its match count for each string column."""
    return analyse_tables(
        spark, data_dir, ["loans", "dunning_cases"], repair.detect_date_formats
    )


def _converted_cells(
    loans: DataFrame,
    rules: Sequence[repair.ConversionRule],
    value_column: str,
    value_type: str,
) -> DataFrame:
    converter = repair.fit_text_converter(loans, rules)
    return unpivot_columns(
        converter.transform(loans),
        LOAN_KEY,
        list(converter.conversions),
        value_column,
        value_type,
    )


def convert_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each loan's dates from string columns where most values match one date format."""
    return _converted_cells(
        read(spark, data_dir, "loans"), repair.DATE_RULES, "date_value", "DATE"
    )


def repair_tenure_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each loan's tenure strings, such as '10+ years', into numbers."""
    return _converted_cells(
        read(spark, data_dir, "loans"), [repair.TENURE_RULE], "value", "DOUBLE"
    )


def repair_numeric_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse loan columns containing only percentages, currency amounts or quantities into numbers.

    Returns the values in long format. Also writes the full table with those columns converted.
    """
    loans = read(spark, data_dir, "loans")
    converter = repair.fit_text_converter(loans, [repair.QUANTITY_RULE])
    writer = OutputWriter(spark, "repair_numeric_text", output)
    repaired_df = writer.table("loans", converter.transform(spread(loans)))
    return unpivot_columns(
        repaired_df, LOAN_KEY, list(converter.conversions), "value", "DOUBLE"
    )


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median or mode of each loan feature that has missing values."""
    loans = read(spark, data_dir, "loans")
    features = data_columns(
        loans, exclude=["loan_id", "borrower_ref", "issued_at", "defaulted"]
    )
    rows = [
        (
            fill.column,
            fill.n_missing,
            *((None, fill.value) if fill.is_text else (fill.value, None)),
        )
        for fill in fit_imputer(loans, features).fills
        if fill.n_missing
    ]
    schema = (
        "column_name STRING, n_missing BIGINT, fill_number DOUBLE, fill_text STRING"
    )
    return create_small_df(spark, rows, schema)


def impute_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the dunning cases and add missing-value indicator columns."""
    columns = ["days_overdue", "balance", "promises", "channel", "agent_code"]
    cases = select(read(spark, data_dir, "dunning_cases"), [*CASE_KEY, *columns])
    return fit_imputer(cases, columns).apply(cases, flagged=columns)
