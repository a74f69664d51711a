"""Descriptive profiling for tables without a target column."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewright.functions.schema import NUMERIC, data_columns
from tablewright.operators.correlation import pearson_matrix
from tablewright.operators.kendall import approximate_kendall_matrix, kendall_matrix
from tablewright.operators.normality import SHAPIRO_SCHEMA, shapiro_tests
from tablewright.operators.profile import category_frequencies, column_domains
from tablewright.runtime import run_concurrently
from tablewright.sources.outputs import OutputWriter


class TableProfile(NamedTuple):
    """Profile output tables, each written under its field name."""

    columns: DataFrame
    categories: DataFrame
    pearson: DataFrame
    kendall: DataFrame
    normality: DataFrame


def profile_table(
    df: DataFrame,
    writer: OutputWriter,
    key_columns: Sequence[str] = (),
    exact_kendall: bool = True,
) -> TableProfile:
    """Write column domains, category frequencies, correlations and normality test results.

    ``key_columns`` identifies rows for normality test sampling and defaults to a row index. The
    exact Kendall matrix shuffles the numeric data once per column; the approximation avoids this.
    """
    numeric_columns = data_columns(df, *NUMERIC)
    non_numeric_columns = data_columns(df, exclude=numeric_columns)
    compute_kendall = kendall_matrix if exact_kendall else approximate_kendall_matrix
    tables = run_concurrently(
        lambda: writer.table("columns", column_domains(df)),
        lambda: writer.table(
            "categories", category_frequencies(df, non_numeric_columns)
        ),
        lambda: writer.table("pearson", pearson_matrix(df, numeric_columns)),
        lambda: writer.table("kendall", compute_kendall(df, numeric_columns)),
        lambda: writer.rows(
            "normality", shapiro_tests(df, numeric_columns, key_columns), SHAPIRO_SCHEMA
        ),
    )
    return TableProfile(*tables)
