"""Validation, diagnostics and modelling jobs for uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.repair import CONVERTIBLE_DATE_SHARE
from tablewright.plans.upload_diagnosis import diagnose_uploads
from tablewright.plans.upload_runs import run_uploads
from tablewright.queries.tables import read
from tablewright.sources import uploads
from tablewright.sources.outputs import OutputWriter


def validate_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check that each upload can be parsed and contains its target column.

    Also writes the validation results with the reason for each rejection. If the target column is
    missing, the reason lists the file's columns.
    """
    lines = uploads.parse_lines(read(spark, data_dir, "upload_lines"))
    validation_df = uploads.validate(read(spark, data_dir, "uploads"), lines)
    output_df = OutputWriter(spark, "validate_uploads", output).table(
        "verdicts", validation_df
    )
    return output_df.selectExpr("upload_id", "status", "n_columns", "n_rows", "n_bad")


def upload_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the name, inferred type and missing values of each column in every upload."""
    return uploads.infer_schemas(
        uploads.parse_lines(read(spark, data_dir, "upload_lines"))
    )


def diagnose_all_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report per upload on column roles, imputation, leakage, baseline tests and advice."""
    reports = diagnose_uploads(
        read(spark, data_dir, "uploads"), read(spark, data_dir, "upload_lines")
    )
    return OutputWriter(spark, "diagnose_all_uploads", output).table("reports", reports)


def convert_datetime_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse partner upload columns that mostly contain datetime strings into UTC timestamps."""
    lines = uploads.parse_lines(read(spark, data_dir, "partner_upload_lines"))
    return uploads.parse_datetime_cells(lines, CONVERTIBLE_DATE_SHARE)


def automl_all_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune a model for each partner upload and use it to score that upload's labelled rows.

    Also writes each upload's model and preprocessor, along with a JSON report or the reason the
    upload was skipped.
    """
    uploads_df, lines = (
        read(spark, data_dir, name)
        for name in ("partner_uploads", "partner_upload_lines")
    )
    return run_uploads(
        uploads_df, lines, OutputWriter(spark, "automl_all_uploads", output)
    )
