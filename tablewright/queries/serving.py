"""Batch and streaming jobs that score new applications and monitor incoming data.

Streaming jobs process all available data and then stop. When rerun with the same ``output``
directory, they resume where they left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.expressions import with_sql_columns
from tablewright.models.store import TrainedModel
from tablewright.plans.training import train_logistic_model
from tablewright.queries.evaluation import CLASS_OUTCOME, IS_BINARY_OUTCOME
from tablewright.queries.tables import (
    APPLICATION_KEY,
    DEFAULTED_TARGET,
    read,
    table_path,
)
from tablewright.sources.files import write_csv
from tablewright.sources.outputs import OutputWriter
from tablewright.streaming import monitors
from tablewright.streaming.tables import UpsertTable, read_parquet_stream

RISK_FEATURES = ["amount", "credit_score", "debt_ratio", "fee_share"]

# Read schemas for the streaming sources.
APPLICATION_SCHEMA = (
    "application_id BIGINT, revision INT, submitted_at TIMESTAMP_NTZ, amount DOUBLE,"
    " credit_score INT, debt_ratio DOUBLE, months_since_arrears INT, fee_share DOUBLE,"
    " prior_fees DOUBLE"
)
PREDICTION_SCHEMA = (
    "prediction_id BIGINT, task STRING, model STRING, scored_at TIMESTAMP_NTZ,"
    " actual_class INT, predicted_class INT"
)


def _load_or_train_risk_model(
    spark: SparkSession, data_dir: str, writer: OutputWriter
) -> TrainedModel:
    """Load the default-risk model from the output directory, training and saving it if missing."""
    model_dir = writer.path("model")
    if not TrainedModel.is_saved(spark, model_dir):
        loans = read(spark, data_dir, "loans")
        source_path = table_path(data_dir, "loans")
        train_logistic_model(loans, DEFAULTED_TARGET, RISK_FEATURES, source_path).save(
            spark, model_dir
        )
    return TrainedModel.load(spark, model_dir)


def _read_application_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "applications"), APPLICATION_SCHEMA
    )


def score_saved_model_to_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the probability of default for each application's latest revision to CSV."""
    writer = OutputWriter(spark, "score_saved_model_to_csv", output)
    model = _load_or_train_risk_model(spark, data_dir, writer)
    applications = read(spark, data_dir, "applications")
    scores = model.score_latest(applications, ["application_id"], "revision")
    return write_csv(scores, writer.path("scores.csv"))


def stream_score_applications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming applications and upsert the score for the latest revision of each."""
    writer = OutputWriter(spark, "stream_score_applications", output)
    model = _load_or_train_risk_model(spark, data_dir, writer)
    key = ["application_id"]
    scores = model.score_latest(
        _read_application_stream(spark, data_dir), key, "revision"
    )
    return UpsertTable(writer.path("scores"), key).catch_up(scores.drop("predicted"))


def stream_column_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a daily profile (missing values, range and mean) of numeric application columns."""
    columns = [*RISK_FEATURES, "months_since_arrears", "prior_fees"]
    stream = _read_application_stream(spark, data_dir)
    profile = monitors.daily_column_profile(
        stream, APPLICATION_KEY, "submitted_at", columns, day="submitted_on"
    )
    profile_dir = OutputWriter(spark, "stream_column_profile", output).path("profile")
    return UpsertTable(profile_dir, ["submitted_on", "column_name"]).catch_up(profile)


def stream_binary_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each binary classifier's daily confusion matrix from the prediction stream."""
    predictions = read_parquet_stream(
        spark, table_path(data_dir, "predictions"), PREDICTION_SCHEMA
    )
    outcomes = with_sql_columns(predictions.filter(IS_BINARY_OUTCOME), **CLASS_OUTCOME)
    metrics = monitors.daily_binary_metrics(
        outcomes, ["prediction_id"], "scored_at", by=["model"], day="scored_on"
    )
    metrics_dir = OutputWriter(spark, "stream_binary_metrics", output).path("metrics")
    return UpsertTable(metrics_dir, ["model", "scored_on"]).catch_up(metrics)
