"""Quick inspection: fix column types, select features and recommend a model family."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row

from tablewright.functions import schema
from tablewright.functions.schema import data_columns, require_columns
from tablewright.models.linear import fit_least_squares
from tablewright.models.preparation import (
    LINEAR_MODEL_CONFIG,
    NO_COLUMN,
    Preprocessor,
    fit_preprocessor,
)
from tablewright.operators.profile import HIGH_NULL_SHARE, column_summary
from tablewright.operators.repair import INSPECTION_RULES, fit_text_converter
from tablewright.operators.residuals import checkpoint_residuals
from tablewright.operators.selection import forward_select_features
from tablewright.operators.target import (
    CLASSIFICATION,
    MAX_NUMERIC_CLASSES,
    REGRESSION,
    Target,
)
from tablewright.plans.assumptions import (
    LinearityVote,
    SeparabilityVote,
    vote_on_linearity,
    vote_on_separability,
)
from tablewright.runtime import spread
from tablewright.sources.outputs import OutputWriter

CATEGORICAL = "categorical"
NUMERICAL = "numerical"

# A column is treated as categorical if its ratio of distinct values to rows is below this.
_CATEGORY_UNIQUENESS = 0.05
_PREPROCESSING_CONFIG = replace(
    LINEAR_MODEL_CONFIG, standardise=False, indicators=NO_COLUMN
)


class InspectedColumn(NamedTuple):
    """Summary of a column after type conversion."""

    name: str
    conversion: str | None
    missing_share: float
    high_null: bool
    kind: str

    @staticmethod
    def of(summary: Row, conversion: str | None) -> InspectedColumn:
        missing_share = summary.n_missing / max(summary.n_rows, 1)
        is_low_cardinality = (
            summary.n_distinct / max(summary.n_rows, 1) < _CATEGORY_UNIQUENESS
        )
        kind = (
            CATEGORICAL
            if summary.storage == schema.TEXT or is_low_cardinality
            else NUMERICAL
        )
        high_null = missing_share > HIGH_NULL_SHARE
        return InspectedColumn(
            summary.column_name, conversion, missing_share, high_null, kind
        )


@dataclass(frozen=True)
class Inspection:
    """The type-converted ``table`` and its inspection results."""

    table: DataFrame
    columns: Sequence[InspectedColumn]
    task: str
    selected: Sequence[str]
    vote: LinearityVote | SeparabilityVote

    def summary(self) -> dict[str, Any]:
        return {
            "anomalies": {
                "converted": {
                    c.name: c.conversion for c in self.columns if c.conversion
                },
                "mostly_missing": [c.name for c in self.columns if c.high_null],
            },
            "categorical_features": [
                c.name for c in self.columns if c.kind == CATEGORICAL
            ],
            "numerical_features": [c.name for c in self.columns if c.kind == NUMERICAL],
            "selected_features": self.selected,
            "task": self.task,
            "vote": self.vote,
            "recommendation": self.vote.recommendation,
        }


def _select_columns(labelled_df: DataFrame, target: Target) -> Preprocessor:
    """Run forward selection and return a preprocessor for the selected features' source columns."""
    candidates = data_columns(
        labelled_df, *schema.NUMERIC, *schema.CATEGORICAL, exclude=[target.column]
    )
    preprocessor = fit_preprocessor(labelled_df, candidates, _PREPROCESSING_CONFIG)
    features_df = preprocessor.as_arrays(labelled_df)
    features = preprocessor.features
    scores = forward_select_features(features_df, preprocessor.feature_names, target)
    return preprocessor.only(
        {f.source for f, score in zip(features, scores) if score.selected}
    )


def inspect(
    df: DataFrame,
    target_column: str,
    writer: OutputWriter,
    key_columns: Sequence[str] = (),
) -> Inspection:
    """Inspect ``df``, and write the converted table and a summary.

    ``key_columns`` identifies rows for normality test sampling and defaults to a row index.
    """
    require_columns(df, target_column)
    converter = fit_text_converter(df, INSPECTION_RULES, exclude=[target_column])
    converted_df = writer.table("converted", converter.transform(spread(df)))
    summaries = {row.column_name: row for row in column_summary(converted_df).collect()}
    columns = [
        InspectedColumn.of(summaries[name], converter.conversions.get(name))
        for name in data_columns(converted_df, exclude=[target_column])
    ]
    target_summary = summaries[target_column]
    is_continuous = (
        target_summary.is_number and target_summary.n_distinct > MAX_NUMERIC_CLASSES
    )
    target = Target.infer(
        converted_df, target_column, REGRESSION if is_continuous else CLASSIFICATION
    )
    preprocessor = _select_columns(target.labelled(converted_df), target)
    features_df = preprocessor.as_arrays(target.labelled(converted_df))
    n_features = len(preprocessor.features)
    if target.is_regression:
        residuals_df = checkpoint_residuals(
            fit_least_squares(features_df, n_features).residuals(), key_columns
        )
        vote = vote_on_linearity(residuals_df, key_columns)
    else:
        vote = vote_on_separability(features_df, n_features, target)
    inspection = Inspection(
        converted_df, columns, target.task, preprocessor.columns, vote
    )
    writer.json("summary", inspection.summary())
    return inspection
