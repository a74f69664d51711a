"""Build a model-ready table: impute and flag nulls, encode categories and drop leaking columns."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewright.functions.schema import LABEL, data_columns
from tablewright.models.preparation import (
    Preprocessor,
    PreprocessingConfig,
    build_preprocessor,
)
from tablewright.operators.imputation import Imputer, compute_imputations_and_levels
from tablewright.operators.leakage import NAME_CHECK, audit_leakage
from tablewright.operators.target import Target

ANALYSIS_CONFIG = PreprocessingConfig()


class AnalysisTable(NamedTuple):
    """The preprocessed table, its fitted preprocessor and the reason for each dropped column."""

    table: DataFrame
    preparation: Preprocessor
    removed: dict[str, str]


def build_analysis_table(
    df: DataFrame,
    target: Target | str,
    passthrough_columns: Collection[str] = (),
    config: PreprocessingConfig = ANALYSIS_CONFIG,
) -> AnalysisTable:
    """Preprocess the labelled rows, leaving the target and ``passthrough_columns`` unchanged.

    Drops columns that are entirely missing or whose values leak the target after imputation.
    """
    target = Target.of(df, target)
    labelled_df = target.labelled(df)
    feature_columns = data_columns(
        labelled_df, exclude=[target.column, *passthrough_columns]
    )
    imputations, levels = compute_imputations_and_levels(
        labelled_df, feature_columns, config.levels_needed
    )
    drop_reasons = {
        imputation.column: "has no value"
        for imputation in imputations
        if not imputation.n_present
    }
    for flag in audit_leakage(
        Imputer(imputations).apply(labelled_df), target, exclude=passthrough_columns
    ):
        if flag.check_name != NAME_CHECK:
            drop_reasons.setdefault(
                flag.column_name, f"leaks: {flag.check_name} is {flag.score:.4f}"
            )
    retained_imputations = [
        imputation
        for imputation in imputations
        if imputation.column not in drop_reasons
    ]
    preprocessor = build_preprocessor(labelled_df, retained_imputations, levels, config)
    return AnalysisTable(
        preprocessor.as_table(labelled_df).drop(LABEL, *drop_reasons),
        preprocessor,
        drop_reasons,
    )
