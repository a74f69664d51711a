"""Missing-value imputation: exact median for numeric columns, mode for categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewright.functions.expressions import (
    with_sql_columns,
    finite_or_null,
    literal,
    quote_identifier,
    categorical_sql,
)
from tablewright.functions.fitted import FittedStage
from tablewright.functions.schema import NUMERIC, data_columns, deduplicate_names
from tablewright.operators.levels import LevelStats, describe_levels
from tablewright.operators.quantiles import middle_values
from tablewright.runtime import run_concurrently

MISSING_CATEGORY = "missing_category"
INDICATOR_SUFFIX = "_was_missing"


class ImputationStats(NamedTuple):
    """A column's fill value and its non-missing and missing counts at fit time."""

    column: str
    value: float | str | None
    n_present: int
    n_missing: int

    @property
    def is_text(self) -> bool:
        return isinstance(self.value, str)

    @property
    def stored(self) -> str:
        """SQL for the column before imputation. Unparseable or non-finite numbers become null."""
        numeric_expr = finite_or_null(
            f"try_cast({quote_identifier(self.column)} AS DOUBLE)"
        )
        return categorical_sql(self.column) if self.is_text else numeric_expr

    @property
    def filled(self) -> str:
        """SQL for the column with missing values imputed."""
        return f"coalesce({self.stored}, {literal(self.value)})"

    @property
    def indicator(self) -> str:
        """SQL for the missing-value indicator: 1 if missing, otherwise 0."""
        return f"int({self.stored} IS NULL)"


class Imputer(FittedStage):
    """Imputes missing values in place from a list of ``ImputationStats``.

    Adds a 0/1 indicator ``<name>_was_missing`` for each column that had missing values at fit time.
    """

    @property
    def fills(self) -> list[ImputationStats]:
        return [ImputationStats(*stats) for stats in self._values]

    def apply(self, df: DataFrame, flagged: Sequence[str] = ()) -> DataFrame:
        """Impute all fitted columns, adding missing-value indicators only for those in ``flagged``."""
        imputations = {stats.column: stats for stats in self.fills}
        candidate_names = [*df.columns, *(name + INDICATOR_SUFFIX for name in flagged)]
        indicator_names = deduplicate_names(candidate_names, str.lower)[
            len(df.columns) :
        ]
        indicators = {
            name: imputations[source].indicator
            for name, source in zip(indicator_names, flagged)
        }
        return with_sql_columns(
            df,
            **{name: stats.filled for name, stats in imputations.items()},
            **indicators,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.apply(
            dataset, [stats.column for stats in self.fills if stats.n_missing]
        )


def compute_median_imputations(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ImputationStats]:
    """Compute each numeric column's fill value: its exact median, or None if all-missing."""
    return {
        name: ImputationStats(name, stats.midpoint, stats.n_present, stats.n_missing)
        for name, stats in middle_values(df, columns).items()
    }


def compute_mode_imputations(
    level_stats: Mapping[str, LevelStats],
) -> dict[str, ImputationStats]:
    """Compute each column's fill value: its mode, or ``MISSING_CATEGORY`` if all-missing."""
    return {
        name: ImputationStats(
            name,
            stats.mode if stats.n_present else MISSING_CATEGORY,
            stats.n_present,
            stats.n_missing,
        )
        for name, stats in level_stats.items()
    }


def compute_imputations_and_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int = 1
) -> tuple[list[ImputationStats], dict[str, LevelStats]]:
    """Compute imputation statistics, plus up to ``max_levels`` levels per non-numeric column."""
    numeric_cols = set(data_columns(df, *NUMERIC))
    median_imputations, level_stats = run_concurrently(
        lambda: compute_median_imputations(
            df, [name for name in columns if name in numeric_cols]
        ),
        lambda: describe_levels(
            df, [name for name in columns if name not in numeric_cols], max_levels
        ),
    )
    imputations = median_imputations | compute_mode_imputations(level_stats)
    return [imputations[name] for name in columns], level_stats


def fit_imputer(df: DataFrame, columns: Sequence[str]) -> Imputer:
    """Fit an imputer on ``columns``."""
    return Imputer(compute_imputations_and_levels(df, columns)[0])
