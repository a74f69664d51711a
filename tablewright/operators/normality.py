"""Normality tests for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from tablewright.functions.distributions import (
    SIGNIFICANCE_LEVEL,
    MIN_P_VALUE,
    anderson_darling_p_value,
    log_normal_cdf,
    shapiro_wilk,
)
from tablewright.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    numeric_sql,
    deterministic_uniform,
    select,
)
from tablewright.functions.schema import ROW_INDEX
from tablewright.operators.blocks import aggregate_blocks
from tablewright.operators.cells import COLUMN_KEY, cells
from tablewright.operators.ordering import (
    POSITION,
    RANGE_ID,
    with_range_positions,
    with_row_index,
)
from tablewright.operators.profile import ADJUSTED_SKEWNESS, add_placeholder_cells
from tablewright.operators.splits import SEED

# Royston's approximation of the Shapiro-Wilk test is valid for up to 5,000 values.
SHAPIRO_SAMPLE_SIZE = 4999
SHAPIRO_SCHEMA = (
    "column_name STRING, n_present BIGINT, n_used INT,"
    " statistic DOUBLE, p_value DOUBLE, is_normal BOOLEAN"
)

_OFFSET_SAMPLE_ROWS = 100


def jarque_bera_statistic(value_sql: str) -> str:
    """Return the Jarque-Bera SQL aggregate (chi-squared, two degrees of freedom, under normality)."""
    return f"count({value_sql}) / 6 * (pow(skewness({value_sql}), 2) + pow(kurtosis({value_sql}), 2) / 4)"


def _subtract_offsets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Shift each column by one of its own values to avoid precision loss from a large offset."""
    numeric_exprs = {name: numeric_sql(name) for name in columns}
    sample_rows = select(df, **numeric_exprs).head(_OFFSET_SAMPLE_ROWS)
    offsets = {
        c: next((row[c] for row in sample_rows if row[c] is not None), 0.0)
        for c in columns
    }
    return select(
        df,
        **{
            name: f"{numeric_exprs[name]} - {literal(offsets[name])}"
            for name in columns
        },
    )


def jarque_bera(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute skewness, excess kurtosis and the Jarque-Bera test per column, without sampling."""
    is_defined = "count(number) > 2 AND min(number) < max(number)"
    statistic_sql = jarque_bera_statistic("number")
    moments_df = aggregate(
        add_placeholder_cells(cells(_subtract_offsets(df, columns), columns), columns),
        COLUMN_KEY,
        n="count(number)",
        skewness=ADJUSTED_SKEWNESS,
        kurtosis=f"IF({is_defined}, kurtosis(number), NULL)",
        jarque_bera=f"IF({is_defined}, {statistic_sql}, NULL)",
    )
    p_value_sql = "exp(-jarque_bera / 2)"
    return with_sql_columns(
        moments_df,
        p_value=f"IF({p_value_sql} < {MIN_P_VALUE}, 0D, {p_value_sql})",
        is_normal=f"coalesce({p_value_sql} > {SIGNIFICANCE_LEVEL}, false)",
    )


class ShapiroTest(NamedTuple):
    column_name: str
    n_present: int
    n_used: int
    statistic: float | None
    p_value: float | None
    is_normal: bool


def shapiro_tests(
    df: DataFrame,
    columns: Sequence[str],
    key: Sequence[str],
    sample_size: int = SHAPIRO_SAMPLE_SIZE,
    seed: int = SEED,
) -> list[ShapiroTest]:
    """Run the Shapiro-Wilk test per column, sampling the non-null values with the lowest key hashes.

    Without a ``key``, a row index is added first so that duplicate rows don't share a hash.
    """
    if not columns:
        return []
    if not key:
        df = with_row_index(select(df, columns), columns)
        key = [ROW_INDEX]

    def take_bottom_k(pairs: np.ndarray) -> np.ndarray:
        if len(pairs) > sample_size:
            pairs = pairs[
                pairs[:, 0] <= np.partition(pairs[:, 0], sample_size)[sample_size]
            ]
        return pairs[np.lexsort(pairs.T[::-1])[:sample_size]]

    def sample_block(block: np.ndarray) -> list[tuple[int, np.ndarray]]:
        by_column = (
            block[:, [0, c]][~np.isnan(block[:, c])] for c in range(1, block.shape[1])
        )
        return [(len(pairs), take_bottom_k(pairs)) for pairs in by_column]

    def merge_samples(
        *summaries: list[tuple[int, np.ndarray]]
    ) -> list[tuple[int, np.ndarray]]:
        by_column = (zip(*parts) for parts in zip(*summaries))
        return [
            (sum(counts), take_bottom_k(np.vstack(samples)))
            for counts, samples in by_column
        ]

    sample_key = deterministic_uniform("normality", key, seed)
    samples = aggregate_blocks(
        df, [sample_key, *map(numeric_sql, columns)], sample_block, merge_samples
    )
    results = []
    for name, (n, sample) in zip(
        columns, samples or sample_block(np.empty((0, len(columns) + 1)))
    ):
        w, p = shapiro_wilk(sample[:, 1])
        results.append(
            ShapiroTest(
                name, n, len(sample), w, p, p is not None and p > SIGNIFICANCE_LEVEL
            )
        )
    return results


def _log_normal_cdf(z: pd.Series) -> pd.Series:
    return pd.Series(log_normal_cdf(z.to_numpy()))


def anderson_darling(
    df: DataFrame, column: str
) -> tuple[float, float] | tuple[None, None]:
    """Return A-squared and its p-value over all non-null values; both are None if they don't vary.

    The statistic is linear in the ranks, so each range partition sums its terms using local ranks.
    The sum is then corrected by the number of rows in the preceding ranges.
    """
    values_df = df.selectExpr(f"{numeric_sql(column)} AS x").dropna()
    n, mean, stddev, has_variance = values_df.selectExpr(
        "count(x)", "avg(x)", "stddev_samp(x)", "min(x) < max(x)"
    ).first()
    if not has_variance:
        return None, None
    standardised_df = values_df.selectExpr(
        f"(x - {literal(mean)}) / {literal(stddev)} AS z"
    )
    log_cdf = pandas_udf(_log_normal_cdf, "double")
    log_tails_df = with_range_positions(standardised_df, ["z"]).withColumns(
        {"below": log_cdf("z"), "above": log_cdf(expr("-z"))}
    )
    range_totals_df = aggregate(
        log_tails_df,
        [RANGE_ID],
        size="count(*)",
        own=f"sum((2 * {POSITION} + 1) / {n} * (below - above) + 2 * above + 1)",
        per_earlier_row=f"sum(below - above) * 2 / {n}",
    )
    statistic, row_offset = 0.0, 0
    for _, size, local_sum, correction_per_row in sorted(range_totals_df.collect()):
        statistic -= local_sum + row_offset * correction_per_row
        row_offset += size
    return statistic, anderson_darling_p_value(statistic, n)
