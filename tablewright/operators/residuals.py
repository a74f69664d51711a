"""Residual diagnostics for checking the assumptions of parametric models.

Every function reads the reserved column ``RESIDUAL`` and, where needed, ``PREDICTION`` and
``LABEL``. Undefined statistics, such as those of a perfect fit, are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from tablewright.functions.distributions import (
    chi_squared_1_tail,
    f_1_tail,
    normal_quantiles,
)
from tablewright.functions.expressions import (
    aggregate,
    array_of,
    with_sql_columns,
    literal,
    over,
    quote_identifier,
    select,
)
from tablewright.functions.schema import LABEL, PREDICTION, RESIDUAL
from tablewright.operators.correlation import correlation
from tablewright.operators.normality import shapiro_tests
from tablewright.operators.ordering import (
    RANGE_ID,
    ascending_order_sql,
    repartition_by_range_id,
    with_balanced_range_id,
    with_row_index,
)
from tablewright.operators.quantiles import medians
from tablewright.runtime import checkpoint, run_concurrently, create_small_df

HISTOGRAM_BINS = 30
RESIDUAL_SAMPLE_SIZE = 5000

# R-squared of the auxiliary regression of squared residuals on fitted values.
BREUSCH_PAGAN_R_SQUARED = (
    f"pow({correlation(f'{RESIDUAL} * {RESIDUAL}', PREDICTION)}, 2)"
)


def checkpoint_residuals(
    scored_df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint only the columns the tests need, to avoid recomputing features for each test."""
    return checkpoint(
        select(scored_df, [*key_cols, *order_cols, LABEL, PREDICTION, RESIDUAL])
    )


def shapiro_p(residuals_df: DataFrame, key_cols: Sequence[str]) -> float | None:
    """Return the residuals' Shapiro-Wilk p-value, sampling by ``key_cols`` above the size limit."""
    return shapiro_tests(residuals_df, [RESIDUAL], key_cols, RESIDUAL_SAMPLE_SIZE)[
        0
    ].p_value


class BreuschPaganResult(NamedTuple):
    """Result of Koenker's studentised test for heteroscedasticity against the fitted values."""

    lm_statistic: float | None = None
    lm_p: float | None = None
    f_statistic: float | None = None
    f_p: float | None = None

    @staticmethod
    def of(n: int, r_squared: float | None) -> BreuschPaganResult:
        """Compute the test result from ``BREUSCH_PAGAN_R_SQUARED`` evaluated over ``n`` rows."""
        if r_squared is None or n < 3 or not r_squared < 1:
            return BreuschPaganResult()
        f_stat = (n - 2) * r_squared / (1 - r_squared)
        return BreuschPaganResult(
            n * r_squared,
            chi_squared_1_tail(n * r_squared),
            f_stat,
            f_1_tail(f_stat, n - 2),
        )


def breusch_pagan(residuals_df: DataFrame) -> BreuschPaganResult:
    """Run the Breusch-Pagan test for heteroscedasticity in a single aggregation."""
    return BreuschPaganResult.of(
        *residuals_df.selectExpr("count(*)", BREUSCH_PAGAN_R_SQUARED).first()
    )


def durbin_watson_by_group(
    residuals_df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Compute the ``durbin_watson`` statistic for each group.

    The ordered rows are range-partitioned. Successive differences within a range use a window;
    differences across boundaries use an array of each range's first and last residuals.
    """
    ranged_df = with_balanced_range_id(
        select(residuals_df, [*group_cols, *order_cols, RESIDUAL]),
        [*group_cols, *order_cols],
    )
    range_window = over([*group_cols, RANGE_ID], ascending_order_sql(order_cols))
    lagged_df = with_sql_columns(
        repartition_by_range_id(ranged_df),
        __before=f"lag({RESIDUAL}) {range_window}",
        __after=f"lead({RESIDUAL}) {range_window}",
    )
    range_stats_df = aggregate(
        lagged_df,
        [*group_cols, RANGE_ID],
        opening=f"max(IF(__before IS NULL, {RESIDUAL}, NULL))",
        closing=f"max(IF(__after IS NULL, {RESIDUAL}, NULL))",
        changes=f"sum(coalesce(pow({RESIDUAL} - __before, 2), 0))",
        squares=f"sum(pow({RESIDUAL}, 2))",
        n="count(*)",
    )
    boundaries_sql = f"sort_array(collect_list(struct({RANGE_ID}, opening, closing)))"
    sums = {name: f"sum({name})" for name in ("changes", "squares", "n")}
    totals_df = aggregate(range_stats_df, group_cols, ends=boundaries_sql, **sums)
    boundary_diffs = "transform(ends, (own, i) -> coalesce(own.opening - get(ends, i - 1).closing, 0))"
    sum_squared_diffs = (
        f"aggregate({boundary_diffs}, changes, (so_far, jump) -> so_far + jump * jump)"
    )
    return select(
        totals_df,
        group_cols,
        durbin_watson=f"IF(n > 1, try_divide({sum_squared_diffs}, squares), NULL)",
    )


def durbin_watson(residuals_df: DataFrame, order_cols: Sequence[str]) -> float | None:
    """Compute the Durbin-Watson statistic: 2 for no autocorrelation, 0 for perfectly positive.

    DataFrame rows have no inherent order, so this returns ``None`` if ``order_cols`` is empty.
    """
    if not order_cols:
        return None
    return durbin_watson_by_group(residuals_df, [], order_cols).first().durbin_watson


def levene(residuals_df: DataFrame) -> tuple[float, float] | tuple[None, None]:
    """Return the median-centred Levene statistic and p-value for fitted values versus residuals."""
    columns = [PREDICTION, RESIDUAL]
    abs_deviations = [
        f"abs({name} - {literal(median)})"
        for name, median in medians(residuals_df, columns).items()
    ]
    n, between, within = residuals_df.selectExpr(
        "count(*)",
        f"pow(avg({abs_deviations[0]}) - avg({abs_deviations[1]}), 2)",
        f"var_pop({abs_deviations[0]}) + var_pop({abs_deviations[1]})",
    ).first()
    if not within:
        return None, None
    statistic = (n - 1) * between / within
    return statistic, f_1_tail(statistic, 2 * n - 2)


def with_leverage(residuals_df: DataFrame) -> DataFrame:
    """Add each row's ``leverage`` in a regression on the fitted values; null if they are constant."""
    n, mean, variance, has_variance = residuals_df.selectExpr(
        "count(*)",
        f"avg({PREDICTION})",
        f"var_pop({PREDICTION})",
        f"min({PREDICTION}) < max({PREDICTION})",
    ).first()
    leverage_sql = (
        f"(1 + pow({PREDICTION} - {literal(mean)}, 2) / {literal(variance)}) / {n}"
    )
    return with_sql_columns(
        residuals_df, leverage=leverage_sql if has_variance else "double(NULL)"
    )


def with_bins(
    df: DataFrame, column: str = RESIDUAL, n_bins: int = HISTOGRAM_BINS
) -> tuple[DataFrame, list[float]]:
    """Add ``bin_no`` using equal-width bins over the column's range, and also return the bin
    edges. Only the last bin includes its upper edge."""
    x = quote_identifier(column)
    low, high = df.selectExpr(f"min({x})", f"max({x})").first()
    if low is None:
        return with_sql_columns(df, bin_no="int(NULL)"), []
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = np.linspace(low, high, n_bins + 1).tolist()
    # Compare with the nearest edge so floating-point error cannot put a value in an adjacent bin.
    nearest_edge = (
        f"int(rint(({x} - {literal(low)}) / {literal(high - low)} * {n_bins}))"
    )
    bin_sql = f"least({nearest_edge} - int({x} < {array_of(edges, 'DOUBLE')}[{nearest_edge}]), {n_bins - 1})"
    return with_sql_columns(df, bin_no=bin_sql), edges


def histogram(
    df: DataFrame, column: str = RESIDUAL, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count the rows in each bin from ``with_bins``, including empty bins."""
    binned_df, edges = with_bins(select(df, [column]), column, n_bins)
    counts = dict(aggregate(binned_df, ["bin_no"], n="count(*)").collect())
    rows = [(k, *bounds, counts.get(k, 0)) for k, bounds in enumerate(pairwise(edges))]
    schema = "bin_no INT, lower_edge DOUBLE, upper_edge DOUBLE, n_rows BIGINT"
    return create_small_df(df.sparkSession, rows, schema)


def _normal_quantiles(shares: pd.Series) -> pd.Series:
    return pd.Series(normal_quantiles(shares.to_numpy()))


def with_normal_quantiles(
    residuals_df: DataFrame, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based ``residual_rank`` (ties broken by ``key_cols``), its ``normal_quantile``, and
    the Q-Q reference ``line_value``: that quantile scaled by the residuals' standard deviation.
    """
    ranked_df, (n, stddev) = run_concurrently(
        lambda: with_row_index(residuals_df, [RESIDUAL, *key_cols], "__place"),
        residuals_df.selectExpr("count(*)", f"stddev_pop({RESIDUAL})").first,
    )
    quantile = pandas_udf(_normal_quantiles, "double")(expr(f"(__place + 1) / {n + 1}"))
    return with_sql_columns(
        ranked_df.withColumn("normal_quantile", quantile),
        residual_rank="__place + 1",
        line_value=f"normal_quantile * {literal(stddev)}",
    ).drop("__place")


def compute_qq_points(residuals_df: DataFrame) -> DataFrame:
    """Return normal Q-Q plot points, pairing each ranked residual with its theoretical quantile."""
    return with_normal_quantiles(select(residuals_df, [RESIDUAL])).selectExpr(
        "residual_rank", f"{RESIDUAL} AS residual", "normal_quantile", "line_value"
    )
