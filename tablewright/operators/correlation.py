"""Pearson and Spearman correlation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tablewright.functions.expressions import aggregate, with_sql_columns, numeric_sql
from tablewright.operators.blocks import aggregate_blocks
from tablewright.operators.ordering import average_ranks
from tablewright.runtime import run_concurrently, create_small_df

_RANK_SALTS = 1024


def correlation(x: str, y: str) -> str:
    """Return SQL for Pearson's r of two expressions with no missing values.

    Evaluates to null instead of raising an error if either is constant.
    """
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    non_constant = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"CASE WHEN {non_constant} THEN sign({r}) * least(abs({r}), 1D) END"


class _PairwiseMoments(NamedTuple):
    """Pairwise moments: entry ``[i, j]`` describes column i where neither i nor j is missing.

    Each mean is stored as an observed value, ``origin``, plus a small ``offset``, to avoid losing
    precision when the values are far from zero.
    """

    n: np.ndarray
    origin: np.ndarray
    offset: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @staticmethod
    def of(block: np.ndarray) -> _PairwiseMoments:
        valid = ~np.isnan(block)
        first_valid = np.nan_to_num(
            block[valid.argmax(axis=0), np.arange(block.shape[1])]
        )
        shifted = np.where(valid, block - first_valid, 0.0)
        mask = valid.astype(float)
        n = mask.T @ mask
        sums = shifted.T @ mask
        raw_squares = (shifted**2).T @ mask
        offset = sums / np.maximum(n, 1)
        origin = np.repeat(first_valid[:, None], len(first_valid), axis=1)
        squares = raw_squares - sums * offset
        products = shifted.T @ shifted - sums * offset.T
        moments = _PairwiseMoments(n, origin, offset, squares, products)
        if not valid.all():
            # Catastrophic cancellation occurs when a pair's values are far from the column's
            # origin. Recompute those pairs using only their complete rows.
            unstable = squares < 1e-6 * raw_squares
            for pair in np.argwhere(np.triu(unstable | unstable.T, 1)):
                pair_moments = _PairwiseMoments.of(
                    block[:, pair][valid[:, pair].all(axis=1)]
                )
                for matrix, pair_matrix in zip(moments, pair_moments):
                    matrix[pair, pair[::-1]] = pair_matrix[[0, 1], [1, 0]]
        return moments

    def plus(self, other: _PairwiseMoments) -> _PairwiseMoments:
        """Merge two sets of moments using the parallel algorithm of Chan, Golub and LeVeque."""
        n = self.n + other.n
        origin = np.where(self.n > 0, self.origin, other.origin)
        delta = np.where(
            other.n > 0, (other.origin - origin) + (other.offset - self.offset), 0.0
        )
        weight = other.n / np.maximum(n, 1)
        return _PairwiseMoments(
            n,
            origin,
            self.offset + delta * weight,
            self.squares + other.squares + delta * delta * self.n * weight,
            self.products + other.products + delta * delta.T * self.n * weight,
        )


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, n, r)`` for each column pair, using pairwise-complete rows."""
    names = sorted(columns)
    expressions = [numeric_sql(name) for name in names]
    moments = (
        aggregate_blocks(df, expressions, _PairwiseMoments.of, _PairwiseMoments.plus)
        if names
        else None
    )
    moments = moments or _PairwiseMoments.of(np.full((1, len(names)), np.nan))
    norms = np.sqrt(moments.squares.clip(0))
    rows = []
    for a, b in combinations(range(len(names)), 2):
        denominator = norms[a, b] * norms[b, a]
        r = (
            float(np.clip(moments.products[a, b] / denominator, -1, 1))
            if denominator > 0
            else None
        )
        rows.append((names[a], names[b], int(moments.n[a, b]), r))
    schema = "column_a STRING, column_b STRING, n BIGINT, r DOUBLE"
    return create_small_df(df.sparkSession, rows, schema)


def spearman(df: DataFrame, x_col: str, y_col: str) -> float | None:
    """Compute Spearman's rank correlation over the rows where neither column is missing.

    Each column's distinct values are ranked and joined back to the distinct pairs. The join keys
    are salted with a hash of the other column to reduce skew from frequent values.
    """
    complete_df = df.selectExpr(
        f"{numeric_sql(x_col)} AS x", f"{numeric_sql(y_col)} AS y"
    ).dropna()
    pairs_df = with_sql_columns(
        aggregate(complete_df, ["x", "y"], n="count(*)"),
        x_salt=f"pmod(hash(y), {_RANK_SALTS})",
        y_salt=f"pmod(hash(x), {_RANK_SALTS})",
    )

    def compute_ranks(column: str) -> DataFrame:
        counts_df = aggregate(pairs_df, [column, f"{column}_salt"], n="sum(n)")
        return average_ranks(counts_df, column, f"{column}_rank")

    x_ranks_df, y_ranks_df, n = run_concurrently(
        lambda: compute_ranks("x"), lambda: compute_ranks("y"), complete_df.count
    )
    ranked_df = pairs_df.join(x_ranks_df, ["x", "x_salt"]).join(
        y_ranks_df, ["y", "y_salt"]
    )
    x, y = (f"({column}_rank - {n + 1} / 2)" for column in "xy")
    rho = (
        f"try_divide(sum(n * {x} * {y}), sqrt(sum(n * {x} * {x}) * sum(n * {y} * {y})))"
    )
    return ranked_df.selectExpr(rho).first()[0]
