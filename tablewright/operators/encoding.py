"""Categorical encoding and numeric standardisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tablewright.functions.expressions import (
    aggregate,
    array_of,
    split_for_codegen,
    with_sql_columns,
    is_one_of,
    literal,
    quote_identifier,
    select,
    sum_of,
    categorical_sql,
)
from tablewright.functions.fitted import FittedStage
from tablewright.functions.schema import CATEGORICAL, data_columns
from tablewright.operators.cells import COLUMN_KEY, cells, unpivot_columns
from tablewright.operators.imputation import MISSING_CATEGORY
from tablewright.operators.levels import describe_levels
from tablewright.runtime import create_small_df

RARE_CATEGORY = "rare_category"
MAX_LEVELS = 50
MIN_FREQUENT_SHARE = 0.01
HASH_WIDTH = 50

_VALUES_PER_HASH_BUCKET = 5


def level_code(value: str, levels: Sequence[str]) -> str:
    """Return SQL for a value's zero-based index in ``levels``, or ``len(levels)`` if unseen."""
    position = f"array_position({array_of(levels, 'STRING')}, {value})"
    return f"int(pmod({position} - 1, {len(levels) + 1}))"


def one_hot_cells(
    df: DataFrame, key: Sequence[str], max_levels: int = MAX_LEVELS
) -> DataFrame:
    """One-hot encode all low-cardinality columns and return the nonzero entries in long format.

    The output columns are ``(*key, column_name, level, feature_index)``. Each column's first level
    is dropped, and input rows are deduplicated.
    """
    level_stats = describe_levels(
        df, data_columns(df, *CATEGORICAL, exclude=key), max_levels
    )
    encoded_cols = sorted(
        name for name, stats in level_stats.items() if stats.is_complete
    )
    features = [
        (c, level)
        for c in encoded_cols
        for level in level_stats[c].filled(MISSING_CATEGORY)[1:]
    ]
    features_df = create_small_df(
        df.sparkSession,
        [(*feature, index) for index, feature in enumerate(features)],
        "column_name STRING, level STRING, feature_index INT",
    )
    unpivoted_df = unpivot_columns(df, key, encoded_cols, "level", "STRING").fillna(
        {"level": MISSING_CATEGORY}
    )
    # Safe to broadcast: there are at most max_levels features per column, regardless of row count.
    nonzero_df = unpivoted_df.join(broadcast(features_df), [*COLUMN_KEY, "level"])
    return select(nonzero_df, [*key, *features_df.columns])


def max_frequent_levels(min_share: float) -> int:
    """Return how many top levels are needed to cover all with a share of at least ``min_share``."""
    return int(1 / min_share) + 1


def group_rare_levels_sql(value: str, frequent_levels: Sequence[str]) -> str:
    """Return SQL that maps nulls and values outside ``frequent_levels`` to ``RARE_CATEGORY``."""
    return f"IF({is_one_of(value, frequent_levels)}, {value}, {literal(RARE_CATEGORY)})"


class RareCategoryGrouper(FittedStage):
    """Replaces rare and unseen values with ``RARE_CATEGORY``, given frequent levels per column."""

    @property
    def frequent(self) -> Mapping[str, list[str]]:
        return self._values

    def _transform(self, dataset: DataFrame) -> DataFrame:
        expressions = {
            c: group_rare_levels_sql(categorical_sql(c), levels)
            for c, levels in self.frequent.items()
        }
        return with_sql_columns(dataset, **expressions)


def fit_rare_category_grouper(
    df: DataFrame, columns: Sequence[str], min_share: float = MIN_FREQUENT_SHARE
) -> RareCategoryGrouper:
    """Fit a grouper that keeps levels covering at least ``min_share`` of the non-missing rows.

    At most ``1 / min_share`` levels are kept per column.
    """
    level_stats = describe_levels(df, columns, max_frequent_levels(min_share))
    return RareCategoryGrouper(
        {name: stats.frequent(min_share) for name, stats in level_stats.items()}
    )


def hash_width(n_values: int, min_width: int, max_width: int) -> int:
    """Return the hash bucket count for ``n_values`` distinct values, clamped to the given bounds."""
    return min(max(n_values // _VALUES_PER_HASH_BUCKET, min_width), max_width)


def hash_width_sql(n_values: str, min_width: int, max_width: int) -> str:
    """Return the SQL equivalent of ``hash_width``."""
    return f"int(least(greatest({n_values} div {_VALUES_PER_HASH_BUCKET}, {min_width}), {max_width}))"


def signed_bucket_sql(column_name: str, value: str, width: int | str) -> str:
    """Return SQL for a value's one-based hash bucket, multiplied by its weight of +1 or -1.

    Signed hashing makes collisions cancel out in expectation (Weinberger et al., 2009).
    """
    hash_expr = f"xxhash64({column_name}, {value})"
    return f"int((pmod(shiftright({hash_expr}, 1), {width}) + 1) * (({hash_expr} & 1) * 2 - 1))"


def bucket_totals_sql(signed_buckets: Sequence[str], width: int) -> dict[str, str]:
    """Return SQL for the sum of weights in each bucket, keyed by ``hash_0``, ``hash_1``, etc."""
    return {
        f"hash_{bucket - 1}": sum_of(
            f"IF({sql} = {bucket}, 1D, IF({sql} = -{bucket}, -1D, 0D))"
            for sql in signed_buckets
        )
        for bucket in range(1, width + 1)
    }


class HashedFeatures(NamedTuple):
    """``cells`` holds each value's bucket and weight; ``vectors`` holds per-row bucket totals."""

    cells: DataFrame
    vectors: DataFrame


def hash_features(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], width: int = HASH_WIDTH
) -> HashedFeatures:
    """Apply feature hashing, which needs no vocabulary or shuffle. All-null columns are skipped."""
    counts = df.selectExpr(
        *(f"count({quote_identifier(name)})" for name in columns)
    ).first()
    value_exprs = {
        name: f"coalesce({categorical_sql(name)}, '')"
        for name, n in zip(columns, counts)
        if n
    }
    signed_bucket = signed_bucket_sql("column_name", "text", width)
    cells_df = select(
        cells(select(df, key, **value_exprs), list(value_exprs), key),
        [*key, *COLUMN_KEY],
        value="text",
        bucket=f"abs({signed_bucket}) - 1",
        weight=f"int(sign({signed_bucket}))",
    )
    bucket_exprs = {
        name: signed_bucket_sql(literal(name), value, width)
        for name, value in value_exprs.items()
    }
    bucket_totals = bucket_totals_sql(
        [quote_identifier(name) for name in bucket_exprs], width
    )
    feature_exprs = dict(
        zip(bucket_totals, split_for_codegen(list(bucket_totals.values())))
    )
    return HashedFeatures(
        cells_df, select(select(df, key, **bucket_exprs), key, **feature_exprs)
    )


class ScalingStats(NamedTuple):
    """A column's mean and population standard deviation."""

    mean: float = 0.0
    deviation: float = 1.0

    def standardise(self, value: str) -> str:
        """Return SQL for the z-score. Columns with zero variance at fit time are only centred."""
        return f"({value} - {literal(self.mean)}) / {literal(self.deviation or 1.0)}"


def fit_scaling_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalingStats]:
    """Compute scaling statistics for each numeric column, skipping all-missing columns.

    Statistics for constant columns are exact, with no floating-point error.
    """
    non_constant = "min(number) < max(number)"
    moments_df = aggregate(
        cells(df, columns),
        COLUMN_KEY,
        mean=f"IF({non_constant}, avg(number), min(number))",
        deviation=f"IF({non_constant}, stddev_pop(number), 0)",
    )
    return {
        name: ScalingStats(mean, stddev)
        for name, mean, stddev in moments_df.collect()
        if mean is not None
    }
