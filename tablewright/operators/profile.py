"""Column profiling: missing values, cardinality, numeric range and identifier detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tablewright.functions.expressions import (
    aggregate,
    array_of,
    with_sql_columns,
    literal,
    over,
    safe_divide,
)
from tablewright.functions.schema import (
    CATEGORICAL,
    FLOATING,
    NUMERIC,
    data_columns,
    storage_kinds,
)
from tablewright.operators.cells import (
    COLUMN_KEY,
    VALUE_IS_NOT_NULL,
    cells,
    value_counts,
)
from tablewright.operators.target import CLASSIFICATION, MAX_NUMERIC_CLASSES, REGRESSION
from tablewright.runtime import create_small_df, union_all

HIGH_NULL_SHARE = 0.5
IDENTIFIER_UNIQUENESS = 0.95
IDENTIFIER_MAX_SKEWNESS = 2
IDENTIFIER_MAX_FRACTIONAL = 0.01

# A HyperLogLog sketch with 2 ** 14 registers estimates distinct counts with a 0.8% standard error.
_DISTINCT_SKETCH_BITS = 14

DISTINCT_WITH_MISSING = "(n_distinct + IF(n_missing > 0, 1, 0))"

ADJUSTED_SKEWNESS = """CASE WHEN count(number) > 2 AND min(number) < max(number) THEN
    skewness(number) * sqrt(count(number) * (count(number) - 1D)) / (count(number) - 2) END"""

# For diagnosis, a nearly unique numeric column is an identifier only if it also resembles a
# sequential ID: integer-valued with low skewness. This keeps monetary amounts in cents as features.
LOOKS_LIKE_IDENTIFIER = f"""coalesce(
    try_divide(n_distinct, n_rows) > {IDENTIFIER_UNIQUENESS} AND (NOT is_number OR (
        try_divide(n_fractional, n_rows - n_missing) <= {IDENTIFIER_MAX_FRACTIONAL}
        AND abs(skewness) < {IDENTIFIER_MAX_SKEWNESS})), false)"""


def identifier_condition_sql(
    uniqueness_threshold: float = IDENTIFIER_UNIQUENESS,
) -> str:
    """Build the identifier predicate for preprocessing: nearly unique with no fractional values."""
    return f"({safe_divide(DISTINCT_WITH_MISSING, 'n_rows')} > {uniqueness_threshold} AND n_fractional = 0)"


def summarise_counts(
    counts_df: DataFrame, group_cols: Sequence[str] = COLUMN_KEY
) -> DataFrame:
    """Aggregate value counts into one summary row per column."""
    return aggregate(
        counts_df,
        group_cols,
        n_rows="sum(n)",
        n_missing=f"sum(IF({VALUE_IS_NOT_NULL}, 0, n))",
        n_distinct=f"count_if({VALUE_IS_NOT_NULL})",
        n_fractional="sum(IF(number <> rint(number), n, 0))",
        min_value="min(number)",
        max_value="max(number)",
    )


def add_placeholder_cells(cells_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a zero-weight cell per column, so every column is reported even for an empty table."""
    placeholders = [(name, 0) for name in columns]
    return union_all(
        [
            cells_df,
            create_small_df(
                cells_df.sparkSession, placeholders, "column_name STRING, n BIGINT"
            ),
        ]
    )


def with_storage_kind(summary_df: DataFrame, kinds: Mapping[str, str]) -> DataFrame:
    """Add each column's ``storage`` kind and an ``is_number`` flag."""
    names_sql = array_of(kinds, "STRING")
    kinds_sql = array_of(kinds.values(), "STRING")
    storage_sql = f"map_from_arrays({names_sql}, {kinds_sql})[column_name]"
    return with_sql_columns(
        summary_df, storage=storage_sql, is_number=f"{storage_sql} IN {NUMERIC}"
    )


def column_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute each column's range and exact row, missing, distinct and fractional counts."""
    columns = data_columns(df) if columns is None else columns
    counts_df = add_placeholder_cells(value_counts(df, columns), columns)
    return with_storage_kind(summarise_counts(counts_df), storage_kinds(df))


def column_domains(df: DataFrame) -> DataFrame:
    """Return each column's kind, missing value statistics, uniqueness and numeric range."""
    return column_summary(df).selectExpr(
        "column_name",
        "IF(is_number, 'numerical', 'categorical') AS kind",
        "n_rows",
        "n_missing",
        "try_divide(n_missing, n_rows) AS missing_share",
        "n_distinct",
        "try_divide(n_distinct, n_rows) AS uniqueness",
        "min_value",
        "max_value",
    )


def approximate_profile(df: DataFrame) -> DataFrame:
    """Count missing values and estimate cardinality and medians in one scan, shuffling no values."""
    columns = data_columns(df)
    sketch_sql = f"hll_sketch_agg(IF({VALUE_IS_NOT_NULL}, xxhash64(number, text), NULL), {_DISTINCT_SKETCH_BITS})"
    distinct_sql = (
        f"least(hll_sketch_estimate({sketch_sql}), count_if({VALUE_IS_NOT_NULL}))"
    )
    return aggregate(
        add_placeholder_cells(with_sql_columns(cells(df, columns), n="1L"), columns),
        COLUMN_KEY,
        n_missing=f"sum(IF({VALUE_IS_NOT_NULL}, 0, n))",
        approx_distinct=distinct_sql,
        approx_median="percentile_approx(number, 0.5, 1000)",
        likely_identifier=f"{safe_divide(distinct_sql, 'sum(n)')} > {IDENTIFIER_UNIQUENESS}",
    )


def category_frequencies(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the count and share of rows for each categorical value, including null."""
    columns = data_columns(df, *CATEGORICAL) if columns is None else columns
    share_sql = f"try_divide(n, {literal(df.count())}) AS share"
    return value_counts(df, columns).selectExpr(
        "column_name", "text AS value", "n", share_sql
    )


def skewness_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str] = COLUMN_KEY
) -> DataFrame:
    """Compute each column's ``mean`` and adjusted ``skewness`` from value counts, without a rescan.

    Spark's moment aggregates are unweighted, so moments are computed per frequency and then pooled.
    """
    moments_df = aggregate(
        counts_df,
        [*group_cols, "n"],
        size="double(count(number)) * n",
        mean="avg(number)",
        second="var_pop(number)",
        third="coalesce(skewness(number), 0) * pow(var_pop(number), 1.5)",
    )
    pooled_mean = (
        f"try_divide(sum(size * mean) {over(group_cols)}, sum(size) {over(group_cols)})"
    )
    sum_squares = "sum(size * (second + gap * gap))"
    sum_cubes = "sum(size * (third + 3 * gap * second + pow(gap, 3)))"
    n = "sum(size)"
    skewness_sql = f"try_divide({sum_cubes} * {n} * sqrt({n} - 1), ({n} - 2) * pow({sum_squares}, 1.5))"
    centred_df = with_sql_columns(
        with_sql_columns(moments_df, overall=pooled_mean), gap="mean - overall"
    )
    return aggregate(centred_df, group_cols, mean="max(overall)", skewness=skewness_sql)


def with_identifier_flags(counts_df: DataFrame, kinds: Mapping[str, str]) -> DataFrame:
    """Summarise value counts and flag identifiers under the diagnosis and preprocessing rules."""
    summary_df = with_storage_kind(summarise_counts(counts_df), kinds)
    skewness_df = skewness_from_counts(counts_df)
    return with_sql_columns(
        summary_df.join(skewness_df, "column_name", "left"),
        uniqueness="try_divide(n_distinct, n_rows)",
        profiler_id=LOOKS_LIKE_IDENTIFIER,
        preprocessor_id=identifier_condition_sql(),
    )


def identifier_flags(df: DataFrame) -> DataFrame:
    """Return each column's uniqueness and its diagnosis and preprocessing identifier flags."""
    counts_df = add_placeholder_cells(
        value_counts(df, data_columns(df)), data_columns(df)
    )
    flagged_df = with_identifier_flags(counts_df, storage_kinds(df))
    return flagged_df.selectExpr(
        "column_name", "uniqueness", "profiler_id", "preprocessor_id"
    )


def infer_task_types(df: DataFrame) -> DataFrame:
    """Infer the task type for each column as a target, under the diagnosis and inspection rules."""
    is_high_cardinality = f"n_distinct > {MAX_NUMERIC_CLASSES}"
    tasks_sql = f"'{REGRESSION}', '{CLASSIFICATION}'"
    return column_summary(df).selectExpr(
        "column_name",
        "n_distinct",
        f"IF(is_number AND {is_high_cardinality}, {tasks_sql}) AS task",
        f"IF(storage = '{FLOATING}' OR {is_high_cardinality}, {tasks_sql}) AS inspector_task",
    )
