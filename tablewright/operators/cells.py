"""Unpivot tables to long format so that a single aggregation covers all columns.

A cell is ``(column_name, number, text)``. Numeric columns populate ``number`` and all others
``text``; both are null for a missing value (null, NaN or infinite). This keeps the number of Spark
jobs in a profile independent of the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewright.functions.expressions import (
    aggregate,
    literal,
    numeric_sql,
    quote_identifier,
    select,
    stack,
    categorical_sql,
)
from tablewright.functions.schema import FLOATING, INTEGER, storage_kinds
from tablewright.runtime import split_column_groups, union_all

COLUMN_KEY = ("column_name",)
VALUE_COLUMNS = ("number", "text")
VALUE_IS_NOT_NULL = "(number IS NOT NULL OR text IS NOT NULL)"


def _cell_exprs(column: str, kind: str) -> tuple[str, str, str]:
    if kind == FLOATING:
        return literal(column), numeric_sql(column), "string(NULL)"
    if kind == INTEGER:
        # Also store integers that exceed double precision as text, so that they stay distinct.
        text_expr = f"IF(abs(double({quote_identifier(column)})) >= {literal(2.0**53)}, {categorical_sql(column)}, NULL)"
        return literal(column), f"double({quote_identifier(column)})", text_expr
    return literal(column), "double(NULL)", categorical_sql(column)


def cells(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into one row per cell, retaining ``id_columns``."""
    id_exprs = [quote_identifier(name) for name in id_columns]
    if not columns:
        placeholder = stack(
            [("''", "double(NULL)", "string(NULL)")], COLUMN_KEY + VALUE_COLUMNS
        )
        return df.filter("false").selectExpr(*id_exprs, placeholder)
    kinds = storage_kinds(df)
    projected_df = select(df, [*id_columns, *columns])
    groups = split_column_groups(
        projected_df, [_cell_exprs(name, kinds[name]) for name in columns]
    )
    return union_all(
        projected_df.selectExpr(*id_exprs, stack(group, COLUMN_KEY + VALUE_COLUMNS))
        for group in groups
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` of each distinct value per column, also grouped by ``by``.

    Counts are partially aggregated before the shuffle, so very frequent values do not cause skew.
    """
    return aggregate(
        cells(df, columns, by), [*COLUMN_KEY, *VALUE_COLUMNS, *by], n="count(*)"
    )


def unpivot_columns(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    value_col: str,
    value_type: str,
) -> DataFrame:
    """Unpivot ``columns`` into ``(*key, column_name, value_col)`` rows.

    Input rows are first deduplicated on ``key`` and ``columns``.
    """
    key_exprs = [quote_identifier(name) for name in key]
    stack_rows = [
        (literal(name), f"CAST({quote_identifier(name)} AS {value_type})")
        for name in columns
    ]
    if not stack_rows:
        df = df.filter("false")
        stack_rows = [("''", f"CAST(NULL AS {value_type})")]
    distinct_df = df.selectExpr(*key_exprs, *map(quote_identifier, columns)).distinct()
    return distinct_df.selectExpr(
        *key_exprs, stack(stack_rows, [*COLUMN_KEY, value_col])
    )
