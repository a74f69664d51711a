"""Control totals for reconciling exports of the same table across file formats."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.expressions import (
    aggregate,
    literal,
    quote_identifier,
    stack,
)
from tablewright.functions.schema import FLOATING, NUMERIC, storage_kinds
from tablewright.runtime import union_all
from tablewright.sources.files import load_table


def compute_control_totals(df: DataFrame, text_columns: Collection[str]) -> DataFrame:
    """Return each column's row count, missing count (null or NaN) and whether it is numeric.

    ``n_chars`` is the total string length, computed only for non-numeric ``text_columns``.
    """

    def build_metric_exprs(name: str, kind: str) -> tuple[str, ...]:
        value = (
            f"nanvl({quote_identifier(name)}, NULL)"
            if kind == FLOATING
            else quote_identifier(name)
        )
        is_text = name in text_columns and kind not in NUMERIC
        length = f"coalesce(length(string({value})), 0)" if is_text else "int(NULL)"
        return literal(name), f"{value} IS NULL", literal(kind in NUMERIC), length

    metric_exprs = [
        build_metric_exprs(name, kind) for name, kind in storage_kinds(df).items()
    ]
    return aggregate(
        df.selectExpr(
            stack(metric_exprs, ["column_name", "missing", "is_numeric", "length"])
        ),
        ["column_name"],
        n_rows="count(*)",
        n_missing="count_if(missing)",
        is_numeric="bool_or(is_numeric)",
        n_chars="sum(length)",
    )


def compute_control_totals_by_format(
    spark: SparkSession,
    paths_by_format: Mapping[str, str],
    text_columns: Collection[str],
) -> DataFrame:
    """Load each export with schema inference and union the totals, tagged by ``file_format``."""
    return union_all(
        compute_control_totals(load_table(spark, path), text_columns).selectExpr(
            f"{literal(file_format)} AS file_format", "*"
        )
        for file_format, path in paths_by_format.items()
    )
