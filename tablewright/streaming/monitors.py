"""Streaming aggregations to be written to an ``UpsertTable``.

No watermark is set, so late rows always count toward their event date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewright.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    numeric_sql,
    quote_identifier,
    select,
    stack,
)
from tablewright.functions.schema import LABEL, PREDICTION
from tablewright.operators.metrics import F1, confusion_counts
from tablewright.operators.profile import HIGH_NULL_SHARE
from tablewright.streaming.tables import deduplicate_stream


def _select_with_event_date(
    stream: DataFrame, time_column: str, columns: Sequence[str], day: str
) -> DataFrame:
    timestamped = stream.filter(f"{quote_identifier(time_column)} IS NOT NULL")
    return select(
        timestamped, columns, **{day: f"date({quote_identifier(time_column)})"}
    )


def daily_column_profile(
    stream: DataFrame,
    key: Sequence[str],
    time_column: str,
    columns: Sequence[str],
    day: str = "day",
) -> DataFrame:
    """Compute the missing count, min, max and mean of each numeric column per event date."""
    deduplicated = deduplicate_stream(
        _select_with_event_date(stream, time_column, [*key, *columns], day), key
    )
    unpivot_expr = stack(
        [(literal(name), numeric_sql(name)) for name in columns], ["column_name", "x"]
    )
    return aggregate(
        deduplicated.selectExpr(quote_identifier(day), unpivot_expr),
        [day, "column_name"],
        n_rows="count(*)",
        n_missing="count_if(x IS NULL)",
        high_null=f"count_if(x IS NULL) / count(*) > {HIGH_NULL_SHARE}",
        min_value="min(x)",
        max_value="max(x)",
        mean_value="avg(x)",
    )


def daily_binary_metrics(
    stream: DataFrame,
    key: Sequence[str],
    time_column: str,
    by: Sequence[str],
    day: str = "day",
) -> DataFrame:
    """Compute daily confusion counts, accuracy and F1 of ``PREDICTION`` vs. ``LABEL`` per group."""
    deduplicated = deduplicate_stream(
        _select_with_event_date(
            stream, time_column, [*key, *by, LABEL, PREDICTION], day
        ),
        key,
    )
    counts = aggregate(deduplicated, [*by, day], **confusion_counts())
    return with_sql_columns(counts, accuracy="(tp + tn) / (tp + fp + fn + tn)", f1=F1)
