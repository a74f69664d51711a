"""Global ordering and ranking without moving all rows to a single partition.

Rows are range partitioned by the sort key. Each range is processed independently, then adjusted by
an offset derived from a table with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last

from tablewright.functions.expressions import (
    aggregate,
    array_of,
    with_sql_columns,
    over,
    quote_identifier,
)
from tablewright.functions.schema import ROW_INDEX, data_columns
from tablewright.runtime import checkpoint, estimate_shuffle_partitions

RANGE_ID = "__range"
POSITION = "__position"


def ascending_order_sql(order_by: Sequence[str]) -> str:
    """Return the ORDER BY list used throughout this module: ascending, nulls last."""
    return ", ".join(f"{quote_identifier(name)} NULLS LAST" for name in order_by)


def _sort_columns(order_by: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(quote_identifier(name)) for name in order_by]


def with_range_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a ``RANGE_ID`` that increases with ``order_by``. Rows with equal keys share a range.

    Range boundaries are resampled on each action, so either use the result once or checkpoint it.
    """
    # Set the partition count: duplicates compress so well that Spark would coalesce their ranges.
    partitioned_df = df.repartitionByRange(
        estimate_shuffle_partitions(df), *_sort_columns(order_by)
    )
    return with_sql_columns(partitioned_df, **{RANGE_ID: "spark_partition_id()"})


def repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Repartition for windows over ``RANGE_ID``, avoiding the skew of hash partitioning."""
    return df.repartitionById(estimate_shuffle_partitions(df), RANGE_ID)


def with_balanced_range_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Like ``with_range_id``, but rows with equal ``order_by`` keys may span several ranges.

    The source partition ID breaks ties, so a heavily duplicated key is distributed like any
    other rows.
    """
    salted_df = with_sql_columns(df, __origin="spark_partition_id()")
    return with_range_id(salted_df, [*order_by, "__origin"]).drop("__origin")


def with_range_positions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``RANGE_ID`` and a 0-based ``POSITION`` within it. Use the result once or checkpoint it."""
    sorted_df = with_balanced_range_id(df, order_by).sortWithinPartitions(
        *_sort_columns(order_by)
    )
    # The generated ID stores the row position in its lower 33 bits and the partition ID above them.
    position_sql = f"monotonically_increasing_id() - shiftleft(bigint({RANGE_ID}), 33)"
    return with_sql_columns(sorted_df, **{POSITION: position_sql})


def _range_offset_sql(df: DataFrame, weight: str) -> str:
    """Return SQL for the total weight of all preceding ranges. Collects one total per range."""
    totals = dict(aggregate(df, [RANGE_ID], total=f"sum({weight})").collect())
    sizes = (totals.get(range_id, 0) for range_id in range(max(totals, default=0)))
    return f"{array_of(accumulate(sizes, initial=0), 'BIGINT')}[{RANGE_ID}]"


def with_row_index(
    df: DataFrame, order_by: Sequence[str] = (), name: str = ROW_INDEX
) -> DataFrame:
    """Add a contiguous 0-based row index, ordered by the given columns (nulls last).

    Without ``order_by``, all data columns are used, so the index is independent of physical layout
    for any table. The default name is reserved, which excludes it from profiling and training.
    """
    partitioned_df = checkpoint(with_range_positions(df, order_by or data_columns(df)))
    index_sql = f"{_range_offset_sql(partitioned_df, '1')} + {POSITION}"
    return with_sql_columns(partitioned_df, **{name: index_sql}).drop(
        RANGE_ID, POSITION
    )


def average_ranks(counts_df: DataFrame, value_column: str, name: str) -> DataFrame:
    """Replace the weights ``n`` with the 1-based rank of ``value_column``, averaging tied ranks.

    ``counts_df`` must be pre-aggregated: a value may appear in several rows, but not in many.
    """
    partitioned_df = checkpoint(with_range_id(counts_df, [value_column]))
    order_sql = quote_identifier(value_column)
    running_window = over(
        [RANGE_ID], order_sql, "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    ties_window = over(
        [RANGE_ID], order_sql, "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
    )
    rank_sql = f"{_range_offset_sql(partitioned_df, 'n')} + sum(n) {running_window} - (sum(n) {ties_window} - 1) / 2"
    return with_sql_columns(
        repartition_by_range_id(partitioned_df), **{name: rank_sql}
    ).drop(RANGE_ID, "n")
