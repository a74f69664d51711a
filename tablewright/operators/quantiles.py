"""Exact medians and other order statistics without sorting or shuffling the rows.

Spark's exact ``median`` collects all distinct values of a column in one task. This module builds a
histogram instead, and each subsequent pass subdivides only the bucket containing the target rank.
All columns share each pass. Low-cardinality columns need one pass, most columns need two, and each
additional pass handles thousands of times more distinct values.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewright.functions.expressions import (
    aggregate,
    array_of,
    with_sql_columns,
    finite_or_null,
    over,
    quote_identifier,
    select,
    stack,
)
from tablewright.operators.ordering import RANGE_ID, with_range_id
from tablewright.runtime import checkpoint, split_column_groups, union_all

SUBDIVISIONS = 4096

# The range is unknown on the first pass, so use log-scale buckets, 16 per power of two. The offset
# of 1,100 keeps the shifted exponent positive even for the smallest double.
_MAGNITUDE_BUCKET_SQL = "IF(x = 0, 0, sign(x) * floor((log2(abs(x)) + 1100) * 16))"


class _Bucket(NamedTuple):
    low: float | None
    high: float | None
    n: int


@dataclass
class OrderStatistic:
    """Search state and result for an expression's values at two equal or adjacent ranks."""

    n_present: int
    n_missing: int
    ranks: tuple[int, int]
    values: tuple[float, float] | None = None
    _n_below: int = 0

    @property
    def midpoint(self) -> float | None:
        return self.values and self.values[0] / 2 + self.values[1] / 2

    def narrow(self, buckets: Sequence[_Bucket]) -> _Bucket | None:
        """Resolve the values from the bucket bounds, or return the bucket to subdivide next."""
        values_by_rank: dict[int, float] = {}
        for bucket in sorted(bucket for bucket in buckets if bucket.low is not None):
            first_rank = self._n_below + 1
            last_rank = self._n_below + bucket.n
            for rank in self.ranks:
                if first_rank < rank < last_rank and bucket.low < bucket.high:
                    return bucket
                if first_rank <= rank <= last_rank:
                    values_by_rank[rank] = (
                        bucket.low if rank == first_rank else bucket.high
                    )
            self._n_below = last_rank
        self.values = (
            (values_by_rank[self.ranks[0]], values_by_rank[self.ranks[1]])
            if values_by_rank
            else None
        )
        return None


def _values(df: DataFrame, expressions: Mapping[int, str]) -> DataFrame:
    projected_df = select(
        df, **{f"x{slot}": f"double({sql})" for slot, sql in expressions.items()}
    )
    groups = split_column_groups(
        projected_df, [(str(slot), f"x{slot}") for slot in expressions], effort=0.5
    )
    unpivoted_df = union_all(
        projected_df.selectExpr(stack(group, ["slot", "x"])) for group in groups
    )
    return select(unpivoted_df, ["slot"], x=finite_or_null("x"))


def _count_buckets(values_df: DataFrame, bucket_sql: str) -> dict[int, list[_Bucket]]:
    bucketed_df = with_sql_columns(values_df, bucket=bucket_sql)
    counts_df = aggregate(
        bucketed_df, ["slot", "bucket"], low="min(x)", high="max(x)", n="count(*)"
    )
    buckets = defaultdict(list)
    for slot, _, *bucket_stats in counts_df.collect():
        buckets[slot].append(_Bucket(*bucket_stats))
    return buckets


def _subdivide(
    df: DataFrame,
    expressions: Sequence[str],
    buckets: Mapping[int, _Bucket],
    subdivisions: int,
) -> dict[int, list[_Bucket]]:
    padded_buckets = [
        buckets.get(slot, _Bucket(0.0, 0.0, 0)) for slot in range(len(expressions))
    ]
    low, high, n = (
        f"{array_of(field, 'DOUBLE')}[slot]" for field in zip(*padded_buckets)
    )
    values_df = _values(df, {slot: expressions[slot] for slot in buckets})
    equal_width_sql = f"floor((x - {low}) / ({high} - {low}) * {subdivisions})"
    in_range_df = values_df.filter(f"x >= {low} AND x <= {high}")
    return _count_buckets(
        in_range_df, f"IF({n} <= {subdivisions}, x, {equal_width_sql})"
    )


def order_statistics(
    df: DataFrame,
    expressions: Sequence[str],
    get_ranks: Callable[[int], tuple[int, int]],
    subdivisions: int = SUBDIVISIONS,
) -> list[OrderStatistic]:
    """Compute the exact values of each numeric expression at two equal or adjacent ranks.

    ``get_ranks`` maps the number of finite values to the 1-based target ranks.
    """
    if not expressions:
        return []
    buckets = _count_buckets(
        _values(df, dict(enumerate(expressions))), _MAGNITUDE_BUCKET_SQL
    )
    order_stats = []
    for slot in range(len(expressions)):
        n_missing = sum(bucket.n for bucket in buckets[slot] if bucket.low is None)
        n_present = sum(bucket.n for bucket in buckets[slot]) - n_missing
        order_stats.append(OrderStatistic(n_present, n_missing, get_ranks(n_present)))
    while True:
        next_buckets = {
            slot: order_stats[slot].narrow(histogram)
            for slot, histogram in buckets.items()
        }
        unresolved = {slot: bucket for slot, bucket in next_buckets.items() if bucket}
        if not unresolved:
            return order_stats
        buckets = _subdivide(df, expressions, unresolved, subdivisions)


def middle_values(
    df: DataFrame, columns: Sequence[str], subdivisions: int = SUBDIVISIONS
) -> dict[str, OrderStatistic]:
    """Return each numeric column's middle one or two finite values, along with its counts."""
    expressions = [quote_identifier(name) for name in columns]
    order_stats = order_statistics(
        df, expressions, lambda n: ((n + 1) // 2, n // 2 + 1), subdivisions
    )
    return dict(zip(columns, order_stats))


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact median of each column's finite values, using the midpoint for even counts."""
    return {name: stat.midpoint for name, stat in middle_values(df, columns).items()}


def medians_by_group(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` for any number of groups from ``(number, n)`` value counts.

    This function does sort the values, but splits them into ranges to spread large groups over tasks.
    """
    non_null_df = select(
        counts_df.filter("number IS NOT NULL"), [*group_cols, "number", "n"]
    )
    ranged_df = checkpoint(with_range_id(non_null_df, [*group_cols, "number"]))
    range_keys = [*group_cols, RANGE_ID]
    offsets_df = select(
        aggregate(ranged_df, range_keys, n="sum(n)"),
        range_keys,
        earlier=f"sum(n) {over(group_cols, RANGE_ID)} - n",
        total=f"sum(n) {over(group_cols)}",
    )
    ranked_df = with_sql_columns(
        ranged_df.join(offsets_df, range_keys),
        last=f"earlier + sum(n) {over(range_keys, 'number')}",
    )
    middle_df = ranked_df.filter("2 * last >= total AND 2 * (last - n) <= total")
    return aggregate(middle_df, group_cols, median="min(number) / 2 + max(number) / 2")
