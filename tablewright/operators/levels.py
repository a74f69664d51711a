"""Bounded-size summaries of categorical columns, used for imputation, grouping and encoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tablewright.functions.expressions import with_sql_columns, over
from tablewright.operators.cells import COLUMN_KEY, value_counts
from tablewright.operators.profile import summarise_counts
from tablewright.runtime import union_all

# Up to this many rows per group, Spark applies a top-k window limit map-side, before the shuffle.
MAX_LISTED_LEVELS = 999


@dataclass
class LevelStats:
    """Exact counts for one column, with its top values in descending order of frequency."""

    n_present: int = 0
    n_missing: int = 0
    n_distinct: int = 0
    commonest: dict[str, int] = field(default_factory=dict)

    @property
    def mode(self) -> str | None:
        """The most frequent value, with ties broken by code point order."""
        return next(iter(self.commonest), None)

    @property
    def cardinality(self) -> int:
        """The number of distinct values, counting null as one value."""
        return self.n_distinct + (self.n_missing > 0)

    @property
    def is_complete(self) -> bool:
        return len(self.commonest) == self.n_distinct

    def frequent(self, min_frequency: float) -> list[str]:
        """Return the values in at least ``min_frequency`` of non-null rows, sorted by code point."""
        values = [
            value
            for value, n in self.commonest.items()
            if n / self.n_present >= min_frequency
        ]
        if len(values) == len(self.commonest) and not self.is_complete:
            raise ValueError(
                f"Too few levels were listed to find all above {min_frequency:%}."
            )
        return sorted(values)

    def filled(self, fill_value: str) -> list[str]:
        """Return all levels after imputing nulls with ``fill_value``, sorted by code point."""
        if not self.is_complete:
            raise ValueError(
                f"Only {len(self.commonest)} of {self.n_distinct} levels were listed."
            )
        return sorted(
            {*self.commonest, fill_value} if self.n_missing else self.commonest
        )


def levels_from_counts(
    counts_df: DataFrame, columns: Sequence[str], top_k: int
) -> dict[str, LevelStats]:
    """Summarise columns from their value counts, keeping the ``top_k`` values of each."""
    if top_k > MAX_LISTED_LEVELS:
        raise ValueError(
            f"At most {MAX_LISTED_LEVELS} levels per column can be listed."
        )
    rank_sql = f"row_number() {over(COLUMN_KEY, 'text IS NULL, n DESC, text')}"
    top_values_df = with_sql_columns(counts_df, place=rank_sql).filter(
        f"place <= {top_k}"
    )
    totals_df = with_sql_columns(summarise_counts(counts_df), place="0")
    stats = {name: LevelStats() for name in columns}
    for row in sorted(
        union_all([totals_df, top_values_df]).collect(), key=lambda row: row.place
    ):
        if row.place == 0:
            n_present = row.n_rows - row.n_missing
            stats[row.column_name] = LevelStats(
                n_present, row.n_missing, row.n_distinct
            )
        elif row.text is not None:
            stats[row.column_name].commonest[row.text] = row.n
    return stats


def describe_levels(
    df: DataFrame, columns: Sequence[str], top_k: int = 1
) -> dict[str, LevelStats]:
    """Summarise categorical columns in one scan, keeping the ``top_k`` values of each."""
    return (
        levels_from_counts(value_counts(df, columns), columns, top_k) if columns else {}
    )
