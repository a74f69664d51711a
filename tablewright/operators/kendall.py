"""Compute Kendall's tau-b for every pair of columns over all rows, without a self-join.

Each column is split into quantile bins, called strips. For two columns, every pair of rows then
falls into one of three cases:

* different strips in both columns: counted from the contingency table of strips (the grid);
* the same strip in the first column: the task that processes this strip counts inversions;
* the same strip in the second column only: likewise.

The exact algorithm never materialises the dense grid. Each strip emits only its non-zero cells,
grouped into a bounded number of bands (ranges of grid columns), so shuffle size scales with the
row count rather than with the square of the strip count.

A value frequent enough to fill a strip gets a dedicated one. Its rows are all tied, so they can be
split across tasks. The approximate algorithm uses only the grid and bounds the resulting error.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from tablewright.functions.expressions import (
    aggregate,
    numeric_sql,
    deterministic_uniform,
)
from tablewright.operators.blocks import BLOCK_CELLS, iter_matrix_blocks
from tablewright.operators.splits import SEED
from tablewright.runtime import estimate_shuffle_partitions, create_small_df, spread

STRIP_CELLS = 2 << 20
MIN_STRIPS = 8

# Each strip emits its grid row in bands of BAND_STRIPS cells, widened to stay within MAX_BANDS.
BAND_STRIPS, MAX_BANDS = 1024, 256

_SAMPLED_ROWS_PER_STRIP = 25
_SCHEMA = "column_a STRING, column_b STRING, n BIGINT, tau DOUBLE"
_BAND_FIELDS = {
    **dict.fromkeys(("lead", "other", "band", "strip"), "LONG"),
    "cells": "ARRAY<LONG>",
    "counts": "ARRAY<LONG>",
    "lean": "LONG",
    "totals": "ARRAY<DOUBLE>",
}

type Taus = dict[tuple[str, str], tuple[int, float | None]]


@dataclass(frozen=True)
class _Strips:
    """Quantile bins of one column. Strip k covers the interval ``[edges[k - 1], edges[k])``."""

    edges: np.ndarray
    all_tied: np.ndarray

    @staticmethod
    def at(quantiles: Sequence[float]) -> _Strips:
        cut_points, counts = np.unique(quantiles, return_counts=True)
        heavy_hitters = cut_points[counts > 1]
        edges = np.union1d(cut_points, np.nextafter(heavy_hitters, np.inf))
        return _Strips(edges, np.r_[False, np.isin(edges, heavy_hitters)])

    def __len__(self) -> int:
        return len(self.all_tied)

    def locate(self, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, values, side="right")


def _count_inversions(codes: np.ndarray) -> int:
    """Count inversions by radix partitioning, starting from the most significant bit."""
    total = 0
    for bit in reversed(range(int(codes.max(initial=0)).bit_length())):
        is_set = (codes >> bit) & 1 == 1
        ones_before = np.cumsum(is_set) - is_set
        is_run_start = np.diff(codes >> (bit + 1), prepend=-1) != 0
        ones_before -= np.maximum.accumulate(ones_before * is_run_start)
        total += int(ones_before[~is_set].sum())
        codes = np.concatenate([codes[~is_set], codes[is_set]])
    return total


def _count_untied_pairs(counts: np.ndarray) -> float:
    """Count the row pairs that span different groups, given the group sizes."""
    sizes = counts.astype(float).ravel()
    return float(sizes @ (sizes.sum() - sizes)) / 2


def _concordance(x_codes: np.ndarray, y: np.ndarray) -> float:
    """Return concordant minus discordant pairs (Knight's method). ``x_codes`` increase with x."""
    _, y_codes, y_counts = np.unique(y, return_inverse=True, return_counts=True)
    joint_codes = np.sort(x_codes * len(y_counts) + y_codes)
    untied_either = _count_untied_pairs(np.unique_counts(joint_codes).counts)
    untied_x = _count_untied_pairs(np.bincount(x_codes))
    untied_y = _count_untied_pairs(y_counts)
    discordant = _count_inversions((joint_codes % len(y_counts)).astype(np.int32))
    return untied_x + untied_y - untied_either - 2 * discordant


def _assign_rows_to_strips(
    values: DataFrame, strips: Sequence[_Strips], strip_cells: int
) -> DataFrame:
    """Emit each row once per non-null column, keyed by its strip in that column.

    A tied strip can hold most of the rows. To avoid skew, each partition salts it into pieces of
    about ``strip_cells`` values.
    """

    def assign_strips(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        emitted_cells = [np.zeros(len(lead_strips), np.int64) for lead_strips in strips]
        for block in iter_matrix_blocks(batches, min(BLOCK_CELLS, strip_cells)):
            for lead, lead_strips in enumerate(strips):
                rows = block[~np.isnan(block[:, lead])]
                strip_ids = lead_strips.locate(rows[:, lead])
                salts = lead_strips.all_tied * (
                    (partition_id << 32) + emitted_cells[lead] // strip_cells
                )
                emitted_cells[lead] += np.bincount(
                    strip_ids, minlength=len(lead_strips)
                ) * len(strips)
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(strips)
                yield pa.record_batch(
                    {
                        "lead": np.full(len(rows), lead),
                        "strip": strip_ids,
                        "piece": salts[strip_ids],
                        "cells": pa.ListArray.from_arrays(offsets, rows.ravel()),
                    }
                )

    return values.mapInArrow(
        assign_strips, "lead LONG, strip LONG, piece LONG, cells ARRAY<DOUBLE>"
    )


def grid_bands(routed: DataFrame, strips: Sequence[_Strips]) -> DataFrame:
    """Aggregate each strip into its non-zero cells of every grid and its within-strip pair totals.

    ``lean`` is the number of the strip's rows below the band minus the number above it.
    """

    def aggregate_strip(table: pa.Table) -> pa.Table:
        lead = table["lead"][0].as_py()
        strip = table["strip"][0].as_py()
        rows = np.vstack(list(iter_matrix_blocks(table.select(["cells"]).to_batches())))
        lead_codes = np.unique_inverse(rows[:, lead]).inverse_indices
        bands = []
        for other in set(range(len(strips))) - {lead}:
            not_null = ~np.isnan(rows[:, other])
            x, y = lead_codes[not_null], rows[not_null, other]
            y_strips = strips[other].locate(y)
            n_untied = _count_untied_pairs(np.bincount(x))
            within_score = (
                _concordance(x, y if lead < other else y_strips) if n_untied else 0.0
            )
            # Both columns of a pair share the same grid, so only the first emits it.
            sorted_strips = np.sort(y_strips) if lead < other else y_strips[:0]
            width = _band_width(strips[other])
            for band, first_strip in enumerate(
                range(0, len(strips[other]) if lead < other else 1, width)
            ):
                start, end = np.searchsorted(
                    sorted_strips, [first_strip, first_strip + width]
                )
                cells, counts = np.unique(
                    sorted_strips[start:end] - first_strip, return_counts=True
                )
                totals = np.array([len(x), within_score, n_untied]) * (band == 0)
                net_below = start - (len(sorted_strips) - end)
                bands.append(
                    (lead, other, band, strip, cells, counts, net_below, totals)
                )
        return pa.table(list(map(list, zip(*bands))), names=list(_BAND_FIELDS))

    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in _BAND_FIELDS.items())
    return routed.groupBy("lead", "strip", "piece").applyInArrow(
        aggregate_strip, schema
    )


def _band_width(strips: _Strips) -> int:
    return min(max(BAND_STRIPS, math.ceil(len(strips) / MAX_BANDS)), len(strips))


def _sweep_bands(bands: DataFrame, strips: Sequence[_Strips]) -> DataFrame:
    """Compute each band's concordance totals in strip order, using a per-cell running count of
    the rows below minus the rows above in all preceding strips."""

    def sweep_band(width: int, rows: Iterable[dict]) -> dict[str, float]:
        prefix_sums = np.zeros(width)
        totals = np.zeros(3)
        cross_score = 0.0
        cross_untied = 0.0
        for _, pieces in groupby(rows, itemgetter("strip")):
            n = np.zeros(width)
            net_below = 0
            strip_totals = np.zeros(3)
            for piece in pieces:
                n[piece["cells"]] += piece["counts"]
                net_below = net_below + piece["lean"]
                strip_totals = strip_totals + piece["totals"]
            cross_score = cross_score + n @ prefix_sums
            cross_untied = cross_untied + strip_totals[0] * totals[0]
            prefix_sums = prefix_sums + net_below + 2 * np.cumsum(n) - n - n.sum()
            totals = totals + strip_totals
        return {
            "n": totals[0],
            "score": cross_score + totals[1],
            "unequal": cross_untied + totals[2],
        }

    def sweep_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for (lead, other, _), band in groupby(
            rows, itemgetter("lead", "other", "band")
        ):
            band_totals = sweep_band(_band_width(strips[other]), band)
            yield pa.RecordBatch.from_pylist(
                [{"lead": lead, "other": other} | band_totals]
            )

    partitioned_df = bands.repartition(
        estimate_shuffle_partitions(bands), "lead", "other", "band"
    )
    return partitioned_df.sortWithinPartitions(
        "lead", "other", "band", "strip"
    ).mapInArrow(
        sweep_partition, "lead LONG, other LONG, n DOUBLE, score DOUBLE, unequal DOUBLE"
    )


def _compute_exact_taus(df: DataFrame, names: Sequence[str], strip_cells: int) -> Taus:
    if len(names) < 2:
        return {}
    values_df = _select_numeric_columns(df, names)
    n_strips = max(MIN_STRIPS, math.ceil(df.count() * len(names) / strip_cells))
    probabilities = np.linspace(0, 1, n_strips + 1).tolist()
    strips = list(
        map(
            _Strips.at,
            values_df.approxQuantile(values_df.columns, probabilities, 0.25 / n_strips),
        )
    )

    band_totals_df = _sweep_bands(
        grid_bands(_assign_rows_to_strips(values_df, strips, strip_cells), strips),
        strips,
    )
    sum_exprs = {name: f"sum({name})" for name in ("n", "score", "unequal")}
    pair_totals = {
        (row.lead, row.other): row
        for row in aggregate(band_totals_df, ["lead", "other"], **sum_exprs).collect()
    }

    taus: Taus = dict.fromkeys(combinations(names, 2), (0, None))
    for (a, b), ab in pair_totals.items():
        if a < b and ab.n:
            ba = pair_totals[b, a]
            taus[names[a], names[b]] = (
                int(ab.n),
                _tau_b(ab.score + ba.score, ab.unequal, ba.unequal),
            )
    return taus


def _tau_b(score: float, untied_a: float, untied_b: float) -> float | None:
    denominator = math.sqrt(untied_a * untied_b)
    return max(-1.0, min(1.0, score / denominator)) if denominator else None


def _select_numeric_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return spread(
        df.selectExpr(*(f"{numeric_sql(name)} AS v{i}" for i, name in enumerate(names)))
    )


def _taus_to_dataframe(df: DataFrame, taus: Taus) -> DataFrame:
    return create_small_df(
        df.sparkSession, [(*pair, *stats) for pair, stats in taus.items()], _SCHEMA
    )


def kendall_matrix(
    df: DataFrame, columns: Sequence[str], strip_cells: int = STRIP_CELLS
) -> DataFrame:
    """Return the exact ``(column_a, column_b, n, tau)`` per pair, using pairwise-complete rows.

    ``strip_cells`` is the approximate number of values that one task holds in memory at a time.
    """
    return _taus_to_dataframe(df, _compute_exact_taus(df, sorted(columns), strip_cells))


def _tau_from_grid(
    grid: np.ndarray, a: _Strips, b: _Strips
) -> tuple[float | None, float]:
    """Estimate tau from the binned counts, and return it with a bound on its absolute error."""
    grid = grid.astype(float)
    net_below = 2 * grid.cumsum(axis=1) - grid - grid.sum(axis=1, keepdims=True)
    score = float((grid * (net_below.cumsum(axis=0) - net_below)).sum())
    a_sizes = grid.sum(axis=1)
    b_sizes = grid.sum(axis=0)
    min_untied = _count_untied_pairs(a_sizes), _count_untied_pairs(b_sizes)

    def count_pairs(sizes: np.ndarray) -> float:
        return float((sizes * (sizes - 1)).sum()) / 2

    within_pairs = count_pairs(a_sizes[~a.all_tied]), count_pairs(b_sizes[~b.all_tied])
    max_untied = min_untied[0] + within_pairs[0], min_untied[1] + within_pairs[1]
    estimate = _tau_b(score, *min_untied)
    if estimate is None:
        return None, math.inf if all(max_untied) else 0.0
    unresolved_pairs = sum(within_pairs) - count_pairs(
        grid[~np.outer(a.all_tied, b.all_tied)]
    )
    score_bounds = score - unresolved_pairs, score + unresolved_pairs
    tau_bounds = [
        _tau_b(bound, *untied)
        for bound in score_bounds
        for untied in (min_untied, max_untied)
    ]
    return estimate, max(abs(tau - estimate) for tau in tau_bounds)


def _build_deterministic_strips(
    df: DataFrame, names: Sequence[str], count: int
) -> list[_Strips]:
    """Build strips from a hash-based sample, which unlike a sketch is independent of row order."""
    sample_key = expr(deterministic_uniform("strips", names, SEED))
    sample_df = df.orderBy(sample_key).limit(count * _SAMPLED_ROWS_PER_STRIP)
    sample = sample_df.selectExpr(*map(numeric_sql, names)).toArrow()
    probabilities = np.linspace(0, 1, count + 1)
    non_null = (column.drop_null().to_numpy() for column in sample.columns)
    return [
        _Strips.at(np.quantile(x, probabilities, method="nearest") if len(x) else [])
        for x in non_null
    ]


def approximate_kendall_matrix(
    df: DataFrame, columns: Sequence[str], tolerance: float = 0.02
) -> DataFrame:
    """Approximate ``kendall_matrix``, with each tau guaranteed to within ``tolerance``.

    Only contingency tables are shuffled, not rows. Pairs whose error bound exceeds the tolerance
    fall back to the exact computation.
    """
    names = sorted(columns)
    if len(names) < 2:
        return _taus_to_dataframe(df, {})
    values_df = _select_numeric_columns(df, names)
    strips = _build_deterministic_strips(df, names, math.ceil(4 / tolerance))

    def bucketise(block: np.ndarray) -> np.ndarray:
        codes = [
            np.where(np.isnan(x), len(s), s.locate(x)) for s, x in zip(strips, block.T)
        ]
        return np.array(codes, dtype=np.int32)

    def build_partial_grids(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(map(bucketise, iter_matrix_blocks(batches)), 16):
            codes = np.hstack(chunk)
            for a, b in combinations(range(len(strips)), 2):
                shape = len(strips[a]) + 1, len(strips[b]) + 1
                grid = np.bincount(
                    codes[a] * shape[1] + codes[b], minlength=math.prod(shape)
                )
                grid_bytes = grid.reshape(shape)[:-1, :-1].astype(np.uint32).tobytes()
                yield pa.record_batch({"a": [a], "b": [b], "grid": [grid_bytes]})

    def estimate_tau(pair: tuple[int, int], grid: np.ndarray) -> tuple:
        a, b = strips[pair[0]], strips[pair[1]]
        return (
            pair,
            int(grid.sum()),
            *_tau_from_grid(grid.reshape(len(a), len(b)), a, b),
        )

    # Spark SQL has no element-wise array sum, so reduceByKey merges the grids incrementally.
    # Aggregate in two stages so that no task receives a grid from every partition.
    grids_rdd = values_df.mapInArrow(
        build_partial_grids, "a LONG, b LONG, grid BINARY"
    ).rdd
    n_salts = math.isqrt(grids_rdd.getNumPartitions()) + 1
    n_partitions = grids_rdd.context.defaultParallelism
    add_grids = partial(np.add, dtype=np.int64)

    def add_salted_keys(partition_id: int, rows: Iterable[Row]) -> Iterator[tuple]:
        return (
            ((a, b, partition_id % n_salts), np.frombuffer(grid, np.uint32))
            for a, b, grid in rows
        )

    estimates = (
        grids_rdd.mapPartitionsWithIndex(add_salted_keys)
        .reduceByKey(add_grids, n_partitions)
        .map(lambda item: (item[0][:2], item[1]))
        .reduceByKey(add_grids, n_partitions)
        .map(lambda item: estimate_tau(*item))
        .collect()
    )

    taus: Taus = dict.fromkeys(combinations(names, 2), (0, None))
    fallback_columns: set[str] = set()
    for (a, b), n, tau, error_bound in estimates:
        taus[names[a], names[b]] = (n, tau)
        if error_bound > tolerance:
            fallback_columns.update((names[a], names[b]))
    return _taus_to_dataframe(
        df, taus | _compute_exact_taus(df, sorted(fallback_columns), STRIP_CELLS)
    )
