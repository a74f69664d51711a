"""Block-wise NumPy aggregation for matrix-valued summaries.

Each task converts its rows into dense blocks of bounded size, aggregates each block and merges the
results. These partial aggregates are then combined by tree reduction, so no single process receives
more than a few. An aggregate's size must depend only on the column count, never on the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

BLOCK_CELLS = 1 << 20
FAN_IN = 16


def batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Stack numeric and fixed-length array columns into a matrix of doubles, with NaN for null."""
    arrays = []
    for column in batch.columns:
        flat = (
            column.flatten()
            if isinstance(column, pa.ListArray | pa.LargeListArray)
            else column
        )
        values = flat.to_numpy(zero_copy_only=False)
        arrays.append(values.reshape(batch.num_rows, len(values) // batch.num_rows))
    return np.hstack(arrays, dtype=float)


def iter_matrix_blocks(
    batches: Iterable[pa.RecordBatch], block_cells: int = BLOCK_CELLS
) -> Iterator[np.ndarray]:
    """Combine Arrow batches into non-empty matrices of about ``block_cells`` elements."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        if batch.num_rows:
            buffer.append(batch_to_matrix(batch))
        if sum(matrix.size for matrix in buffer) >= block_cells:
            yield np.vstack(buffer)
            buffer = []
    if buffer:
        yield np.vstack(buffer)


def _map_blocks(
    df: DataFrame,
    expressions: Sequence[str],
    func: Callable[[Iterator[np.ndarray]], Iterable],
) -> RDD[Row]:
    """Apply ``func`` to the blocks of each partition, returning one pickled row per result."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(iter_matrix_blocks(batches)):
            yield pa.record_batch({"pickled": [cloudpickle.dumps(result)]})

    projected_df = df.selectExpr(
        *(f"{sql} AS c{index}" for index, sql in enumerate(expressions))
    )
    return projected_df.mapInArrow(process_partition, "pickled BINARY").rdd


def _unpickle(row: Row) -> object:
    return cloudpickle.loads(row.pickled)


def tree_reduce[S](partials: RDD[S], merge: Callable[[S, S], S]) -> S | None:
    """Tree-reduce partial aggregates with a fan-in of about ``FAN_IN``; return None if empty."""

    def merge_nullable(left: S | None, right: S | None) -> S | None:
        return right if left is None else left if right is None else merge(left, right)

    depth = math.ceil(math.log(max(partials.getNumPartitions(), 2), FAN_IN))
    return partials.treeAggregate(None, merge_nullable, merge_nullable, depth)


def aggregate_blocks[S](
    df: DataFrame,
    expressions: Sequence[str],
    summarise: Callable[[np.ndarray], S],
    merge: Callable[[S, S], S],
) -> S | None:
    """Aggregate the matrix with columns ``expressions`` in one pass; return None if it is empty."""

    def summarise_partition(blocks: Iterator[np.ndarray]) -> Iterator[S]:
        summaries = map(summarise, blocks)
        if (first := next(summaries, None)) is not None:
            yield reduce(merge, summaries, first)

    partials = _map_blocks(df, expressions, summarise_partition)
    if partials.getNumPartitions() > FAN_IN:
        return tree_reduce(partials.map(_unpickle), merge)
    local_partials = [_unpickle(row) for row in partials.collect()]
    return reduce(merge, local_partials) if local_partials else None


@contextmanager
def cached_blocks(
    df: DataFrame, expressions: Sequence[str]
) -> Iterator[RDD[np.ndarray]]:
    """Persist the matrix blocks for repeated passes. Lost blocks are recomputed from ``df``."""
    blocks = (
        _map_blocks(df, expressions, iter)
        .map(_unpickle)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        yield blocks
    finally:
        blocks.unpersist()
