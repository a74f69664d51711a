"""DataFrame helpers for corpus operators: input columns, Arrow batch slicing and scratch tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.expressions import quote_identifier
from tablewright.llm.arrays import as_arrow, lengths_to_offsets
from tablewright.runtime import new_scratch_path, spread

# Vectorized code needs tens of bytes of memory per byte of text, so limit the size of each slice.
SLICE_BYTES = 1 << 19

MAX_BROADCAST_IDS = 2_000_000

type Store = Callable[[DataFrame], DataFrame]


def as_long_id(id_col: str) -> Column:
    return col(quote_identifier(id_col)).cast("long")


def as_valid_utf8(text_col: str) -> Column:
    """Convert the column to valid UTF-8, which Arrow requires but Spark doesn't enforce."""
    return make_valid_utf8(col(quote_identifier(text_col)).cast("string"))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the id and text columns as ``doc_id`` and ``text``."""
    return spread(
        docs.select(
            as_long_id(id_col).alias("doc_id"), as_valid_utf8(text_col).alias("text")
        )
    )


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def as_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    arrays = [
        as_arrow(column).cast(field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.table(arrays, schema=schema)


def iter_slices(
    batch: pa.RecordBatch, by: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batch`` with at most ``size`` bytes or list elements in column ``by``.

    A row that exceeds the limit is yielded as its own slice.
    """
    is_list = pa.types.is_list(batch[by].type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(batch[by])
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(batch):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        yield batch.slice(start, end - start)
        start = end


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    by: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded slices. It must return the columns of ``schema`` in order."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch, by, size):
                yield from as_table(func(batch_slice), output_schema).to_batches()

    return df.mapInArrow(map_batches, schema)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory, where it survives executor loss.

    Spark has accurate size statistics for the resulting table. It also reshuffles the table for a
    join, which adaptive query execution (AQE) needs in order to split the other side's skewed keys
    across tasks.
    """
    return _materialize(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def temp_table_store(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like ``stored`` that writes to a temporary directory, deleted on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    try:
        yield lambda df: _materialize(df, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized table if it has at most ``MAX_BROADCAST_IDS`` rows, to
    avoid shuffling the wide side of the join."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def filter_by_ids(
    df: DataFrame, ids: DataFrame, how: str = "left_semi", id_col: str = "doc_id"
) -> DataFrame:
    """Keep rows matching a ``doc_id`` in the materialized ``ids``, or drop them with ``left_anti``."""
    ids = ids.select(col("doc_id").alias("wanted"))
    return df.join(
        broadcast_if_small(ids),
        df[quote_identifier(id_col)].cast("long") == ids["wanted"],
        how,
    )
