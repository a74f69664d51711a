"""Session-level helpers for shared storage, checkpointing, parallelism and small DataFrames."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 16

# Allocate one task per MIN_TASK_BYTES of input. Above FULL_TASK_BYTES per core, the scan
# already saturates the cluster without repartitioning.
MIN_TASK_BYTES = 256 << 10
FULL_TASK_BYTES = 16 << 20

# Each column group needs a separate scan, which reparses the input for row-based formats.
MAX_COLUMN_GROUPS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors and ensure that checkpoints are written there.

    ``spark.checkpoint.dir`` is required on a cluster. Only local sessions fall back to a temporary
    directory when it is unset.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir.rstrip("/")
    if current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` cached inside the block. Lost partitions are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def estimate_size_bytes(df: DataFrame) -> float:
    """Return the optimiser's size estimate for ``df`` without reading any rows."""
    statistics = df._jdf.queryExecution().optimizedPlan().stats()
    try:
        return statistics.sizeInBytes()
    except ValueError:
        # Estimates multiply across joins and can exceed Python's digit limit for parsing integers.
        return math.inf


def estimate_shuffle_partitions(df: DataFrame) -> int:
    """Return an explicit partition count for shuffles that Spark must not coalesce by size."""
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        configured
        if estimate_size_bytes(df) >= cores * FULL_TASK_BYTES
        else min(configured, cores)
    )


def _choose_parallelism(df: DataFrame, effort: float) -> int:
    """Return the task count for a small input, or 1 if its scan already has enough parallelism."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if size_bytes >= cores * FULL_TASK_BYTES:
        return 1
    n_tasks = min(cores, int(size_bytes * effort) // MIN_TASK_BYTES)
    return n_tasks if n_tasks > 1 and n_tasks >= 2 * len(df.inputFiles()) else 1


def spread(df: DataFrame, effort: float = 1.0) -> DataFrame:
    """Repartition a small input across cores, scaling with ``effort``, the relative cost per row.

    A small file is scanned by a single task regardless of the core count. Large inputs already
    have enough splits and are returned unchanged, without a shuffle.
    """
    n_partitions = _choose_parallelism(df, effort)
    return df.repartition(n_partitions) if n_partitions > 1 else df


def split_column_groups[T](
    df: DataFrame, columns: Sequence[T], effort: float = 1.0
) -> list[Sequence[T]]:
    """Split ``columns`` into groups to scan concurrently, like ``spread`` but for per-column work.

    A large input produces a single group, so it is read only once.
    """
    n_groups = min(_choose_parallelism(df, effort), len(columns), MAX_COLUMN_GROUPS)
    return [columns[start::n_groups] for start in range(n_groups)]


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    spark = SparkSession.active()
    with ThreadPoolExecutor(min(len(actions), MAX_CONCURRENT_ACTIONS)) as pool:
        # Wrap each action separately, or the threads would share the same Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as per-column statistics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
