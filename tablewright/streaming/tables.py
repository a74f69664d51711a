"""Parquet tables for streaming: an append-only source and an upsert sink."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.expressions import (
    aggregate,
    with_sql_columns,
    quote_identifier,
)
from tablewright.sources.documents import glob_paths

_BATCH_ID_COLUMN = "__batch"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or landing directory as a stream with an explicit schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    # The file source treats a plain path as a directory. A glob can also match a single file.
    parent, _, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(f"{parent or '.'}/{{{name}}}")
    )


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, however late duplicates arrive. State is therefore kept indefinitely.

    Identical rows within an Arrow batch are dropped before the shuffle, so a burst of duplicates
    doesn't overload a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in ``folder`` with one row per ``key``, updated from a change stream.

    An upsert appends rows tagged with their batch ID, and a read returns the latest row per key.
    Write cost depends only on the changed rows, and replaying a failed batch is idempotent.
    Every ``compact_every`` batches, the current rows are compacted into a new generation, which
    bounds what a read must merge. Older generations are no longer read and may be expired.
    """

    folder: str
    key: Sequence[str]
    compact_every: int = 50

    def _generation(self, generation: int | str) -> str:
        return f"{self.folder}/generations/{generation}"

    def _latest(self, versions: DataFrame) -> DataFrame:
        value_columns = [name for name in versions.columns if name not in self.key]
        return aggregate(
            versions,
            self.key,
            **{
                c: f"max_by({quote_identifier(c)}, {_BATCH_ID_COLUMN})"
                for c in value_columns
            },
        )

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Batch IDs must be consecutive, starting at 0."""
        generation, offset = divmod(batch_id, self.compact_every)
        df = with_sql_columns(updates, **{_BATCH_ID_COLUMN: f"{batch_id}L"})
        if generation and not offset:
            previous_df = updates.sparkSession.read.parquet(
                self._generation(generation - 1)
            )
            df = self._latest(df.unionByName(previous_df))
        df.write.mode("append").parquet(self._generation(generation))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot from the latest generation with a committed write."""
        markers = glob_paths(spark, f"{self._generation('*')}/_SUCCESS")
        latest_generation = max(
            (int(PurePosixPath(marker).parent.name) for marker in markers), default=0
        )
        return self._latest(
            spark.read.parquet(self._generation(latest_generation))
        ).drop(_BATCH_ID_COLUMN)

    def follow(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that upserts ``updates``, resuming from this table's checkpoint.

        The query stops after processing all available data, unless a trigger ``interval`` such as
        '1 minute' is given.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.upsert)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, updates: DataFrame) -> DataFrame:
        """Process all available updates and return the current snapshot."""
        self.follow(updates).awaitTermination()
        return self.read(updates.sparkSession)
