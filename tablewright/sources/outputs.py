"""Write the tables, reports and models from a job run to its output directory."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime import new_scratch_path, create_small_df
from tablewright.sources.documents import write_json, write_text
from tablewright.sources.files import write_table

logger = logging.getLogger(__name__)


class OutputWriter:
    """Writes the outputs of ``job`` to ``folder``, by default a new path in the shared directory.

    Outputs are never overwritten: writing to an existing name raises an error.
    """

    def __init__(
        self, spark: SparkSession, job: str, folder: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else new_scratch_path(spark, job)
        logger.info("%s delivers into %s", job, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>.parquet`` and return the written table."""
        return write_table(df, self.path(f"{name}.parquet"))

    def rows(self, name: str, rows: Iterable[Sequence[Any]], schema: str) -> DataFrame:
        """Write a few driver-side rows, such as one per feature, to ``<name>.parquet``."""
        return self.table(name, create_small_df(self.spark, rows, schema))

    def json(self, name: str, document: Any) -> None:
        write_json(self.spark, document, self.path(f"{name}.json"))

    def text(self, name: str, text: str) -> None:
        write_text(self.spark, text, self.path(f"{name}.txt"))

    def stage(self, name: str, fitted_stage: MLWritable) -> None:
        """Save a fitted Spark ML stage, which can be reloaded with its class's ``load`` method."""
        fitted_stage.save(self.path(name))
