"""Shared fixtures for the corpus operator tests. All text generated here is synthetic."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """key checksum row id data kept spans start end score size count label wanted
    lang_pred component_id host template parts piece_ids order pivot a.b""".split()
)


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> Callable[[str], pd.DataFrame]:
    return lambda name: pd.read_parquet(f"{corpus_dir}/{name}.parquet")


@pytest.fixture
def cluttered(frame) -> Callable[..., DataFrame]:
    """Return a DataFrame factory that adds extra columns to test for name collisions."""

    def build_df(schema: str, rows: Iterable) -> DataFrame:
        df = frame(schema, rows)
        extra_columns = [
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ]
        return df.select("*", *extra_columns).coalesce(3)

    return build_df


@pytest.fixture
def docs(cluttered) -> Callable[..., DataFrame]:
    """Return a factory for (doc_id, text) DataFrames with extra, conflicting columns."""
    return lambda rows: cluttered("doc_id BIGINT, text STRING", rows)
