"""Reserved column names and helpers for classifying columns by data type."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Columns with this prefix are internal and are excluded from profiling and training.
RESERVED_PREFIX = "__"
ROW_INDEX = "__row_index"
SPLIT = "__split"
FOLD = "__fold"
LABEL = "__label"
FEATURES = "__features"
PREDICTION = "__prediction"
PROBABILITY = "__probability"
RESIDUAL = "__residual"

INTEGER = "integer"
FLOATING = "floating"
TEXT = "text"
BOOLEAN = "boolean"
TIME = "time"
NUMERIC = (INTEGER, FLOATING)
CATEGORICAL = (TEXT, BOOLEAN)

_STORAGE_TYPES = {
    INTEGER: IntegralType,
    FLOATING: FractionalType,
    TEXT: StringType,
    BOOLEAN: BooleanType,
    TIME: (DateType, TimestampType, TimestampNTZType),
}


class MissingColumnError(ValueError):
    """Raised when a required column is missing from a DataFrame."""


def storage_kinds(df: DataFrame, exclude: Collection[str] = ()) -> dict[str, str]:
    """Map each data column to its storage kind, skipping reserved, nested and binary columns.

    Decimals with scale 0 are treated as integers.
    """
    return {
        field.name: INTEGER if getattr(field.dataType, "scale", None) == 0 else kind
        for field in df.schema
        if field.name not in exclude and not field.name.startswith(RESERVED_PREFIX)
        for kind, spark_type in _STORAGE_TYPES.items()
        if isinstance(field.dataType, spark_type)
    }


def data_columns(
    df: DataFrame, *kinds: str, exclude: Collection[str] = ()
) -> list[str]:
    """Return the data columns of the given storage ``kinds`` (all by default), in schema order."""
    column_kinds = storage_kinds(df, exclude)
    return [name for name, kind in column_kinds.items() if not kinds or kind in kinds]


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail fast with ``MissingColumnError`` if any of the named columns is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"The table has no column {missing}; it has {df.columns}."
        )


def deduplicate_names(
    names: Iterable[str], key: Callable[[str], str] = str
) -> list[str]:
    """Append the first unused suffix (``__dup1``, ``__dup2``, ...) to each duplicate name.

    Names collide when their ``key`` values are equal; pass ``str.lower`` for Spark column names.
    """
    names_by_key: dict[str, str] = {}
    for name in names:
        suffixes = (f"__dup{i}" if i else "" for i in range(len(names_by_key) + 1))
        unique_name = next(
            name + suffix
            for suffix in suffixes
            if key(name + suffix) not in names_by_key
        )
        names_by_key[key(unique_name)] = unique_name
    return list(names_by_key.values())
