"""Read and write CSV and Parquet tables. Existing paths are never overwritten."""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_csv
from pyspark.sql.types import ArrayType

from tablewright.functions import parsing
from tablewright.functions.expressions import (
    aggregate,
    split_for_codegen,
    with_sql_columns,
    quote_identifier,
)
from tablewright.operators.cells import COLUMN_KEY, cells
from tablewright.runtime import new_scratch_path
from tablewright.sources.csv_records import read_records
from tablewright.sources.documents import exists

CSV, PARQUET = "csv", "parquet"
FORMATS_BY_SUFFIX = {".csv": CSV, ".parquet": PARQUET, ".pq": PARQUET}

# RFC 4180: quotes are escaped by doubling; backslashes and surrounding whitespace are literal.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PARQUET_MAGIC = "PAR1"

_IS_INTEGER = parsing.matches("trim(text)", "[-+]?[0-9]{1,38}")

# Candidate CSV column types, narrowest first, with the predicate every value must satisfy. Long
# integer keys use DECIMAL, since DOUBLE would lose precision and make distinct keys collide.
_CSV_TYPES = {
    "BIGINT": f"{_IS_INTEGER} AND try_cast(trim(text) AS BIGINT) IS NOT NULL",
    "DECIMAL(38, 0)": _IS_INTEGER,
    "DOUBLE": parsing.matches("trim(text)", parsing.CSV_NUMBER),
    "BOOLEAN": parsing.matches("trim(text)", parsing.BOOLEAN_PATTERN),
}


class UnsupportedFormatError(ValueError):
    """Raised when a path has no recognised CSV or Parquet suffix."""


def infer_format(path: str) -> str | None:
    """Infer the file format from the path's suffix, or return None if it is unrecognised."""
    return FORMATS_BY_SUFFIX.get(PurePosixPath(path).suffix)


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV columns as strings, splitting files across tasks even with multiline records.

    Multiline records are detected by scanning the raw lines in parallel for unclosed quotes.
    """
    has_open_quote = (
        f"""contains(value, '"') AND {parsing.parse_csv_fields("value")} IS NULL"""
    )
    is_multiline = not spark.read.text(path).filter(has_open_quote).isEmpty()
    csv_df = spark.read.options(**_CSV_DIALECT, multiLine=is_multiline).csv(path)
    if not is_multiline:
        return csv_df
    # Spark's multiline reader runs one task per file, so use it only for the column names.
    records = read_records(spark, path)
    schema = ", ".join(f"_{index} STRING" for index in range(len(csv_df.columns)))
    options = {name: str(value) for name, value in _CSV_DIALECT.items()}
    partition_columns = records.columns[1:]
    # from_csv treats U+FFFF as a line separator, so escape it and restore it after parsing.
    escaped_sql = "replace(replace(value, '\ufffe', '\ufffe0'), '\uffff', '\ufffe1')"
    unescape_template = (
        "replace(replace(value._{}, '\ufffe1', '\uffff'), '\ufffe0', '\ufffe')"
    )
    select_exprs = [
        (
            quote_identifier(name)
            if name in partition_columns
            else unescape_template.format(index)
        )
        for index, name in enumerate(csv_df.columns)
    ]
    parsed_df = records.withColumn(
        "value", from_csv(expr(escaped_sql), schema, options)
    )
    return parsed_df.selectExpr(select_exprs).toDF(*csv_df.columns)


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null and cast each string column to its narrowest type.

    Spark's schema inference supports only one null marker and treats strings like '1d' as numbers.
    """
    nullify_exprs = split_for_codegen(
        parsing.nullify_missing_markers(quote_identifier(c)) for c in df.columns
    )
    cleaned_df = with_sql_columns(df, **dict(zip(df.columns, nullify_exprs)))
    when_clauses = " ".join(
        f"WHEN bool_and({predicate}) THEN '{dtype}'"
        for dtype, predicate in _CSV_TYPES.items()
    )
    non_null_cells = cells(cleaned_df, df.columns).filter("text IS NOT NULL")
    types = aggregate(
        non_null_cells, COLUMN_KEY, data_type=f"CASE {when_clauses} END"
    ).collect()
    return with_sql_columns(
        cleaned_df,
        **{
            c: f"CAST(trim({quote_identifier(c)}) AS {dtype})"
            for c, dtype in types
            if dtype
        },
    )


def load_table(
    spark: SparkSession, source: DataFrame | str, sniff: bool = False
) -> DataFrame:
    """Load a file or directory by its suffix, inferring the schema. DataFrames pass through as is.

    With ``sniff``, a path without a known suffix is tried as CSV and then as Parquet. CSV is
    parsed once and materialised to Parquet, so repeated scans are cheap.
    """
    if isinstance(source, DataFrame):
        return source
    if not exists(spark, source):
        raise FileNotFoundError(f"There is no table at {source}.")
    file_format = infer_format(source)
    if file_format is None and not sniff:
        raise UnsupportedFormatError(
            f"{source} must end in one of {', '.join(FORMATS_BY_SUFFIX)}."
        )
    if file_format != PARQUET:
        raw_df = read_csv_as_strings(spark, source)
        header = "".join(raw_df.columns)
        if (
            file_format == CSV
            or header.isprintable()
            or not header.startswith(_PARQUET_MAGIC)
        ):
            return with_inferred_types(materialise_to_parquet(raw_df))
    return spark.read.parquet(source)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so downstream steps don't recompute it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_to_parquet(df: DataFrame) -> DataFrame:
    """Materialise a wide table in the shared directory so that later scans can prune columns."""
    return write_table(df, new_scratch_path(df.sparkSession, "working-copy"))


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as UTF-8 CSV files with a header and read it back.

    Array columns are serialised as JSON.
    """
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    df = with_sql_columns(
        df, **{name: f"to_json({quote_identifier(name)})" for name in array_columns}
    )
    timestamp_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    df.write.options(**_CSV_DIALECT, **timestamp_options).csv(path)
    reader = df.sparkSession.read.options(
        **_CSV_DIALECT, **timestamp_options, multiLine=True
    )
    return reader.schema(df.schema).csv(path)
