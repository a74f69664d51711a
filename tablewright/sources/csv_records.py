"""Reassemble multiline CSV records from lines read in parallel.

A task can't know whether its file split starts inside a quoted field, so it counts records for both
cases. The totals from preceding splits then determine its initial quote state and record numbers.
"""

from __future__ import annotations

from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    first,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tablewright.functions import parsing
from tablewright.runtime import checkpoint, run_concurrently, create_small_df, union_all
from tablewright.sources.documents import detect_line_separator

_SPLIT_KEY = ["file", "offset"]

# Only a leading quote opens a quoted field, so a mid-field quote (5" disk) doesn't merge lines.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_LINE_PATTERN = (
    rf'(?:(?:{_UNCLOSED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_UNCLOSED_FIELD_PATTERN}'
)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Split each file on the first line separator style it uses. Other styles stay in the text."""
    file_path = col("_metadata.file_path")
    file_uris = [
        uri for (uri,) in spark.read.text(path).select(file_path).distinct().collect()
    ]
    separators = run_concurrently(
        *(partial(detect_line_separator, spark, uri) for uri in file_uris)
    )

    def read_with_separator(separator: str) -> DataFrame:
        lines = spark.read.text(path, lineSep=separator[-1])
        excluded_uris = [
            uri for uri, file_sep in zip(file_uris, separators) if file_sep != separator
        ]
        text = (
            regexp_replace("value", r"\r\z", "")
            if separator == "\r\n"
            else col("value")
        )
        return lines.filter(~file_path.isin(excluded_uris)).select(
            file_path.alias("file"),
            col("_metadata.file_block_start").alias("offset"),
            monotonically_increasing_id().alias("line"),
            text.alias("text"),
            struct("*").withField("value", lit("")).alias("partition"),
        )

    return union_all(map(read_with_separator, sorted(set(separators))))


def _with_quote_parity(lines: DataFrame) -> DataFrame:
    """Add ``flipped`` and ``settled``, from which ``_ends_in_quotes`` derives the quote state.

    Each line preserves the quote state, toggles it, or sets it regardless of the previous state.
    """
    has_open_quote = partial(parsing.matches, pattern=_UNCLOSED_LINE_PATTERN)
    has_quote = col("text").contains('"')
    continuation_sql = """concat('"', text)"""
    window = (
        Window.partitionBy(_SPLIT_KEY)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    reset_state = expr("IF(opens = stays_open, opens != flipped, NULL)")
    return (
        lines.withColumn("opens", has_quote & expr(has_open_quote("text")))
        .withColumn("stays_open", ~has_quote | expr(has_open_quote(continuation_sql)))
        .withColumn(
            "flipped", count_if(expr("opens AND NOT stays_open")).over(window) % 2 == 1
        )
        .withColumn("settled", last(reset_state, ignorenulls=True).over(window))
    )


def _ends_in_quotes(split_starts_in_quotes: Column) -> Column:
    return coalesce("settled", split_starts_in_quotes) != col("flipped")


def _is_record_end(split_starts_in_quotes: Column) -> Column:
    return ~_ends_in_quotes(split_starts_in_quotes) & (col("text") != "")


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Return each split's initial quote state, first record index and file header index."""
    outcomes = [
        struct(
            max_by(_ends_in_quotes(starts_in_quotes), "line"),
            count_if(_is_record_end(starts_in_quotes)),
        )
        for starts_in_quotes in map(lit, (False, True))
    ]
    split_totals = (
        lines.groupBy(_SPLIT_KEY).agg(array(outcomes).alias("outcomes")).collect()
    )
    start_states, record_index = [], 0
    for _, file_splits in groupby(sorted(split_totals), key=lambda row: row.file):
        in_quotes, header_index = False, record_index
        for file_path, offset, outcomes_by_state in file_splits:
            start_states.append(
                (file_path, offset, in_quotes, record_index, header_index)
            )
            in_quotes, n_records = outcomes_by_state[in_quotes]
            record_index += n_records
    schema = (
        "file STRING, offset BIGINT, begins_open BOOLEAN, first BIGINT, header BIGINT"
    )
    return create_small_df(lines.sparkSession, start_states, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read files like Spark's text reader, but with one CSV record per ``value``, in file order.

    Skips file headers and empty lines between records. An unterminated quoted field is closed at
    the end of its file.
    """
    lines = checkpoint(_with_quote_parity(_read_lines(spark, path)))
    starts_in_quotes = col("begins_open")
    n_partitions = spark.read.text(path).rdd.getNumPartitions()
    preceding_window = (
        Window.partitionBy(_SPLIT_KEY)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sorted_lines = sort_array(collect_list(struct("line", "text"))).text
    closing_quote = when(
        max_by(_ends_in_quotes(starts_in_quotes), "line"), '"'
    ).otherwise("")
    record_text = concat(array_join(sorted_lines, "\n"), closing_quote)
    return (
        lines.join(broadcast(_compute_split_start_states(lines)), _SPLIT_KEY)
        .filter(_ends_in_quotes(starts_in_quotes) | _is_record_end(starts_in_quotes))
        .withColumn(
            "record",
            col("first")
            + count_if(_is_record_end(starts_in_quotes)).over(preceding_window),
        )
        .filter("record != header")
        .repartitionByRange(n_partitions, "record")
        .groupBy("record")
        .agg(first("partition").alias("partition"), record_text.alias("text"))
        .sortWithinPartitions("record")
        .select(col("partition").withField("value", col("text")).alias("row"))
        .select("row.*")
    )
