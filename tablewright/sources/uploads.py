"""Parse many CSV files at once from a table of their raw lines.

``upload_lines`` has ``(upload_id, line_no, line_text)``, unordered and possibly with duplicates;
``uploads`` has ``(upload_id, file_name, target_column)``. Large files are spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.functions import parsing
from tablewright.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    over,
    select,
)
from tablewright.functions.parsing import parse_csv_fields

UPLOAD_KEY = ["upload_id"]
FIELD_KEY = ["upload_id", "field_no"]
SLICE_KEY = ["upload_id", "slice"]
STATUS_ACCEPTED = "ok"

# Joins to an upload's lines are salted by slice to avoid skew. A small file has one slice; a large
# file is split into many slices, and therefore across many tasks.
_SLICE_EXPR = "pmod(xxhash64(line_no div 4096), 65536)"

_TYPE_PATTERNS = {
    "integer": parsing.INTEGER_PATTERN,
    "decimal": parsing.SCIENTIFIC,
    "boolean": parsing.BOOLEAN_PATTERN,
}

# Maps each rejection status to its (condition, message) SQL expressions, in order of precedence.
_REJECTION_RULES = {
    "unsupported_format": (
        "file_name IS NULL OR NOT endswith(file_name, '.csv')",
        "'The file name must end in .csv.'",
    ),
    "empty": ("n_rows IS NULL", "'The file has no lines.'"),
    "unreadable": (
        "first_bad IS NOT NULL",
        "concat('Line ', first_bad, ' has a stray quote or too many fields.')",
    ),
    "target_missing": (
        "NOT array_contains(header, target_column)",
        "concat('The target ', to_json(array(target_column)), ' is not among ', to_json(header))",
    ),
}


def parse_lines(upload_lines: DataFrame) -> DataFrame:
    """Deduplicate and parse non-empty lines, adding ``fields`` and ``is_header``.

    ``fields`` is null if the quoting is malformed. ``n_columns`` is the number of fields in the
    file's header, which is the non-empty line with the lowest ``line_no``.
    """
    lines = with_sql_columns(upload_lines.filter("line_text <> ''"), slice=_SLICE_EXPR)
    slices = aggregate(lines, SLICE_KEY, lowest="min(struct(line_no, line_text))")
    headers = select(
        with_sql_columns(slices, lowest=f"min(lowest) {over(UPLOAD_KEY)}"),
        SLICE_KEY,
        header_no="lowest.line_no",
        n_columns=f"array_size({parse_csv_fields('lowest.line_text')})",
    )
    return select(
        select(lines, [*SLICE_KEY, "line_no", "line_text"])
        .distinct()
        .join(headers, SLICE_KEY),
        [*SLICE_KEY, "line_no", "n_columns"],
        is_header="line_no = header_no",
        fields=parse_csv_fields("line_text"),
    )


def join_upload_metadata(lines: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join one metadata row per upload to its lines, dropping uploads without metadata."""
    return lines.join(
        select(lines, SLICE_KEY).distinct().join(metadata, UPLOAD_KEY), SLICE_KEY
    )


def validate(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each upload's ``status``, rejection ``reason`` (if any), counts and ``header``."""
    is_malformed = "(fields IS NULL OR coalesce(size(fields) > n_columns, false))"
    file_stats = aggregate(
        lines,
        UPLOAD_KEY,
        header="max(IF(is_header, fields, NULL))",
        n_rows="count_if(NOT is_header)",
        n_bad=f"count_if({is_malformed} AND NOT is_header)",
        first_bad=f"min(IF({is_malformed}, line_no, NULL))",
    )
    status_cases = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, (condition, _) in _REJECTION_RULES.items()
    )
    reason_cases = " ".join(
        f"WHEN {condition} THEN {message}"
        for condition, message in _REJECTION_RULES.values()
    )
    return select(
        uploads.join(file_stats, UPLOAD_KEY, "left"),
        [*UPLOAD_KEY, "target_column", "header"],
        status=f"CASE {status_cases} ELSE {literal(STATUS_ACCEPTED)} END",
        reason=f"CASE {reason_cases} END",
        n_columns="array_size(header)",
        n_rows="coalesce(n_rows, 0)",
        n_bad="coalesce(n_bad, 0)",
    )


def column_names(header: str) -> str:
    """Build SQL that appends the smallest unused ``__dupN`` suffix to duplicate header names."""
    candidates = "transform(sequence(1, size(taken)), n -> concat(name, '__dup', n))"
    unique_name = (
        f"IF(array_contains(taken, name), array_except({candidates}, taken)[0], name)"
    )
    empty_array = "CAST(array() AS ARRAY<STRING>)"
    return f"aggregate({header}, {empty_array}, (taken, name) -> array_append(taken, {unique_name}))"


# One value per column for a data line: null if the field is absent or is a missing-value marker.
VALUES_EXPR = (
    "transform(sequence(0, n_columns - 1),"
    f" i -> {parsing.nullify_missing_markers('get(fields, i)')})"
)


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode lines into one ``text`` row per column name or value, skipping malformed lines."""
    fields_expr = f"CASE WHEN is_header THEN {column_names('fields')}"
    fields_expr += f" WHEN array_size(fields) <= n_columns THEN {VALUES_EXPR} END"
    explode_expr = f"posexplode({fields_expr}) AS (field_no, text)"
    return lines.selectExpr(*SLICE_KEY, "line_no", "is_header", explode_expr)


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return each file's column names, narrowest types and null counts; skip malformed lines."""
    matching_type = parsing.first_matching_format("value", _TYPE_PATTERNS)
    return aggregate(
        with_sql_columns(_explode_fields(lines), value="IF(is_header, NULL, text)"),
        FIELD_KEY,
        column_name="max(IF(is_header, text, NULL))",
        data_type=f"IF(count(value) = 0, 'empty', coalesce({matching_type}, 'text'))",
        n_present="count(value)",
        n_missing="count_if(text IS NULL)",
    )


def parse_datetime_cells(lines: DataFrame, min_parse_rate: float) -> DataFrame:
    """Return ``upload_id, line_no, column_name, moment`` for columns where the fraction of non-null
    values that parse as timestamps exceeds ``min_parse_rate``. Unparseable values become null.
    """
    timestamp_expr = parsing.parse_timestamp("text")
    column_stats = aggregate(
        _explode_fields(lines),
        FIELD_KEY,
        column_name="max(IF(is_header, text, NULL))",
        share=f"avg(int({timestamp_expr} IS NOT NULL)) FILTER (WHERE text IS NOT NULL AND NOT is_header)",
    )
    datetime_columns = aggregate(
        column_stats.filter(f"share > {literal(min_parse_rate)}"),
        UPLOAD_KEY,
        converted="collect_list(struct(field_no, column_name))",
    )
    data_lines = join_upload_metadata(lines, datetime_columns).filter(
        "NOT is_header AND array_size(fields) <= n_columns"
    )
    cells = with_sql_columns(
        data_lines.selectExpr("*", "inline(converted)"), text="get(fields, field_no)"
    )
    return select(cells, [*UPLOAD_KEY, "line_no", "column_name"], moment=timestamp_expr)
