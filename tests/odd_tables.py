"""Write copies of the lending tables with edge-case values, duplicates and shuffled row order."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns of each table, which are left unmodified.
_REQUIRED_COLUMNS = {
    "loans": ["loan_id"],
    "applications": ["application_id", "revision"],
    "appraisals": ["appraisal_id"],
    "dunning_cases": ["case_id"],
    "credit_files": ["file_id"],
    "spend_vectors": ["account_id"],
    "uploads": ["upload_id", "target_column", "received_at"],
    "upload_lines": ["upload_id", "line_no"],
    "predictions": ["prediction_id", "task", "model"],
    "leaderboards": ["run_id", "entry_no", "task", "model"],
    "embeddings": ["vec_id"],
    "partner_uploads": ["upload_id", "target_column", "received_at"],
    "partner_upload_lines": ["upload_id", "line_no"],
}
_TABLES_WITH_DUPLICATES = (
    "loans",
    "applications",
    "upload_lines",
    "partner_upload_lines",
    "predictions",
)

# Synthetic, deliberately corrupted strings and the columns they are injected into.
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "missing_category",
    "rare_category",
    "it's ${x} \\ `y`",
    "é",
    "é",
]
_EDGE_CASE_TEXTS += ['a,"b"\r\nc', "\U0001f600", "￮", "was_missing"]
_FREE_TEXT_COLUMNS = (
    "housing",
    "job_title",
    "remarks",
    "building",
    "channel",
    "line_text",
    "data_split",
)


def _get_edge_case_values(field: pa.Field) -> list:
    if pa.types.is_floating(field.type):
        return [None, math.nan, math.inf, -math.inf]
    if pa.types.is_list(field.type):
        return [None, [], [None]]
    return [None, *_EDGE_CASE_TEXTS] if field.name in _FREE_TEXT_COLUMNS else [None]


def write_edge_case_tables(source: Path, destination: Path) -> None:
    rng = np.random.default_rng(7)
    for name, required_columns in _REQUIRED_COLUMNS.items():
        source_table = pq.read_table(source / f"{name}.parquet")
        rows = source_table.to_pylist()
        nullable_fields = [
            field for field in source_table.schema if field.name not in required_columns
        ]
        row_indices = iter(rng.permutation(len(rows)))
        for i in range(4):
            row = rows[next(row_indices)]
            for field in nullable_fields[i:]:
                row[field.name] = _get_edge_case_values(field)[
                    i % len(_get_edge_case_values(field))
                ]
        for field in nullable_fields:
            # Corrupt credit bureau attributes only in whole rows to preserve their exact dependencies.
            for value in (
                [] if field.name.startswith("x") else _get_edge_case_values(field)
            ):
                rows[next(row_indices)][field.name] = value
        if name in _TABLES_WITH_DUPLICATES:
            rows += [rows[next(row_indices)]] * 60
        output_table = pa.Table.from_pylist(rows, source_table.schema)
        (destination / f"{name}.parquet").mkdir()
        for part, indices in enumerate(np.array_split(rng.permutation(len(rows)), 3)):
            pq.write_table(
                output_table.take(indices),
                destination / f"{name}.parquet/{part}.parquet",
            )
