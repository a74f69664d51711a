import json
import math
import re

import pandas as pd
import pytest

from tablewright.functions.schema import deduplicate_names
from tablewright.queries import uploads
from tests.compare import assert_same_rows

NULL_MARKERS = {"", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None"}
TYPE_PATTERNS = {
    "integer": r"[-+]?[0-9]{1,18}",
    "decimal": r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?",
    "boolean": r"(?i)true|false",
    "text": r"(?s).*",
}


def parse_csv_line(line):
    """Split a CSV line on unquoted commas, or return None if its quoting is malformed."""
    fields = [""]
    for character in line:
        if character == "," and fields[-1].count('"') % 2 == 0:
            fields.append("")
        else:
            fields[-1] += character
    if not all(
        '"' not in field or re.fullmatch(r'"([^"]|"")*"', field) for field in fields
    ):
        return None
    return [
        field[1:-1].replace('""', '"') if '"' in field else field for field in fields
    ]


@pytest.fixture(scope="module")
def files(table):
    return parse_uploads(table("upload_lines"))


def parse_uploads(upload_lines):
    lines = upload_lines.dropna().query("line_text != ''").drop_duplicates()
    by_upload = lines.sort_values("line_no").groupby("upload_id").line_text
    return {
        upload_id: [parse_csv_line(line) for line in texts]
        for upload_id, texts in by_upload
    }


def test_validation(spark, data_dir, table, files, tmp_path):
    expected = []
    for upload in table("uploads").itertuples():
        header, *lines = files.get(upload.upload_id, [None])
        n_malformed = sum(
            not line or bool(header) and len(line) > len(header) for line in lines
        )
        checks = {
            "unsupported_format": not (upload.file_name or "").endswith(".csv"),
            "empty": upload.upload_id not in files,
            "unreadable": n_malformed or not header,
            "target_missing": upload.target_column not in (header or []),
        }
        status = next((name for name, failed in checks.items() if failed), "ok")
        expected.append(
            (upload.upload_id, status, header and len(header), len(lines), n_malformed)
        )
    assert_same_rows(uploads.validate_uploads(spark, data_dir, str(tmp_path)), expected)
    results = pd.read_parquet(tmp_path / "verdicts.parquet")
    assert (results.reason.isna() == (results.status == "ok")).all()
    for result in results[results.status == "target_missing"].itertuples():
        assert (
            json.dumps(files[result.upload_id][0][0], ensure_ascii=False)
            in result.reason
        )


def test_schema_inference(spark, data_dir, files):
    expected = []
    for upload_id, (header, *lines) in files.items():
        for position, name in enumerate(deduplicate_names(header or [])):
            valid_lines = [line for line in lines if line and len(line) <= len(header)]
            values = [
                v
                for line in valid_lines
                for v in line[position : position + 1]
                if v not in NULL_MARKERS
            ]
            matching_types = (
                dtype
                for dtype in TYPE_PATTERNS
                if all(re.fullmatch(TYPE_PATTERNS[dtype], v) for v in values)
            )
            data_type = next(matching_types) if values else "empty"
            expected.append(
                (
                    upload_id,
                    position,
                    name,
                    data_type,
                    len(values),
                    len(valid_lines) - len(values),
                )
            )
    assert_same_rows(uploads.upload_schema_inference(spark, data_dir), expected)


def test_generates_report_for_every_upload(run, table, files):
    statuses = run(uploads.validate_uploads).set_index("upload_id").status
    reports = run(uploads.diagnose_all_uploads).set_index(
        "upload_id", verify_integrity=True
    )
    mapped_statuses = reports.status.replace({"diagnosed": "ok", "failed": "ok"})
    assert (
        mapped_statuses.to_dict() == statuses.to_dict()
        and reports.summary.notna().all()
    )
    diagnosed = reports[reports.status == "diagnosed"]
    assert len(diagnosed) > (statuses == "ok").sum() / 2
    target_columns = table("uploads").set_index("upload_id").target_column
    for upload_id, report_json in diagnosed.report.items():
        (header, *lines), report = files[upload_id], json.loads(report_json)
        target_index = header.index(target_columns[upload_id])
        assert report["n_labelled"] == sum(
            not NULL_MARKERS >= set(v[target_index:][:1]) for v in lines
        )
        feature_columns = [
            name
            for i, name in enumerate(deduplicate_names(header))
            if i != target_index
        ]
        assert [column["name"] for column in report["columns"]] == feature_columns


def test_automl_trains_model_per_usable_upload_and_most_beat_baseline(
    run, table, tmp_path
):
    predictions = run(uploads.automl_all_uploads, tmp_path).sort_values("line_no")
    files = parse_uploads(table("partner_upload_lines"))
    partner_uploads = table("partner_uploads")
    part_files = (tmp_path / "run_reports.json").glob("*.json")
    records = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    reports = {record["upload_id"]: record for record in records}
    assert sorted(reports) == sorted(partner_uploads.upload_id)
    assert set(predictions.upload_id) == {
        upload_id for upload_id in reports if "reason" not in reports[upload_id]
    }
    assert (
        len(pd.read_parquet(tmp_path / "models.parquet"))
        == predictions.upload_id.nunique()
        > 15
    )

    beats_baseline = []
    for upload_id, rows in predictions.groupby("upload_id"):
        (header, *lines), report = files[upload_id], reports[upload_id]
        targets = [
            v
            for line in lines
            for v in line[header.index(report["target_column"]) :][:1]
        ]
        assert list(rows.actual) == [
            value for value in targets if value not in NULL_MARKERS
        ]
        is_holdout = rows.data_split == "holdout"
        assert is_holdout.sum() == math.ceil(len(rows) / 10) == report["holdout"]["n"]
        candidate_features = [
            c for c in report["profile"] if c["kind"] in ("numeric", "categorical")
        ]
        assert list(rows.features.iloc[0]) == [
            c["name"] for c in candidate_features if not c["leaks"]
        ]
        has_valid_dates = sum("pending" in line for line in lines) < 0.1 * len(lines)
        excluded_columns = [
            header[0],
            "Closed_By",
            *["listed", "signed_at", "logged at"] * has_valid_dates,
        ]
        assert set(rows.features.iloc[0]).isdisjoint(excluded_columns)
        actual, predicted = (
            rows[name].str.removesuffix(".0") for name in ("actual", "predicted")
        )
        if report["task"] == "regression":
            actual, predicted = actual.astype(float), predicted.astype(float)
            errors = [
                ((actual - estimate)[is_holdout] ** 2).sum()
                for estimate in (predicted, actual[~is_holdout].mean())
            ]
            beats_baseline.append(errors[0] < errors[1])
        else:
            assert (
                set(rows.predicted) <= set(rows.actual[~is_holdout])
                and len(report["leaderboard"]) == 3
            )
            assert report["holdout"]["accuracy"] == pytest.approx(
                (actual == predicted)[is_holdout].mean()
            )
            beats_baseline.append(
                report["holdout"]["accuracy"]
                > (actual[is_holdout] == actual[~is_holdout].mode()[0]).mean()
            )
    assert sum(beats_baseline) > 0.7 * len(beats_baseline)
