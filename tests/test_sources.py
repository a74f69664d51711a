import gzip
import json
import math
import random
from datetime import date, datetime

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tablewright.functions.parsing import parse_timestamp
from tablewright.plans.upload_diagnosis import diagnose_uploads
from tablewright.sources import uploads
from tablewright.sources.files import (
    UnsupportedFormatError,
    load_table,
    read_csv_as_strings,
    write_csv,
    write_table,
)
from tablewright.sources.outputs import OutputWriter
from tablewright.sources.reconciliation import compute_control_totals
from tests import brute_force as brute
from tests.compare import assert_same_rows

UPLOADS_SCHEMA = "upload_id BIGINT, file_name STRING, target_column STRING"
LINES_SCHEMA = "upload_id BIGINT, line_no BIGINT, line_text STRING"


def test_csv_round_trip_preserves_edge_case_strings(spark, frame, tmp_path):
    # Synthetic strings that deliberately exercise CSV edge cases.
    texts = [
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        '\\"',
        " padded ",
        " ",
        "two\nlines",
        "dos\r\nline",
    ]
    texts += ["mac\rline", "#hash", "€\U0001f600", "\n", "x" * 50_000]
    df = frame("text STRING, id BIGINT", [(text, i) for i, text in enumerate(texts)])
    write_csv(df, str(tmp_path / "t.csv"))
    assert_same_rows(load_table(spark, str(tmp_path / "t.csv")), df.collect())


def test_csv_type_inference_and_null_markers(spark, tmp_path):
    path = tmp_path / "t.csv"
    records = [" 1,1e3,TRUE,1d,NA", "N/A,-inf,false,2,", "3,nan,,None,null"]
    path.write_text("\n".join(["whole,real,truth,text,blank", *records]))
    df = load_table(spark, str(path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert df.collect() == [
        (1, 1000.0, True, "1d", None),
        (None, -math.inf, False, "2", None),
        (3, None, None, None, None),
    ]
    totals = {
        row[0]: row[1:]
        for row in compute_control_totals(df, ["text", "real"]).collect()
    }
    assert totals["text"] == (3, 1, False, 3) and totals["real"] == (3, 1, True, None)


def test_csv_preserves_precision_of_large_integer_keys(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text(
        "long,longer\n" + "".join(f"{4 * 10**18 + i},{10**25 + i}\n" for i in range(50))
    )
    df = load_table(spark, str(path))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "decimal(38,0)"]
    assert sorted(df.collect()) == [(4 * 10**18 + i, 10**25 + i) for i in range(50)]


def test_csv_is_split_into_partitions_even_with_multiline_records(spark, tmp_path):
    records = "id,text\n" + "".join(f'{i},"a, ""b"""\n' for i in range(5000))
    (tmp_path / "plain.csv").write_text(records)
    (tmp_path / "broken.csv").write_text(records + '5000,"two\nlines"\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        plain_df, multiline_df = (
            read_csv_as_strings(spark, f"{tmp_path}/{n}.csv")
            for n in ("plain", "broken")
        )
        assert (
            plain_df.rdd.getNumPartitions() > 3 and plain_df.distinct().count() == 5000
        )
        assert multiline_df.rdd.getNumPartitions() > 3 and multiline_df.count() == 5001
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def make_edge_case_csv(seed: int, line_ending: str) -> bytes:
    # Synthetic edge cases, including deliberately malformed fields.
    fields = [
        "",
        "é",
        " ",
        '5" disk',
        '""',
        '"a,b"',
        '"\n"',
        '"a\n\n""b"",\n"',
        '",\n,"',
        '"a"b',
    ]
    fields += ['"' + "long\n" * 300 + '"']
    rng = random.Random(seed)
    records = [",".join(rng.choices(fields, k=rng.randint(0, 4))) for _ in range(150)]
    return (
        "\n".join(['a.b,"two\nlines",value', *records])
        .replace("\n", line_ending)
        .encode()
    )


def test_partitioned_csv_read_matches_spark_multiline_reader(spark, tmp_path):
    for partition, line_ending in enumerate(["\n", "\r\n", "\r"]):
        (directory := tmp_path / f"part={partition}").mkdir()
        (directory / "a b.csv").write_bytes(make_edge_case_csv(partition, line_ending))
        (directory / "c.csv.gz").write_bytes(
            gzip.compress(make_edge_case_csv(partition + 3, line_ending))
        )
    reader = spark.read.options(header=True, escape='"', multiLine=True)
    file_path = f"{tmp_path}/part=0/a b.csv"
    root_dir = str(tmp_path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        actual = read_csv_as_strings(spark, file_path)
        assert (
            actual.rdd.getNumPartitions() > 3
            and actual.collect() == reader.csv(file_path).collect()
        )
        actual, expected = read_csv_as_strings(spark, root_dir), reader.csv(root_dir)
        assert actual.dtypes == expected.dtypes
        assert sorted(actual.collect(), key=repr) == sorted(
            expected.collect(), key=repr
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_preserves_fields_with_unicode_noncharacters_or_unclosed_quotes(
    spark, tmp_path
):
    # Deliberately malformed synthetic input.
    (tmp_path / "t.csv").write_bytes('a,b\nr￿s,￾1\n4,"open\nend'.encode())
    actual = read_csv_as_strings(spark, str(tmp_path / "t.csv")).collect()
    assert actual == [("r￿s", "￾1"), ("4", "open\nend")]


def test_parse_timestamp_normalizes_to_utc(frame):
    valid = {
        " 2020-03-17 ": datetime(2020, 3, 17),
        "2020-03-17T10:00Z": datetime(2020, 3, 17, 10),
        "2020-03-08 02:30:59.25": datetime(2020, 3, 8, 2, 30, 59, 250_000),
        "1678-01-01 00:00:00+14:00": datetime(1677, 12, 31, 10),
        "2020-03-17 23:45-00:30": datetime(2020, 3, 18, 0, 15),
    }
    invalid = [
        "2023-02-30 10:00",
        "10:00:00",
        "2020-03-17Z",
        "2020-03-17 24:00",
        "2262-01-01",
        None,
    ]
    invalid += [
        "2020-03-17t10:00",
        "2020-03-17 10:00+14:01",
        "2020-03-17 10:00:00.1234567",
    ]
    df = frame("text STRING", [(text,) for text in [*valid, *invalid]])
    actual = df.selectExpr("text", parse_timestamp("text")).collect()
    assert dict(actual) == valid | dict.fromkeys(invalid)


def test_load_table_checks_existence_then_extension_then_content(
    spark, frame, tmp_path
):
    df = frame("a BIGINT, b STRING", [(1, "x")])
    write_table(df, str(tmp_path / "t.pq"))
    write_table(df, str(tmp_path / "binary"))
    (tmp_path / "text.txt").write_text("a,b\n1,x\n")
    with pytest.raises(FileNotFoundError):
        load_table(spark, str(tmp_path / "absent.xlsx"))
    with pytest.raises(UnsupportedFormatError):
        load_table(spark, str(tmp_path / "text.txt"))
    for name in ("t.pq", "binary", "text.txt"):
        assert load_table(spark, str(tmp_path / name), sniff=True).collect() == [
            (1, "x")
        ]


def test_outputs_are_valid_json_and_never_overwritten(spark, tmp_path):
    writer = OutputWriter(spark, "job", str(tmp_path))
    writer.json(
        "report", {"x": np.array([1.5, np.nan]), 2: date(2020, 1, 2), "é": np.True_}
    )
    writer.table("rows", spark.range(1))
    with pytest.raises(Py4JJavaError, match="exists"):
        writer.json("report", {})
    with pytest.raises(AnalysisException, match="exists"):
        writer.table("rows", spark.range(2))
    actual = json.loads((tmp_path / "report.json").read_text())
    assert actual == {"x": [1.5, None], "2": "2020-01-02", "é": True}


def test_large_upload_is_split_into_bounded_slices(spark):
    ids_df = spark.range(50_000)
    lines = ids_df.selectExpr(
        "1L AS upload_id", "id + 9 AS line_no", "'a' AS line_text"
    )
    parsed = uploads.parse_lines(lines)
    assert parsed.groupBy("slice").count().agg({"count": "max"}).first()[0] <= 4096
    assert [row.line_no for row in parsed.filter("is_header").collect()] == [9]


def test_uploads_are_diagnosed_independently_and_failures_are_isolated(
    frame, many_partitions
):
    area, noise = np.random.default_rng(8).normal(100, 10, (2, 9000)).round(2)
    price = (3 * area + 4 * noise).round(2)
    sales = [f"{i},{a} sqm,{p / 50},{p}" for i, (a, p) in enumerate(zip(area, price))]
    offers = [f"{i % 7}%,{'xy'[i % 2]},{'u' * (i % 3)},{i % 2}" for i in range(300)]
    files = {
        1: ["ref,area,tax,price", *sales],
        2: ["rate,exit,town,price", *offers],
        3: ["a,price", "1,5", "2,5"],
        4: ["a,price", "1,NA"],
        5: ["a,price", *(f"{i}e300,{i % 3}e300" for i in (1, 1, 2, 2, 3, 3, 4))],
        6: ["a,b", "1,2"],
        7: ["price", "1", "2"],
    }
    lines = [
        (upload_id, line_no, text)
        for upload_id, texts in files.items()
        for line_no, text in enumerate(texts)
    ]
    uploads_df = frame(
        UPLOADS_SCHEMA, [(upload_id, "f.csv", "price") for upload_id in files]
    )
    rows = diagnose_uploads(
        uploads_df, frame(LINES_SCHEMA, lines + lines[:50])
    ).collect()
    reports = {row.upload_id: json.loads(row.report) for row in sorted(rows)}
    expected_statuses = (
        "diagnosed diagnosed failed failed diagnosed target_missing failed".split()
    )
    assert [report["status"] for report in reports.values()] == expected_statuses

    def get_column_diagnoses(upload_id):
        return {
            c["name"]: (c["kind"], c["leaks"]) for c in reports[upload_id]["columns"]
        }

    assert get_column_diagnoses(1) == {
        "ref": ("identifier", []),
        "area": ("numeric", []),
        "tax": ("numeric", ["r2"]),
    }
    fitted = brute.add_intercept(area) @ brute.fit_linear_regression(
        area[:, None], price
    )
    diagnostics = reports[1]["diagnostics"]
    assert diagnostics["r2"] == pytest.approx(brute.r_squared(price, fitted))
    assert diagnostics["durbin_watson"] == pytest.approx(
        brute.durbin_watson(price - fitted)
    )
    assert (reports[1]["task"], reports[2]["task"]) == ("regression", "classification")
    assert get_column_diagnoses(2)["exit"] == (
        "categorical",
        ["purity", "mutual_info", "accuracy"],
    )
    assert reports[2]["columns"][2]["fill_text"] == "u"
