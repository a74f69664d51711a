from datetime import date, datetime

from tablewright.functions.schema import LABEL, PREDICTION
from tablewright.streaming import monitors
from tablewright.streaming.tables import UpsertTable, read_parquet_stream
from tests.compare import assert_same_rows

JANUARY = datetime(2025, 1, 1, 23, 59)
MARCH = datetime(2025, 3, 1)


def test_late_and_duplicate_rows_are_counted_once_across_batches_and_restarts(
    spark, frame, tmp_path
):
    schema = "id BIGINT, at TIMESTAMP_NTZ, x DOUBLE"
    table = UpsertTable(str(tmp_path / "profile"), ["day", "column_name"])

    def append_and_process(*batches):
        for rows in batches:
            frame(schema, rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "in")
            )
        stream = read_parquet_stream(
            spark, str(tmp_path / "in"), schema, files_per_batch=1
        )
        return table.catch_up(
            monitors.daily_column_profile(stream, ["id"], "at", ["x"])
        )

    initial_df = append_and_process(
        [(1, JANUARY, 2.0)] * 3, [(2, MARCH, float("nan")), (3, None, 1.0)]
    )
    march_row = (date(2025, 3, 1), "x", 1, 1, True, None, None, None)
    assert_same_rows(
        initial_df, [(date(2025, 1, 1), "x", 1, 0, False, 2.0, 2.0, 2.0), march_row]
    )
    updated_df = append_and_process([(1, JANUARY, 2.0), (4, JANUARY, 6.0)])
    assert_same_rows(
        updated_df, [(date(2025, 1, 1), "x", 2, 0, False, 2.0, 6.0, 4.0), march_row]
    )


def test_daily_metrics_without_positives(spark, frame, tmp_path):
    schema = f"id BIGINT, at TIMESTAMP_NTZ, {LABEL} INT, {PREDICTION} INT"
    frame(schema, [(1, MARCH, 0, 0)] * 2).write.parquet(str(tmp_path / "in"))
    stream = read_parquet_stream(spark, str(tmp_path / "in"), schema)
    updates = monitors.daily_binary_metrics(stream, ["id"], "at", by=[])
    actual = UpsertTable(str(tmp_path / "metrics"), ["day"]).catch_up(updates)
    assert actual.collect() == [(date(2025, 3, 1), 0, 0, 0, 1, 1.0, 0.0)]


def test_upsert_is_idempotent_before_and_after_compaction(spark, frame, tmp_path):
    table = UpsertTable(str(tmp_path), ["id"], compact_every=2)
    expected = {}
    for batch_id, rows in enumerate(
        [{1: "old", 2: "kept"}, {1: None}, {3: "new"}, {3: "newer"}, {}]
    ):
        for _ in range(2):
            table.upsert(frame("id INT, value STRING", rows.items()), batch_id)
        expected |= rows
        assert sorted(table.read(spark).collect()) == sorted(expected.items())
