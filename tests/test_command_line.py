"""End-to-end CLI tests on a small CSV file with edge-case column names."""

import json

import numpy as np
import pandas as pd
import pytest

from tablewright.__main__ import main
from tablewright.functions.schema import ROW_INDEX, MissingColumnError


@pytest.fixture(scope="module")
def churn_file(spark, tmp_path_factory):
    rng = np.random.default_rng(9)
    usage = rng.normal(size=1000)
    churned = usage + rng.logistic(size=1000) > 0
    churn_pdf = pd.DataFrame(
        {
            "customer no.": np.arange(1000),
            "usage.gb": np.where(np.arange(1000) % 50 == 0, np.nan, usage),
            "discount (%)": [f"{percent}%" for percent in rng.integers(0, 30, 1000)],
            "text": rng.choice(["basic", "Basic", "it's `pro`", None], 1000),
            "n": rng.choice([True, False], 1000),
            "joined": [f"2020-01-{day:02}" for day in rng.integers(1, 29, 1000)],
            "refund": churned * 20,
            "has left": np.where(churned, "yes", "no"),
        }
    )
    path = tmp_path_factory.mktemp("input") / "churn.csv"
    churn_pdf.to_csv(path, index=False)
    return str(path)


def test_run_drops_leaky_feature_and_saved_model_scores_csv(churn_file, tmp_path):
    main(
        [
            "run",
            churn_file,
            "has left",
            "--holdout",
            "0.2",
            "--output",
            str(tmp_path / "run"),
        ]
    )
    report = json.loads((tmp_path / "run/run_report.json").read_text())
    assert list(report["profile"]["leakage"]) == ["refund"]
    assert report["profile"]["identifiers"]["numeric_ids"] == ["customer no."]
    assert (
        report["planned_fits"] == {"logistic": 15}
        and 0.6 < report["holdout"]["accuracy"] < 0.9
    )
    assert report["feature_importances"][0]["feature"] == "usage.gb"
    train_ids, holdout_ids = (
        pd.read_parquet(tmp_path / f"run/{split}_ids.parquet")[ROW_INDEX]
        for split in ("work", "holdout")
    )
    assert (
        sorted([*train_ids, *holdout_ids]) == list(range(1000))
        and len(holdout_ids) == 200
    )

    model_path = str(tmp_path / "run/model")
    output_dir = tmp_path / "scores"
    main(
        [
            "score",
            churn_file,
            model_path,
            "--key",
            "customer no.",
            "--output",
            str(output_dir),
        ]
    )
    scores = pd.concat(map(pd.read_csv, (output_dir / "scores.csv").glob("*.csv")))
    assert (
        len(scores) == 1000
        and ((scores.probability > 0.5) == (scores.predicted == "yes")).all()
    )


@pytest.mark.parametrize("target", ["has left", "usage.gb", "text"])
def test_diagnose_prints_summary_for_each_target_type(
    churn_file, target, tmp_path, capsys
):
    main(
        ["diagnose", churn_file, target, "--order", "joined", "--output", str(tmp_path)]
    )
    stdout = capsys.readouterr().out
    assert "dates: 1: joined" in stdout and "discount (%): quantity" in stdout
    transformed = pd.read_parquet(tmp_path / "transformed.parquet")
    assert (tmp_path / "chart_histogram.parquet").exists() == (target != "text")
    assert target in transformed and transformed["discount (%)"].max() == 0.29


def test_train_accepts_sparse_matrix_with_custom_split(frame, tmp_path):
    rows = [(i, [(i % 2, 1.0), (2 + i % 7, 0.5)], i % 2) for i in range(200)]
    schema = "id BIGINT, entries ARRAY<STRUCT<slot: INT, weight: DOUBLE>>, y INT"
    frame(schema, rows).write.parquet(input_path := str(tmp_path / "matrix.parquet"))
    options = (
        "--key id --sparse-width 300 --linear-only --seed 1 --test-share 0.5 --folds 2"
    )
    main(
        [
            "train",
            input_path,
            "y",
            "entries",
            *options.split(),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    (entry,) = pd.read_parquet(tmp_path / "out/leaderboard.parquet").itertuples()
    assert (entry.status, entry.n, entry.accuracy) == ("tuned", 100, 1.0)
    importances = pd.read_parquet(tmp_path / "out/importances.parquet").sort_values(
        "feature_rank"
    )
    assert len(importances) == 300 and set(importances.feature[:2]) == {"f0", "f1"}


def test_describe_and_inspect(churn_file, tmp_path, capsys):
    main(
        [
            "describe",
            churn_file,
            "--approximate",
            "--output",
            str(tmp_path / "described"),
        ]
    )
    assert "Described 8 columns" in capsys.readouterr().out
    main(["inspect", churn_file, "has left", "--output", str(tmp_path / "inspected")])
    summary = json.loads((tmp_path / "inspected/summary.json").read_text())
    assert (
        summary["selected_features"] == ["refund"]
        and summary["recommendation"] == "linear"
    )


@pytest.mark.parametrize("job", ["run", "diagnose", "inspect"])
def test_missing_target_column_raises_before_writing_output(churn_file, job, tmp_path):
    with pytest.raises(MissingColumnError, match="has left"):
        main([job, churn_file, "churned", "--output", str(tmp_path)])
    assert not any(tmp_path.iterdir())
