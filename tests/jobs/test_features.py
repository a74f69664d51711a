import json

import numpy as np
import pandas as pd
import pytest

from tablewright.functions.schema import FEATURES
from tablewright.models.preparation import Preprocessor
from tablewright.queries import features
from tests import brute_force as brute
from tests.brute_force import CREDIT_FEATURES, replace_inf_with_nan

APPLICATION_KEY = ["application_id", "revision"]


def test_feature_hashing_is_deterministic_and_evenly_distributed(run, table, tmp_path):
    cases = table("dunning_cases").set_index("case_id")
    cells = run(features.feature_hashing, tmp_path)
    values = cells.pivot(index="case_id", columns="column_name", values="value")
    assert values.shape == (len(cases), 4)
    assert (values == cases.loc[values.index, values.columns].fillna("")).all(axis=None)
    distinct = cells.drop(columns="case_id").drop_duplicates()
    assert not distinct.duplicated(["column_name", "value"]).any()
    assert set(distinct.weight) == {-1, 1}
    if len(distinct) >= 1000:
        assert set(distinct.bucket) == set(range(50))
        assert distinct.bucket.value_counts(normalize=True).max() <= 0.05
    vectors = (
        pd.read_parquet(tmp_path / "vectors.parquet").set_index("case_id").sort_index()
    )
    bucket_sums = cells.pivot_table("weight", "case_id", "bucket", "sum").reindex(
        columns=range(50)
    )
    assert list(vectors) == [f"hash_{bucket}" for bucket in range(50)]
    assert np.array_equal(vectors, bucket_sums.fillna(0))


def test_linear_preprocessor_can_be_saved_and_reloaded(spark, data_dir, run, tmp_path):
    result = run(features.preprocess_for_linear, tmp_path)
    reloaded = Preprocessor.load(str(tmp_path / "preparation"))
    assert reloaded.feature_names == list(
        json.loads((tmp_path / "features.json").read_text())
    )
    row = reloaded.transform(
        spark.read.parquet(f"{data_dir}/applications.parquet")
    ).first()
    row_features = result.query(
        f"application_id == {row.application_id} and revision == {row.revision}"
    )
    expected = row_features.set_index("feature").value.reindex(
        reloaded.feature_names, fill_value=0
    )
    assert list(row[FEATURES]) == expected.tolist()


def test_tree_preprocessing_imputes_encodes_and_hashes(run, table):
    loans = table("loans")
    raw = (
        table("applications")
        .drop_duplicates(APPLICATION_KEY)
        .set_index(APPLICATION_KEY)
        .sort_index()
    )
    result = run(features.preprocess_for_trees).set_index(APPLICATION_KEY).sort_index()
    assert result.index.equals(raw.index)
    for name in ("amount", "credit_score", "debt_ratio"):
        assert np.allclose(
            result[name],
            replace_inf_with_nan(raw[name]).fillna(
                replace_inf_with_nan(loans[name]).median()
            ),
        )
        assert np.array_equal(
            result[f"{name}_was_missing"], replace_inf_with_nan(raw[name]).isna()
        )
    for name in ("grade", "housing", "purpose"):
        levels = sorted(set(loans[name].fillna("missing_category")))
        codes = (
            raw[name]
            .fillna("missing_category")
            .map({v: i for i, v in enumerate(levels)})
        )
        assert np.array_equal(result[f"{name}_code"], codes.fillna(len(levels)))
    hashed = np.stack(result.hashed)
    assert hashed.shape[1] == 20 and set(np.abs(hashed).sum(axis=1)) <= {0, 2}
    values = [
        raw[name].fillna(loans[name].mode()[0]) for name in ("broker_code", "job_title")
    ]
    assert (result.hashed.map(tuple).groupby(values).nunique() == 1).all()


def test_raw_preprocessing_excludes_dates_and_identifiers(run, table):
    result = run(features.prepare_raw_table)
    assert not result.duplicated([*APPLICATION_KEY, "feature"]).any()
    assert not result.feature.str.match("borrower_ref|first_credit|cosigner_note").any()
    assert {"interest_rate", "annual_income"} <= set(result.feature)
    accounts = (
        result[result.feature == "open_accounts"].set_index(APPLICATION_KEY).value
    )
    raw = (
        table("applications")
        .drop_duplicates(APPLICATION_KEY)
        .set_index(APPLICATION_KEY)
        .open_accounts
    )
    median = pd.to_numeric(table("loans").open_accounts).median()
    assert np.array_equal(
        accounts[raw.index], pd.to_numeric(raw, errors="coerce").fillna(median)
    )


def test_analysis_table_writes_wide_format_and_reports_removed_columns(run, tmp_path):
    run(features.analysis_ready_table, tmp_path)
    columns = set(pd.read_parquet(tmp_path / "appraisals.parquet"))
    assert {
        "parcel_ref",
        "sold_at",
        "sale_price",
        "building_terraced",
        "hash_0",
    } <= columns
    removed = json.loads((tmp_path / "removed_columns.json").read_text())
    assert "r2" in removed["transfer_tax"] and columns.isdisjoint(removed)


def test_leading_singular_value(run, table):
    _, x, _ = brute.labelled(table("credit_files"), "delinquent", CREDIT_FEATURES)
    scaled = (x - x.mean(axis=0)) / (x.std(axis=0, ddof=1) + 1e-8)
    result = run(features.leading_singular_value)
    assert result["mean"].tolist() == pytest.approx(x.mean(axis=0))
    assert result.deviation.tolist() == pytest.approx(x.std(axis=0, ddof=1))
    assert np.allclose(
        result.singular_value, np.linalg.svd(scaled, False, False)[0] / len(x) ** 0.5
    )


def test_feature_selection_preserves_auc_within_tolerance(run, table):
    _, x, y = brute.labelled(table("credit_files"), "delinquent", CREDIT_FEATURES)
    result = run(features.select_features_jointly)
    assert (
        1 <= result.selected.sum() <= 12 and np.ptp(x[:, result.selected], axis=0).all()
    )
    assert (
        result.score[result.selected].min() >= result.score[~result.selected].max() >= 0
    )

    def compute_auc(feature_matrix):
        scaled = brute.standardise(feature_matrix)
        return brute.roc_auc(
            y, brute.predict_logistic_probabilities(scaled, brute.logistic(scaled, y))
        )

    assert len(y) < 1500 or compute_auc(x[:, result.selected]) > compute_auc(x) - 0.015


def test_selection_statistics_use_all_labelled_rows(spark, table, tmp_path):
    credit_files = table("credit_files").dropna(subset=["delinquent", "x01"])
    credit_files = credit_files[np.isfinite(credit_files.x01)]
    credit_files.assign(delinquent=credit_files.file_id % 3).to_parquet(
        tmp_path / "credit_files.parquet"
    )
    first_row = features.leading_singular_value(spark, str(tmp_path)).first()
    assert (first_row.feature, first_row.mean) == (
        "x01",
        pytest.approx(credit_files.x01.mean()),
    )
