"""Edge-case tests for profiling, type repair, imputation and encoding."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from tablewright.functions.schema import FEATURES, ROW_INDEX, MissingColumnError
from tablewright.models import preparation
from tablewright.models.preparation import (
    Preprocessor,
    infer_column_roles,
    fit_preprocessor,
)
from tablewright.operators import encoding, profile, repair
from tablewright.operators.imputation import fit_imputer


def test_repair_converts_only_fully_parseable_columns_and_preserves_nulls(frame):
    rows = [("7.5%", "$1,000", "10+ years", "5 kg"), (None, "€20", "< 1 year", "heavy")]
    df = frame("rate STRING, income STRING, tenure STRING, weight STRING", rows)
    repaired_df = repair.fit_text_converter(df).transform(df)
    assert repaired_df.collect() == [
        (0.075, 1000, 10, "5 kg"),
        (None, 20, 0.5, "heavy"),
    ]


def test_date_thresholds_are_strict(spark):
    date_exprs = (
        f"IF(id < {n}, '2020-01-02', '12:30') AS of_{n}" for n in (0, 80, 81, 95, 96)
    )
    actual = sorted(
        repair.detect_date_formats(spark.range(100).selectExpr(*date_exprs)).collect()
    )
    assert [row.convertible for row in actual] == [False, False, True, True, True]
    assert [row.is_date for row in actual] == [False, False, False, False, True]
    assert actual[0].best_format is None


def test_identifier_rules_differ_on_skewed_and_fractional_values(spark):
    df = spark.range(200).selectExpr(
        f"id AS {ROW_INDEX}",
        "id + 4611686018427387904 AS counter",
        "id + 0.5D AS measure",
        "IF(id = 0, 0.5D, id) AS nearly_whole",
        "IF(id < 5, id + 1000000, id) AS skewed",
        "string(least(id, 189)) AS at_threshold",
    )
    flags = {row.column_name: row[2:] for row in profile.identifier_flags(df).collect()}
    assert flags["counter"][1] and ROW_INDEX not in flags
    assert flags["measure"] == flags["at_threshold"] == (False, False)
    assert flags["nearly_whole"] == (True, False) and flags["skewed"] == (False, True)


def test_profile_of_empty_table_lists_all_columns(frame):
    empty_df = frame("a INT, b STRING", [])
    assert {
        row.column_name: row.n_rows
        for row in profile.column_domains(empty_df).collect()
    } == {
        "a": 0,
        "b": 0,
    }
    assert profile.approximate_profile(empty_df).count() == 2
    assert profile.category_frequencies(empty_df).count() == 0


def test_imputer_breaks_ties_by_code_point_and_flags_only_columns_with_missing_values(
    frame,
):
    rows = [(1.0, "a", None, 1), (math.nan, "B", None, 2), (4.0, None, None, 3)]
    df = frame("x DOUBLE, tied STRING, blank STRING, whole INT", rows)
    imputed = fit_imputer(df, df.columns).transform(df).toPandas()
    assert imputed.x.tolist() == [1, 2.5, 4] and imputed.x_was_missing.tolist() == [
        0,
        1,
        0,
    ]
    assert imputed.tied.tolist() == ["a", "B", "B"] and set(imputed.blank) == {
        "missing_category"
    }
    assert "whole_was_missing" not in imputed


def test_category_at_exactly_min_frequency_is_frequent(spark):
    category_expr = "CASE WHEN id < 3 THEN 'edge' WHEN id < 5 THEN 'below' WHEN id < 300 THEN 'big' END"
    grouper = encoding.fit_rare_category_grouper(
        spark.range(400).selectExpr(f"{category_expr} AS c"), ["c"]
    )
    assert grouper.frequent == {"c": ["big", "edge"]}


def test_infers_column_roles_at_cardinality_threshold(spark):
    df = spark.range(500).selectExpr(
        "concat('v', id % 50) AS fifty",
        "concat('v', nullif(id % 51, 0)) AS fifty_and_gaps",
        "concat(' ', id % 7, IF(id < 9, '.0', '')) AS digits",
        "concat('k', id) AS key",
        "concat('Jan-', 2000 + id % 9) AS month",
    )
    assert infer_column_roles(df)[0] == [
        ("fifty", "low_cardinality", 50),
        ("fifty_and_gaps", "high_cardinality", 51),
        ("digits", "numeric", 7),
        ("key", "identifier", 500),
        ("month", "date", 9),
    ]


@pytest.fixture
def history(spark):
    return spark.range(300).selectExpr(
        "double(nullif(id % 5, 0)) AS `size.cm`",
        "7.1D AS fixed",
        "array('a', 'A', 'b', NULL)[int(id % 4)] AS kind",
        "concat('t', IF(id < 100, 0, id)) AS title",
    )


def test_linear_preprocessor_transforms_new_rows(frame, history):
    fitted = fit_preprocessor(history, history.columns)
    new_df = frame("`size.cm` DOUBLE, fixed DOUBLE, kind STRING, title STRING", [])
    new_df = new_df.union(
        frame("a DOUBLE, b DOUBLE, c STRING, d STRING", [(None, 9.1, "b", None)])
    )
    features = dict(
        zip(fitted.feature_names, fitted.transform(new_df).first()[FEATURES])
    )
    assert {
        name: value for name, value in features.items() if abs(value) > 1e-12
    } == pytest.approx(
        {"size.cm_was_missing": 1, "fixed": 2, "kind_b": 1, "title_t0": 1}
    )
    assert {"kind_a", "kind_b"} < set(features) and "kind_A" not in features


@pytest.mark.parametrize(
    "recipe",
    [
        preparation.LINEAR_MODEL_CONFIG,
        preparation.TREE_MODEL_CONFIG,
        preparation.HASH_ENCODING_CONFIG,
    ],
)
def test_reloaded_preprocessor_produces_same_features_for_unseen_rows(
    history, recipe, tmp_path
):
    fitted = fit_preprocessor(history, history.columns, recipe)
    fitted.save(str(tmp_path / "fitted"))
    reloaded = Preprocessor.load(str(tmp_path / "fitted"))
    unseen_df = history.replace({"a": "new", "t0": "other"})
    vectors = [row[FEATURES] for row in reloaded.transform(unseen_df).collect()]
    assert {len(vector) for vector in vectors} == {len(fitted.feature_names)}
    assert np.array_equal(
        vectors, fitted.as_table(unseen_df).toPandas()[fitted.feature_names]
    )


def test_transform_raises_on_missing_input_column(history):
    with pytest.raises(MissingColumnError, match="kind"):
        fit_preprocessor(history, ["kind"]).transform(history.drop("kind"))


def test_sparse_vectors_match_dense_vectors(history):
    dense_config = preparation.HASH_ENCODING_CONFIG
    dense, sparse = (
        fit_preprocessor(history, history.columns, config)
        .transform(history)
        .first()[FEATURES]
        for config in (dense_config, replace(dense_config, sparse=True))
    )
    assert isinstance(sparse, SparseVector) and sparse == dense
