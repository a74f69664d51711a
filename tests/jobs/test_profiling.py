from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tablewright.functions.distributions import shapiro_wilk
from tablewright.queries import profiling
from tests.brute_force import (
    CREDIT_FEATURES,
    PROPERTY_FEATURES,
    replace_inf_with_nan,
    kendall_tau,
)
from tests.compare import assert_same_rows


def test_describe_table_writes_correlations_normality_and_value_counts(
    run, table, tmp_path
):
    run(profiling.describe_table, tmp_path)
    loans = table("loans")
    numeric_df = replace_inf_with_nan(loans.select_dtypes("number"))
    pearson = (
        pd.read_parquet(tmp_path / "pearson.parquet")
        .set_index(["column_a", "column_b"])
        .r
    )
    assert pearson["amount", "debt_ratio"] == pytest.approx(
        numeric_df.amount.corr(numeric_df.debt_ratio)
    )
    assert len(pd.read_parquet(tmp_path / "kendall.parquet")) == len(pearson)
    assert set(pd.read_parquet(tmp_path / "normality.parquet").column_name) == set(
        numeric_df
    )
    value_counts = pd.read_parquet(tmp_path / "categories.parquet")
    assert set(value_counts.column_name) == set(loans) - set(numeric_df)
    assert (value_counts.groupby("column_name").n.sum() == len(loans)).all()


def test_approximate_profile_is_within_error_bounds(run, table):
    loans = table("loans")
    profile = run(profiling.approx_column_profile)
    assert sorted(profile.column_name) == sorted(loans)
    for name, n_missing, n_distinct, median, is_identifier in profile.itertuples(
        index=False
    ):
        is_numeric = name in loans.select_dtypes("number")
        non_null = (
            replace_inf_with_nan(loans[name]) if is_numeric else loans[name]
        ).dropna()
        assert n_missing == len(loans) - len(non_null)
        assert n_distinct == pytest.approx(non_null.nunique(), rel=0.05, abs=2)
        assert is_identifier == (n_distinct > 0.95 * len(loans))
        if is_numeric and len(non_null):
            assert max((non_null < median).mean(), (non_null > median).mean()) <= 0.51
        else:
            assert np.isnan(median)


def test_exact_kendall_matrix_matches_brute_force(spark, data_dir, table):
    values = replace_inf_with_nan(
        table("appraisals")[[*PROPERTY_FEATURES, "sale_price"]]
    )
    expected = [
        (a, b, *kendall_tau(values[a].to_numpy(), values[b].to_numpy()))
        for a, b in combinations(sorted(values), 2)
    ]
    assert_same_rows(profiling.kendall_matrix(spark, data_dir), expected)


def test_approximate_kendall_matrix_is_within_tolerance(spark, data_dir, table):
    values = replace_inf_with_nan(table("credit_files")[CREDIT_FEATURES])
    expected = [
        (a, b, *kendall_tau(values[a].to_numpy(), values[b].to_numpy()))
        for a, b in combinations(CREDIT_FEATURES, 2)
    ]
    assert_same_rows(
        profiling.kendall_matrix_approx(spark, data_dir), expected, absolute=0.02
    )


def test_shapiro_uses_all_non_null_values_or_a_representative_sample(run, table):
    appraisals = table("appraisals")
    result = run(profiling.shapiro_normality)
    assert len(result) == 7
    for row in result.itertuples():
        non_null = replace_inf_with_nan(appraisals[row.column_name]).dropna().to_numpy()
        assert (row.n_present, row.n_used) == (len(non_null), min(len(non_null), 4999))
        assert row.is_normal == (row.p_value > 0.05)
        if len(non_null) <= 4999:
            assert (row.statistic, row.p_value) == pytest.approx(shapiro_wilk(non_null))
        else:
            expected_deviation = (
                1
                - shapiro_wilk(np.quantile(non_null, (np.arange(4999) + 0.5) / 4999))[0]
            )
            assert (
                min(expected_deviation / 2, expected_deviation - 0.002)
                < 1 - row.statistic
            )
            assert 1 - row.statistic < max(
                expected_deviation * 2, expected_deviation + 0.002
            )
