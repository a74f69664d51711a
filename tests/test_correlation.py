from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import kendall
from tablewright.operators.correlation import pearson_matrix
from tablewright.operators.kendall import approximate_kendall_matrix, kendall_matrix
from tablewright.operators.normality import jarque_bera, shapiro_tests
from tablewright.operators.scatter import compute_scatter, scatter_by_group
from tests import brute_force as brute
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def numbers():
    rng = np.random.default_rng(4)
    base, noise = rng.normal(size=(2, 700))
    return pd.DataFrame(
        {
            "base": base,
            "constant": 3.0,
            "empty": np.nan,
            "gaps": np.where(noise > 0.5, np.inf, base + noise),
            "hot": np.where(noise < 0, 1.0, noise - base),
            "levels": (base + noise).round(),
            "rare": np.where(np.abs(base) < 0.01, noise, np.nan),
        }
    )


def pairwise_kendall_tau(pdf):
    return [
        (a, b, *brute.kendall_tau(pdf[a].to_numpy(), pdf[b].to_numpy()))
        for a, b in combinations(pdf, 2)
    ]


@pytest.mark.parametrize("strip_cells", [150, 10**6])
def test_kendall_is_exact_regardless_of_strip_size(
    spark, numbers, strip_cells, many_partitions
):
    matrix = kendall_matrix(spark.createDataFrame(numbers), list(numbers), strip_cells)
    assert_same_rows(matrix, pairwise_kendall_tau(numbers))


def test_kendall_shuffle_rows_scale_linearly_with_strip_count(
    spark, numbers, monkeypatch
):
    band_dfs = []
    original_grid_bands = kendall.grid_bands

    def spy_grid_bands(*args):
        band_dfs.append(original_grid_bands(*args).cache())
        return band_dfs[-1]

    monkeypatch.setattr(kendall, "grid_bands", spy_grid_bands)
    monkeypatch.setattr(kendall, "BAND_STRIPS", 1)
    monkeypatch.setattr(kendall, "MAX_BANDS", 4)
    subset_pdf = numbers[["base", "gaps", "hot"]]
    for strip_cells in (210, 21):
        matrix = kendall_matrix(
            spark.createDataFrame(subset_pdf), list(subset_pdf), strip_cells
        )
        assert_same_rows(matrix, pairwise_kendall_tau(subset_pdf))
    assert band_dfs[1].count() <= 10 * band_dfs[0].count()


def test_kendall_splits_tied_strip_into_bounded_chunks(spark, monkeypatch):
    chunk_sizes = []
    original_grid_bands = kendall.grid_bands

    def spy_grid_bands(routed_df, strips):
        chunk_sizes.extend(
            row[-1]
            for row in routed_df.groupBy("lead", "strip", "piece").count().collect()
        )
        return original_grid_bands(routed_df, strips)

    monkeypatch.setattr(kendall, "grid_bands", spy_grid_bands)
    input_df = spark.range(0, 60_000, 1, 1).selectExpr("id", "int(id >= 59000) AS flag")
    monkeypatch.setattr(kendall, "spread", lambda df: df)
    tau = (59_000 * 1000 / (60_000 * 59_999 / 2)) ** 0.5
    assert_same_rows(
        kendall_matrix(input_df, input_df.columns, 20_000),
        [("flag", "id", 60_000, tau)],
    )
    assert max(chunk_sizes) <= 10_000


def test_approximate_kendall_meets_error_bound_for_sparse_pairs(spark, numbers):
    matrix = approximate_kendall_matrix(spark.createDataFrame(numbers), list(numbers))
    assert_same_rows(matrix, pairwise_kendall_tau(numbers), absolute=0.02)


def test_pearson_uses_complete_pairs_and_is_stable_with_large_offset(spark, numbers):
    values = brute.replace_inf_with_nan(numbers)
    r = values.corr().replace({np.nan: None})
    n = values.notna().T.astype(int) @ values.notna()
    shifted_df = spark.createDataFrame(numbers.assign(levels=numbers.levels + 1e14))
    expected = [(a, b, n[a][b], r[a][b]) for a, b in combinations(numbers, 2)]
    assert_same_rows(pearson_matrix(shifted_df, list(numbers)), expected)


def test_skewness_and_kurtosis_are_stable_with_large_offset(spark, numbers):
    shifted_df = spark.createDataFrame(numbers.assign(levels=numbers.levels + 1e14))
    actual = {
        row.column_name: row for row in jarque_bera(shifted_df, list(numbers)).collect()
    }
    assert actual["levels"].skewness == pytest.approx(numbers.levels.skew(), rel=1e-10)
    assert actual["constant"][1:] == (700, None, None, None, None, False)
    assert actual["empty"][1:] == (0, None, None, None, None, False)


def test_moments_merge_over_many_partitions(spark, numbers):
    columns = ["base", "constant", "levels"]
    moments = compute_scatter(spark.createDataFrame(numbers).repartition(40), columns)
    assert moments.n == 700 and moments.is_constant.tolist() == [False, True, False]
    assert np.allclose(moments.mean, numbers[columns].mean())
    assert np.allclose(
        moments.centred.T @ moments.centred / 699, numbers[columns].cov()
    )


def test_moments_by_group_support_different_vector_lengths(spark):
    df = spark.range(0, 90, 1, 4).selectExpr("id % 2 AS kind", "double(id) AS x")
    means_df = scatter_by_group(
        df,
        "kind",
        "array_repeat(x, int(kind) + 1)",
        lambda moments: {"mean": moments.mean.round(9).tolist()},
        "mean ARRAY<DOUBLE>",
    )
    assert dict(means_df.collect()) == {0: [44.0], 1: [45.0, 45.0]}


def test_shapiro_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id", "sqrt(id) AS skewed", "nullif(id % 2, 0) AS flat"
    )
    skewed, constant = shapiro_tests(df, ["skewed", "flat"], ["id"], sample_size=500)
    assert (skewed.n_present, skewed.n_used, skewed.is_normal) == (3000, 500, False)
    assert constant == ("flat", 1500, 500, None, None, False)
    assert shapiro_tests(df.repartition(3), ["skewed"], ["id"], sample_size=500) == [
        skewed
    ]


def test_shapiro_samples_duplicate_rows_independently_without_key(spark):
    rounded_pdf = pd.DataFrame(
        {"x": np.random.default_rng(1).normal(0, 3, 60_000).round()}
    )
    (actual,) = shapiro_tests(
        spark.createDataFrame(rounded_pdf), ["x"], [], sample_size=1000
    )
    assert actual.n_used == 1000 and actual.statistic > 0.98
