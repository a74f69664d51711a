"""Tests for medians, row indexes, ranks and splits computed across multiple partitions."""

import math

import numpy as np
import pandas as pd
import pytest

from tablewright.functions.schema import FOLD, RESIDUAL, ROW_INDEX, SPLIT
from tablewright.operators import splits
from tablewright.operators.correlation import spearman
from tablewright.operators.ordering import (
    repartition_by_range_id,
    with_balanced_range_id,
    with_row_index,
)
from tablewright.operators.quantiles import medians, medians_by_group, middle_values
from tablewright.operators.residuals import (
    durbin_watson,
    durbin_watson_by_group,
    histogram,
)
from tests import brute_force as brute
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("subdivisions", [4, 4096])
def test_medians_are_exact_at_any_scale_and_offset(spark, subdivisions):
    noise = np.random.default_rng(1).normal(size=1000)
    pdf = pd.DataFrame(
        {
            "plain": noise,
            "offset": 1e15 + noise * 100,
            "vast": np.sign(noise) * 10 ** (noise * 70),
            "tiny": noise * 1e-320,
            "hot": np.where(np.arange(1000) % 3 == 0, 0.25, noise),
            "two_lumps": np.arange(1000) % 2 * 1e9 + noise,
            "gaps": np.r_[np.nan, np.inf, -np.inf, -0.0, noise[4:]],
        }
    )
    actual = middle_values(spark.createDataFrame(pdf), list(pdf), subdivisions)
    expected = brute.replace_inf_with_nan(pdf).median().to_dict()
    assert {name: stats.midpoint for name, stats in actual.items()} == pytest.approx(
        expected, 0, 1e-323
    )
    assert (actual["gaps"].n_present, actual["gaps"].n_missing) == (997, 3)


def test_medians_of_few_or_no_values(frame):
    df = frame("one INT, two INT, none DOUBLE", [(7, 1, None), (None, 2, math.nan)])
    assert medians(df, df.columns) == {"one": 7, "two": 1.5, "none": None}
    assert medians(df.limit(0), ["one"]) == {"one": None}


def test_medians_of_groups_spanning_range_partitions(spark):
    rng = np.random.default_rng(10)
    numbers = rng.normal(size=900).round(1)
    pdf = pd.DataFrame({"group": rng.geometric(0.5, 900), "number": numbers})
    counts = spark.createDataFrame(pdf.value_counts().reset_index(name="n"))
    assert_same_rows(
        medians_by_group(counts, ["group"]),
        pdf.groupby("group").number.median().items(),
    )


def test_row_index_follows_sort_order_with_ties_and_nulls(spark):
    df = spark.range(0, 3000, 1, 6).selectExpr(
        "IF(id % 3 = 0, 5, nullif(id % 101, 7)) AS x"
    )
    indexed = with_row_index(df, ["x"]).toPandas().sort_values(ROW_INDEX)
    assert indexed[ROW_INDEX].tolist() == list(range(3000))
    assert indexed.x.fillna(np.inf).is_monotonic_increasing


def test_skewed_key_is_balanced_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    df = spark.range(0, 16000, 1, 16).selectExpr("IF(id % 2 = 0, 0, id) AS x")
    sizes = (
        repartition_by_range_id(with_balanced_range_id(df, ["x"]))
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert max(sizes) < 2 * 16000 / min(8, spark.sparkContext.defaultParallelism)


def test_spearman_uses_average_rank_for_ties(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 4, 900).astype(float)
    y = (x + rng.normal(size=900)).round(1)
    pdf = pd.DataFrame({"x": x, "y": np.r_[np.nan, y[1:]]})
    expected = pdf.dropna().rank().corr().x.y
    assert spearman(spark.createDataFrame(pdf), "x", "y") == pytest.approx(expected)


def test_durbin_watson_pairs_adjacent_rows_across_partitions_but_not_groups(spark):
    random_walk = np.random.default_rng(3).normal(size=600).cumsum()
    pdf = pd.DataFrame(
        {"step": range(600), "group": np.arange(600) % 3 // 2, RESIDUAL: random_walk}
    )
    df = spark.createDataFrame(pdf.sample(frac=1, random_state=0))
    assert durbin_watson(df, ["step"]) == pytest.approx(
        brute.durbin_watson(random_walk)
    )
    expected = pdf.groupby("group")[RESIDUAL].apply(
        lambda residuals: brute.durbin_watson(residuals.values)
    )
    assert_same_rows(durbin_watson_by_group(df, ["group"], ["step"]), expected.items())
    assert (
        durbin_watson(df.limit(1), ["step"]) is None and durbin_watson(df, []) is None
    )


@pytest.mark.parametrize("values", [np.linspace(-0.3, 2.7, 31), np.full(3, 4.0)])
def test_histogram_assigns_edge_values_to_upper_bin(frame, values):
    bins = histogram(frame("x DOUBLE", zip(values)), "x").toPandas()
    counts, edges = np.histogram(values, 30)
    assert np.array_equal(bins.n_rows, counts) and np.array_equal(
        bins.lower_edge, edges[:-1]
    )


def test_splits_and_samples_are_independent_of_order_and_partitioning(spark):
    df = spark.range(2003).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 7 div 5) AS class"
    )

    def collect_splits(input_df):
        return [
            sorted(splits.with_holdout(input_df, ["id"]).collect()),
            sorted(
                splits.with_stratified_holdout(input_df, ["id"], ["class"]).collect()
            ),
            sorted(splits.with_training_split(input_df, ["id"], ["class"]).collect()),
            sorted(splits.sample_rows(input_df, ["id"], size=100).collect()),
        ]

    holdout, stratified, training, sample = collect_splits(df)
    assert [holdout, stratified, training, sample] == collect_splits(
        df.repartition(5).sort(-df.id)
    )
    assert sum(row[SPLIT] == "holdout" for row in holdout) == 201 and len(sample) == 100
    assert len(stratified) == 2003 and {row[FOLD] for row in training} == {
        None,
        0,
        1,
        2,
        3,
        4,
    }


def test_sampling_work_split_with_same_seed_returns_requested_size(spark):
    work_df = splits.filter_by_split(
        splits.with_holdout(spark.range(20_000), ["id"]), "work"
    )
    assert splits.sample_rows(work_df, ["id"], size=100).count() == 100


def test_duplicates_share_a_split_and_are_counted_once(spark):
    df = spark.range(3000).selectExpr("least(id, 29) AS id")
    split_df = splits.with_holdout(df, ["id"]).distinct()
    assert (
        split_df.count() == 30
        and splits.filter_by_split(split_df, "holdout").count() == 3
    )
    assert splits.sample_rows(df, ["id"], size=50).count() == 30
