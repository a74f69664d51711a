"""Tests for diagnosis, inspection and runs, each isolating one behavior on a small synthetic table."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tablewright.functions.distributions import shapiro_wilk
from tablewright.models.preparation import (
    CODE,
    TREE_MODEL_CONFIG,
    Preprocessor,
    fit_preprocessor,
)
from tablewright.plans.inspection import inspect
from tablewright.sources.files import write_table
from tablewright.sources.outputs import OutputWriter
from tests import brute_force as brute


def test_inspect_selects_twenty_features_and_computes_regression_diagnostics(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 20))
    y = x.sum(axis=1) + rng.normal(size=900)
    df = spark.createDataFrame(pd.DataFrame(x).add_prefix("x").assign(y=y))
    actual = inspect(df, "y", OutputWriter(spark, "inspection"))
    fitted = brute.add_intercept(x) @ brute.fit_linear_regression(x, y)
    abs_devs = [np.abs(values - np.median(values)) for values in (fitted, y - fitted)]
    levene = (
        899
        * (abs_devs[0].mean() - abs_devs[1].mean()) ** 2
        / (abs_devs[0].var() + abs_devs[1].var())
    )
    spearman = pd.Series(fitted).rank().corr(pd.Series(y).rank())
    assert len(actual.selected) == 20
    assert actual.vote[:3] == pytest.approx(
        (shapiro_wilk(y - fitted)[1], spearman, levene)
    )


def test_reloaded_preprocessor_ordinal_encodes_high_cardinality_column(
    spark, frame, tmp_path
):
    train_df = spark.range(5000).selectExpr("nullif(string(id), '7') AS level")
    config = replace(TREE_MODEL_CONFIG, overrides={"level": CODE})
    fit_preprocessor(train_df, ["level"], config, folder=str(tmp_path)).save(
        f"{tmp_path}/stage"
    )
    test_df = train_df.union(frame("level STRING", [("unseen",)]))
    encoded_df = (
        Preprocessor.load(f"{tmp_path}/stage")
        .as_table(test_df)
        .select("level", "level_code")
    )
    levels = sorted({*map(str, range(5000)), "missing_category"} - {"7"})
    assert dict(encoded_df.collect()) == {
        level: code for code, level in enumerate([*levels, "unseen"])
    }


def test_preprocessor_without_column_list_parses_currency_and_percentages(spark):
    df = spark.range(300).selectExpr(
        "concat(id % 70, '.5%') AS rate", "concat('$', id % 90 + 1, ',000') AS income"
    )
    preprocessor = fit_preprocessor(df)
    assert (
        preprocessor.feature_names
        == preprocessor.names_of("number")
        == ["rate", "income"]
    )
