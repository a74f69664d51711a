import math
from statistics import NormalDist
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from tablewright.functions.distributions import anderson_darling_p_value, shapiro_wilk
from tablewright.queries import regression
from tests import brute_force as brute
from tests.brute_force import PROPERTY_FEATURES
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def baselines(table):
    """Fit a reference OLS model for each target, with rows sorted by sale time."""
    appraisals = table("appraisals").sort_values(["sold_at", "appraisal_id"])
    fits = []
    for target in ("sale_price", "monthly_rent"):
        rows, x, y = brute.labelled(appraisals, target, PROPERTY_FEATURES)
        coefs = brute.fit_linear_regression(x, y)
        fitted = brute.add_intercept(x) @ coefs
        fields = {
            "rows": rows,
            "y": y,
            "terms": coefs,
            "fitted": fitted,
            "residuals": y - fitted,
        }
        fits.append(SimpleNamespace(target=target, n=len(y), **fields))
    return fits


def compute_explained_variance_and_f(fit):
    r_squared = np.corrcoef(fit.residuals**2, fit.fitted)[0, 1] ** 2
    return r_squared, (fit.n - 2) * r_squared / (1 - r_squared)


def test_ols_coefficients_and_fit_metrics(spark, data_dir, baselines):
    expected = [
        (
            fit.target,
            *term,
            fit.n,
            brute.r_squared(fit.y, fit.fitted),
            fit.residuals.std(),
        )
        for fit in baselines
        for term in zip(["intercept", *PROPERTY_FEATURES], fit.terms)
    ]
    assert_same_rows(regression.ols_baseline(spark, data_dir), expected)


def test_residuals_and_leverage(spark, data_dir, baselines):
    fit = baselines[0]
    leverage = (np.linalg.qr(brute.add_intercept(fit.fitted)).Q ** 2).sum(axis=1)
    expected = zip(fit.rows.appraisal_id, fit.fitted, fit.residuals.round(3), leverage)
    actual = regression.residuals_and_leverage(spark, data_dir).collect()
    assert_same_rows(
        [(*row[:2], round(row.residual, 3), row.leverage) for row in actual], expected
    )


def test_residual_histogram(spark, data_dir, baselines):
    expected = []
    for fit in baselines:
        counts, edges = np.histogram(fit.residuals, 30)
        expected += [
            (fit.target, k, edges[k], edges[k + 1], counts[k]) for k in range(30)
        ]
    assert_same_rows(regression.residual_histogram(spark, data_dir), expected)


def test_residual_qq_points(spark, data_dir, baselines, many_partitions):
    expected = []
    for fit in baselines:
        residual_std = fit.residuals.std()
        for rank, residual in enumerate(np.sort(fit.residuals), 1):
            quantile = NormalDist().inv_cdf(rank / (fit.n + 1))
            expected.append(
                (fit.target, rank, residual, quantile, quantile * residual_std)
            )
    assert_same_rows(
        regression.residual_qq_points(spark, data_dir), expected, absolute=1e-7
    )


def test_anderson_darling(spark, data_dir, baselines, many_partitions):
    expected = []
    for fit in baselines:
        z = np.sort(fit.residuals - fit.residuals.mean()) / fit.residuals.std(ddof=1)
        log_cdf, log_sf = (
            np.log([math.erfc(v / 2**0.5) / 2 for v in tail]) for tail in (-z, z[::-1])
        )
        statistic = -fit.n - ((2 * np.arange(fit.n) + 1) * (log_cdf + log_sf)).mean()
        expected.append(
            (fit.target, fit.n, statistic, anderson_darling_p_value(statistic, fit.n))
        )
    assert_same_rows(regression.residual_anderson_darling(spark, data_dir), expected)


def test_breusch_pagan(spark, data_dir, baselines):
    expected = []
    for fit in baselines:
        r_squared, f = compute_explained_variance_and_f(fit)
        lm = fit.n * r_squared
        p = brute.f_test_p_value(f, fit.n - 2)
        expected.append(
            (fit.target, fit.n, lm, 2 * NormalDist().cdf(-(lm**0.5)), f, p, p < 0.05)
        )
    assert_same_rows(
        regression.breusch_pagan_test(spark, data_dir), expected, relative=1e-6
    )


def test_durbin_watson(spark, data_dir, baselines, many_partitions):
    statistics = [brute.durbin_watson(fit.residuals) for fit in baselines]
    expected = [
        (f.target, f.n, d, not 1.5 <= d <= 2.5) for f, d in zip(baselines, statistics)
    ]
    assert_same_rows(regression.durbin_watson_test(spark, data_dir), expected)


def test_recommendation(run, baselines):
    recommendations = run(regression.regression_recommendation).set_index("target")
    for fit in baselines:
        row = recommendations.loc[fit.target]
        assert fit.n > 5000 or row.shapiro_p == pytest.approx(
            shapiro_wilk(fit.residuals)[1]
        )
        assert row.variance_p == pytest.approx(
            brute.f_test_p_value(compute_explained_variance_and_f(fit)[1], fit.n - 2)
        )
        assert row.durbin_watson == pytest.approx(brute.durbin_watson(fit.residuals))
        is_independent = 1.5 <= row.durbin_watson <= 2.5
        meets_assumptions = (
            is_independent and min(row.shapiro_p, row.variance_p) >= 0.05
        )
        assert row.recommendation == (
            "parametric" if meets_assumptions else "non-parametric"
        )


def test_linearity_vote(run, baselines, many_partitions):
    votes = run(regression.linearity_vote).set_index("target")
    for fit in baselines:
        row = votes.loc[fit.target]
        rho = pd.Series(fit.fitted).rank().corr(pd.Series(fit.y).rank())
        abs_deviations = np.abs(
            [group - np.median(group) for group in (fit.fitted, fit.residuals)]
        )
        ss_between = (
            fit.n * ((abs_deviations.mean(axis=1) - abs_deviations.mean()) ** 2).sum()
        )
        levene = (
            (2 * fit.n - 2) * ss_between / (fit.n * abs_deviations.var(axis=1).sum())
        )
        expected = (abs(rho), levene, brute.f_test_p_value(levene, 2 * fit.n - 2))
        assert (row.spearman, row.levene_statistic, row.levene_p) == pytest.approx(
            expected
        )
        assert row.votes == sum([row.shapiro_p > 0.05, rho > 0.8, row.levene_p > 0.05])
        assert row.recommendation == ("linear" if row.votes >= 2 else "non-linear")
