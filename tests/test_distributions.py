import math
from statistics import NormalDist

import numpy as np
import pytest

from tablewright.functions import distributions
from tests.brute_force import f_test_p_value


def test_shapiro_wilk_matches_example_from_original_paper():
    weights = np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236.0])
    assert distributions.shapiro_wilk(weights) == pytest.approx(
        (0.7888, 0.0067), abs=1e-4
    )


@pytest.mark.parametrize("n", [3, 5, 10, 50, 1000])
def test_shapiro_wilk_p_value_is_uniform_for_normal_samples(n):
    samples = np.random.default_rng(n).normal(size=(1500, n))
    p_values = [distributions.shapiro_wilk(sample)[1] for sample in samples]
    assert np.quantile(p_values, [0.05, 0.5, 0.9]) == pytest.approx(
        [0.05, 0.5, 0.9], abs=0.04
    )


def test_shapiro_wilk_is_undefined_for_constant_input_or_two_observations():
    assert distributions.shapiro_wilk(np.ones(9)) == (None, None)
    assert distributions.shapiro_wilk(np.arange(2.0)) == (None, None)


@pytest.mark.parametrize("degrees", [1, 2, 10, 5000])
@pytest.mark.parametrize("statistic", [0.0, 0.5, 4.0, 30.0])
def test_f_tail_matches_reference(statistic, degrees):
    assert distributions.f_1_tail(statistic, degrees) == pytest.approx(
        f_test_p_value(statistic, degrees)
    )


def test_f_tail_converges_to_chi_squared_for_large_degrees_of_freedom():
    assert distributions.f_1_tail(3.8414588207, 1e12) == pytest.approx(0.05)
    assert distributions.chi_squared_1_tail(3.8414588207) == pytest.approx(0.05)


def test_log_normal_cdf_is_finite_in_extreme_tail():
    z = np.array([0.0, -29.0, -35.0])
    expected = [math.log(math.erfc(-x / math.sqrt(2)) / 2) for x in z]
    assert distributions.log_normal_cdf(z) == pytest.approx(expected, rel=1e-12)
    assert distributions.log_normal_cdf(np.array([-1000.0])) == pytest.approx(
        -500_007.8267
    )


def test_anderson_darling_p_value_at_tabulated_critical_values():
    p_values = [
        distributions.anderson_darling_p_value(a, 10**9) for a in (0.631, 0.752, 1.035)
    ]
    assert p_values == pytest.approx([0.10, 0.05, 0.01], rel=0.02)


def test_vectorized_normal_functions_match_scalar_versions():
    z = np.linspace(-37, 8, 2001)
    expected = [math.log(math.erfc(-x / math.sqrt(2)) / 2) for x in z]
    assert distributions.log_normal_cdf(z) == pytest.approx(
        expected, rel=1e-12, abs=1e-13
    )
    probs = np.r_[np.logspace(-30, -1, 300), np.linspace(0.001, 0.999, 999)]
    expected = list(map(NormalDist().inv_cdf, probs))
    assert distributions.normal_quantiles(probs) == pytest.approx(
        expected, rel=1e-14, abs=1e-15
    )
