"""Tests for Monte Carlo estimation of pi."""

import math

from nightrate.operators.monte_carlo import estimate_pi, random_points


def test_seeded_pi_estimate_is_deterministic_and_accurate(spark):
    result, same_seed_result, other_seed_result = (
        estimate_pi(random_points(spark, 2_000_000, 6, seed)).first()
        for seed in (1, 1, 2)
    )
    assert result == same_seed_result != other_seed_result
    assert result.n_points == 2_000_000
    assert abs(result.pi_estimate - math.pi) < 5 * result.std_error
