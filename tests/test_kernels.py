"""Property tests for the NumPy kernels, using generated input."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from ludorec.functions import ridge
from ludorec.functions.selection import top_k_per_row, weighted_quantiles
from tests.brute_force import assert_close, solve_implicit_side, solve_side

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
tied_scores = st.sampled_from([-np.inf, -1.0, 0.0, 0.5, 2.0])


@hypothesis_settings
@given(
    arrays(float, array_shapes(min_dims=2, max_dims=2), elements=tied_scores),
    st.integers(1, 9),
)
def test_top_k_per_row_matches_full_sort(scores, k):
    expected = [
        (row, rank, column)
        for row, values in enumerate(scores)
        for rank, column in enumerate(
            sorted(range(len(values)), key=lambda c: -values[c])[:k], 1
        )
        if values[column] > -np.inf
    ]
    assert list(zip(*top_k_per_row(scores, k))) == expected


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-5, 5), st.integers(1, 40)), min_size=1))
def test_weighted_quantiles_match_quantiles_of_repeated_values(weighted_values):
    values, weights = np.array(weighted_values).T
    quantiles = weighted_quantiles(values, weights, 8)
    probs = (np.arange(len(quantiles)) + 0.5) / len(quantiles)
    assert list(quantiles) == list(
        np.quantile(values.repeat(weights), probs, method="inverted_cdf")
    )


@hypothesis_settings
@given(
    st.lists(st.integers(1, 45), min_size=1, max_size=6),
    st.integers(1, 24),
    st.integers(0, 99),
)
def test_primal_dual_and_partial_sum_solutions_match(group_sizes, rank, seed):
    rng = np.random.default_rng(seed)
    target_ids = rng.permutation(np.repeat(np.arange(len(group_sizes)), group_sizes))
    fixed_ids = rng.integers(0, 300, len(target_ids))
    values = rng.integers(-2, 5, len(target_ids)) / 2
    fixed_factors = rng.normal(size=(300, rank))
    penalty = ridge.Penalty(0.05)
    expected = solve_side(
        zip(target_ids, fixed_ids, values), dict(enumerate(fixed_factors)), 0.05
    )

    def build_weighted_problems(weight):
        return ridge.build_problems(
            target_ids, fixed_ids, weight, weight * values, weight * values**2
        )

    direct_solution = ridge.solve_problems(
        build_weighted_problems(np.ones(len(target_ids))), fixed_factors, penalty
    )
    assert_close(dict(enumerate(direct_solution)), expected)

    split_mask = rng.integers(0, 2, len(target_ids))
    sums = np.zeros((len(group_sizes), ridge.sums_width(rank)))
    for mask in (split_mask, 1 - split_mask):
        ridge.accumulate_sums(
            build_weighted_problems(mask),
            fixed_factors,
            sums,
            np.arange(len(group_sizes)),
        )
    assert_close(dict(enumerate(ridge.solve_sums(sums, penalty).vectors)), expected)


@pytest.fixture
def solved_singly(monkeypatch):
    """Record how many systems each call passes to LAPACK, which solves them one at a time."""
    batch_sizes, solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg, "solve", lambda a, b: batch_sizes.append(len(a)) or solve(a, b)
    )
    return batch_sizes


def assert_batch_solve_matches_reference(rank, n_fixed, lapack_batch_sizes):
    rng = np.random.default_rng(rank)
    target_ids = np.repeat(np.arange(1200), rng.integers(1, 13, 1200))
    fixed_ids = rng.integers(0, n_fixed, len(target_ids))
    weight = rng.integers(1, 4, len(target_ids))
    values = rng.integers(-2, 5, len(target_ids)) / 2
    fixed_factors = rng.normal(size=(n_fixed, rank))
    problems = ridge.build_problems(
        target_ids, fixed_ids, weight, weight * values, weight * values**2
    )
    actual = ridge.solve_problems(problems, fixed_factors, ridge.Penalty(0.05))
    assert sum(lapack_batch_sizes) < 120
    ratings = zip(
        *(column.repeat(weight) for column in (target_ids, fixed_ids, values))
    )
    assert_close(
        dict(enumerate(actual)),
        solve_side(ratings, dict(enumerate(fixed_factors)), 0.05),
    )


@pytest.mark.parametrize("n_fixed", [200, 900])
def test_high_rank_problems_with_few_ratings_are_batched(n_fixed, solved_singly):
    assert_batch_solve_matches_reference(62, n_fixed, solved_singly)


def test_spanning_basis_preserves_near_zero_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(50, 2)) @ rng.normal(size=(2, 12))
    vectors[:2] = [[0.0], [1e-200]] * rng.normal(size=(2, 12))
    basis = ridge.spanning_basis(vectors)
    assert basis.shape == (12, 3)
    np.testing.assert_allclose(vectors @ basis @ basis.T, vectors, rtol=1e-9)
    assert np.array_equal(ridge.spanning_basis(rng.normal(size=(50, 12))), np.eye(12))


@pytest.mark.parametrize("n_fixed", [200, 900])
@pytest.mark.parametrize("rank", [1, 2, 4, 6, 10])
def test_low_rank_problems_are_batched(rank, n_fixed, solved_singly):
    assert_batch_solve_matches_reference(rank, n_fixed, solved_singly)


def test_implicit_problems_are_batched(solved_singly):
    rng = np.random.default_rng(0)
    preferences = rng.random((400, 30)) < 0.1
    fixed_factors = rng.normal(size=(30, 10))
    target_ids, fixed_ids = np.indices(preferences.shape).reshape(2, -1)
    weight = preferences.ravel().astype(float)
    problems = ridge.build_problems(target_ids, fixed_ids, weight, weight, weight)
    actual = ridge.solve_problems(
        problems,
        fixed_factors,
        ridge.Penalty(0.01, 0.7, fixed_factors.T @ fixed_factors),
    )
    assert sum(solved_singly) < 40
    ratings = list(zip(target_ids, fixed_ids, weight))
    expected = solve_implicit_side(ratings, dict(enumerate(fixed_factors)), 0.01, 0.7)
    assert_close(dict(enumerate(actual)), expected)


@pytest.mark.parametrize("alpha", [0.0, 0.01, 50.0])
@pytest.mark.parametrize("n_fixed", [5, 600])
def test_implicit_system_size_is_bounded_by_observed_pairs(n_fixed, alpha, monkeypatch):
    sizes, solve = set(), ridge._solve_systems
    monkeypatch.setattr(
        ridge, "_solve_systems", lambda a, b: sizes.add(a.shape[1]) or solve(a, b)
    )
    rng = np.random.default_rng(0)
    preferences = rng.permuted(np.arange(n_fixed) < np.arange(200)[:, None] % 4, axis=1)
    target_ids, fixed_ids = np.indices(preferences.shape).reshape(2, -1)
    weight = preferences.ravel().astype(float)
    fixed_factors = rng.normal(size=(n_fixed, 10))
    problems = ridge.build_problems(target_ids, fixed_ids, weight, weight, weight)
    actual = ridge.solve_problems(
        problems,
        fixed_factors,
        ridge.Penalty(0.01, alpha, fixed_factors.T @ fixed_factors),
    )
    assert sizes == {1, 2, 3}
    ratings = list(zip(target_ids, fixed_ids, weight))
    expected = solve_implicit_side(ratings, dict(enumerate(fixed_factors)), 0.01, alpha)
    assert_close(dict(enumerate(actual)), expected)
