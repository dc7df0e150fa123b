"""NumPy kernels for top-k selection and quantiles over a block of scores."""

import numpy as np


def top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, 1-based rank and column index of each row's top ``k`` scores.

    Ties are broken by the lower column index. Scores of ``-inf`` are never selected.
    """
    n_rows, n_columns = scores.shape
    k = min(k, n_columns)
    cutoff = np.partition(scores, n_columns - k, axis=1)[:, n_columns - k, None]
    selected = scores >= cutoff
    tie_rows = np.flatnonzero(np.count_nonzero(selected, axis=1) > k)
    above = scores[tie_rows] > cutoff[tie_rows]
    tied = scores[tie_rows] == cutoff[tie_rows]
    n_remaining = k - np.count_nonzero(above, axis=1, keepdims=True)
    selected[tie_rows] = above | (tied & (np.cumsum(tied, axis=1) <= n_remaining))

    columns = (np.flatnonzero(selected) % n_columns).reshape(n_rows, k)
    order = np.argsort(
        -np.take_along_axis(scores, columns, axis=1), axis=1, kind="stable"
    )
    columns = np.take_along_axis(columns, order, axis=1)
    rows, ranks = np.nonzero(np.take_along_axis(scores, columns, axis=1) > -np.inf)
    return rows, ranks.astype(np.int32) + 1, columns[rows, ranks]


def quantile_ranks(n_values: int, n_points: int) -> np.ndarray:
    """Return the 0-based midpoint ranks of up to ``n_points`` equal-frequency buckets."""
    n_points = min(n_points, n_values)
    return (np.arange(n_points) + 0.5) * (n_values / n_points)


def weighted_quantiles(
    values: np.ndarray, weights: np.ndarray, n_points: int
) -> np.ndarray:
    """Return evenly spaced quantiles of ``values``, treating ``weights`` as frequencies."""
    order = np.argsort(values)
    cum_weights = np.cumsum(weights[order])
    return values[order][
        np.searchsorted(cum_weights, quantile_ranks(round(cum_weights[-1]), n_points))
    ]
