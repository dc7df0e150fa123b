"""Brute-force reference implementations of the models, using one equation per rating."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame

from tests.support import run_sql_definition, run_sql

Rating = tuple[int, int, float]
Vectors = dict[int, np.ndarray]


def load_ratings(view: str, data_dir: str) -> list[Rating]:
    table = run_sql_definition(view, data_dir).select(["pub_id", "game_id", "rating"])
    return list(zip(*table.to_pydict().values()))


def load_trials(data_dir: str) -> list[dict]:
    return run_sql("SELECT * FROM model_trials", data_dir).to_pylist()


def load_vectors(table: str, data_dir: str) -> dict[int, Vectors]:
    vectors = defaultdict(dict)
    for row in run_sql(f"SELECT * FROM {table}", data_dir).to_pylist():
        trial_id, entity_id, features = row.values()
        vectors[trial_id][entity_id] = np.array(features)
    return vectors


def transpose_ratings(ratings: Iterable[Rating]) -> list[Rating]:
    return [(game, player, rating) for player, game, rating in ratings]


def solve_side(
    ratings: Iterable[Rating], fixed_factors: Vectors, reg_param: float
) -> Vectors:
    """Solve a ridge regression per first id, skipping ratings whose second id has no vector."""
    equations = defaultdict(list)
    for entity_id, fixed_id, rating in ratings:
        if fixed_id in fixed_factors:
            equations[entity_id].append((fixed_factors[fixed_id], rating))
            ridge = np.sqrt(reg_param) * np.eye(len(fixed_factors[fixed_id]))
            equations[entity_id] += [(row, 0.0) for row in ridge]
    return {
        entity_id: np.linalg.lstsq(*map(np.array, zip(*rows)))[0]
        for entity_id, rows in equations.items()
    }


def solve_implicit_side(
    ratings: list[Rating], fixed_factors: Vectors, reg_param: float, alpha: float
) -> Vectors:
    """Solve the implicit ALS update per first id over all fixed vectors, rated or not."""
    positive_pairs = {
        (entity_id, fixed_id) for entity_id, fixed_id, rating in ratings if rating > 0
    }
    matrix = np.array(list(fixed_factors.values()))
    solutions = {}
    for entity_id in {entity_id for entity_id, _, _ in ratings}:
        preference = np.array(
            [(entity_id, fixed_id) in positive_pairs for fixed_id in fixed_factors],
            dtype=float,
        )
        sqrt_confidence = np.sqrt(1 + alpha * preference)
        ridge = np.sqrt(reg_param * preference.sum()) * np.eye(matrix.shape[1])
        target = np.concatenate([sqrt_confidence * preference, np.zeros(len(ridge))])
        solutions[entity_id] = np.linalg.lstsq(
            np.vstack([sqrt_confidence[:, None] * matrix, ridge]), target
        )[0]
    return solutions


def retrain(ratings: list[Rating], initial_factors: Vectors, trial: Mapping):
    """Yield the game vectors, objective and mean squared error after every iteration."""
    games = {
        game: initial_factors.get(game, np.zeros(trial["rank"]))
        for _, game, _ in ratings
    }
    while True:
        players = solve_side(ratings, games, trial["reg_param"])
        games = solve_side(transpose_ratings(ratings), players, trial["reg_param"])
        error = sum((rating - players[p] @ games[g]) ** 2 for p, g, rating in ratings)
        norms = sum(
            players[p] @ players[p] + games[g] @ games[g] for p, g, _ in ratings
        )
        yield games, error + trial["reg_param"] * norms, error / len(ratings)


def vectors_from_long_form(long_df: DataFrame) -> dict[int, Vectors]:
    """Collect a DataFrame with one row per element into vectors keyed by trial and id."""
    vectors = defaultdict(lambda: defaultdict(list))
    for trial_id, entity_id, dim, _, weight in sorted(long_df.collect()):
        assert dim == len(vectors[trial_id][entity_id])
        vectors[trial_id][entity_id].append(weight)
    return vectors


def assert_close(actual: Mapping, expected: Mapping, tolerance: float = 1e-9) -> None:
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        np.testing.assert_allclose(
            actual[key], vector, rtol=0, atol=tolerance, err_msg=str(key)
        )


def auc(ratings, predictions) -> float:
    ratings = np.asarray(ratings)
    predictions = np.asarray(predictions)
    score_diffs = predictions[ratings > 0, None] - predictions[ratings == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)
