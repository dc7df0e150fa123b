"""ALS training loop that fits multiple models together."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import astuple
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    lit,
    raise_error,
    sequence,
    size,
    sqrt,
    transform,
    when,
)

from ludorec.functions.draws import hash_uniform
from ludorec.operators.als.block_solver import GAMES_SCHEMA, PLAYERS_SCHEMA, BlockSolver
from ludorec.operators.als.blocks import pack_blocks
from ludorec.operators.als.join_solver import JoinSolver
from ludorec.operators.als.params import AlsParams
from ludorec.operators.als.sets import RatingsByPlayer, TrainingSets
from ludorec.operators.joins import union_all
from ludorec.operators.scoring import FactorModels
from ludorec.runtime.scratch import checkpoint
from ludorec.runtime.small_tables import create_local_relation
from ludorec.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

TRIALS_SCHEMA = (
    f"{SCHEMAS['model_trials']}, implicit BOOLEAN, seed BIGINT, n_train BIGINT"
)


class Progress(NamedTuple):
    """A model's training metrics after an iteration (1-based)."""

    trial_id: int
    iteration: int
    objective: float
    train_mse: float


class Training(NamedTuple):
    """Fitted models and their training history.

    The trials table includes ``n_train``, the training set size. Both factor tables include
    ``n_ratings`` (positive pairs for implicit feedback), and players also have ``squared_error``.
    """

    models: FactorModels
    trace: list[Progress]


def fit(
    ratings: DataFrame,
    trials: Mapping[int, AlsParams],
    subsets: Mapping[int, Column] | None = None,
    start: DataFrame | None = None,
    min_gain: float | None = None,
    by_player: RatingsByPlayer | None = None,
    with_players: bool = True,
    vectors_for: DataFrame | None = None,
) -> Training:
    """Fit one model per ``trial_id`` to non-null ``pub_id``, ``game_id`` and finite ``rating``.

    Each iteration solves the player factors and then the game factors. The returned player factors
    are solved once more against the final game factors.

    Args:
        subsets: filter condition selecting each trial's training set. Defaults to all ratings.
        start: initial game vectors, zero where missing. Defaults to seeded random vectors.
        min_gain: stop a trial early once its objective decreases by no more than this fraction.
        by_player: the same ratings, if already partitioned for reuse across training runs.
        with_players: whether to solve and return player factors. Not needed for the trace alone.
        vectors_for: a small DataFrame of distinct ``pub_id`` whose vectors to keep. All players are
            solved and report their error, but ``features`` is null for the rest.
    """
    spark = ratings.sparkSession
    if not trials:
        schemas = TRIALS_SCHEMA, PLAYERS_SCHEMA, GAMES_SCHEMA
        return Training(
            FactorModels(*(create_local_relation(spark, [], ddl) for ddl in schemas)),
            [],
        )

    sets = TrainingSets(ratings, trials, subsets or {}, by_player)
    trials_df = create_local_relation(
        spark,
        [
            (trial_id, *astuple(trials[trial_id]), sets.n_ratings[set_id], set_id)
            for trial_id, set_id in sets.of_trial.items()
        ],
        f"{TRIALS_SCHEMA}, set_id INT",
    )
    games = _initialize_game_factors(sets.catalogues.join(trials_df, "set_id"), start)
    trace, players, solved_games = [], [], []
    with closing(_plan_solvers(sets, trials, games)) as solvers:
        for solver, wave in solvers:
            trace += _run_iterations(solver, wave, min_gain)
            solved_games.append(solver.games())
            if with_players:
                players.append(
                    checkpoint(
                        _mask_unrequested_vectors(solver.players(wave), vectors_for)
                    )
                )
    players = union_all(players or [create_local_relation(spark, [], PLAYERS_SCHEMA)])
    return Training(
        FactorModels(trials_df.drop("set_id"), players, union_all(solved_games)), trace
    )


def _mask_unrequested_vectors(
    players: DataFrame, requested_ids: DataFrame | None
) -> DataFrame:
    if requested_ids is None:
        return players
    flagged_df = players.join(
        broadcast(requested_ids.withColumn("wanted", lit(True))), "pub_id", "left"
    )
    features = when(col("wanted"), col("features"))
    return flagged_df.withColumn("features", features).select(players.columns)


def _plan_solvers(
    sets: TrainingSets, trials: Mapping[int, AlsParams], games: DataFrame
) -> Iterator[tuple[BlockSolver | JoinSolver, Mapping[int, AlsParams]]]:
    """Batch trials into waves that fit the block solver, and yield each solver with its trials.

    All waves share the same blocks. Only trials that are too large on their own fall back to the
    join solver.
    """
    waves, oversized_trials = [], {}
    for trial_id, params in trials.items():
        if not BlockSolver.can_hold(sets, {trial_id: params}):
            oversized_trials[trial_id] = params
        elif waves and BlockSolver.can_hold(sets, {**waves[-1], trial_id: params}):
            waves[-1][trial_id] = params
        else:
            waves.append({trial_id: params})
    if waves:
        used_set_ids = {sets.of_trial[trial_id] for wave in waves for trial_id in wave}
        blocks = checkpoint(pack_blocks(sets, used_set_ids)).persist()
        try:
            for wave in waves:
                yield BlockSolver(
                    sets, blocks, games.filter(col("trial_id").isin(*wave))
                ), wave
        finally:
            blocks.unpersist()
    if oversized_trials:
        trial_games = games.filter(col("trial_id").isin(*oversized_trials))
        with closing(JoinSolver(sets, oversized_trials, trial_games)) as solver:
            yield solver, oversized_trials


def _initialize_game_factors(games: DataFrame, start: DataFrame | None) -> DataFrame:
    join_keys = ["trial_id", "game_id"]
    if start is None:
        # Use non-negative vectors of roughly unit norm to match the sign and scale of the ratings.
        features = transform(
            sequence(lit(1), "rank"),
            lambda dim: hash_uniform(col("seed"), "game_id", dim)
            * sqrt(3 / col("rank")),
        )
    else:
        games = games.join(start.select(*join_keys, "features"), join_keys, "left")
        zeros = array_repeat(lit(0.0), "rank")
        initial_vector = coalesce(col("features").cast("array<double>"), zeros)
        length_error = raise_error(
            "a starting vector's length differs from its trial's rank"
        )
        features = when(size(initial_vector) == col("rank"), initial_vector).otherwise(
            length_error
        )
    return games.select(*join_keys, features.alias("features"))


def _run_iterations(
    solver: BlockSolver | JoinSolver,
    params: Mapping[int, AlsParams],
    min_gain: float | None,
) -> list[Progress]:
    trace = []
    previous_objectives = {}
    active_trials = params
    iteration = 0
    while active_trials:
        losses = solver.iterate(active_trials)
        active_trials = {}
        iteration = iteration + 1
        for trial_id, loss in losses.items():
            if not loss.n_ratings:
                continue
            train_mse = loss.squared_error / loss.n_ratings
            trace.append(Progress(trial_id, iteration, loss.objective, train_mse))
            log.debug("%s", trace[-1])
            converged = (
                min_gain is not None
                and trial_id in previous_objectives
                and loss.objective >= (1 - min_gain) * previous_objectives[trial_id]
            )
            previous_objectives[trial_id] = loss.objective
            if iteration < params[trial_id].max_iter and not converged:
                active_trials[trial_id] = params[trial_id]
    return trace
