"""ALS solver that iterates without shuffling ratings, for catalogues small enough to broadcast.

Player-game pairs are partitioned by player once and packed into blocks. In each iteration, a task
solves for its players' factors using the broadcast game factors and emits only per-game partial
sums. This avoids skew: even a game with a third of all ratings is spread across all tasks, and a
player has at most one pair per game. Unless the sums are tiny, a second stage aggregates them and
solves for the game factors, so the driver collects only the updated factors.
"""

import math
from collections.abc import Iterator, Mapping
from functools import cache, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ludorec.functions import ridge
from ludorec.functions.batches import Batches, group_by_trial, to_list_array, to_matrix
from ludorec.operators.als.blocks import Block, Pairs, unpack_blocks
from ludorec.operators.als.params import AlsParams, Loss
from ludorec.operators.als.sets import TrainingSets
from ludorec.operators.joins import union_all
from ludorec.runtime import settings
from ludorec.runtime.shipping import lent, map_batches, settle_worker
from ludorec.runtime.small_tables import create_local_relation

GAMES_SCHEMA = (
    "trial_id BIGINT, game_id BIGINT, n_ratings BIGINT, features ARRAY<DOUBLE>"
)
PLAYERS_SCHEMA = "trial_id BIGINT, pub_id BIGINT, n_ratings BIGINT, features ARRAY<DOUBLE>, squared_error DOUBLE"
# Sums are serialised per range of consecutive catalogue slots, as bytes the JVM need not parse.
PARTIAL_SUMS_SCHEMA = (
    "trial_id BIGINT, first_slot BIGINT, origin BIGINT, sums BINARY, background BINARY"
)
SOLVED_SCHEMA = "trial_id BIGINT, first_slot BIGINT, games BINARY"
SLOT_RANGE_KEY = ["trial_id", "first_slot"]
SLOT_RANGE_BYTES = 1 << 18
# If an iteration's partial sums fit in this size, solve the games on the driver to save a stage.
DIRECT_BYTES = 2 << 20
# Emitting this many bytes of sums costs more than an extra task group reading one block per task.
BYTES_PER_TEAM = 8 << 20
# Above this size, most games have so few pairs per block that their sums are larger than the pairs.
MAX_GAMES = 4096


class GameFactors(NamedTuple):
    """Per-trial state sent to tasks: training set id, sorted game ids, factors and penalty."""

    set_id: int
    game_ids: np.ndarray
    vectors: np.ndarray
    penalty: ridge.Penalty


class SolvedBlock(NamedTuple):
    """A block's player factors for one trial, and the catalogue indices (slots) of its games."""

    trial_id: int
    block: Block
    pairs: Pairs
    slots: np.ndarray
    players: np.ndarray


class BlockSolver:
    """Runs ALS iterations over training blocks, keeping each trial's game factors on the driver."""

    @staticmethod
    def can_hold(sets: TrainingSets, trials: Mapping[int, AlsParams]) -> bool:
        """Return whether all game factors can be broadcast and their sums fit in a single task."""
        shapes = [
            (sets.n_games[sets.of_trial[id_]], params.rank)
            for id_, params in trials.items()
        ]
        if any(n_games > MAX_GAMES for n_games, _ in shapes):
            return False
        vector_bytes = sum(8 * n_games * (rank + 1) for n_games, rank in shapes)
        sums_bytes = sum(
            8 * n_games * ridge.sums_width(rank) for n_games, rank in shapes
        )
        fits_broadcast = vector_bytes <= settings.max_broadcast_bytes(sets.spark)
        return fits_broadcast and sums_bytes <= settings.max_collect_bytes(sets.spark)

    def __init__(self, sets: TrainingSets, blocks: DataFrame, games: DataFrame):
        self._spark = sets.spark
        self._set_of = sets.of_trial
        self._blocks = blocks
        self._n_tasks = max(blocks.rdd.getNumPartitions(), 1)
        self._chunks_per_task = (
            sets.n_rows // (settings.chunk_rows(sets.spark) * self._n_tasks) + 1
        )
        self._schemas = [
            StructType.fromDDL(ddl) for ddl in (PARTIAL_SUMS_SCHEMA, SOLVED_SCHEMA)
        ]
        self._ids = {}
        self._vectors = {}
        self._counts = {}
        for trial_id, trial_games in group_by_trial(games.toArrow(), "game_id"):
            self._ids[trial_id] = trial_games["game_id"].to_numpy()
            self._vectors[trial_id] = to_matrix(trial_games["features"])

    def iterate(self, trials: Mapping[int, AlsParams]) -> dict[int, Loss]:
        """Update the player and then the game factors in one pass, and return each trial's loss."""
        game_factors = self._game_sides(trials)
        if not game_factors:
            return {}
        bases = {
            trial_id: _compute_basis(factors)
            for trial_id, factors in game_factors.items()
        }
        for trial_id, factors in game_factors.items():
            game_factors[trial_id] = factors._replace(
                vectors=factors.vectors @ bases[trial_id]
            )
        sums_bytes = {
            id_: 8 * math.prod(_sums_shape(factors))
            for id_, factors in game_factors.items()
        }
        task_groups, (sums_schema, solved_schema) = (
            self._teams(sums_bytes, trials),
            self._schemas,
        )
        output_bytes = sum(
            n_tasks * sums_bytes[id_] for ids, n_tasks in task_groups for id_ in ids
        )
        vector_bytes = sum(factors.vectors.nbytes for factors in game_factors.values())
        ranks = {trial_id: basis.shape[1] for trial_id, basis in bases.items()}
        solve_fn = partial(_solve_games, trials=dict(trials), ranks=ranks)
        sort_keys = [*SLOT_RANGE_KEY, "origin"]
        with lent(self._spark, game_factors, vector_bytes) as broadcast_factors:
            partial_sums = union_all(
                map_batches(
                    (
                        self._blocks.coalesce(n_tasks)
                        if len(task_groups) > 1
                        else self._blocks
                    ),
                    partial(
                        _compute_partial_game_sums,
                        sides=broadcast_factors,
                        trial_ids=trial_ids,
                    ),
                    sums_schema,
                )
                for trial_ids, n_tasks in task_groups
            )
            if output_bytes > min(
                DIRECT_BYTES, settings.max_collect_bytes(self._spark)
            ):
                n_reducers = min(self._n_tasks, output_bytes // DIRECT_BYTES + 1)
                sorted_sums = partial_sums.repartition(
                    n_reducers, *SLOT_RANGE_KEY
                ).sortWithinPartitions(*sort_keys)
                solved = (
                    map_batches(sorted_sums, solve_fn, solved_schema)
                    .toArrow()
                    .to_batches()
                )
            else:
                sorted_sums = partial_sums.toArrow().sort_by(
                    [(name, "ascending") for name in sort_keys]
                )
                solved = list(solve_fn(sorted_sums.to_batches()))
        return {
            trial_id: self._take_games(trial_id, rows, bases[trial_id])
            for trial_id, rows in group_by_trial(
                pa.Table.from_batches(solved), "first_slot"
            )
        }

    def players(self, trials: Mapping[int, AlsParams]) -> DataFrame:
        """Compute all player factors from the current game factors."""
        broadcast_factors = self._spark.sparkContext.broadcast(self._game_sides(trials))
        return map_batches(
            self._blocks,
            partial(_emit_player_factors, sides=broadcast_factors),
            PLAYERS_SCHEMA,
        )

    def games(self) -> DataFrame:
        """Return the current game factors."""
        rows = (
            (trial_id, *game)
            for trial_id, ids in self._ids.items()
            for game in zip(ids, self._counts[trial_id], self._vectors[trial_id])
        )
        return create_local_relation(self._spark, rows, GAMES_SCHEMA)

    def _teams(
        self, sums_bytes: Mapping[int, int], trials: Mapping[int, AlsParams]
    ) -> list[tuple[list[int], int]]:
        """Assign trials to task groups and return each group's trial ids and task count.

        A task emits sums for each of its trials, so large sums favour fewer trials per task. But
        every group rereads all blocks, mostly from other executors, which soon outweighs the gain.
        """
        trial_ids = list(sums_bytes)
        total_bytes = self._n_tasks * sum(sums_bytes.values())
        n_groups = min(
            len(trial_ids),
            self._n_tasks,
            total_bytes // (BYTES_PER_TEAM * self._chunks_per_task),
        )
        if n_groups <= 1:
            return [(trial_ids, self._n_tasks)]
        groups = [trial_ids[offset::n_groups] for offset in range(n_groups)]
        costs = np.array(
            [sum(trials[trial_id].effort for trial_id in group) for group in groups]
        )
        n_tasks = np.rint(self._n_tasks * costs / costs.sum()).clip(min=1).astype(int)
        return list(zip(groups, n_tasks.tolist()))

    def _game_sides(self, trials: Mapping[int, AlsParams]) -> dict[int, GameFactors]:
        game_factors = {}
        for trial_id, vectors in self._vectors.items():
            if trial_id in trials:
                penalty = trials[trial_id].penalty(vectors.T @ vectors)
                set_id = self._set_of[trial_id]
                game_factors[trial_id] = GameFactors(
                    set_id, self._ids[trial_id], vectors, penalty
                )
        return game_factors

    def _take_games(self, trial_id: int, solved: pa.Table, basis: np.ndarray) -> Loss:
        values = np.frombuffer(b"".join(solved["games"].to_pylist()))
        games = values.reshape(len(self._ids[trial_id]), -1)
        counts, errors, objectives = games[:, :3].T
        self._vectors[trial_id] = games[:, 3:] @ basis.T
        self._counts[trial_id] = counts.astype(np.int64)
        return Loss(int(counts.sum()), float(errors.sum()), float(objectives.sum()))


def _compute_basis(factors: GameFactors) -> np.ndarray:
    """Return a basis for the span of the game factors, or the identity for implicit feedback."""
    if factors.penalty.background is None:
        return ridge.spanning_basis(factors.vectors)
    return np.eye(factors.vectors.shape[1])


def _sums_shape(factors: GameFactors) -> tuple[int, int]:
    """Return the shape of the sums: one row per game and a last row for the player Gram matrix."""
    n_games, rank = factors.vectors.shape
    return n_games + 1, ridge.sums_width(rank)


def _solve_players(
    blocks: Batches, sides: Mapping[int, GameFactors]
) -> Iterator[SolvedBlock]:
    """Yield each block's player factors for every trial whose training set uses the block."""
    for block in unpack_blocks(blocks):
        get_set_pairs = cache(block.of_set)
        for trial_id, factors in sides.items():
            if block.sets >> factors.set_id & 1:
                # Games found only in other sets have zero weight here, so they can map to any slot.
                slots = np.searchsorted(factors.game_ids[:-1], block.game_ids)
                pairs = get_set_pairs(factors.set_id)
                game_vectors = factors.vectors[slots]
                player_vectors = ridge.solve_problems(
                    pairs.by_player, game_vectors, factors.penalty
                )
                yield SolvedBlock(trial_id, block, pairs, slots, player_vectors)


def _compute_partial_game_sums(
    blocks: Batches, sides: Broadcast, trial_ids: list[int]
) -> Batches:
    """Compute one partition's per-game partial sums for the given trials."""
    settle_worker()
    totals = {}
    game_factors = {trial_id: sides.value[trial_id] for trial_id in trial_ids}
    for trial_id, _, pairs, slots, player_vectors in _solve_players(
        blocks, game_factors
    ):
        if trial_id not in totals:
            totals[trial_id] = np.zeros(_sums_shape(game_factors[trial_id]))
        # Zero-weight games add their zeros to the last row, as their slot may be another game's.
        row_indices = np.where(pairs.by_game.counts > 0, slots, -1)
        ridge.accumulate_sums(
            pairs.by_game, player_vectors, totals[trial_id], row_indices
        )
        if game_factors[trial_id].penalty.background is not None:
            totals[trial_id][-1] += ridge.gram_sums(player_vectors)
    partition_id = TaskContext.get().partitionId()
    columns = [*SLOT_RANGE_KEY, "origin", "sums", "background"]
    for trial_id, sums in totals.items():
        n_slots = SLOT_RANGE_BYTES // sums[0].nbytes + 1
        gram_bytes = (
            b""
            if game_factors[trial_id].penalty.background is None
            else sums[-1].tobytes()
        )
        for start in range(0, len(sums) - 1, n_slots):
            row = (
                trial_id,
                start,
                partition_id,
                sums[:-1][start : start + n_slots].tobytes(),
                gram_bytes,
            )
            yield pa.record_batch([[value] for value in row], columns)


def _solve_games(
    shares: Batches, trials: Mapping[int, AlsParams], ranks: Mapping[int, int]
) -> Batches:
    """Merge sorted partial sums per slot range into game counts, errors, objectives and factors."""
    if TaskContext.get():
        settle_worker()
    rows = (row for batch in shares for row in zip(*batch.columns))
    for (trial_id, first_slot), group in groupby(
        rows, lambda row: (row[0].as_py(), row[1].as_py())
    ):
        params, sums, gram = trials[trial_id], 0, 0
        for *_, partial_sums, partial_gram in group:
            sums += np.frombuffer(partial_sums.as_buffer())
            gram += np.frombuffer(partial_gram.as_py())
        sums = sums.reshape(-1, ridge.sums_width(ranks[trial_id]))
        penalty = params.penalty(
            ridge.unpack_sums(gram[None])[0][0] if params.implicit else None
        )
        vectors, errors, objectives = ridge.solve_sums(sums, penalty)
        packed_games = np.column_stack(
            [sums[:, 0], errors, objectives, vectors]
        ).tobytes()
        yield pa.record_batch(
            [[trial_id], [first_slot], [packed_games]], [*SLOT_RANGE_KEY, "games"]
        )


def _emit_player_factors(blocks: Batches, sides: Broadcast) -> Batches:
    for trial_id, block, pairs, slots, player_vectors in _solve_players(
        blocks, sides.value
    ):
        factors = sides.value[trial_id]
        solution = ridge.evaluate_solution(
            pairs.by_player, factors.vectors[slots], player_vectors, factors.penalty
        )
        yield pa.record_batch(
            {
                "trial_id": np.full(len(player_vectors), trial_id),
                "pub_id": block.pub_ids,
                "n_ratings": pairs.by_player.counts.astype(np.int64),
                "features": to_list_array(player_vectors),
                "squared_error": solution.squared_errors,
            }
        ).filter(pairs.knows)
