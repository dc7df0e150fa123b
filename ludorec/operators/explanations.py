"""Recommendations explained by the rated game that contributes most to each prediction.

A player's ridge solution is linear in their ratings, so it is a sum of one vector per rated game,
and a prediction is the sum of those vectors' dot products (Hu, Koren and Volinsky, 2008).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, rint, size, struct

from ludorec.functions import ridge
from ludorec.functions.batches import (
    Batches,
    group_by_trial,
    coalesce_batches_by_key,
    find_run_starts,
    to_matrix,
)
from ludorec.functions.selection import top_k_per_row
from ludorec.functions.vectors import dot
from ludorec.operators import least_squares
from ludorec.operators.joins import (
    find_hot_keys,
    join_dimension,
    measure_bytes,
    salted_join,
)
from ludorec.operators.least_squares import Penalties
from ludorec.operators.products import BLOCK_CELLS
from ludorec.operators.ratings import PAIR_KEY
from ludorec.operators.recommend import top_games
from ludorec.runtime import settings
from ludorec.runtime.scratch import checkpoint_to_parquet
from ludorec.runtime.shipping import map_batches

DECIMALS = 9
# A pair's sum of squares is only needed for the fit error, which explanations do not use.
TOTAL_COLUMNS = ("weight", "total")
EXPLANATIONS_SCHEMA = (
    "trial_id BIGINT, pub_id BIGINT, place INT, game_id BIGINT, prediction DOUBLE, "
    "because_game_id BIGINT, contribution DOUBLE"
)


def recommend_with_explanations(
    ratings: DataFrame,
    games: DataFrame,
    played: DataFrame,
    penalties: Penalties,
    k: int,
) -> DataFrame:
    """Return the top ``k`` unplayed games, with explanations, for each player with ratings.

    ``because_game_id`` and ``contribution`` are null unless the contribution is positive. Values
    are compared at nine decimals, with ties broken by the lower id. Rated games are always
    excluded, so ``played`` only needs to contain the unrated plays.
    """
    if measure_bytes(games) <= settings.max_broadcast_bytes(games.sparkSession):
        return _explain_by_player(ratings, games, played, penalties, k)
    return _explain_by_joins(ratings, games, played, penalties, k)


def _explain_by_player(
    ratings: DataFrame,
    games: DataFrame,
    played: DataFrame,
    penalties: Penalties,
    k: int,
) -> DataFrame:
    """Broadcast the game vectors, then fit, rank and explain in a single task per player.

    Ratings are shuffled to that task and aggregated there. Hot players are pre-aggregated; only
    games with a vector are kept, so each is left with at most one row per game in the catalogue.
    """
    games = games.filter(col("trial_id").isin(list(penalties)))
    unrated = (
        played.select(PAIR_KEY)
        .dropna()
        .withColumns(dict.fromkeys(TOTAL_COLUMNS, lit(0.0)))
    )
    key_columns = [col(name).cast("long").alias(name) for name in PAIR_KEY]
    catalogue_ids = broadcast(games.select("game_id"))
    rated, unrated = (
        df.join(catalogue_ids, "game_id", "left_semi").select(
            *key_columns, *TOTAL_COLUMNS
        )
        for df in (least_squares.per_rating_totals(ratings), unrated)
    )
    hot_players = broadcast(find_hot_keys(ratings, ["pub_id"]))
    pairs = (
        rated.join(hot_players, "pub_id", "left_semi")
        .unionByName(unrated)
        .groupBy(PAIR_KEY)
        .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
        .unionByName(rated.join(hot_players, "pub_id", "left_anti"))
    )
    catalogues = games.sparkSession.sparkContext.broadcast(
        {
            trial_id: (
                trial_games["game_id"].to_numpy().astype(np.int64),
                to_matrix(trial_games["features"]),
            )
            for trial_id, trial_games in group_by_trial(games.toArrow(), "game_id")
        }
    )
    chunk_rows = settings.chunk_rows(games.sparkSession)

    def explain_batches(batches: Batches) -> Batches:
        for rows in map(
            _sum_by_pair, coalesce_batches_by_key(batches, "pub_id", chunk_rows)
        ):
            for trial_id, (game_ids, vectors) in catalogues.value.items():
                yield from _explain_trial(
                    trial_id, rows, game_ids, vectors, penalties[trial_id], k
                )

    return map_batches(
        pairs.repartition("pub_id").sortWithinPartitions(PAIR_KEY),
        explain_batches,
        EXPLANATIONS_SCHEMA,
    )


def _sum_by_pair(rows: pa.Table) -> pa.Table:
    """Sum ``TOTAL_COLUMNS`` per player-game pair. The input must be sorted by pair."""
    starts = find_run_starts(*(rows[name].to_numpy() for name in PAIR_KEY))
    totals = {
        name: np.add.reduceat(rows[name].to_numpy(), starts) for name in TOTAL_COLUMNS
    }
    return pa.table({name: rows[name].take(starts) for name in PAIR_KEY} | totals)


def _explain_trial(
    trial_id: int,
    pairs: pa.Table,
    game_ids: np.ndarray,
    game_vectors: np.ndarray,
    penalty: ridge.Penalty,
    k: int,
) -> Batches:
    """Yield one trial's recommendations and explanations from sorted player-game pairs."""
    width = ridge.sums_width(game_vectors.shape[1])
    for rows in _batch_pairs_by_player(
        pairs, game_ids, BLOCK_CELLS // max(len(game_vectors), width) + 1
    ):
        pub_ids, player_idx = np.unique(rows["pub_id"].to_numpy(), return_inverse=True)
        game_idx = np.searchsorted(game_ids, rows["game_id"].to_numpy())
        weight, total = (rows[name].to_numpy() for name in TOTAL_COLUMNS)
        problems = ridge.build_problems(
            player_idx, game_idx, weight, total, np.zeros_like(total)
        )
        player_vectors = ridge.solve_problems(problems, game_vectors, penalty)
        # Unlike BLAS, einsum sums every cell in the same order, so equal vectors tie exactly.
        scores = np.einsum("ik,kj->ij", player_vectors, game_vectors.T.copy())
        scores[player_idx, game_idx] = -np.inf
        rec_player_idx, places, rec_game_idx = top_k_per_row(
            np.rint(scores * 10**DECIMALS), k
        )

        top_k_idx = np.zeros((len(pub_ids), min(k, len(game_vectors))), dtype=np.intp)
        top_k_idx[rec_player_idx, places - 1] = rec_game_idx
        reason_idx = np.zeros_like(top_k_idx)
        top_contribs = np.zeros(top_k_idx.shape)
        if len(rated_idx := np.flatnonzero(total)):
            sums = np.zeros((len(pub_ids), width))
            rater_idx = player_idx[rated_idx]
            ridge.accumulate_sums(problems, game_vectors, sums, np.arange(len(pub_ids)))
            contrib_vectors = _solve_right_hand_sides(
                sums,
                rater_idx,
                game_vectors[game_idx[rated_idx]] * total[rated_idx, None],
                penalty,
            )
            for place, games_at_place in enumerate(top_k_idx.T):
                contribs = np.einsum(
                    "ik,ik->i", contrib_vectors, game_vectors[games_at_place[rater_idx]]
                )
                best_idx = _argmax_by_group(np.rint(contribs * 10**DECIMALS), rater_idx)
                reason_idx[rater_idx[best_idx], place] = game_idx[rated_idx[best_idx]]
                top_contribs[rater_idx[best_idx], place] = contribs[best_idx]
        reason_idx = reason_idx[rec_player_idx, places - 1]
        top_contribs = top_contribs[rec_player_idx, places - 1]
        is_unexplained = np.rint(top_contribs * 10**DECIMALS) <= 0
        yield pa.record_batch(
            {
                "trial_id": np.full(len(rec_game_idx), trial_id),
                "pub_id": pub_ids[rec_player_idx],
                "place": places,
                "game_id": game_ids[rec_game_idx],
                "prediction": scores[rec_player_idx, rec_game_idx],
                "because_game_id": pa.array(game_ids[reason_idx], mask=is_unexplained),
                "contribution": pa.array(top_contribs, mask=is_unexplained),
            }
        )


def _batch_pairs_by_player(
    pairs: pa.Table, game_ids: np.ndarray, n_players: int
) -> Iterator[pa.Table]:
    """Yield pairs for ``game_ids`` in batches of ``n_players``, skipping players who rated none."""
    pairs = pairs.filter(np.isin(pairs["game_id"].to_numpy(), game_ids))
    pub_ids = pairs["pub_id"].to_numpy()
    pairs = pairs.filter(np.isin(pub_ids, pub_ids[pairs["weight"].to_numpy() > 0]))
    starts = find_run_starts(pairs["pub_id"].to_numpy())[::n_players]
    for start, length in zip(starts, np.diff(starts, append=len(pairs))):
        yield pairs.slice(start, length)


def _solve_right_hand_sides(
    sums: np.ndarray, player_idx: np.ndarray, rhs: np.ndarray, penalty: ridge.Penalty
) -> np.ndarray:
    """Solve the corresponding player's normal equations for each right-hand side in ``rhs``."""
    solutions = np.empty_like(rhs)
    block_size = BLOCK_CELLS // sums.shape[1] + 1
    for start in range(0, len(player_idx), block_size):
        block = slice(start, start + block_size)
        block_sums = sums[player_idx[block]]
        ridge.unpack_sums(block_sums)[1][..., 0] = rhs[block]
        solutions[block] = ridge.solve_sums(block_sums, penalty).vectors
    return solutions


def _argmax_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each run of equal group ids."""
    starts = find_run_starts(group_ids)
    group_max = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(group_ids))
    )
    max_idx = np.flatnonzero(values == group_max)
    return max_idx[find_run_starts(group_ids[max_idx])]


def _explain_by_joins(
    ratings: DataFrame,
    games: DataFrame,
    played: DataFrame,
    penalties: Penalties,
    k: int,
) -> DataFrame:
    """Fit, rank and explain using DataFrame joins, which scales to a catalogue of any size."""
    player_key = ["trial_id", "pub_id"]
    pairs = checkpoint_to_parquet(least_squares.pair_totals(ratings))
    player_vectors = least_squares.fit_players(pairs, games, penalties)
    seen_pairs = played.select(PAIR_KEY).unionByName(pairs.select(PAIR_KEY))
    recs = checkpoint_to_parquet(
        top_games(player_vectors, games, seen_pairs, k, DECIMALS)
    )
    contrib_vectors = checkpoint_to_parquet(
        least_squares.compute_pair_contributions(pairs, games, penalties)
    )
    rec_vectors = join_dimension(recs, games, ["trial_id", "game_id"]).select(
        *player_key, "place", "features"
    )
    max_rank = games.select(F.max(size("features"))).first()[0]
    quantized_contrib = rint(col("contribution") * 10**DECIMALS)
    reasons = (
        salted_join(contrib_vectors, rec_vectors, player_key)
        .withColumn("contribution", dot("part", "features", max_rank))
        .filter(quantized_contrib > 0)
        .groupBy(*player_key, "place")
        .agg(
            F.min(struct(-quantized_contrib, "game_id", "contribution")).alias("reason")
        )
    )
    return recs.join(reasons, [*player_key, "place"], "left").select(
        *recs.columns,
        col("reason.game_id").alias("because_game_id"),
        "reason.contribution",
    )
