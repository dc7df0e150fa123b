"""Factor models, and their predictions for given (player, game) rows."""

import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, size

from ludorec.functions.vectors import dot
from ludorec.operators.joins import (
    find_hot_keys,
    join_dimension,
    measure_bytes,
    salted_join,
    total_bytes,
)
from ludorec.runtime import settings
from ludorec.runtime.scratch import checkpoint
from ludorec.runtime.threads import run_concurrently

# Target number of chunks (pairs plus player vectors) per task when partitioning by player.
CHUNKS_PER_TASK = 2


class FactorModels(NamedTuple):
    """Hyperparameters and factor vectors for any number of models, keyed by ``trial_id``."""

    trials: DataFrame
    players: DataFrame
    games: DataFrame

    def as_stored(self) -> "FactorModels":
        """Cast the factors to single precision so predictions match those of the saved models."""
        features = {"features": col("features").cast("array<float>")}
        players = self.players.withColumns(features)
        games = self.games.withColumns(features)
        return FactorModels(self.trials, players, games)


def replicate_per_trial(df: DataFrame, trial_ids: Iterable[int]) -> DataFrame:
    """Replicate each row across a small set of trials, adding ``trial_id`` as the first column."""
    trial_id = explode(lit(list(trial_ids)).cast("array<long>"))
    return df.select(trial_id.alias("trial_id"), "*")


class Scorer:
    """Scores any number of tables or batches, measuring the factor table sizes only once."""

    def __init__(self, players: DataFrame, games: DataFrame):
        self._players = players.select(
            "trial_id", "pub_id", col("features").alias("_player")
        )
        self._games = games.select(
            "trial_id", "game_id", col("features").alias("_game")
        )
        game_sizes = self._games.select(total_bytes(self._games), F.max(size("_game")))
        self._player_bytes, [(self._game_bytes, self._max_rank)] = run_concurrently(
            games.sparkSession, lambda: measure_bytes(self._players), game_sizes.collect
        )

    def score(self, df: DataFrame, keep_unscored: bool = False) -> DataFrame:
        """Add a ``prediction`` column. See the module-level ``score`` function."""
        return self._predict(df, self._players, self._player_bytes, keep_unscored)

    def score_batch(self, df: DataFrame) -> DataFrame:
        """Score rows for a small subset of players without shuffling other players' vectors."""
        if self._player_bytes <= settings.max_broadcast_bytes(df.sparkSession):
            return self.score(df)
        player_ids = checkpoint(df.select("pub_id").distinct())
        players = checkpoint(
            join_dimension(self._players, player_ids, ["pub_id"], "left_semi")
        )
        return self._predict(df, players, measure_bytes(players), keep_unscored=False)

    def score_by_player(self, pairs: DataFrame, trial_ids: Iterable[int]) -> DataFrame:
        """Score every pair with each trial, in bounded-size partitions keyed by player.

        Pairs with a missing vector get a null prediction. Evaluate the result inside
        ``joining_in_place`` so each pair is shuffled once for all trials and its scores can be
        grouped without another shuffle. Hot player keys still fall back to the salted join.
        """
        spark = pairs.sparkSession
        pairs = checkpoint(pairs)
        if not find_hot_keys(pairs, ["pub_id"]).isEmpty():
            return self.score(replicate_per_trial(pairs, trial_ids), keep_unscored=True)
        n_rows = pairs.count() + self._players.count()
        n_partitions = n_rows // (CHUNKS_PER_TASK * settings.chunk_rows(spark)) + 1
        replicated = replicate_per_trial(
            pairs.repartition(n_partitions, "pub_id"), trial_ids
        )
        if self._player_bytes <= settings.max_broadcast_bytes(spark):
            return self.score(replicated, keep_unscored=True)
        # Use a shuffle hash join to avoid a sort; each task holds a bounded number of vectors.
        players = self._players.hint("shuffle_hash")
        return self._predict(
            replicated, players, self._player_bytes, keep_unscored=True
        )

    def _predict(
        self, df: DataFrame, players: DataFrame, player_bytes: int, keep_unscored: bool
    ) -> DataFrame:
        how = "left" if keep_unscored else "inner"
        player_key = ["trial_id", "pub_id"] if "trial_id" in df.columns else ["pub_id"]
        with_player = join_dimension(df, players, player_key, how, player_bytes)
        joined = join_dimension(
            with_player, self._games, ["trial_id", "game_id"], how, self._game_bytes
        )
        return joined.select(
            "trial_id",
            *(name for name in df.columns if name != "trial_id"),
            dot("_player", "_game", self._max_rank).alias("prediction"),
        )


def score(
    df: DataFrame, players: DataFrame, games: DataFrame, keep_unscored: bool = False
) -> DataFrame:
    """Add ``prediction``, the unclipped dot product of the player and game vectors.

    If ``df`` has a ``trial_id`` column, each row is scored by that trial; otherwise by every trial.
    Rows with a missing vector are dropped, or get a null prediction if ``keep_unscored`` is set.
    """
    return Scorer(players, games).score(df, keep_unscored)


def join_predictions(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join ratings to a separate table of predictions on player and game.

    Neither side is deduplicated, so a pair that appears k times on both sides yields k * k rows.
    Prefer ``score`` when the vectors are available, as it avoids this fan-out.
    """
    hot_key_threshold = math.isqrt(settings.chunk_rows(ratings.sparkSession))
    return salted_join(
        ratings, predictions, ["pub_id", "game_id"], hot_rows=hot_key_threshold
    )
