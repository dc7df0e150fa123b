"""Exact top-k recommendations from factor models, and their evaluation metrics."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    greatest,
    least,
    lit,
    log2,
    size,
    zeroifnull,
)

from ludorec.operators.joins import join_dimension
from ludorec.operators.products import (
    top_k_for_small_side,
    top_k_for_large_side,
    quantiles_for_small_side,
)
from ludorec.operators.ratings import PAIR_KEY
from ludorec.runtime.scratch import checkpoint


def top_games(
    players: DataFrame,
    games: DataFrame,
    played: DataFrame,
    k: int,
    decimals: int | None = None,
) -> DataFrame:
    """Return each player's top ``k`` games by prediction, excluding ``played``.

    Ties go to the lower id. With ``decimals``, predictions are compared after rounding.
    """
    player_vectors = _with_played(players, games, played)
    top_k = top_k_for_large_side(
        player_vectors, _vectors(games, "game_id"), k, decimals
    )
    return top_k.toDF("trial_id", "pub_id", "place", "game_id", "prediction")


def top_players(
    players: DataFrame, games: DataFrame, played: DataFrame, k: int
) -> DataFrame:
    """Return each game's top ``k`` predicted players, excluding ``played``; ties go to the lower id."""
    top_k = top_k_for_small_side(
        _with_played(players, games, played), _vectors(games, "game_id"), k
    )
    return top_k.toDF("trial_id", "game_id", "place", "pub_id", "prediction")


def score_percentiles(
    players: DataFrame, games: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each game's prediction percentiles over all players, within about 0.2% rank error."""
    summaries = quantiles_for_small_side(
        _vectors(players, "pub_id"), _vectors(games, "game_id")
    )
    point_index = greatest(
        ceil(size("points") * col("percent") / 100).cast("int"), lit(1)
    )
    return summaries.withColumn("percent", explode(lit(list(percentiles)))).select(
        "trial_id",
        col("id").alias("game_id"),
        "percent",
        col("n").alias("n_players"),
        element_at("points", point_index).alias("cutoff"),
    )


def compute_ranking_metrics(
    players: DataFrame,
    games: DataFrame,
    played: DataFrame,
    purchases: DataFrame,
    k: int,
) -> DataFrame:
    """Compute hit rate, precision, recall and NDCG at ``k`` for each trial.

    A player's relevant games are those in ``purchases`` but not in ``played``. Recommendations are
    generated and evaluated only for players with a vector and at least one relevant game.
    """
    relevant = checkpoint(
        _distinct_pairs(purchases).join(_distinct_pairs(played), PAIR_KEY, "left_anti")
    )
    relevant_counts = relevant.groupBy("pub_id").agg(count("*").alias("n_relevant"))
    recommendations = top_games(
        players.join(relevant_counts, "pub_id", "left_semi"), games, played, k
    )
    player_hits = (
        recommendations.join(relevant, PAIR_KEY)
        .groupBy("trial_id", "pub_id")
        .agg(count("*").alias("hits"), F.sum(1 / log2(col("place") + 1)).alias("gain"))
    )
    ideal_dcg_by_rank = list(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1))
    )
    ideal_dcg = element_at(
        lit(ideal_dcg_by_rank), least("n_relevant", lit(k)).cast("int")
    )
    hits = zeroifnull("hits")
    return (
        players.join(relevant_counts, "pub_id")
        .join(player_hits, ["trial_id", "pub_id"], "left")
        .groupBy("trial_id")
        .agg(
            count("*").alias("n_players"),
            avg((hits > 0).cast("int")).alias("hit_rate"),
            avg(hits / k).alias(f"precision_at_{k}"),
            avg(hits / col("n_relevant")).alias(f"recall_at_{k}"),
            avg(zeroifnull("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
        )
    )


def build_popularity_model(
    purchases: DataFrame, audience: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build rank-1 player and game vectors that rank games by payer count for every player."""
    trial_id = lit(0).cast("long").alias("trial_id")
    players = (
        audience.select("pub_id").distinct().withColumn("features", array(lit(1.0)))
    )
    n_payers = count_distinct("pub_id").cast("double")
    games = purchases.groupBy("game_id").agg(array(n_payers).alias("features"))
    return players.select(trial_id, "*"), checkpoint(games.select(trial_id, "*"))


def compute_catalogue_coverage(
    players: DataFrame, games: DataFrame, played: DataFrame, k: int
) -> DataFrame:
    """Count the top-``k`` lists that contain each game, alongside its existing player count."""
    recommendation_counts = (
        top_games(players, games, played, k)
        .groupBy("trial_id", "game_id")
        .agg(count("*").alias("n_lists"), count_if(col("place") == 1).alias("n_first"))
    )
    player_counts = (
        _distinct_pairs(played).groupBy("game_id").agg(count("*").alias("n_played"))
    )
    return (
        games.join(recommendation_counts, ["trial_id", "game_id"], "left")
        .join(player_counts, "game_id", "left")
        .join(players.groupBy("trial_id").count(), "trial_id", "left")
        .fillna(0, ["n_lists", "n_first", "n_played"])
        .withColumn("list_share", col("n_lists") / col("count"))
        .select("trial_id", "game_id", "n_lists", "n_first", "list_share", "n_played")
    )


def _vectors(factors: DataFrame, id_col: str) -> DataFrame:
    return factors.select("trial_id", col(id_col).alias("id"), "features")


def _distinct_pairs(df: DataFrame) -> DataFrame:
    return df.select(PAIR_KEY).dropna().distinct()


def _with_played(players: DataFrame, games: DataFrame, played: DataFrame) -> DataFrame:
    """Add played games as ``excluded``, limited to games with a vector to bound the array size."""
    catalogue = games.select("game_id")
    played_in_catalogue = join_dimension(
        played.select(PAIR_KEY).dropna(), catalogue, ["game_id"], "left_semi"
    )
    exclusions = played_in_catalogue.groupBy(col("pub_id").alias("id")).agg(
        collect_set("game_id").alias("excluded")
    )
    # Force a sort-merge join: Spark estimates arrays at one element and would broadcast far larger ones.
    return _vectors(players, "pub_id").join(exclusions.hint("merge"), "id", "left")
