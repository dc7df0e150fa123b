"""Serving jobs for the stored models: top-k recommendations, audiences and similarity search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from ludorec.operators import recommend
from ludorec.operators.als import explicit_penalties
from ludorec.operators.explanations import recommend_with_explanations
from ludorec.operators.lookalikes import find_nearest_players
from ludorec.operators.segments import segment_players
from ludorec.operators.similarity import find_nearest_games, compute_audience_overlap
from ludorec.plans.inputs import (
    holdout_ratings,
    load_factors,
    load_trial_params,
    load_training_ratings,
)
from ludorec.runtime.scratch import resolve_output_dir
from ludorec.sources.tables import read_table
from ludorec.sources.versions import overwrite_table


def recommend_games(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` unplayed games for each player and model."""
    plays = read_table(spark, data_dir, "game_plays")
    return recommend.top_games(*load_factors(spark, data_dir), plays, k)


def explain_recommendations(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Recommend ``k`` new games per player, each with the played game that contributed most."""
    game_factors, plays = (
        read_table(spark, data_dir, name) for name in ("game_factors", "game_plays")
    )
    penalties = explicit_penalties(load_trial_params(spark, data_dir))
    # Plays with a non-null saving are ratings, so their games are already excluded.
    unrated_plays = plays.filter(isnull("saving"))
    return recommend_with_explanations(
        load_training_ratings(spark, data_dir),
        game_factors,
        unrated_plays,
        penalties,
        k,
    )


def recommend_players(spark: SparkSession, data_dir: str, *, k: int = 100) -> DataFrame:
    """Build each game's campaign audience: the ``k`` most likely payers who have not played it."""
    plays = read_table(spark, data_dir, "game_plays")
    return recommend.top_players(*load_factors(spark, data_dir), plays, k)


def ranking_metrics(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Evaluate each model's top-k recommendations against holdout purchases of unplayed games."""
    plays = read_table(spark, data_dir, "game_plays")
    purchases = _filter_paid(holdout_ratings(spark, data_dir))
    return recommend.compute_ranking_metrics(
        *load_factors(spark, data_dir), plays, purchases, k
    )


def popularity_ranking_metrics(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Evaluate the popularity baseline, which recommends the best-selling unplayed games."""
    plays = read_table(spark, data_dir, "game_plays")
    purchases = _filter_paid(holdout_ratings(spark, data_dir))
    player_factors, game_factors = recommend.build_popularity_model(
        _filter_paid(load_training_ratings(spark, data_dir)), purchases
    )
    return recommend.compute_ranking_metrics(
        player_factors, game_factors, plays, purchases, k
    ).drop("trial_id")


def recommendation_coverage(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Compute the catalogue coverage of each model's top-k recommendations."""
    plays = read_table(spark, data_dir, "game_plays")
    return recommend.compute_catalogue_coverage(
        *load_factors(spark, data_dir), plays, k
    )


def approx_score_cutoffs(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the players' predicted scores for each game."""
    return recommend.score_percentiles(*load_factors(spark, data_dir), percents)


def similar_games(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the ``k`` nearest neighbours of each game in each model."""
    return find_nearest_games(read_table(spark, data_dir, "game_factors"), k)


def approx_similar_players(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    recall: float = 0.95,
    seed: int = 42
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each player in each model."""
    return find_nearest_players(
        read_table(spark, data_dir, "player_factors"), k, recall, seed=seed
    )


def player_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 8,
    seed: int = 42,
    output: str | None = None
) -> DataFrame:
    """Cluster each model's players into ``k`` segments by their factors, for campaign planning.

    Each segment's centroid and size are written to ``<output>/segments``.
    """
    assignments, segments = segment_players(
        read_table(spark, data_dir, "player_factors"), k, seed
    )
    overwrite_table(segments, resolve_output_dir(spark, output) / "segments")
    return assignments


def game_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payers shared by each pair of games, as a model-free cross-promotion signal."""
    return compute_audience_overlap(
        _filter_paid(load_training_ratings(spark, data_dir))
    )


def _filter_paid(ratings: DataFrame) -> DataFrame:
    return ratings.filter(col("rating") > 0)
