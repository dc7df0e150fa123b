"""Baseline predictors, used to benchmark factor models and as their cold-start fallback."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from ludorec.operators.joins import join_dimension, total_bytes
from ludorec.operators.least_squares import pair_totals, rating_totals
from ludorec.operators.ratings import PAIR_KEY
from ludorec.runtime import settings
from ludorec.runtime.scratch import checkpoint
from ludorec.runtime.small_tables import create_local_relation

# Maps each mean baseline to the grouping key it is computed from.
MEAN_BASELINES = {"global": "game_id", "player": "pub_id", "game": "game_id"}


def evaluate_mean_baselines(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the test MSE of the global, per-player and per-game training means.

    A player or game without training ratings falls back to the global mean. The error of a constant
    prediction follows from the test ratings' count, sum and sum of squares, so the training and
    test data are never joined.
    """
    group_stats = (
        train.select(*PAIR_KEY, col("rating").alias("seen"))
        .unionByName(test.select(*PAIR_KEY, "rating"), allowMissingColumns=True)
        .unpivot(["seen", "rating"], PAIR_KEY, "axis", "id")
        .groupBy("axis", "id")
        .agg(
            count("seen").alias("n_seen"),
            F.sum("seen").alias("seen_total"),
            count("rating").alias("n"),
            F.sum("rating").alias("total"),
            F.sum(col("rating") * col("rating")).alias("squares"),
        )
    )
    moments = [col(name) for name in ("n", "total", "squares")]
    cold_moments = [
        zeroifnull(F.sum(when(col("n_seen") == 0, moment))) for moment in moments
    ]
    global_mean = try_divide(F.sum("seen_total"), F.sum("n_seen"))
    warm_sse = F.sum(
        _constant_prediction_sse(try_divide("seen_total", "n_seen"), *moments)
    )
    axis_stats = group_stats.groupBy("axis").agg(
        F.sum("n").alias("n_test"),
        cold_moments[0].alias("n_cold"),
        (
            zeroifnull(warm_sse) + _constant_prediction_sse(global_mean, *cold_moments)
        ).alias("own_error"),
        _constant_prediction_sse(global_mean, *map(F.sum, moments)).alias(
            "overall_error"
        ),
    )
    schema = "baseline STRING, axis STRING"
    baselines = create_local_relation(
        train.sparkSession, MEAN_BASELINES.items(), schema
    )
    is_grouped = col("baseline") != "global"
    sse = when(is_grouped, col("own_error")).otherwise(col("overall_error"))
    return baselines.join(axis_stats, "axis", "left").select(
        "baseline",
        zeroifnull("n_test").alias("n_test"),
        zeroifnull(when(is_grouped, col("n_cold"))).alias("n_fallback"),
        try_divide(sse, "n_test").alias("mse"),
    )


class Biases(NamedTuple):
    """The global mean rating with per-player and per-game offsets."""

    mean: float
    players: DataFrame
    games: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` as the mean plus both offsets, using 0 for unknown players or games."""
        with_player = join_dimension(df, self.players, ["pub_id"], "left")
        offsets = zeroifnull("player_offset") + zeroifnull("game_offset")
        return join_dimension(with_player, self.games, ["game_id"], "left").select(
            *df.columns, (self.mean + offsets).alias("prediction")
        )


def fit_biases(
    ratings: DataFrame, n_iterations: int = 10, damping: float = 5.0
) -> Biases:
    """Alternately fit game and player offsets as mean residuals damped towards 0.

    The cached pairs are partitioned by player, so a player's offset is a window over at most one
    row per game and needs no shuffle. Only per-game sums are shuffled in each iteration.
    """
    if n_iterations < 1:
        raise ValueError("offsets need at least one iteration")
    game_totals = checkpoint(ratings.groupBy("game_id").agg(*rating_totals()))
    n_ratings, rating_sum, game_bytes = game_totals.select(
        zeroifnull(F.sum("weight")), F.sum("total"), total_bytes(game_totals)
    ).first()
    mean = rating_sum / n_ratings if n_ratings else 0.0
    n_tasks = settings.iteration_tasks(ratings.sparkSession, int(n_ratings))
    pairs = (
        pair_totals(ratings)
        .repartition(n_tasks, "pub_id")
        .sortWithinPartitions("pub_id")
    )
    pairs.persist()

    def residual(other_offset: Column | float) -> Column:
        return col("total") - col("weight") * (mean + other_offset)

    def fit_offsets(
        df: DataFrame, key: str, output_col: str, other_offset: Column | float
    ) -> DataFrame:
        offset = F.sum(residual(other_offset)) / (F.sum("weight") + damping)
        return checkpoint(df.groupBy(key).agg(offset.alias(output_col)))

    player_window = Window.partitionBy("pub_id")
    player_offset = F.sum(residual(col("game_offset"))).over(player_window) / (
        F.sum("weight").over(player_window) + damping
    )
    games = fit_offsets(game_totals, "game_id", "game_offset", 0.0)
    for _ in range(n_iterations - 1):
        joined_df = join_dimension(
            pairs, games, ["game_id"], dimension_bytes=game_bytes
        )
        joined_df = joined_df.withColumn("player_offset", player_offset)
        games = fit_offsets(joined_df, "game_id", "game_offset", col("player_offset"))
    joined_df = join_dimension(pairs, games, ["game_id"], dimension_bytes=game_bytes)
    players = fit_offsets(joined_df, "pub_id", "player_offset", col("game_offset"))
    pairs.unpersist()
    return Biases(mean, players, games)


def predict_from_attributes(
    train: DataFrame,
    test: DataFrame,
    attributes: Sequence[str],
    n_features: int = 1 << 14,
    prior_strength: float = 10.0,
) -> DataFrame:
    """Add the ``probability`` of a rating of 1, using logistic regression on text attributes.

    Values are trimmed and lowercased. Feature hashing handles unseen values without a vocabulary,
    and training rows are pre-aggregated per combination, so the optimiser never scans raw rows.
    ``prior_strength`` is the L2 penalty on the summed loss, so its effect shrinks as data grows.
    """
    normalized_cols = {f"_{name}": lower(trim(name)) for name in attributes}
    weighted_train = checkpoint(
        train.withColumns(normalized_cols).groupBy(*normalized_cols, "rating").count()
    )
    class_counts = dict(
        weighted_train.groupBy(col("rating") > 0).sum("count").collect()
    )
    if len(class_counts) < 2:
        return test.withColumn("probability", lit(float(True in class_counts)))
    hasher = FeatureHasher(
        inputCols=list(normalized_cols), outputCol="features", numFeatures=n_features
    )
    regression = LogisticRegression(
        labelCol="rating",
        weightCol="count",
        regParam=prior_strength / sum(class_counts.values()),
        standardization=False,
        family="binomial",
        tol=1e-4,
    )
    model = regression.fit(hasher.transform(weighted_train))
    predictions = model.transform(hasher.transform(test.withColumns(normalized_cols)))
    return predictions.select(
        *test.columns, vector_to_array("probability")[1].alias("probability")
    )


def _constant_prediction_sse(
    prediction: Column, n: Column, total: Column, sum_squares: Column
) -> Column:
    """Compute the sum of squared errors of a constant prediction from the ratings' moments."""
    return sum_squares - 2 * prediction * total + n * prediction * prediction
