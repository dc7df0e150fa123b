"""Jobs that train and update models on the typed reports.

Jobs that save models write them to ``<output>/models``; ``sources.models.load_models`` reads them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from ludorec.experiments import Grid
from ludorec.experiments.backtest import run_backtest
from ludorec.experiments.tuning import tune
from ludorec.functions.grades import binary_rating
from ludorec.operators import als, least_squares, parsing
from ludorec.operators.als import AlsParams
from ludorec.operators.baselines import fit_biases, predict_from_attributes
from ludorec.operators.blending import fit_blend
from ludorec.operators.calibration import (
    apply_calibration_curves,
    fit_calibration_curves,
)
from ludorec.operators.metrics import summarize_predictions
from ludorec.operators.neighbourhood import predict_from_neighbours
from ludorec.operators.ratings import PAIR_KEY
from ludorec.operators.recommend import top_games
from ludorec.operators.scoring import FactorModels, Scorer, replicate_per_trial, score
from ludorec.operators.splits import hash_split, in_split
from ludorec.plans.inputs import (
    holdout_ratings,
    load_factors,
    load_trial_params,
    load_training_ratings,
)
from ludorec.runtime.scratch import resolve_output_dir, checkpoint_to_parquet
from ludorec.runtime.small_tables import create_local_relation
from ludorec.sources.models import save_models
from ludorec.sources.tables import read_table
from ludorec.sources.versions import overwrite_table


def als_explicit(
    spark: SparkSession,
    data_dir: str,
    *,
    params: AlsParams = AlsParams(),
    output: str | None = None,
) -> DataFrame:
    """Fit explicit-feedback ALS on the binary ratings, including zeros, and save the factors."""
    models = _fit_and_save(
        spark, data_dir, {0: replace(params, implicit=False)}, output
    )
    return _union_factors(models)


def als_implicit(
    spark: SparkSession,
    data_dir: str,
    *,
    params: AlsParams = AlsParams(),
    output: str | None = None,
) -> DataFrame:
    """Fit implicit-feedback ALS, treating unpaid games as weak negatives, and save the factors."""
    models = _fit_and_save(spark, data_dir, {0: replace(params, implicit=True)}, output)
    return _union_factors(models).withColumnRenamed("n_ratings", "n_positive")


def als_warm_start(
    spark: SparkSession, data_dir: str, *, max_iter: int = 5, output: str | None = None
) -> DataFrame:
    """Warm-start each stored model from its game factors, so retraining needs few iterations.

    Saves the new models separately from the existing ones and returns their game factors.
    """
    stored_params = load_trial_params(spark, data_dir)
    initial_factors = read_table(spark, data_dir, "game_factors")
    trials = {
        trial_id: replace(params, max_iter=max_iter)
        for trial_id, params in stored_params.items()
    }
    models = _fit_and_save(spark, data_dir, trials, output, initial_factors)
    return least_squares.explode_vectors(models.games, "game_id")


def als_convergence(
    spark: SparkSession, data_dir: str, *, min_gain: float = 0.001
) -> DataFrame:
    """Trace the objective until convergence to show how many iterations retraining needs."""
    trials = load_trial_params(spark, data_dir)
    initial_factors = read_table(spark, data_dir, "game_factors")
    ratings = load_training_ratings(spark, data_dir)
    trace = als.fit(
        ratings, trials, start=initial_factors, min_gain=min_gain, with_players=False
    ).trace
    schema = "trial_id BIGINT, round_no INT, objective DOUBLE, train_mse DOUBLE"
    return create_local_relation(spark, trace, schema)


def fold_in_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for holdout players missing from a stored model, without refitting it."""
    player_factors, game_factors = load_factors(spark, data_dir)
    pair_totals = least_squares.pair_totals(holdout_ratings(spark, data_dir))
    penalties = als.explicit_penalties(load_trial_params(spark, data_dir))
    new_factors = least_squares.fit_new_players(
        pair_totals, player_factors, game_factors, penalties
    )
    return least_squares.explode_vectors(new_factors, "pub_id")


def fold_in_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the factors of all games, including new ones, with the stored player factors fixed."""
    ratings = load_training_ratings(spark, data_dir).unionByName(
        holdout_ratings(spark, data_dir)
    )
    player_factors = read_table(spark, data_dir, "player_factors")
    penalties = als.explicit_penalties(load_trial_params(spark, data_dir))
    game_factors = least_squares.fit_games(
        least_squares.pair_totals(ratings), player_factors, penalties
    )
    return least_squares.explode_vectors(game_factors, "game_id")


def tune_and_refit(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = (2, 4),
    reg_params: Sequence[float] = (0.01, 0.1),
    max_iter: int = 50,
    output: str | None = None,
) -> DataFrame:
    """Tune rank and ``reg_param`` on a validation split, then refit, save and test the best model.

    The holdout is read only after the best model has been selected and saved.
    """
    grid = Grid(ranks, reg_params, [AlsParams.alpha], max_iter, shuffled=False)
    candidates, best_model = tune(
        load_training_ratings(spark, data_dir), dict(grid.trials())
    )
    save_models(best_model, resolve_output_dir(spark, output) / "models")
    scored_df = score(
        holdout_ratings(spark, data_dir), best_model.players, best_model.games
    )
    holdout_metrics = summarize_predictions(scored_df, ["trial_id"]).select(
        "trial_id", col("mse").alias("holdout_mse")
    )
    return candidates.join(holdout_metrics, "trial_id", "left")


def train_and_recommend(
    spark: SparkSession,
    data_dir: str,
    *,
    params: AlsParams = AlsParams(),
    k: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Fit an implicit-feedback model and recommend ``k`` new games to every paying player.

    Overwrites the entire ``<output>/recommendations`` table.
    """
    ratings = load_training_ratings(spark, data_dir)
    purchases = ratings.filter(col("rating") > 0)
    models = als.fit(purchases, {0: replace(params, implicit=True)}).models
    recommendations = top_games(models.players, models.games, ratings, k).drop(
        "trial_id"
    )
    return overwrite_table(
        recommendations, resolve_output_dir(spark, output) / "recommendations"
    )


def bias_baseline(
    spark: SparkSession, data_dir: str, *, n_iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Score every holdout report, including cold starts, using player and game biases."""
    bias_model = fit_biases(
        load_training_ratings(spark, data_dir), n_iterations, damping
    )
    return bias_model.predict(holdout_ratings(spark, data_dir).distinct())


def predict_with_fallback(
    spark: SparkSession, data_dir: str, *, n_iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Score the holdout with each stored model, using the bias baseline where factors are missing.

    The ``source`` column indicates which of the two produced each prediction.
    """
    baseline = bias_baseline(
        spark, data_dir, n_iterations=n_iterations, damping=damping
    )
    reports = baseline.withColumnRenamed("prediction", "fallback")
    trial_reports = replicate_per_trial(reports, load_trial_params(spark, data_dir))
    scored_df = score(trial_reports, *load_factors(spark, data_dir), keep_unscored=True)
    source = when(isnull("prediction"), "offsets").otherwise("factors")
    prediction_cols = {
        "prediction": coalesce("prediction", "fallback"),
        "source": source,
    }
    return scored_df.withColumns(prediction_cols).drop("fallback")


def neighbour_baseline(
    spark: SparkSession, data_dir: str, *, k: int = 20, test_share: float = 0.2
) -> DataFrame:
    """Predict held-out film ratings with item-based k-NN, as a baseline for the factor models."""
    parsed_lines = parsing.parse_lines(
        read_table(spark, data_dir, "star_lines"), parsing.STAR_RATINGS
    )
    ratings = parsing.filter_valid_rows(parsed_lines).select(
        "line_id", "user_id", "title_id", "rating"
    )
    split_df = checkpoint_to_parquet(
        hash_split(ratings.toDF("line_id", *PAIR_KEY, "rating"), PAIR_KEY, test_share)
    )
    train_df, test_df = (
        split_df.filter(in_split(split_name)).drop("split")
        for split_name in ("train", "test")
    )
    predictions = predict_from_neighbours(train_df, test_df, k)
    return predictions.toDF(*ratings.columns, "n_neighbours", "prediction")


def blend_trials(
    spark: SparkSession,
    data_dir: str,
    *,
    reg_param: float = 0.01,
    output: str | None = None,
) -> DataFrame:
    """Fit a weighted blend of the stored models on the training ratings, and score the holdout.

    The mean and weights are written to ``<output>/blend``, in the format that ``Blend`` accepts.
    """
    scorer = Scorer(*load_factors(spark, data_dir))
    trial_ids = list(load_trial_params(spark, data_dir))
    blend = fit_blend(
        load_training_ratings(spark, data_dir), scorer, trial_ids, reg_param
    )
    overwrite_table(blend.terms, resolve_output_dir(spark, output) / "blend")
    return blend.predict(holdout_ratings(spark, data_dir).distinct(), scorer)


def calibrate_predictions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Calibrate each stored model's holdout scores to payment probabilities, preserving order.

    The calibration curves are fitted on the training ratings and written to ``<output>/curves``.
    """
    scorer = Scorer(*load_factors(spark, data_dir))
    curves = fit_calibration_curves(
        scorer.score(load_training_ratings(spark, data_dir))
    )
    saved_curves = overwrite_table(curves, resolve_output_dir(spark, output) / "curves")
    return apply_calibration_curves(
        scorer.score(holdout_ratings(spark, data_dir).distinct()), saved_curves
    )


def backtest_over_time(
    spark: SparkSession,
    data_dir: str,
    *,
    refit_dates: Sequence[str] = ("2024-02-01", "2024-03-01"),
    params: AlsParams = AlsParams(),
    output: str | None = None,
) -> DataFrame:
    """Run a walk-forward backtest: at each refit date, fit on earlier reports and score later ones.

    Writes counts, error and ratios per refit and model age in weeks to ``<output>/metrics_by_age``.
    """
    ratings = load_training_ratings(spark, data_dir, "updated_at")
    predictions = checkpoint_to_parquet(
        run_backtest(ratings, list(map(date.fromisoformat, refit_dates)), params)
    )
    group_cols = ["refit_date", "age_weeks"]
    is_scored = isnotnull("prediction").alias("scored")
    overwrite_table(
        summarize_predictions(predictions, group_cols),
        resolve_output_dir(spark, output) / "metrics_by_age",
    )
    return predictions.select(
        "play_id", *group_cols, *PAIR_KEY, "rating", is_scored, "prediction"
    )


def cold_start_attribute_model(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.2
) -> DataFrame:
    """Predict payment probability from attributes alone, for pairs a factor model cannot score."""
    layout = parsing.WIDE_INTERACTIONS
    parsed_lines = parsing.parse_lines(
        read_table(spark, data_dir, "wide_lines"), layout
    )
    ratings = parsing.filter_valid_rows(parsed_lines).withColumn(
        "rating", binary_rating(col("amount"))
    )
    split_df = hash_split(ratings, PAIR_KEY, test_share)
    train_df = split_df.filter(in_split("train"))
    test_df = split_df.filter(in_split("test"))
    predictions = predict_from_attributes(train_df, test_df, layout.attributes)
    return predictions.select("line_id", *PAIR_KEY, "rating", "probability")


def _fit_and_save(
    spark: SparkSession,
    data_dir: str,
    trials: Mapping[int, AlsParams],
    output: str | None,
    start: DataFrame | None = None,
) -> FactorModels:
    models = als.fit(load_training_ratings(spark, data_dir), trials, start=start).models
    save_models(models, resolve_output_dir(spark, output) / "models")
    return models


def _union_factors(models: FactorModels) -> DataFrame:
    """Union a single model's player and game factors, at their stored precision."""
    _, player_factors, game_factors = models.as_stored()
    player_factors = player_factors.selectExpr(
        "'player' AS side", "pub_id AS id", "n_ratings", "features"
    )
    game_factors = game_factors.selectExpr(
        "'game' AS side", "game_id AS id", "n_ratings", "features"
    )
    return player_factors.unionByName(game_factors)
