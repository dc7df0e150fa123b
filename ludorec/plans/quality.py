"""Jobs that evaluate the stored models against the holdout ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ludorec.functions.measures import CONFUSION_COUNTS, CONFUSION_RATIOS
from ludorec.operators import curves, metrics
from ludorec.operators.scoring import score
from ludorec.plans.inputs import holdout_ratings, score_holdout, load_factors
from ludorec.sources.tables import read_table


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean squared error, with total and scored rating counts."""
    n_test = lit(holdout_ratings(spark, data_dir).count()).cast("long").alias("n_test")
    return _summarize_by_trial(spark, data_dir).select(
        "trial_id", n_test, "n_scored", "mse"
    )


def confusion_metrics(
    spark: SparkSession, data_dir: str, *, cut: float = 0.0
) -> DataFrame:
    """Compute each model's confusion matrix and seven derived metrics.

    Predictions above the threshold ``cut`` are classified as positive.
    """
    return _summarize_by_trial(spark, data_dir, cut).select(
        "trial_id", *CONFUSION_COUNTS, *CONFUSION_RATIOS
    )


def metrics_by_game(
    spark: SparkSession, data_dir: str, *, cut: float = 0.0
) -> DataFrame:
    """Compute each model's payment prediction metrics per game."""
    keys = ["trial_id", "game_id"]
    summary = metrics.summarize_predictions(
        score_holdout(spark, data_dir), keys, prediction_cut=cut
    )
    return summary.select(
        *keys, "n_scored", "mse", *CONFUSION_COUNTS, "precision", "recall"
    )


def metrics_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's error by the number of games a player has in the training data."""
    plays = read_table(spark, data_dir, "game_plays")
    return metrics.summarize_by_history(score_holdout(spark, data_dir), plays)


def trial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the trials, with their hyperparameters, by error on ratings scored by every trial."""
    trials = read_table(spark, data_dir, "model_trials").drop("max_iter")
    players, games = load_factors(spark, data_dir)
    rating_counts = metrics.count_distinct_cases(holdout_ratings(spark, data_dir))
    scored = score(rating_counts, players, games.join(trials, "trial_id", "left_semi"))
    return trials.join(metrics.build_leaderboard(scored), "trial_id")


def compare_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise using paired error differences on the ratings scored by both."""
    rating_counts = metrics.count_distinct_cases(holdout_ratings(spark, data_dir))
    return metrics.paired_differences(
        score(rating_counts, *load_factors(spark, data_dir))
    )


def threshold_curve(
    spark: SparkSession, data_dir: str, *, n_steps: int = 20
) -> DataFrame:
    """Compute each model's confusion matrix at decision thresholds from 0 to 1."""
    return curves.confusion_by_threshold(
        score_holdout(spark, data_dir), ["trial_id"], n_steps
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold with the highest F-score for each model and game."""
    return curves.find_best_thresholds(
        score_holdout(spark, data_dir), ["trial_id", "game_id"]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's threshold-independent metrics: exact ROC AUC and average precision."""
    return curves.compute_auc_metrics(score_holdout(spark, data_dir), ["trial_id"])


def lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many payers a campaign reaches in each decile of a model's ranking."""
    return curves.decile_lift(score_holdout(spark, data_dir), ["trial_id"], "play_id")


def _summarize_by_trial(
    spark: SparkSession, data_dir: str, cut: float = 0.0
) -> DataFrame:
    trials = read_table(spark, data_dir, "model_trials")
    return metrics.summarize_predictions(
        score_holdout(spark, data_dir), ["trial_id"], trials, cut
    )
