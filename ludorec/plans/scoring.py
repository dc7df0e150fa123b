"""Jobs that score the holdout ratings with the stored models and export the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ludorec.operators.metrics import summarize_predictions
from ludorec.operators.ordering import with_position
from ludorec.operators.ratings import PAIR_KEY
from ludorec.operators.scoring import join_predictions
from ludorec.plans.inputs import holdout_ratings, score_holdout
from ludorec.runtime.scratch import resolve_output_dir
from ludorec.sources import reports
from ludorec.sources.tables import read_table


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout ratings with every stored model, dropping unknown players and games."""
    return score_holdout(spark, data_dir)


def join_actual_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the holdout ratings to a separate table of their predictions on player and game."""
    predictions = score_holdout(spark, data_dir).select(
        "trial_id", *PAIR_KEY, "prediction"
    )
    joined = join_predictions(holdout_ratings(spark, data_dir), predictions)
    return joined.select("trial_id", "play_id", *PAIR_KEY, "rating", "prediction")


def sort_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``place``, each scored rating's row number in its trial, ordered by player and game."""
    scored = score_holdout(spark, data_dir).drop("play_id")
    ordered = with_position(scored, [*PAIR_KEY, "rating"], ["trial_id"])
    row_number = (col("position") + 1).alias("place")
    return ordered.select("trial_id", row_number, *PAIR_KEY, "rating", "prediction")


def write_predictions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export each trial's scored ratings as sorted, tab-separated text, and read them back.

    A rerun overwrites the entire export in ``<output>/predictions``.
    """
    predictions_dir = resolve_output_dir(spark, output) / "predictions"
    reports.export_predictions(score_holdout(spark, data_dir), predictions_dir)
    return reports.read_exported_predictions(predictions_dir)


def write_metrics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write any missing per-trial metrics files to ``<output>/metrics``, and read them all back."""
    metrics_dir = resolve_output_dir(spark, output) / "metrics"
    trials = read_table(spark, data_dir, "model_trials")
    metrics = summarize_predictions(
        score_holdout(spark, data_dir), ["trial_id"], trials
    )
    reports.write_metrics_files(metrics, metrics_dir)
    return reports.read_metrics_files(metrics_dir)
