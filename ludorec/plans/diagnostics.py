"""Jobs that profile the data before any model is fitted."""

from pyspark.sql import DataFrame, SparkSession

from ludorec.experiments.datasets import count_stages, leaked_pairs, read_datasets
from ludorec.operators import profiles
from ludorec.operators.baselines import evaluate_mean_baselines
from ludorec.plans.inputs import holdout_ratings, saving_lines, load_training_ratings


def FIX(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's rows after parsing, cold-start filtering and the prediction join."""
    return count_stages(saving_lines(spark, data_dir), read_datasets(spark, data_dir))


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs that leak from a dataset's training input into its test input."""
    return leaked_pairs(saving_lines(spark, data_dir), read_datasets(spark, data_dir))


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training and test matrices: size, density, class balance, duplicates and skew."""
    train = load_training_ratings(spark, data_dir)
    test = holdout_ratings(spark, data_dir)
    return profiles.profile_rating_matrices(train, test)


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holdout ratings whose player, game or both are missing from training."""
    return profiles.summarize_cold_starts(
        load_training_ratings(spark, data_dir), holdout_ratings(spark, data_dir)
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout error of the training-mean baselines that a factor model must beat."""
    return evaluate_mean_baselines(
        load_training_ratings(spark, data_dir), holdout_ratings(spark, data_dir)
    )


def approx_game_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player and payer counts per game without shuffling player ids."""
    return profiles.estimate_audience_sizes(load_training_ratings(spark, data_dir))
