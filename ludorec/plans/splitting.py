"""Jobs that index the ratings and split them into training and test sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ludorec.operators import splits
from ludorec.operators.ordering import first_rows, with_position
from ludorec.operators.profiles import fold_coverage
from ludorec.operators.ratings import PAIR_KEY
from ludorec.plans.inputs import holdout_ratings, load_training_ratings
from ludorec.runtime.scratch import resolve_output_dir
from ludorec.sources.versions import overwrite_table


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a contiguous, zero-based row index to the training ratings, in arrival order."""
    ratings = load_training_ratings(spark, data_dir)
    indexed_df = with_position(ratings, ["play_id"])
    return indexed_df.select(col("position").alias("row_index"), *ratings.columns)


def leading_rows_split(
    spark: SparkSession, data_dir: str, *, n_rows: int = 3000
) -> DataFrame:
    """Assign the earliest ``n_rows`` ratings to the test set and all others to the training set."""
    return splits.leading_split(
        load_training_ratings(spark, data_dir), "play_id", n_rows
    )


def head_rows(spark: SparkSession, data_dir: str, *, n_rows: int = 3000) -> DataFrame:
    """Return the first ``n_rows`` ratings, sorted in arrival order."""
    return first_rows(load_training_ratings(spark, data_dir), n_rows, ["play_id"])


def drop_leading_rows(
    spark: SparkSession, data_dir: str, *, n_rows: int = 3000
) -> DataFrame:
    """Drop the earliest ``n_rows`` ratings, returning the exact complement of ``head_rows``."""
    split_df = leading_rows_split(spark, data_dir, n_rows=n_rows)
    return split_df.filter(splits.in_split("train")).drop("split")


def random_split(
    spark: SparkSession,
    data_dir: str,
    *,
    n_trials: int = 2,
    test_share: float = 0.001,
    seed: int = 42,
) -> DataFrame:
    """Draw a separate random train/test split for each trial, deterministic for a given seed."""
    return splits.random_splits(
        load_training_ratings(spark, data_dir), n_trials, test_share, seed
    )


def pair_hash_split(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Split deterministically on a hash of (player, game), so no pair appears in both sets."""
    return splits.hash_split(
        load_training_ratings(spark, data_dir), PAIR_KEY, test_share, seed
    )


def block_folds(spark: SparkSession, data_dir: str, *, n_folds: int = 4) -> DataFrame:
    """Split the holdout ratings into contiguous, equal-sized folds in arrival order."""
    return splits.with_folds(holdout_ratings(spark, data_dir), "play_id", n_folds)


def fold_training_sets(
    spark: SparkSession, data_dir: str, *, n_folds: int = 4, output: str | None = None
) -> DataFrame:
    """Write each cross-validation fold's train and test sets, and report their sizes and coverage.

    Each rating is written once to ``<output>/folds``, partitioned by its test fold.
    ``splits.in_fold`` and its negation select a fold's test and train sets via partition pruning.
    """
    test_df = block_folds(spark, data_dir, n_folds=n_folds).drop("row_index")
    ratings = test_df.unionByName(
        load_training_ratings(spark, data_dir), allowMissingColumns=True
    )
    saved_folds = overwrite_table(
        ratings, resolve_output_dir(spark, output) / "folds", ["fold"]
    )
    return fold_coverage(saved_folds, n_folds)
