"""Holdout splits and cross-validation folds, independent of partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, when

from ludorec.functions.draws import md5_bucket, hash_uniform
from ludorec.operators.ordering import first_rows, with_copy_number, with_position
from ludorec.operators.scoring import replicate_per_trial
from ludorec.runtime import settings


def in_split(split: str) -> Column:
    """Return a predicate matching rows in the given ``split``, ``"train"`` or ``"test"``."""
    return col("split") == split


def in_fold(fold: int) -> Column:
    """Return a predicate matching the fold's test rows.

    All other rows, including those with a null ``fold``, form its training set.
    """
    return col("fold").eqNullSafe(fold)


def is_sampled(keys: Sequence[Column | str], fraction: float, seed: int) -> Column:
    """Return a predicate that is true with probability ``fraction``, independently per key."""
    _check_share(fraction)
    return hash_uniform(seed, *keys) < fraction


def hash_split(
    df: DataFrame, keys: Sequence[str], test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` by hashing the keys, so assignments stay stable when new data arrives."""
    _check_share(test_share)
    return _with_split(df, md5_bucket(seed, 1000, *keys) < round(1000 * test_share))


def random_splits(
    df: DataFrame, n_trials: int, test_share: float, seed: int
) -> DataFrame:
    """Replicate each row per ``trial_id``, with a new random ``split`` for each trial.

    Duplicate rows are sampled independently.
    """
    replicated = replicate_per_trial(with_copy_number(df), range(n_trials))
    return _with_split(
        replicated, is_sampled(replicated.columns, test_share, seed)
    ).drop("copy_no")


def leading_split(df: DataFrame, key: str, n_test: int) -> DataFrame:
    """Add ``split``, marking exactly the first ``n_test`` rows by a non-null key as the test set.

    For a small test set, only the boundary key is looked up, which avoids a global sort.
    """
    if n_test > settings.chunk_rows(df.sparkSession):
        return _split_by_position(df, key, n_test)
    head_counts = first_rows(df.select(key), n_test + 1, [key]).groupBy(key).count()
    n_head, boundary, n_ties = head_counts.agg(
        F.sum("count"), F.max(key), max_by("count", key)
    ).first()
    if (n_head or 0) <= n_test:
        return _with_split(df, lit(True))
    if n_ties == 1:
        return _with_split(df, col(key) < boundary)
    ties = _split_by_position(df.filter(col(key) == boundary), key, n_ties - 1)
    return _with_split(
        df.filter(col(key) != boundary), col(key) < boundary
    ).unionByName(ties)


def with_folds(
    df: DataFrame, key: str, n_folds: int, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_index`` in key order, and ``fold`` in contiguous blocks of ``floor(N / n_folds)``.

    Remainder rows get a null fold, so they are always used for training and never for testing.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    fold_index = expr(f"position div nullif(group_size div {n_folds}, 0)")
    return with_position(df, [key], group_keys).select(
        col("position").alias("row_index"),
        *df.columns,
        when(fold_index < n_folds, fold_index).cast("int").alias("fold"),
    )


def _split_by_position(df: DataFrame, key: str, n_test: int) -> DataFrame:
    split_df = _with_split(with_position(df, [key]), col("position") < n_test)
    return split_df.select(*df.columns, "split")


def _with_split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def _check_share(test_share: float) -> None:
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
