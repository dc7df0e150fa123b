"""Data profiling for ratings, and cold-start coverage of test sets.

Ratings are aggregated to one row per player and game before any join or distinct count, so
shared accounts and heavily duplicated rows do not cause task skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    when,
)

from ludorec.functions.measures import n_positive
from ludorec.operators.joins import find_hot_keys, join_dimension
from ludorec.operators.ratings import PAIR_KEY, union_splits
from ludorec.runtime import settings
from ludorec.runtime.scratch import checkpoint, checkpoint_to_parquet
from ludorec.runtime.small_tables import create_local_relation
from ludorec.runtime.threads import run_concurrently

# Number of rating chunks whose pairs one profiling task holds in its hash tables.
CHUNKS_PER_TASK = 8
# (status, player appears in training, game appears in training)
COLD_START_STATUSES = (
    ("warm", True, True),
    ("new_player", False, True),
    ("new_game", True, False),
    ("both_new", False, False),
)


def pair_counts(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Count all ratings (``n``) and positive ratings (``n_positive``) per player-game pair."""
    return ratings.groupBy(*group_cols, *PAIR_KEY).agg(
        count("*").alias("n"), n_positive()
    )


def profile_rating_matrices(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the size, density, class balance, duplicates and skew of both rating matrices."""
    n = col("n")
    positive_count = col("n_positive")
    ratings = union_splits(train, test).select(
        "split",
        *PAIR_KEY,
        lit(1).alias("n"),
        (col("rating") > 0).cast("int").alias("n_positive"),
    )
    marginals = (
        _counts_by_player(ratings.fillna(0, ["n_positive"]))
        .unpivot(["split", "n", "n_positive"], PAIR_KEY, "axis", "id")
        .groupBy("split", (col("axis") == "pub_id").alias("is_player"), "id")
        .agg(
            F.sum(n).alias("n"),
            F.sum(positive_count).alias("n_positive"),
            count("*").alias("pairs"),
            count_if(n > 1).alias("repeated"),
            count_if((positive_count > 0) & (positive_count < n)).alias("conflicting"),
        )
    )
    is_player = col("is_player")
    profile = marginals.groupBy("split").agg(
        _sum_if(is_player, "n").alias("n_ratings"),
        _sum_if(is_player, "n_positive").alias("n_positive"),
        count_if(is_player).alias("n_players"),
        count_if(~is_player).alias("n_games"),
        _sum_if(is_player, "pairs").alias("n_pairs"),
        (
            _sum_if(is_player, "pairs") / count_if(is_player) / count_if(~is_player)
        ).alias("density"),
        _sum_if(is_player, "repeated").alias("n_repeated_pairs"),
        _sum_if(is_player, "conflicting").alias("n_conflicting_pairs"),
        count_if(is_player & (positive_count == 0)).alias("n_zero_players"),
        F.max(when(is_player, n)).alias("max_player_ratings"),
        F.max(when(~is_player, n)).alias("max_game_ratings"),
    )
    splits = create_local_relation(
        train.sparkSession, [["train"], ["test"]], "split STRING"
    )
    count_cols = [name for name in profile.columns if name not in ("split", "density")]
    return splits.join(profile, "split", "left").fillna(0, count_cols)


def mark_known(
    pairs: DataFrame, train: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``player_known`` and ``game_known`` to distinct pairs, per their group's training data."""
    player_key = [*group_cols, "pub_id"]
    game_key = [*group_cols, "game_id"]
    players = train.select(player_key).distinct().withColumn("player_known", lit(True))
    games = train.select(game_key).distinct().withColumn("game_known", lit(True))
    return (
        join_dimension(pairs, checkpoint(games), game_key, "left")
        .join(players, player_key, "left")
        .fillna(False, ["player_known", "game_known"])
    )


def summarize_cold_starts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count test ratings, positives, players and games for each of the ``COLD_START_STATUSES``."""
    flag_cols = ["player_known", "game_known"]
    counts = (
        mark_known(pair_counts(test), train)
        .groupBy(flag_cols)
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("n_positive").alias("n_positive"),
            count_distinct("pub_id").alias("n_players"),
            count_distinct("game_id").alias("n_games"),
        )
    )
    schema = "status STRING, player_known BOOLEAN, game_known BOOLEAN"
    statuses = create_local_relation(train.sparkSession, COLD_START_STATUSES, schema)
    return statuses.join(counts, flag_cols, "left").drop(*flag_cols).fillna(0)


def fold_coverage(ratings: DataFrame, n_folds: int) -> DataFrame:
    """Return each fold's train and test sizes and its number of scorable test rows.

    A player or game is missing from a fold's training set exactly when all its ratings are in that
    fold, so all folds are computed together rather than one training set at a time.
    """
    # Rows with a null fold are always in training; assigning them fold n_folds avoids a special case.
    pairs = checkpoint_to_parquet(
        pair_counts(ratings.fillna(n_folds, ["fold"]), "fold")
    )
    exclusive_fold = when(F.min("fold") == F.max("fold"), F.min("fold")).otherwise(
        n_folds
    )
    players = pairs.groupBy("pub_id").agg(exclusive_fold.alias("fold"))
    games = checkpoint(pairs.groupBy("game_id").agg(exclusive_fold.alias("fold")))
    is_test_fold = col("fold") < n_folds
    scorable = join_dimension(
        pairs.filter(is_test_fold), games, ["game_id", "fold"], "left_anti"
    ).join(players.filter(is_test_fold), ["pub_id", "fold"], "left_anti")
    fold_counts = (
        pairs.groupBy("fold")
        .agg(F.sum("n").alias("n"), F.sum("n_positive").alias("n_positive"))
        .join(players.groupBy("fold").agg(count("*").alias("players")), "fold", "full")
        .join(games.groupBy("fold").agg(count("*").alias("games")), "fold", "full")
        .join(
            scorable.groupBy("fold").agg(F.sum("n").alias("scorable")), "fold", "full"
        )
        .join(ratings.sparkSession.range(n_folds).toDF("fold"), "fold", "full")
        .fillna(0)
    )

    def sum_other_folds(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy()) - col(col_name)

    return fold_counts.select(
        col("fold").cast("int"),
        sum_other_folds("n").alias("n_train"),
        col("n").alias("n_test"),
        sum_other_folds("n_positive").alias("n_train_positive"),
        col("n_positive").alias("n_test_positive"),
        sum_other_folds("players").alias("n_players"),
        sum_other_folds("games").alias("n_games"),
        col("scorable").alias("n_scorable"),
    ).filter(is_test_fold)


def estimate_audience_sizes(ratings: DataFrame, precision: int = 14) -> DataFrame:
    """Count each game's ratings and estimate its distinct players and payers with HyperLogLog.

    The relative standard error is about ``1.04 / sqrt(2 ** precision)``, or 0.8% by default.
    """
    payer_id = when(col("rating") > 0, col("pub_id"))
    # Merge sketches in two levels, so that no reducer receives one from every scan task.
    n_groups = math.isqrt(ratings.rdd.getNumPartitions()) + 1
    salted = ratings.withColumn("_group", spark_partition_id() % n_groups)
    sketches = salted.groupBy("game_id", "_group").agg(
        count("*").alias("n_ratings"),
        hll_sketch_agg("pub_id", precision).alias("players"),
        hll_sketch_agg(payer_id, precision).alias("payers"),
    )
    return sketches.groupBy("game_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("players", "payers")
        ),
    )


def _counts_by_player(ratings: DataFrame) -> DataFrame:
    """Sum ``n`` and ``n_positive`` per split and pair, with a bounded number of rows per task.

    Partitioning by player keeps most of the later per-player aggregation local. Only hot
    players are pre-aggregated by pair and salted by game.
    """
    spark = ratings.sparkSession
    keys = ["split", *PAIR_KEY]
    sums = [F.sum(name).alias(name) for name in ("n", "n_positive")]
    n_rows, hot_keys = run_concurrently(
        spark, ratings.count, lambda: find_hot_keys(ratings, ["pub_id"])
    )
    n_chunks = n_rows // settings.chunk_rows(spark) + 1
    min_partitions = min(n_chunks, spark.sparkContext.defaultParallelism)
    n_partitions = max(min_partitions, math.ceil(n_chunks / CHUNKS_PER_TASK))
    if hot_keys.isEmpty():
        return ratings.repartition(n_partitions, "pub_id").groupBy(keys).agg(*sums)
    hot_pairs = (
        ratings.join(broadcast(hot_keys), "pub_id", "left_semi")
        .groupBy(keys)
        .agg(*sums)
    )
    non_hot_rows = ratings.join(broadcast(hot_keys), "pub_id", "left_anti").withColumn(
        "piece", lit(0)
    )
    salted = non_hot_rows.unionByName(hot_pairs.withColumn("piece", F.hash("game_id")))
    return (
        salted.repartition(n_partitions, "pub_id", "piece")
        .groupBy(*keys, "piece")
        .agg(*sums)
    )


def _sum_if(condition: Column, col_name: str) -> Column:
    return F.sum(when(condition, col(col_name)))
