"""Training sets for jointly fitted models, represented as subsets of one ratings table.

Folds and random holdouts overlap almost entirely, so each rating carries a membership bitmask with
one bit per set. This lets all sets share the same scans and shuffles.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    explode,
    getbit,
    isnotnull,
    lit,
    raise_error,
    when,
)

from ludorec.operators.als.params import AlsParams
from ludorec.operators.joins import find_hot_keys, union_all
from ludorec.operators.least_squares import pair_totals, rating_totals
from ludorec.runtime import settings
from ludorec.runtime.scratch import checkpoint

# Each set uses one bit of a BIGINT bitmask.
MAX_SETS = 63
# Approximate cost of one wave of concurrent sweep trials, measured in rank-10 fits.
DEFAULT_WAVE_WORKLOAD = 8
# A player with more than this fraction of a task's ratings would make that task a straggler.
HOT_FRACTION = 0.25


def find_first_equivalent_conditions(
    df: DataFrame, conditions: Sequence[Column]
) -> list[int]:
    """For each filter condition, return the index of the first semantically equivalent one."""
    filtered_dfs = [df.filter(condition) for condition in conditions]
    return [
        next(
            (
                earlier
                for earlier in range(index)
                if filtered_dfs[earlier].sameSemantics(filtered_df)
            ),
            index,
        )
        for index, filtered_df in enumerate(filtered_dfs)
    ]


class RatingsByPlayer(NamedTuple):
    """Ratings partitioned once and reused across training runs on their subsets.

    ``usual`` is partitioned by player. ``hot`` holds the ratings of players with too many rows for
    one task. It keeps its original partitioning, and each run aggregates it by pair before shuffling.
    """

    usual: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(cls, ratings: DataFrame) -> "RatingsByPlayer":
        """Repartition and checkpoint the ratings, preserving all columns."""
        n_rows = ratings.count()
        n_tasks = _n_tasks(ratings.sparkSession, n_rows, DEFAULT_WAVE_WORKLOAD * n_rows)
        hot_players = find_hot_keys(ratings, ["pub_id"])
        hot_ratings = None
        if not hot_players.isEmpty():
            hot_ratings = checkpoint(
                ratings.join(broadcast(hot_players), "pub_id", "left_semi")
            )
            ratings = ratings.join(broadcast(hot_players), "pub_id", "left_anti")
        return cls(checkpoint(_by_player(ratings, n_tasks)), hot_ratings)


class TrainingSets:
    """The distinct combinations of ratings subset and feedback type, indexed by ``set_id``."""

    def __init__(
        self,
        ratings: DataFrame,
        trials: Mapping[int, AlsParams],
        subsets: Mapping[int, Column],
        by_player: RatingsByPlayer | None = None,
    ):
        conditions = [subsets.get(trial_id, lit(True)) for trial_id in trials]
        set_keys = list(
            zip(
                find_first_equivalent_conditions(ratings, conditions),
                (p.implicit for p in trials.values()),
            )
        )
        distinct_keys = sorted(set(set_keys))
        if len(distinct_keys) > MAX_SETS:
            raise ValueError(
                f"at most {MAX_SETS} different training sets can be fitted together"
            )
        self.spark = ratings.sparkSession
        self._ratings = ratings
        self._by_player = by_player
        self.of_trial = {
            trial_id: distinct_keys.index(key)
            for trial_id, key in zip(trials, set_keys)
        }
        self.implicit = [implicit for _, implicit in distinct_keys]
        self.max_rank = max(params.rank for params in trials.values())
        self._conditions = [conditions[index] for index, _ in distinct_keys]

        self.catalogues = checkpoint(self._count_by_game())
        self.n_games = [0] * len(distinct_keys)
        self.n_ratings = [0] * len(distinct_keys)
        sizes_df = self.catalogues.groupBy("set_id").agg(
            count("*"), F.sum("n"), F.sum("rows")
        )
        set_sizes = sizes_df.collect()
        for set_id, n_games, n_ratings, _ in set_sizes:
            self.n_games[set_id], self.n_ratings[set_id] = n_games, n_ratings
        self.n_rows = round(sum(n_rows for *_, n_rows in set_sizes))
        workload = sum(
            int(self.n_ratings[set_id] * trials[trial_id].effort)
            for trial_id, set_id in self.of_trial.items()
        )
        self._n_tasks = _n_tasks(self.spark, self.n_rows, workload)

    def pairs_by_player(self) -> list[DataFrame]:
        """Return DataFrames of pairs with their ``sets`` bitmask, partitioned by player.

        Each row normally holds one ``rating``. Only a hot player justifies a second shuffle, which
        aggregates a DataFrame to totals per pair and bitmask, with a ``liked`` flag that is true if
        any of those ratings is positive.
        """
        if self._by_player is not None:
            regular_ratings, hot_ratings = self._by_player
            dfs = [self._members(regular_ratings)]
            return (
                dfs
                if hot_ratings is None
                else [*dfs, self._shuffled_pairs(hot_ratings)]
            )
        if self._has_hot_player():
            return [self._shuffled_pairs(self._ratings)]
        return [_by_player(self._members(self._ratings), self._n_tasks)]

    def separate_pairs(self) -> DataFrame:
        """Compute pair totals separately for each set and union them, tagged with ``set_id``."""
        return union_all(
            pair_totals(self._ratings.filter(condition), implicit).withColumn(
                "set_id", lit(set_id)
            )
            for set_id, (condition, implicit) in enumerate(
                zip(self._conditions, self.implicit)
            )
        )

    def _has_hot_player(self) -> bool:
        threshold = max(
            settings.chunk_rows(self.spark),
            int(HOT_FRACTION * self.n_rows / self._n_tasks),
        )
        if self.n_rows <= threshold:
            return False
        return not find_hot_keys(
            self._members(self._ratings), ["pub_id"], threshold
        ).isEmpty()

    def _shuffled_pairs(self, ratings: DataFrame) -> DataFrame:
        liked = F.max(col("rating") > 0).alias("liked")
        pairs = self._members(ratings).groupBy("pub_id", "game_id", "sets")
        return _by_player(pairs.agg(*rating_totals(), liked), self._n_tasks)

    def _members(self, ratings: DataFrame) -> DataFrame:
        membership_bits = (
            when(condition, 1 << set_id).otherwise(0).cast("long")
            for set_id, condition in enumerate(self._conditions)
        )
        return ratings.filter(reduce(or_, self._conditions)).select(
            col("pub_id").cast("long"),
            col("game_id").cast("long"),
            col("rating").cast("double"),
            sum(membership_bits).alias("sets"),
        )

    def _count_by_game(self) -> DataFrame:
        """Count ratings per set and game, failing on null ids or non-finite ratings.

        This is the first pass over the ratings. Each rating adds 1 to ``n`` in every set it belongs
        to, and a total of 1 to ``rows`` across all sets.
        """
        is_valid = (
            isnotnull("pub_id")
            & isnotnull("game_id")
            & (F.abs("rating") < float("inf"))
        )
        validation_error = raise_error("training needs non-null ids and finite ratings")
        return (
            self._members(self._ratings)
            .groupBy("game_id", "sets")
            .agg(F.sum(when(is_valid, 1).otherwise(validation_error)).alias("n"))
            .withColumn("set_id", explode(lit(list(range(len(self.implicit))))))
            .filter(getbit("sets", "set_id") == 1)
            .groupBy("set_id", "game_id")
            .agg(
                F.sum("n").alias("n"), F.sum(col("n") / bit_count("sets")).alias("rows")
            )
        )


def _n_tasks(spark: SparkSession, n_rows: int, workload: int) -> int:
    """Choose the number of tasks per iteration.

    Each task returns sums for every fit, so only the row count justifies more tasks than cores.
    """
    compute_tasks = min(
        settings.iteration_tasks(spark, workload), spark.sparkContext.defaultParallelism
    )
    return max(compute_tasks, settings.iteration_tasks(spark, n_rows))


def _by_player(df: DataFrame, n_tasks: int) -> DataFrame:
    return df.repartition(n_tasks, "pub_id").sortWithinPartitions("pub_id")
