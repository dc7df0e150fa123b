"""ALS solver that joins packed pairs with the factors they need, for catalogues of any size.

The pairs are packed once by player and once by game into cached partitions of bounded size. Each
iteration shuffles only factors between partitions and never collects them to the driver. The
results match those of the block solver.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ludorec.operators.als import parts
from ludorec.operators.als.params import AlsParams, Loss
from ludorec.operators.als.sets import TrainingSets
from ludorec.operators.joins import find_hot_keys, union_all
from ludorec.operators.least_squares import TOTAL_COLUMNS
from ludorec.operators.ratings import PAIR_KEY
from ludorec.runtime import settings
from ludorec.runtime.scratch import checkpoint, checkpoint_to_parquet
from ludorec.runtime.shipping import map_batches, ship_package
from ludorec.runtime.threads import run_concurrently

VECTORS_SCHEMA = "trial_id BIGINT, id BIGINT, n_ratings BIGINT, features ARRAY<DOUBLE>, squared_error DOUBLE"
# An id with more pairs than this gets one row of partial sums per partition instead of factors.
HOT_KEY_PAIRS = 1000
# Per-partition limits, in chunks: factor vectors received (at ranks up to 10) and pairs stored.
VECTOR_CHUNKS_PER_PARTITION = 32
PAIR_CHUNKS_PER_PARTITION = 64


class JoinSolver:
    """Caches the player and game partitions, and checkpoints the game factors to shared storage."""

    def __init__(
        self, sets: TrainingSets, trials: Mapping[int, AlsParams], games: DataFrame
    ):
        ship_package(sets.spark)
        ranks = Counter()
        for trial_id, params in trials.items():
            ranks[sets.of_trial[trial_id]] += params.rank
        training_pairs = sets.separate_pairs().where(col("set_id").isin(*ranks))
        pairs = _flag_hot_keys(checkpoint_to_parquet(training_pairs))
        self._parts_of_set = _plan_partitions(pairs, ranks)
        self._n_parts = sum(map(len, self._parts_of_set.values()))
        self._player_parts, self._game_parts = run_concurrently(
            sets.spark,
            partial(self._pack, pairs, *PAIR_KEY),
            partial(self._pack, pairs, *PAIR_KEY[::-1]),
        )
        partitions_by_trial = {
            trial_id: self._parts_of_set[sets.of_trial[trial_id]] for trial_id in trials
        }
        partition_id = _partition_for_id(
            "game_id", "trial_id", partitions_by_trial
        ).alias("part")
        initial_factors = games.select(
            partition_id, "trial_id", col("game_id").alias("id"), "features"
        )
        states = checkpoint(
            self._meet(
                self._game_parts, initial_factors, parts.start, parts.STATES_SCHEMA
            )
        )
        self._states_of = dict.fromkeys(trials, states)

    def iterate(self, trials: Mapping[int, AlsParams]) -> dict[int, Loss]:
        """Update the player and then the game factors, and return each trial's loss."""
        reply_fn, solve_fn = (
            partial(fn, trials=dict(trials)) for fn in (parts.answer, parts.solve)
        )
        messages = self._meet(
            self._player_parts,
            self._from_games(trials),
            reply_fn,
            parts.MESSAGES_SCHEMA,
        )
        states = checkpoint(
            self._meet(self._game_parts, messages, solve_fn, parts.STATES_SCHEMA)
        )
        self._states_of |= dict.fromkeys(trials, states)
        partial_losses = {}
        for trial_id, *loss in states.select("trial_id", *Loss._fields).collect():
            partial_losses.setdefault(trial_id, []).append(loss)
        return {
            trial_id: Loss(*map(sum, zip(*losses)))
            for trial_id, losses in partial_losses.items()
        }

    def players(self, trials: Mapping[int, AlsParams]) -> DataFrame:
        """Compute all player factors from the current game factors."""
        solve_fn = partial(parts.solve, trials=dict(trials))
        states = self._meet(
            self._player_parts, self._from_games(trials), solve_fn, parts.STATES_SCHEMA
        )
        return _vectors(states, "pub_id")

    def games(self) -> DataFrame:
        """Return the current game factors."""
        return _vectors(self._states(list(self._states_of)), "game_id").drop(
            "squared_error"
        )

    def close(self) -> None:
        """Unpersist the cached partitions."""
        self._player_parts.unpersist()
        self._game_parts.unpersist()

    def _pack(self, pairs: DataFrame, id_column: str, other_column: str) -> DataFrame:
        layout = self._parts_of_set
        rows = pairs.select(
            "set_id",
            _partition_for_id(id_column, "set_id", layout).alias("part"),
            col(id_column).alias("id"),
            col(f"wide_{id_column}").alias("wide"),
            _partition_for_id(other_column, "set_id", layout).alias("other_part"),
            col(other_column).alias("other"),
            col(f"wide_{other_column}").alias("other_wide"),
            *TOTAL_COLUMNS,
        )
        # For these pairs, the hot key's partition only needs to know where to send its factors.
        is_remote = col("wide") & ~col("other_wide")
        zeroed_columns = dict.fromkeys(["other", *TOTAL_COLUMNS], lit(0))
        routes = rows.where(is_remote).withColumns(zeroed_columns).distinct()
        packed = (
            self._dealt(rows.where(~is_remote).unionByName(routes))
            .groupBy("part")
            .applyInArrow(
                lambda table: parts.pack_partition(table, layout),
                "part INT, packed BINARY",
            )
        )
        cached = self._dealt(checkpoint(packed)).sortWithinPartitions("part").persist()
        # Spark reuses a cached DataFrame's partitioning only after the cache is materialised.
        cached.count()
        return cached

    def _states(self, trial_ids: list[int]) -> DataFrame:
        """Return the game states from the latest iteration of each given trial."""
        trials_by_checkpoint = {}
        for trial_id in trial_ids:
            trials_by_checkpoint.setdefault(self._states_of[trial_id], []).append(
                trial_id
            )
        return union_all(
            df.where(col("trial_id").isin(ids))
            for df, ids in trials_by_checkpoint.items()
        )

    def _from_games(self, trials: Mapping[int, AlsParams]) -> DataFrame:
        schema = from_arrow_schema(parts.MESSAGES_SCHEMA)
        return map_batches(self._states(list(trials)), parts.send, schema)

    def _meet(
        self,
        packed: DataFrame,
        messages: DataFrame,
        fn: Callable[..., pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Cogroup each packed partition with its incoming messages and apply ``fn``."""
        cogrouped = packed.groupBy("part").cogroup(
            self._dealt(messages).groupBy("part")
        )
        return cogrouped.applyInArrow(
            lambda left, right: fn(left, right), from_arrow_schema(schema)
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        # Use at least two partitions, as Spark would reshuffle a single partition of unknown size.
        return df.repartitionById(max(self._n_parts, 2), "part")


def _plan_partitions(pairs: DataFrame, ranks: Mapping[int, int]) -> dict[int, range]:
    """Assign a range of partition ids to each training set, given the sum of its trials' ranks.

    Each extra partition receives its own copy of many factors. Unless the data size requires more
    partitions, the square root of the cores per set balances shuffle volume against task duration.
    """
    spark = pairs.sparkSession
    sizes = _count_pairs(pairs)
    parallelism = math.ceil(
        math.sqrt(spark.sparkContext.defaultParallelism / len(ranks))
    )
    layout, start = {}, 0
    for set_id, rank in ranks.items():
        pair_chunks, vector_chunks = (
            n // settings.chunk_rows(spark) + 1 for n in sizes.get(set_id, (0, 0))
        )
        min_for_pairs = math.ceil(pair_chunks / PAIR_CHUNKS_PER_PARTITION)
        min_for_vectors = math.ceil(
            vector_chunks * max(rank / 10, 1) / VECTOR_CHUNKS_PER_PARTITION
        )
        layout[set_id] = range(
            start,
            start + max(min_for_pairs, min_for_vectors, min(pair_chunks, parallelism)),
        )
        start = layout[set_id].stop
    return layout


def _count_pairs(pairs: DataFrame) -> dict[int, tuple[int, int]]:
    """Count each set's pairs and estimate the maximum number of factor vectors either side needs.

    All pairs of a hot key share its one vector, and their other ids are solved locally.
    """
    is_not_hot = [~col(f"wide_{name}") for name in PAIR_KEY]
    n_vectors = greatest(
        count_if(is_not_hot[0] & is_not_hot[1]), *map(approx_count_distinct, PAIR_KEY)
    )
    counts = pairs.groupBy("set_id").agg(count("*"), n_vectors)
    return {row.set_id: row[1:] for row in counts.collect()}


def _flag_hot_keys(pairs: DataFrame) -> DataFrame:
    """Add the hot key flags ``wide_pub_id`` and ``wide_game_id``."""
    flagged = pairs
    threshold = min(HOT_KEY_PAIRS, settings.chunk_rows(pairs.sparkSession))
    for name in PAIR_KEY:
        hot_keys = find_hot_keys(pairs, ["set_id", name], threshold)
        flagged = flagged.join(broadcast(hot_keys), ["set_id", name], "left")
        flagged = flagged.withColumn(f"wide_{name}", isnotnull("_pieces")).drop(
            "_pieces"
        )
    return flagged


def _partition_for_id(
    id_column: str, group_column: str, layout: Mapping[int, range]
) -> Column:
    """Hash an id to one of the partitions that ``layout`` assigns to its ``group_column`` value."""
    id_hash = xxhash64(col(id_column).cast("long"))
    cases = (
        when(col(group_column) == key, ids.start + pmod(id_hash, len(ids)))
        for key, ids in layout.items()
    )
    return coalesce(*cases).cast("int")


def _vectors(states: DataFrame, id_column: str) -> DataFrame:
    factors = map_batches(states, parts.list_vectors, VECTORS_SCHEMA)
    return factors.withColumnRenamed("id", id_column)
