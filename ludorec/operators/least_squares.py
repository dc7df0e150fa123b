"""Fit the player or game vectors while holding the other side's vectors fixed.

This is the fold-in step, and also half an iteration of alternating least squares. Tasks stream
through the rows and keep only sums, so a player's or game's rows need not fit in memory.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode

from ludorec.functions import ridge
from ludorec.functions.batches import (
    Batches,
    ArrowRows,
    group_by_trial,
    coalesce_batches,
    find_run_starts,
    to_list_array,
    to_matrix,
)
from ludorec.operators.joins import join_dimension, salted_join
from ludorec.operators.scoring import replicate_per_trial
from ludorec.runtime import settings
from ludorec.runtime.shipping import map_batches

Penalties = Mapping[int, ridge.Penalty]

TOTAL_COLUMNS = ("weight", "total", "squares")
SUMS_SCHEMA = "trial_id BIGINT, id BIGINT, sums ARRAY<DOUBLE>"
VECTORS_SCHEMA = (
    "trial_id BIGINT, id BIGINT, n_ratings BIGINT, features ARRAY<DOUBLE>, "
    "squared_error DOUBLE, objective DOUBLE"
)
# Size of the partial sums that a task buffers for map-side aggregation.
HELD_BYTES = 16 << 20


def rating_totals() -> list[Column]:
    """Return the ``TOTAL_COLUMNS`` aggregates: count, sum and sum of squares of ``rating``."""
    rating = col("rating").cast("double")
    totals = [count("*").cast("double"), F.sum(rating), F.sum(rating * rating)]
    return [total.alias(name) for total, name in zip(totals, TOTAL_COLUMNS)]


def pair_totals(ratings: DataFrame, implicit: bool = False) -> DataFrame:
    """Aggregate ratings to one row of ``TOTAL_COLUMNS`` per player-game pair.

    For implicit feedback, a pair counts as a single rating of 1 if any of its ratings is positive,
    and has zero weight otherwise.
    """
    has_positive = F.max(col("rating") > 0).cast("double")
    totals = (
        [has_positive.alias(name) for name in TOTAL_COLUMNS]
        if implicit
        else rating_totals()
    )
    key_columns = [col(name).cast("long").alias(name) for name in ("pub_id", "game_id")]
    return ratings.groupBy(key_columns).agg(*totals)


def per_rating_totals(ratings: DataFrame) -> DataFrame:
    """Add the ``pair_totals`` columns to each rating, for streams that aggregate downstream."""
    rating = col("rating").cast("double")
    return ratings.withColumns(
        dict(zip(TOTAL_COLUMNS, [lit(1.0), rating, rating * rating]))
    )


def build_observations(
    pairs: DataFrame,
    owner: str,
    fixed_vectors: DataFrame,
    fixed_id: str,
    trial_ids: Iterable[int],
) -> DataFrame:
    """Return each pair's ``owner`` column as ``id``, its ``TOTAL_COLUMNS`` and fixed ``features``.

    Pairs with a ``trial_id`` column join to that trial only; otherwise to all of ``trial_ids``.
    """
    join_keys = ["trial_id", fixed_id] if "trial_id" in pairs.columns else [fixed_id]
    vectors = fixed_vectors.filter(col("trial_id").isin(list(trial_ids)))
    joined = join_dimension(
        pairs, vectors.select("trial_id", fixed_id, "features"), join_keys
    )
    return joined.select("trial_id", col(owner).alias("id"), "features", *TOTAL_COLUMNS)


def fit_players(pairs: DataFrame, games: DataFrame, penalties: Penalties) -> DataFrame:
    """Fit each player's vector for every trial in ``penalties``, ignoring games without a vector."""
    observations = _repartition_by_id(
        build_observations(pairs, "pub_id", games, "game_id", penalties)
    )
    vectors = map_batches(
        observations,
        lambda batches: _solve_batches(
            _merge_sorted_sums(_sum_observations(batches)), penalties
        ),
        VECTORS_SCHEMA,
    )
    return vectors.withColumnRenamed("id", "pub_id")


def compute_pair_contributions(
    pairs: DataFrame, games: DataFrame, penalties: Penalties
) -> DataFrame:
    """Compute each pair's contribution, ``part``, to the ``fit_players`` vector in each trial.

    This is the vector the player would get with all other ratings set to 0. Pairs with a zero
    total are skipped.
    """
    observations = _repartition_by_id(
        build_observations(pairs, "pub_id", games, "game_id", penalties)
    )
    sums = partial_sums(observations).withColumnRenamed("id", "pub_id")
    rated = join_dimension(pairs.filter("total != 0"), games, ["game_id"])

    def solve_contributions(batches: Batches) -> Batches:
        for batch in batches:
            for trial_id, rows in group_by_trial(batch, "pub_id"):
                player_sums = to_matrix(rows["sums"]).copy()
                features = to_matrix(rows["features"])
                ridge.unpack_sums(player_sums)[1][..., 0] = (
                    features * rows["total"].to_numpy()[:, None]
                )
                contrib_vectors = to_list_array(
                    ridge.solve_sums(player_sums, penalties[trial_id]).vectors
                )
                yield rows.select(["trial_id", "pub_id", "game_id"]).append_column(
                    "part", contrib_vectors
                )

    schema = "trial_id BIGINT, pub_id BIGINT, game_id BIGINT, part ARRAY<DOUBLE>"
    return map_batches(
        salted_join(rated, sums, ["trial_id", "pub_id"]), solve_contributions, schema
    )


def fit_new_players(
    pairs: DataFrame, players: DataFrame, games: DataFrame, penalties: Penalties
) -> DataFrame:
    """Run ``fit_players`` for only the players that have no vector in a given trial."""
    new_player_pairs = replicate_per_trial(pairs, penalties).join(
        players, ["trial_id", "pub_id"], "left_anti"
    )
    return fit_players(new_player_pairs, games, penalties)


def fit_games(pairs: DataFrame, players: DataFrame, penalties: Penalties) -> DataFrame:
    """Fit game vectors like ``fit_players``, allowing for heavy skew towards popular games.

    Pairs are pre-aggregated right after the join to players, a chunk at a time and without sorting.
    """
    observations = build_observations(pairs, "game_id", players, "pub_id", penalties)
    chunk_rows = settings.chunk_rows(pairs.sparkSession)
    sums = map_batches(
        observations,
        lambda batches: _merge_unsorted_sums(
            _sum_observations(coalesce_batches(batches, chunk_rows))
        ),
        SUMS_SCHEMA,
    )
    return solve_normal_equations(sums, penalties).withColumnRenamed("id", "game_id")


def partial_sums(observations: DataFrame) -> DataFrame:
    """Reduce ``build_observations`` rows to partial sums per trial and id, without a shuffle."""
    return map_batches(
        observations,
        lambda batches: _merge_sorted_sums(_sum_observations(batches)),
        SUMS_SCHEMA,
    )


def merge_partial_sums(sums: DataFrame) -> DataFrame:
    """Merge partial sums into one row per trial and id."""
    return map_batches(_repartition_by_id(sums), _merge_sorted_sums, SUMS_SCHEMA)


def solve_normal_equations(sums: DataFrame, penalties: Penalties) -> DataFrame:
    """Merge partial sums and solve the normal equations for one vector per trial and id."""
    return map_batches(
        _repartition_by_id(sums),
        lambda batches: _solve_batches(_merge_sorted_sums(batches), penalties),
        VECTORS_SCHEMA,
    )


def gram_matrices(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Compute the rank-by-rank Gram matrix of each trial's vectors."""
    observations = vectors.select(
        "trial_id",
        lit(0).cast("long").alias("id"),
        "features",
        *(lit(1.0).alias(name) for name in TOTAL_COLUMNS),
    )
    totals = merge_partial_sums(partial_sums(observations)).toArrow()
    return {
        trial_id: ridge.unpack_sums(sums)[0][0]
        for trial_id, _, sums in _aggregate_sums_by_trial(totals)
    }


def explode_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    """Explode fitted vectors to one row per element, with its index ``dim`` and value ``weight``."""
    return vectors.select(
        "trial_id",
        id_column,
        "n_ratings",
        posexplode("features").alias("dim", "weight"),
    ).select("trial_id", id_column, "dim", "n_ratings", "weight")


def build_sums_batch(
    trial_id: int, ids: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    """Build an Arrow record batch matching ``SUMS_SCHEMA``."""
    return pa.record_batch(
        {
            "trial_id": np.full(len(ids), trial_id),
            "id": ids,
            "sums": to_list_array(sums),
        }
    )


def _repartition_by_id(df: DataFrame) -> DataFrame:
    return df.repartition("trial_id", "id").sortWithinPartitions("trial_id", "id")


def _sum_observations(observations: Iterable[ArrowRows]) -> Batches:
    for batch in observations:
        for trial_id, trial_rows in group_by_trial(batch, "id"):
            ids, group_idx = np.unique(trial_rows["id"].to_numpy(), return_inverse=True)
            totals = [trial_rows[name].to_numpy() for name in TOTAL_COLUMNS]
            problems = ridge.build_problems(
                group_idx, np.arange(len(trial_rows)), *totals
            )
            fixed_vectors = to_matrix(trial_rows["features"])
            sums = np.zeros((len(ids), ridge.sums_width(fixed_vectors.shape[1])))
            ridge.accumulate_sums(problems, fixed_vectors, sums, np.arange(len(ids)))
            yield build_sums_batch(trial_id, ids, sums)


def _aggregate_sums_by_trial(
    rows: ArrowRows,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Aggregate partial sums by id, yielding ``(trial_id, ascending ids, sums)`` for each trial."""
    for trial_id, trial_rows in group_by_trial(rows, "id"):
        ids = trial_rows["id"].to_numpy()
        sums = to_matrix(trial_rows["sums"])
        starts = find_run_starts(ids)
        yield trial_id, ids[starts], np.add.reduceat(sums, starts)


def _merge_unsorted_sums(sums: Batches) -> Batches:
    """Merge unsorted partial sums by key, flushing when the merged buffer exceeds ``HELD_BYTES``."""

    def merge_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        return [
            build_sums_batch(*trial_sums)
            for trial_sums in _aggregate_sums_by_trial(pa.Table.from_batches(batches))
        ]

    buffer, buffer_bytes = [], 0
    for batch in sums:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes > 2 * HELD_BYTES:
            buffer = merge_batches(buffer)
            buffer_bytes = sum(merged.nbytes for merged in buffer)
            if buffer_bytes > HELD_BYTES:
                yield from buffer
                buffer, buffer_bytes = [], 0
    if buffer:
        yield from merge_batches(buffer)


def _merge_sorted_sums(sums: Batches) -> Batches:
    """Merge consecutive rows with the same key; sorted input gives one row per key.

    The last key of each batch is buffered, since it may continue in the next batch.
    """
    pending_key = pending_sums = None
    for batch in sums:
        for trial_id, ids, merged_sums in _aggregate_sums_by_trial(batch):
            if pending_key == (trial_id, ids[0]):
                merged_sums[:1] += pending_sums
            elif pending_key is not None:
                yield build_sums_batch(
                    pending_key[0], np.array(pending_key[1:]), pending_sums
                )
            if len(ids) > 1:
                yield build_sums_batch(trial_id, ids[:-1], merged_sums[:-1])
            pending_key = (trial_id, ids[-1])
            pending_sums = merged_sums[-1:]
    if pending_key is not None:
        yield build_sums_batch(pending_key[0], np.array(pending_key[1:]), pending_sums)


def _solve_batches(merged_sums: Batches, penalties: Penalties) -> Batches:
    for batch in merged_sums:
        sums = to_matrix(batch["sums"])
        penalty = penalties[batch["trial_id"][0].as_py()]
        vectors, errors, objective = ridge.solve_sums(sums, penalty)
        yield pa.record_batch(
            {
                "trial_id": batch["trial_id"],
                "id": batch["id"],
                "n_ratings": sums[:, 0].astype(np.int64),
                "features": to_list_array(vectors),
                "squared_error": errors,
                "objective": objective,
            }
        )
