"""Approximate nearest-neighbour search over players in near-linear time.

Players are sorted by a random-hyperplane LSH signature (Charikar, 2002), which places similar ones
close together, and are compared within contiguous buckets of that ordering. Sorting needs no
training and keeps the buckets balanced, even when many players have the same vector.

The search measures its recall on probe players whose exact neighbours are known, and adds
orderings until it reaches the target. Every pass is linear in the number of players. Exact search
is used only for the probes, trials that fit in one bucket, and the few players at the very end of
a partition.
"""

import itertools
import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from ludorec.functions.batches import (
    Batches,
    ArrowRows,
    coalesce_batches,
    split_runs,
    to_matrix,
)
from ludorec.operators.joins import join_dimension
from ludorec.operators.ordering import top_rows
from ludorec.operators.products import top_k_for_small_side
from ludorec.operators.similarity import exclude_self_matches, normalize_vectors
from ludorec.runtime.scratch import checkpoint
from ludorec.runtime.shipping import map_batches
from ludorec.runtime.small_tables import collect_settings_rows

log = logging.getLogger(__name__)

KEY = ["trial_id", "id"]
SIGNATURES_SCHEMA = (
    "trial_id BIGINT, id BIGINT, features ARRAY<DOUBLE>, ordering INT, signature BIGINT"
)
NEAREST_SCHEMA = (
    "trial_id BIGINT, id BIGINT, nearest ARRAY<STRUCT<cost: DOUBLE, other_id: BIGINT>>"
)

SIGNATURE_BITS = 62
BUCKET_SIZE = 1024
N_PROBES = 256
# The number of orderings doubles for this many passes, then grows linearly.
DOUBLING_PASSES = 5
# The search fails after this many consecutive passes without an improvement in recall.
MAX_STALLED_PASSES = 5
# Higher ranks need more orderings: the first pass uses one per this many dimensions.
DIMENSIONS_PER_ORDER = 3


def find_nearest_players(
    players: DataFrame,
    k: int,
    recall: float = 0.95,
    tolerance: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Find ``k`` neighbours, with exact cosine similarities, for each player with a non-zero vector.

    In each trial, at least a fraction ``recall`` of the probes' neighbours score no more than
    ``tolerance`` below the true ``k``-th nearest. Raises ``RuntimeError`` if the search stalls
    below that target.
    """
    if not 0 < k < BUCKET_SIZE // 2:
        raise ValueError(f"k must lie between 1 and {BUCKET_SIZE // 2 - 1}")
    units = checkpoint(normalize_vectors(players, "pub_id"))
    probes = top_rows(units, N_PROBES, [xxhash64(lit(seed), "id")], ["trial_id"]).drop(
        "place"
    )
    thresholds = checkpoint(
        _exact(units, probes, k)
        .groupBy(KEY)
        .agg((F.min("score") - tolerance).alias("bar"))
    )
    trial_sizes = collect_settings_rows(units.groupBy("trial_id").count())
    small_trials = [
        trial_id for trial_id, n_players in trial_sizes if n_players <= BUCKET_SIZE
    ]
    found = _search_until_recall(
        units, thresholds.filter(~col("trial_id").isin(small_trials)), k, recall, seed
    )
    # The last bucket of a partition can be too small to provide k neighbours.
    needs_exact = col("trial_id").isin(small_trials) | (size("nearest") < k)
    nearest = _explode_neighbours(found.filter(~needs_exact))
    fallback_players = found.filter(needs_exact)
    if not fallback_players.isEmpty():
        nearest = nearest.unionByName(
            _exact(units, units.join(fallback_players, KEY, "left_semi"), k)
        )
    return nearest.toDF("trial_id", "pub_id", "place", "other_pub_id", "similarity")


def _exact(units: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    return top_k_for_small_side(exclude_self_matches(units), checkpoint(asked), k)


def _search_until_recall(
    units: DataFrame, thresholds: DataFrame, k: int, recall: float, seed: int
) -> DataFrame:
    """Search until every trial reaches the target recall, then return each player's top candidates."""
    found, pending_vectors, history = None, units, []
    for pass_idx in itertools.count():
        candidates = _search_candidates(pending_vectors, k, pass_idx, seed)
        found = checkpoint(
            _merge_candidates(
                candidates if found is None else candidates.union(found), k
            )
        )
        recalls = _measure_recall(found, thresholds)
        log.info("look-alike recall by trial after pass %d: %s", pass_idx + 1, recalls)
        below_target = {
            trial_id: measured
            for trial_id, measured in recalls.items()
            if measured < recall
        }
        if not below_target:
            return found
        if history[-MAX_STALLED_PASSES:] == [below_target] * MAX_STALLED_PASSES:
            raise RuntimeError(
                f"the look-alike search stalled below {recall}, at {below_target}"
            )
        history.append(below_target)
        pending_vectors = units.filter(col("trial_id").isin(*below_target))


def _search_candidates(units: DataFrame, k: int, pass_idx: int, seed: int) -> DataFrame:
    """Return one candidate list per player and ordering, using new orderings on each pass."""
    orderings_per_round = ceil(size("features") / DIMENSIONS_PER_ORDER).cast("int")
    orderings = sequence(
        orderings_per_round * _rounds_before(pass_idx),
        orderings_per_round * _rounds_before(pass_idx + 1) - 1,
    )
    sort_keys = ["trial_id", "ordering", "signature", "id"]
    return (
        units.withColumn("ordering", explode(orderings))
        .transform(
            map_batches, partial(_compute_signatures, seed=seed), SIGNATURES_SCHEMA
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .transform(map_batches, partial(_search_buckets, k=k), NEAREST_SCHEMA)
    )


def _rounds_before(pass_idx: int) -> int:
    return (
        2 ** min(pass_idx, DOUBLING_PASSES)
        // 2
        * max(pass_idx - DOUBLING_PASSES + 1, 1)
    )


def _merge_candidates(candidates: DataFrame, k: int) -> DataFrame:
    ranked = array_distinct(sort_array(flatten(collect_list("nearest"))))
    return candidates.groupBy(KEY).agg(F.slice(ranked, 1, k).alias("nearest"))


def _explode_neighbours(found: DataFrame) -> DataFrame:
    return found.select(*KEY, posexplode("nearest").alias("index", "match")).select(
        *KEY,
        (col("index") + 1).alias("place"),
        "match.other_id",
        (0 - col("match.cost")).alias("score"),
    )


def _measure_recall(found: DataFrame, thresholds: DataFrame) -> dict[int, float]:
    is_hit = (col("score") >= col("bar")).cast("int")
    return dict(
        join_dimension(_explode_neighbours(found), thresholds, KEY)
        .groupBy("trial_id")
        .agg(avg(is_hit))
        .collect()
    )


def _compute_signatures(batches: Batches, seed: int) -> Batches:
    for batch in batches:
        sorted_batch = batch.sort_by(
            [("trial_id", "ascending"), ("ordering", "ascending")]
        )
        for group in split_runs(sorted_batch, "trial_id", "ordering"):
            vectors = to_matrix(group["features"])
            hyperplanes = _sample_hyperplanes(
                vectors.shape[1], seed, group["ordering"][0].as_py()
            )
            signature = (vectors @ hyperplanes > 0) @ (
                1 << np.arange(SIGNATURE_BITS)[::-1]
            )
            yield group.append_column("signature", pa.array(signature))


def _sample_hyperplanes(rank: int, seed: int, ordering: int) -> np.ndarray:
    """Sample normals in orthogonal sets, which split the sphere more evenly than independent ones."""
    rng = np.random.default_rng([seed, ordering])
    gaussian_matrices = rng.standard_normal(
        (math.ceil(SIGNATURE_BITS / rank), rank, rank)
    )
    return np.hstack(np.linalg.qr(gaussian_matrices).Q)[:, :SIGNATURE_BITS]


def _search_buckets(batches: Batches, k: int) -> Batches:
    for chunk in coalesce_batches(batches, 16 * BUCKET_SIZE):
        for group in split_runs(chunk, "trial_id", "ordering"):
            bounds = np.linspace(
                0, len(group), math.ceil(len(group) / BUCKET_SIZE) + 1, dtype=int
            )
            for start, stop in zip(bounds, bounds[1:]):
                yield _find_nearest_in_bucket(group.slice(start, stop - start), k)


def _find_nearest_in_bucket(bucket: ArrowRows, k: int) -> pa.RecordBatch:
    """Select neighbours in single precision, then compute each cost as the negated exact cosine."""
    ids = bucket["id"].to_numpy()
    vectors = to_matrix(bucket["features"])
    row_idx = np.arange(len(ids))
    k = min(k, len(ids) - 1)
    cosines = vectors.astype(np.float32) @ vectors.T.astype(np.float32)
    cosines[row_idx, row_idx] = -np.inf
    neighbour_idx = np.empty((len(ids), k), dtype=np.intp)
    for place in range(k):
        neighbour_idx[:, place] = cosines.argmax(axis=1)
        cosines[row_idx, neighbour_idx[:, place]] = -np.inf
    # Summing one dimension at a time gives a pair a bit-identical cost in every ordering, so the
    # merge can deduplicate it.
    costs = np.zeros(neighbour_idx.shape)
    for values in vectors.T:
        costs -= values[:, None] * values[neighbour_idx]
    matches = pa.StructArray.from_arrays(
        [costs.ravel(), ids[neighbour_idx].ravel()], ["cost", "other_id"]
    )
    nearest = pa.ListArray.from_arrays(
        np.arange(len(ids) + 1, dtype=np.int32) * k, matches
    )
    return pa.record_batch(
        {"trial_id": bucket["trial_id"].to_numpy(), "id": ids, "nearest": nearest}
    )
