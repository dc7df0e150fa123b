"""K-means clustering of each trial's players into segments with similar preferences.

Several initializations run on a bounded sample, and the best is refined over all players. Each pass
processes all trials together, and duplicate vectors are first aggregated into one weighted row.
"""

from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from ludorec.functions.batches import Batches, ArrowRows, group_by_trial, to_matrix
from ludorec.functions.draws import hash_uniform
from ludorec.operators.ordering import top_rows
from ludorec.runtime.scratch import checkpoint_to_parquet
from ludorec.runtime.shipping import map_batches
from ludorec.runtime.small_tables import create_local_relation, collect_settings_rows

# Up to this size, Spark applies the sample limit within each task before the shuffle.
SAMPLE_SIZE = 1_000
N_STARTS = 20
SAMPLE_ITERATIONS = 25
MEMBERS_SCHEMA = "trial_id BIGINT, pub_id BIGINT, segment INT, distance DOUBLE"
SEGMENTS_SCHEMA = "trial_id BIGINT, segment INT, n_players BIGINT, centre ARRAY<DOUBLE>"

_SUMS_SCHEMA = (
    "trial_id BIGINT, cell BIGINT, dim BIGINT, total DOUBLE, n BIGINT, pub_id BIGINT"
)

Centroids = dict[int, np.ndarray]


def segment_players(
    players: DataFrame, k: int, seed: int, tolerance: float = 0.005
) -> tuple[DataFrame, DataFrame]:
    """Return each player's ``segment`` and centroid ``distance``, plus a per-segment summary.

    Each trial gets ``k`` non-empty segments, or one per distinct vector if there are fewer,
    numbered in order of their minimum ``pub_id``. Iteration stops when no centroid moves by more
    than ``tolerance``.
    """
    if not 0 < k <= SAMPLE_SIZE or not tolerance > 0:
        raise ValueError(
            f"k must lie between 1 and {SAMPLE_SIZE}, and the tolerance above 0"
        )
    weighted_vectors = checkpoint_to_parquet(
        players.groupBy("trial_id", "features").agg(
            count("*").alias("n"), F.min("pub_id").alias("pub_id")
        )
    )
    centroids = _initialize_centroids(weighted_vectors, k, seed)
    segments, active_trials = _compute_cluster_stats(weighted_vectors, centroids), list(
        centroids
    )
    while active_trials:
        means = {
            id_: np.array([mean for *_, mean in segments[id_]]) for id_ in active_trials
        }
        means = {
            id_: new
            for id_, new in means.items()
            if _max_centroid_shift(centroids[id_], new) > tolerance
        }
        new_segments = _compute_cluster_stats(weighted_vectors, means) if means else {}
        # Reject any update that would leave a segment empty.
        active_trials = [
            id_ for id_ in new_segments if len(new_segments[id_]) == len(means[id_])
        ]
        centroids |= {id_: means[id_] for id_ in active_trials}
        segments |= {id_: new_segments[id_] for id_ in active_trials}
    segment_rows = [
        (trial_id, segment_id, n_players, centroid)
        for trial_id, trial_segments in segments.items()
        for segment_id, (_, n_players, centroid) in enumerate(sorted(trial_segments))
    ]
    assign = partial(_assign_segments, borders=centroids, segments=segments)
    assignments = map_batches(players, assign, MEMBERS_SCHEMA)
    return assignments, create_local_relation(
        players.sparkSession, segment_rows, SEGMENTS_SCHEMA
    )


def _initialize_centroids(tastes: DataFrame, k: int, seed: int) -> Centroids:
    """Return each trial's centroids from the best of several k-means runs on a sample.

    Uses priority sampling (Duffield, Lund and Thorup, 2007) of the weighted vectors in ``tastes``.
    """
    prioritized = tastes.withColumn(
        "priority", col("n") / (1 - hash_uniform(seed, "pub_id"))
    )
    sample = top_rows(
        prioritized, SAMPLE_SIZE, [desc("priority")], ["trial_id"]
    ).toArrow()
    centroids = {}
    for trial_id, group in group_by_trial(sample, "place"):
        min_weight = group["priority"][-1].as_py() if len(group) == SAMPLE_SIZE else 0
        points, weights = to_matrix(group["features"]), group["n"].to_numpy().clip(
            min=min_weight
        )
        rng = np.random.default_rng(seed)
        runs = (
            _run_kmeans(points, weights, min(k, len(points)), rng)
            for _ in range(N_STARTS)
        )
        centroids[trial_id] = min(
            runs, key=lambda run: weights @ _squared_distances(points, run).min(axis=1)
        )
    return centroids


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ initialization (Arthur and Vassilvitskii, 2007).

    Stops early if an update would leave a cluster empty.
    """
    centroids = points[:0]
    min_sq_dists = np.ones(len(points))
    for _ in range(k):
        index = rng.choice(
            len(points), p=weights * min_sq_dists / (weights @ min_sq_dists)
        )
        centroids = np.vstack([centroids, points[index]])
        min_sq_dists = _squared_distances(points, centroids).min(axis=1)
    means = centroids
    for _ in range(SAMPLE_ITERATIONS):
        membership = (
            _squared_distances(points, means).argmin(axis=1) == np.arange(k)[:, None]
        ) * weights
        if not membership.any(axis=1).all():
            break
        centroids = means
        means = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids


def _compute_cluster_stats(
    tastes: DataFrame, borders: Centroids
) -> dict[int, list[tuple[int, int, list[float]]]]:
    """Return the minimum ``pub_id``, player count and mean of each non-empty cluster, by trial.

    Each weighted vector in ``tastes`` is assigned to its nearest centroid in ``borders``.
    """
    active_vectors = tastes.filter(col("trial_id").isin(list(borders)))
    stats = collect_settings_rows(
        map_batches(
            active_vectors, partial(_sum_by_cluster, borders=borders), _SUMS_SCHEMA
        )
        .groupBy("trial_id", "cell", "dim")
        .agg(F.min("pub_id"), F.sum("n"), F.sum("total") / F.sum("n"))
    )
    segments = {trial_id: [] for trial_id in borders}
    for (trial_id, _), dim_rows in groupby(stats, lambda row: row[:2]):
        *_, min_ids, sizes, mean = zip(*dim_rows)
        segments[trial_id].append((min_ids[0], sizes[0], list(mean)))
    return segments


def _sum_by_cluster(tastes: Batches, borders: Centroids) -> Batches:
    names = ["trial_id", "cell", "dim", "total", "n", "pub_id"]
    for batch in tastes:
        for trial_id, group in group_by_trial(batch, "pub_id"):
            points, labels = _find_nearest_centroids(group, borders[trial_id])
            for label in np.unique(labels):
                members = group.filter(labels == label)
                counts = members["n"].to_numpy()
                values = (
                    trial_id,
                    label,
                    np.arange(points.shape[1]),
                    counts @ points[labels == label],
                )
                columns = np.broadcast_arrays(
                    *values, counts.sum(), members["pub_id"][0].as_py()
                )
                yield pa.record_batch(list(columns), names)


def _assign_segments(
    players: Batches, borders: Centroids, segments: dict[int, list[tuple]]
) -> Batches:
    for batch in players:
        for trial_id, group in group_by_trial(batch, "pub_id"):
            points, labels = _find_nearest_centroids(group, borders[trial_id])
            min_ids, _, means = map(np.array, zip(*segments[trial_id]))
            segment_ids = min_ids.argsort().argsort().astype(np.int32)
            distances = np.linalg.norm(points - means[labels], axis=1)
            columns = [
                group["trial_id"],
                group["pub_id"],
                segment_ids[labels],
                distances,
            ]
            yield pa.record_batch(
                columns, ["trial_id", "pub_id", "segment", "distance"]
            )


def _find_nearest_centroids(
    rows: ArrowRows, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    points = to_matrix(rows["features"])
    return points, _squared_distances(points, centroids).argmin(axis=1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances, summing in a fixed order so equal vectors get equal results."""
    return sum(np.subtract.outer(x, y) ** 2 for x, y in zip(points.T, centroids.T))


def _max_centroid_shift(before: np.ndarray, after: np.ndarray) -> float:
    return np.linalg.norm(after - before, axis=1).max()
