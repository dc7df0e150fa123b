"""Compare approximate results with exact brute-force results."""

from collections import Counter

import numpy as np
import pytest

from ludorec.operators import lookalikes, products, similarity
from ludorec.operators.quintiles import approx_quintile_boundaries
from ludorec.plans import diagnostics, ratings, serving
from ludorec.runtime import settings
from ludorec.runtime.small_tables import create_local_relation
from ludorec.sources.tables import SCHEMAS
from tests.brute_force import load_vectors
from tests.support import configured, collect_sorted_rows, run_sql


@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_two_level_quintile_merge_stays_within_error_bound(
    spark, monkeypatch, accuracy
):
    monkeypatch.setattr(settings, "MAX_SUMMARIES", 2)
    skewed_df = spark.range(0, 45_000, numPartitions=3).union(
        spark.range(45_000, 50_000, 1, 6)
    )
    rows = collect_sorted_rows(approx_quintile_boundaries(skewed_df, ["id"], accuracy))
    assert [row[:3] for row in rows] == [("id", k, 50_000) for k in range(1, 5)]
    assert all(
        abs(boundary + 1 - 10_000 * k) <= 50_000 / accuracy
        for _, k, _, boundary in rows
    )


def test_quintile_estimates(spark, data_dir):
    plays = run_sql("SELECT login_days, saving FROM game_plays", data_dir).to_pandas()
    rows = ratings.approx_quintile_cuts(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (name, k) for name in plays for k in range(1, 5)
    ]
    for measure, k, n_values, boundary in rows:
        values = np.sort(plays[measure].dropna())
        positions = np.flatnonzero(values == boundary) + 1
        assert n_values == len(values)
        assert np.abs(positions - k * (n_values // 5)).min() <= 0.001 * n_values + 5


def check_cutoffs(spark, data_dir):
    players, games = (
        load_vectors(name, data_dir) for name in ("player_factors", "game_factors")
    )
    matrices = {
        trial_id: np.array(list(vectors.values()))
        for trial_id, vectors in players.items()
    }
    rows = serving.approx_score_cutoffs(spark, data_dir).collect()
    assert (
        len({row[:3] for row in rows}) == len(rows) == 3 * sum(map(len, games.values()))
    )
    for trial_id, game_id, percent, n, cutoff in rows:
        scores = matrices[trial_id] @ games[trial_id][game_id]
        assert n == len(scores) and cutoff in scores
        assert (scores < cutoff).sum() <= n * (percent + 0.5) / 100 + 1
        assert (scores <= cutoff).sum() >= n * (percent - 0.5) / 100 - 1


def test_score_cutoffs(spark, data_dir):
    check_cutoffs(spark, data_dir)


def test_score_cutoffs_with_tiling(spark, odd_dir, as_if_huge):
    check_cutoffs(spark, odd_dir)


def test_score_cutoffs_with_multilevel_merge(spark, larger_sample_dir, monkeypatch):
    monkeypatch.setattr(products, "FAN_IN", 2)
    conf = {
        settings.CHUNK_ROWS_KEY: "1200",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1200",
    }
    with configured(spark, conf):
        check_cutoffs(spark, larger_sample_dir)


def check_lookalikes(actual, players):
    assert set(actual.trial_id) == set(players)
    for trial_id, rows in actual.sort_values(["pub_id", "place"]).groupby("trial_id"):
        ids = np.array(
            sorted(id_ for id_, vector in players[trial_id].items() if vector.any())
        )
        unit_vectors = np.array([players[trial_id][id_] for id_ in ids])
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        cosines = unit_vectors @ unit_vectors.T
        k = min(5, len(ids) - 1)
        np.fill_diagonal(cosines, -np.inf)
        query_idx = np.searchsorted(ids, rows.pub_id)
        neighbour_idx = np.searchsorted(ids, rows.other_pub_id)
        assert list(rows.pub_id) == list(np.repeat(ids, k))
        assert list(rows.place) == list(range(1, k + 1)) * len(ids)
        np.testing.assert_allclose(
            rows.similarity, cosines[query_idx, neighbour_idx], atol=1e-9
        )
        sort_keys = list(zip(rows.pub_id, -rows.similarity, rows.other_pub_id))
        assert sort_keys == sorted(sort_keys) and len(
            set(zip(query_idx, neighbour_idx))
        ) == len(rows)
        thresholds = np.partition(cosines, -k, axis=1)[:, -k] - 0.01
        assert (rows.similarity >= thresholds[query_idx]).mean() >= 0.9


def test_lookalikes(spark, data_dir):
    actual = serving.approx_similar_players(spark, data_dir).toPandas()
    check_lookalikes(actual, load_vectors("player_factors", data_dir))


def test_lookalikes_with_duplicates_small_trials_and_high_dimensions(
    spark, monkeypatch
):
    exact_search_counts = Counter()
    exact_search = lookalikes._exact

    def exact_search_spy(unit_vectors_df, queries_df, k):
        exact_search_counts.update(
            row.trial_id for row in queries_df.select("trial_id").collect()
        )
        return exact_search(unit_vectors_df, queries_df, k)

    monkeypatch.setattr(lookalikes, "_exact", exact_search_spy)
    monkeypatch.setattr(lookalikes, "DIMENSIONS_PER_ORDER", 100)
    rng = np.random.default_rng(3)
    players = {
        1: dict(
            enumerate([np.ones(3)] * 400 + list(rng.integers(-9, 9, (800, 3)) / 8))
        ),
        2: {5: np.array([1.0, 0.0]), 6: np.array([-1.0, 0.0]), 7: np.zeros(2)},
        3: dict(enumerate(rng.integers(-9, 10, (5000, 40)) / 8)),
    }
    rows = [
        (trial, *player)
        for trial, vectors in players.items()
        for player in vectors.items()
    ]
    rows = [(trial, id_, vector.tolist()) for trial, id_, vector in rows] + [
        (4, 1, [1.0])
    ]
    factors_df = create_local_relation(spark, rows, SCHEMAS["player_factors"])
    check_lookalikes(lookalikes.find_nearest_players(factors_df, 5).toPandas(), players)
    assert exact_search_counts[3] <= lookalikes.N_PROBES + 10


def test_audience_overlap_across_game_tiles(spark):
    incidence = np.random.default_rng(5).random((40, 3 * similarity.TILE_GAMES)) < 0.05
    pairs_df = create_local_relation(
        spark, np.argwhere(incidence).tolist() * 2, "pub_id INT, game_id INT"
    )
    overlap = incidence.T.astype(int) @ incidence
    overlapping_pairs = np.argwhere(np.triu(overlap, 1))
    expected = [
        (a, b, overlap[a, b], overlap[a, a], overlap[b, b])
        for a, b in overlapping_pairs
    ]
    assert (
        sorted(
            row[:5] for row in similarity.compute_audience_overlap(pairs_df).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "job",
    [
        ratings.approx_quintile_cuts,
        diagnostics.approx_game_audience,
        serving.approx_score_cutoffs,
        serving.approx_similar_players,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
