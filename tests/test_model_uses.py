"""Compare blending, calibration, explanations, segments and backtests with reference results."""

from datetime import date

import numpy as np
import pytest

from ludorec.operators.als import AlsParams
from ludorec.operators.blending import fit_blend
from ludorec.operators.scoring import Scorer, replicate_per_trial
from ludorec.plans import serving, training
from ludorec.runtime import settings
from tests.brute_force import (
    assert_close,
    auc,
    load_ratings,
    solve_side,
    load_vectors,
    load_trials,
)
from tests.support import (
    configured,
    run_sql_definition,
    append_rows,
    collect_sorted_rows,
    run_sql,
    stage_totals,
)


def make_predictor(data_dir):
    players, games = (
        load_vectors(name, data_dir) for name in ("player_factors", "game_factors")
    )

    def predict(trial_id, player_id, game_id):
        if player_id in players[trial_id] and game_id in games[trial_id]:
            return players[trial_id][player_id] @ games[trial_id][game_id]
        return np.nan

    return predict


def load_holdout_pairs(data_dir):
    rows = run_sql_definition("holdout_ratings", data_dir).to_pylist()
    return {row["play_id"]: (row["pub_id"], row["game_id"]) for row in rows}


def test_blend_shuffles_pairs_instead_of_per_trial_scores(spark):
    n_pairs, trial_ids = 4000, range(8)
    columns = ["id div 40 AS pub_id", "id % 40 AS game_id", "id % 3 AS rating"]
    ratings_df = spark.range(n_pairs).selectExpr(columns)
    players_df, games_df = (
        replicate_per_trial(
            spark.range(n).selectExpr(f"id {key}", "array(float(id)) features"),
            trial_ids,
        )
        for n, key in [(100, "pub_id"), (40, "game_id")]
    )
    broadcast_games_only_conf = {
        settings.BROADCAST_BYTES_KEY: "30000",
        settings.CHUNK_ROWS_KEY: "500",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, broadcast_games_only_conf), stage_totals(spark) as totals:
        fit_blend(ratings_df, Scorer(players_df, games_df), trial_ids)
    assert 0 < totals["shuffleWriteRecords"] < n_pairs * len(trial_ids) / 2
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


@pytest.mark.parametrize("trial_ids", [[], [1, 2]])
def test_blend_counts_duplicates_and_skips_incomplete_plays(
    spark, tmp_path, any_size, trial_ids
):
    paid = (1, 5, 7, 1, 1000.0, None)
    unpaid = (2, 6, 7, 1, 0.0, None)
    incomplete = [
        (3, None, 7, 1, 1e3, None),
        (4, 5, None, 1, 1e3, None),
        (5, 5, 7, 1, None, None),
    ]
    for table in ("game_plays", "holdout_plays"):
        append_rows(tmp_path, table, [paid, paid, paid, unpaid, *incomplete])
    append_rows(
        tmp_path, "model_trials", [(trial_id, 1, 1, 0.1, 1.0) for trial_id in trial_ids]
    )
    append_rows(tmp_path, "player_factors", [(1, 5, [1.75])])
    append_rows(tmp_path, "game_factors", [(1, 7, [1.0])])
    n_models, adjustment = (1, 0.75 / 3.04) if trial_ids else (0, 0.0)
    expected = [
        (1, 5, 7, 1.0, n_models, pytest.approx(0.75 + adjustment)),
        (2, 6, 7, 0.0, 0, 0.75),
    ]
    assert collect_sorted_rows(training.blend_trials(spark, str(tmp_path))) == expected


def test_explanations_shuffle_pairs_instead_of_recommendations(
    spark, larger_sample_dir
):
    with stage_totals(spark) as totals:
        recommendations = serving.explain_recommendations(
            spark, larger_sample_dir
        ).toArrow()
    assert 0 < totals["shuffleWriteRecords"] < len(recommendations)


def test_explanations_shuffle_each_play_about_once(spark, larger_sample_dir):
    n_plays = len(run_sql("SELECT play_id FROM game_plays", larger_sample_dir))
    with stage_totals(spark) as totals:
        serving.explain_recommendations(spark, larger_sample_dir).toArrow()
    assert 0 < totals["shuffleWriteRecords"] < 1.1 * n_plays


def append_four_game_factors(data_dir):
    append_rows(data_dir, "model_trials", [(1, 1, 1, 1.0, 1.0)])
    append_rows(data_dir, "game_factors", [(1, game_id, [1.0]) for game_id in range(4)])


def test_explanations_aggregate_hot_key_before_shuffle(spark, tmp_path):
    append_four_game_factors(tmp_path)
    append_rows(
        tmp_path, "game_plays", [(n, 0, n % 3, 1, 1e3, None) for n in range(3000)]
    )
    with configured(spark, {settings.CHUNK_ROWS_KEY: "100"}), stage_totals(
        spark
    ) as totals:
        actual = collect_sorted_rows(
            serving.explain_recommendations(spark, str(tmp_path))
        )
    assert actual == [pytest.approx((1, 0, 1, 3, 1 / 2, 0, 1 / 6))]
    assert 0 < totals["shuffleWriteRecords"] < 100


def test_explanations_count_duplicates_and_exclude_played_games(
    spark, tmp_path, any_size
):
    paid = (1, 5, 0, 1, 1e3, None)
    unpaid = (2, 5, 1, 1, np.nan, None)
    unrated = [
        (3, 5, 0, 1, None, None),
        (4, 5, 2, 1, None, None),
        (5, 6, 0, 1, None, None),
    ]
    null_id_rows = [(6, None, 3, 1, 1e3, None), (7, 5, None, 1, None, None)]
    append_four_game_factors(tmp_path)
    append_rows(tmp_path, "game_plays", [paid, unpaid, *unrated, *null_id_rows, paid])
    actual = collect_sorted_rows(serving.explain_recommendations(spark, str(tmp_path)))
    assert actual == [pytest.approx((1, 5, 1, 3, 1 / 3, 0, 1 / 3))]


def test_segments_converge_with_low_within_cluster_variance(spark, data_dir):
    actual = serving.player_segments(spark, data_dir).toPandas().sort_values("pub_id")
    for trial_id, vectors in load_vectors("player_factors", data_dir).items():
        rows = actual[actual.trial_id == trial_id]
        points = np.array([vectors[player_id] for player_id in rows.pub_id])
        assert list(rows.pub_id) == sorted(vectors)
        assert list(rows.segment.unique()) == list(range(8))
        centroids = np.array(
            [points[rows.segment == segment].mean(axis=0) for segment in range(8)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assigned_distances = distances[range(len(rows)), rows.segment]
        np.testing.assert_allclose(rows.distance, assigned_distances, atol=1e-9)
        assert (rows.distance <= distances.min(axis=1) + 0.01).all()
        if len(points) >= 1000:
            unexplained_variance_ratio = (
                np.square(rows.distance).mean() / points.var(axis=0).sum()
            )
            assert (
                unexplained_variance_ratio
                <= {2: 0.19, 4: 0.44, 10: 0.70}[points.shape[1]]
            )


def test_few_distinct_vectors_each_form_a_segment(spark, tmp_path):
    append_rows(
        tmp_path, "player_factors", [(1, 5, [0.0]), (1, 3, [2.0]), (1, 9, [-0.0])]
    )
    actual = collect_sorted_rows(serving.player_segments(spark, str(tmp_path)))
    assert actual == [(1, 3, 0, 0.0), (1, 5, 1, 0.0), (1, 9, 1, 0.0)]


def test_backtest_auc_and_model_age(spark, larger_sample_dir):
    rows = (
        training.backtest_over_time(spark, larger_sample_dir).where("scored").toPandas()
    )
    march = rows[rows.refit_date == date(2024, 3, 1)]
    assert (
        set(march.age_weeks) == set(range(5))
        and auc(march.rating, march.prediction) >= 0.69
    )


@pytest.mark.parametrize(
    "job",
    [
        training.blend_trials,
        training.calibrate_predictions,
        training.backtest_over_time,
        serving.explain_recommendations,
        serving.player_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
