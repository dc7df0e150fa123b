"""Tests for which rows the trial jobs score and how accurately they predict held-out ratings."""

import hashlib
import json
import math
from functools import partial

import numpy as np
import pytest
from ludorec.operators.als import AlsParams
from ludorec.plans import trials
from ludorec.runtime.files import Location
from ludorec.runtime.threads import run_concurrently
from ludorec.sources.versions import VersionedTable
from tests.brute_force import auc
from tests.support import run_sql_definition, append_rows, collect_sorted_rows, run_sql

FAST_ALS_PARAMS = AlsParams(rank=2, max_iter=2)


def load_dataset_ratings(data_dir):
    """Yield each dataset's name with its training and test ratings, ordered by line_id."""
    ratings = (
        run_sql_definition("line_ratings", data_dir).to_pandas().sort_values("line_id")
    )
    for row in run_sql("SELECT * FROM dataset_files", data_dir).to_pylist():
        name, *paths = row.values()
        yield name, *(ratings[ratings.input_path == path] for path in paths)


def has_known_ids(test, *training_sets):
    player_ids = np.concatenate([train.pub_id for train in training_sets])
    game_ids = np.concatenate([train.game_id for train in training_sets])
    return test.pub_id.isin(player_ids) & test.game_id.isin(game_ids)


def hash_pairs(ratings):
    digests = [
        hashlib.md5(f"42:{p}:{g}".encode())
        for p, g in zip(ratings.pub_id, ratings.game_id)
    ]
    return np.array([int(digest.hexdigest()[:8], 16) for digest in digests])


def expected_holdout_line_ids(ratings):
    is_test = hash_pairs(ratings) % 1000 < 200
    return sorted(ratings[is_test & has_known_ids(ratings, ratings[~is_test])].line_id)


@pytest.mark.parametrize(
    "job",
    [trials.holdout_evaluation, partial(trials.parameter_sweep_implicit, n_alphas=1)],
)
def test_each_test_row_with_known_ids_is_scored_once(spark, odd_dir, job):
    scored = job(spark, odd_dir, params=FAST_ALS_PARAMS).toPandas()
    for name, train, test in load_dataset_ratings(odd_dir):
        actual = scored[scored.dataset == name].sort_values("line_id")
        columns = ["line_id", "pub_id", "game_id", "rating"]
        assert (
            actual[columns].values.tolist()
            == test[has_known_ids(test, train)][columns].values.tolist()
        )
        assert (actual.groupby(["pub_id", "game_id"]).prediction.nunique() == 1).all()


def test_holdout_accuracy(spark, larger_sample_dir):
    scored = trials.holdout_evaluation(spark, larger_sample_dir).toPandas()
    name, train, _ = max(
        load_dataset_ratings(larger_sample_dir), key=lambda dataset: len(dataset[2])
    )
    actual = scored[scored.dataset == name]
    assert auc(actual.rating, actual.prediction) >= 0.72
    never_paid = ~actual.pub_id.isin(train[train.rating > 0].pub_id)
    assert never_paid.any() and (actual[never_paid].prediction == 0).all()


def test_higher_confidence_increases_implicit_predictions(spark, sample_dir):
    scored = trials.parameter_sweep_implicit(spark, sample_dir).toPandas()
    low_alpha = scored[scored.trial_id == 0]
    high_alpha = scored[scored.trial_id == 1]
    assert set(low_alpha.alpha) == {0.01} and set(high_alpha.alpha) == {
        0.01 * 5000**0.5
    }
    assert low_alpha.prediction.mean() < high_alpha.prediction.mean()
    assert (
        min(auc(trial.rating, trial.prediction) for trial in (low_alpha, high_alpha))
        >= 0.62
    )


def test_leading_rows_holdout_includes_unscored_rows(spark, odd_dir):
    predictions = trials.holdout_leading_rows(
        spark, odd_dir, n_rows=30, params=FAST_ALS_PARAMS
    ).toPandas()
    assert (predictions.scored == predictions.prediction.notna()).all()
    for name, train, _ in load_dataset_ratings(odd_dir):
        actual = predictions[predictions.dataset == name].sort_values("line_id")
        assert list(actual.line_id) == list(train.line_id[:30])
        assert list(actual.scored) == list(has_known_ids(train[:30], train[30:]))


def test_padding_makes_every_catalogue_game_scorable(spark, odd_dir, tmp_path):
    scored = trials.holdout_padded(
        spark, odd_dir, params=FAST_ALS_PARAMS, output=str(tmp_path)
    ).toPandas()
    for name, train, test in load_dataset_ratings(odd_dir):
        actual = scored[scored.dataset == name].sort_values("row_id")
        padding = actual[actual.is_padding]
        observed = actual[~actual.is_padding]
        assert list(padding.row_id) == list(range(220)) and set(padding.game_id) == {90}
        assert (padding[padding.pub_id != 50_000_003].prediction == 0).all()
        is_known_player = test.pub_id.isin([*train.pub_id, 50_000_003])
        is_known_game = test.game_id.isin([*train.game_id, *range(220)])
        assert list(observed.row_id) == list(
            test[is_known_player & is_known_game].line_id
        )
    collisions_df = VersionedTable(
        Location(spark, str(tmp_path / "padding_collisions"))
    ).read()
    assert ("web/train", 50_000_003, 2) in collect_sorted_rows(collisions_df)


@pytest.mark.parametrize("augmented", [True, False])
def test_cross_validation_counts(spark, odd_dir, augmented):
    if augmented:
        result_df = trials.cross_validate_augmented(
            spark, odd_dir, n_folds=3, params=FAST_ALS_PARAMS
        )
    else:
        result_df = trials.cross_validate_within(
            spark, odd_dir, n_folds=3, max_folds=2, params=FAST_ALS_PARAMS
        )
    expected = []
    for name, train, test in load_dataset_ratings(odd_dir):
        fold_size = len(test) // 3
        extra_train = train if augmented else train[:0]
        for fold in range(3 if augmented else 2):
            fold_test = test[fold * fold_size : (fold + 1) * fold_size]
            fold_train = test.drop(fold_test.index)
            scored = fold_test[has_known_ids(fold_test, fold_train, extra_train)]
            counts = (
                len(fold_train) + len(extra_train),
                fold_size,
                len(scored),
                scored.rating.sum(),
            )
            expected.append((name, fold, *counts))
    assert [row[:6] for row in collect_sorted_rows(result_df)] == sorted(expected)
    for row in result_df.collect():
        assert (row.tp + row.fn, row.fp + row.tn) == (
            row.n_positive,
            row.n_scored - row.n_positive,
        )
        assert (row.mse is None, row.train_mse is None) == (
            row.n_scored == 0,
            row.n_train == 0,
        )


def test_graded_holdout(spark, larger_sample_dir):
    scored = trials.holdout_graded(spark, larger_sample_dir).toPandas()
    ratings = run_sql_definition("quintile_ratings", larger_sample_dir).to_pandas()
    assert sorted(scored.line_id) == expected_holdout_line_ids(ratings)
    assert list(scored.rating) == list(
        ratings.set_index("line_id").rating[scored.line_id]
    )
    assert scored.rating.corr(scored.prediction) >= 0.4


def test_star_ratings_holdout(spark, larger_sample_dir):
    scored = trials.holdout_star_ratings(spark, larger_sample_dir).toPandas()
    star_ratings = run_sql_definition("parse_star_ratings", larger_sample_dir)
    ratings = star_ratings.rename_columns(
        ["line_id", "pub_id", "game_id", "rating"]
    ).to_pandas()
    assert sorted(scored.line_id) == expected_holdout_line_ids(ratings)
    assert scored.rating.corr(scored.prediction) >= 0.55


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (trials.holdout_wide, "parse_wide_interactions"),
        (trials.holdout_graded, "quintile_ratings"),
        (trials.holdout_star_ratings, "parse_star_ratings"),
    ],
)
def test_hash_split_holdouts_on_edge_case_data(spark, odd_dir, tmp_path, job, source):
    scored = job(
        spark, odd_dir, params=FAST_ALS_PARAMS, output=str(tmp_path)
    ).toPandas()
    ratings = run_sql_definition(source, odd_dir).to_pandas()
    ratings = ratings.rename(columns={"user_id": "pub_id", "title_id": "game_id"})
    assert sorted(scored.line_id) == expected_holdout_line_ids(ratings)
    output_text = "".join(
        path.read_text() for path in tmp_path.glob("predictions/*/part-*")
    )
    assert output_text.count("\n") == len(scored) > 0


def test_holdout_variants_and_cross_validation_accuracy(spark, larger_sample_dir):
    jobs = (
        trials.holdout_leading_rows,
        trials.holdout_padded,
        trials.cross_validate_augmented,
        trials.cross_validate_within,
    )
    results = run_concurrently(
        spark, *(partial(job, spark, larger_sample_dir) for job in jobs)
    )
    name, _, test = max(
        load_dataset_ratings(larger_sample_dir), key=lambda dataset: len(dataset[2])
    )
    leading, padded, augmented, within = (
        df.where(df.dataset == name).toPandas() for df in results
    )
    assert (
        auc(leading.rating[leading.scored], leading.prediction[leading.scored]) >= 0.72
    )
    assert (
        auc(padded.rating[~padded.is_padding], padded.prediction[~padded.is_padding])
        >= 0.68
    )
    assert (
        augmented.eval(
            "n_scored >= 500 and train_mse < mse < n_positive / n_scored"
        ).sum()
        == 4
    )
    assert within.train_mse.item() < test.rating.var() / 4


@pytest.mark.parametrize(
    ("tables", "grid"),
    [("odd_dir", [FAST_ALS_PARAMS] * 2), ("larger_sample_dir", trials.TWO_MODELS)],
)
def test_rating_layout_sweep_reports_metrics_per_fold(spark, request, tables, grid):
    data_dir = request.getfixturevalue(tables)
    rows = trials.sweep_rating_layouts(spark, data_dir, grid=grid).collect()
    rows_by_key = {row[:3]: row for row in rows}
    for name, source in (
        ("activity", "quintile_ratings"),
        ("stars", "parse_star_ratings"),
    ):
        ratings = run_sql_definition(source, data_dir).to_pandas()
        ratings = ratings.rename(columns={"user_id": "pub_id", "title_id": "game_id"})
        folds = hash_pairs(ratings) % 4
        for trial_id, fold in np.ndindex(2, 4):
            row, test = rows_by_key.pop((name, trial_id, fold)), ratings[folds == fold]
            scored = test[has_known_ids(test, ratings[folds != fold])].rating
            assert row[3:6] == (len(test), len(scored), pytest.approx(scored.mean()))
            if trial_id == 1 and len(scored) >= 1000:
                assert row.train_mse < row.mse < scored.var()
    assert not rows_by_key


@pytest.mark.parametrize(
    "job", [trials.parameter_sweep, trials.holdout_padded, trials.cross_validate_within]
)
def test_returns_empty_result_without_datasets(spark, tmp_path, job):
    append_rows(tmp_path, "dataset_files", [])
    append_rows(tmp_path, "saving_lines", [(1, "a.txt", "1,2,3", "unused")])
    assert job(spark, str(tmp_path)).collect() == []
