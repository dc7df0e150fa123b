"""Check model evaluation metrics against hand-computed values on a small dataset.

All factor vectors have one element. Game 1's factor is 1, so its prediction is the player's factor::

    player     1     2     3     4     5
    paid       1     0     1     0     0
    trial 0    1.0   0.5   0.5   0.25  0.0
    trial 1    0.0   0.0   1.0   0.0   0.0
"""

import math

import pytest

from ludorec.plans import quality, serving
from tests.support import append_rows, collect_sorted_rows

PAID_LABELS = [1, 0, 1, 0, 0]
VECTORS = [[1.0, 0.5, 0.5, 0.25, 0.0], [0.0, 0.0, 1.0, 0.0, 0.0]]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    player_factors = [
        (t, p, [x]) for t, row in enumerate(VECTORS) for p, x in enumerate(row, 1)
    ]
    append_rows(data_dir, "player_factors", player_factors)
    append_rows(
        data_dir,
        "game_factors",
        [(t, g, [float(g)]) for t in (0, 1) for g in (1, 2, 3)],
    )
    append_rows(
        data_dir,
        "holdout_plays",
        [(p, p, 1, 1, 1e3 * label, None) for p, label in enumerate(PAID_LABELS, 1)],
    )
    append_rows(data_dir, "game_plays", [(1, 1, 3, 1, 0.0, None)])
    return str(data_dir)


def test_roc_auc_and_average_precision(spark, tables):
    # Player 1 ranks above all three negatives; player 3 ranks above two and ties with one.
    auc = (3 + 2.5) / 6
    average_precision = (1 / 1 + 2 / 3) / 2
    assert collect_sorted_rows(quality.roc_auc(spark, tables))[0] == pytest.approx(
        (0, 2, 3, auc, average_precision)
    )


def test_best_threshold_maximizes_f1(spark, tables):
    # Thresholds 1, 0.5, 0.25 and 0 give F1 scores of 2/3, 4/5, 4/6 and 4/7.
    assert collect_sorted_rows(quality.best_threshold(spark, tables))[0] == (
        0,
        1,
        0.5,
        2,
        1,
        0,
        0.8,
    )


def test_lift_deciles(spark, tables):
    assert collect_sorted_rows(quality.lift_deciles(spark, tables))[:5] == [
        (0, 1, 1, 1, 1.0, 2.5, 0.5),
        (0, 3, 1, 0, 0.5, 0.0, 0.5),
        (0, 5, 1, 1, 0.5, 2.5, 1.0),
        (0, 7, 1, 0, 0.25, 0.0, 1.0),
        (0, 9, 1, 0, 0.0, 0.0, 1.0),
    ]


def test_compare_trials_uses_paired_squared_errors(spark, tables):
    # The squared error differences (trial 0 minus trial 1) are -1, 1/4, 1/4, 1/16 and 0.
    mean_diff = -7 / 16 / 5
    std_error = math.sqrt((1 + 2 / 16 + 1 / 256 - 5 * mean_diff**2) / 4 / 5)
    (row,) = collect_sorted_rows(quality.compare_trials(spark, tables))
    assert row == pytest.approx((0, 1, 5, mean_diff, std_error, 1, 2))


def test_ranking_metrics(spark, tables):
    # Player 1 already played game 3, so is recommended games 2 and 1; player 3 gets 3, 2 and 1.
    ndcg = (1 / math.log2(3) + 1 / math.log2(4)) / 2
    first_trial, _ = collect_sorted_rows(serving.ranking_metrics(spark, tables))
    assert first_trial == pytest.approx((0, 2, 1, 0.1, 1, ndcg))
