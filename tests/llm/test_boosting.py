import numpy as np

from ludorec.llm.boosting import BoostingParams, fit_forest


def test_holdout_accuracy_on_xor_interaction():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)
    forest = fit_forest(rows[:3000], labels[:3000], [0, 0, 0])
    assert ((forest.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 3))
    labels = rng.random(3000) < (
        rows[:, 0] - rows[:, 1] + np.sin(20 * rows).sum(axis=1) / 4 + 0.5
    )
    unconstrained, constrained = (
        fit_forest(rows, labels, signs) for signs in ([0, 0, 0], [1, -1, 0])
    )
    for feature, direction in enumerate([1, -1]):
        perturbed = rows + np.outer(rng.random(3000) / 5, np.eye(3)[feature])
        assert (
            direction * (constrained.log_odds(perturbed) - constrained.log_odds(rows))
        ).min() > -1e-12
        assert (
            direction
            * (unconstrained.log_odds(perturbed) - unconstrained.log_odds(rows))
        ).min() < -0.1


def test_vectorized_scoring_matches_tree_traversal():
    rows = np.random.default_rng(2).integers(0, 50, (300, 4)).astype(float)
    forest = fit_forest(
        rows, rows[:, 0] > rows[:, 2], [0] * 4, BoostingParams(n_trees=9, depth=3)
    )

    def traverse(row, tree, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse(row, tree, 2 * node + 1 + goes_right)

    expected = [
        forest.prior + sum(traverse(row, tree) for tree in range(9)) for row in rows
    ]
    np.testing.assert_allclose(forest.log_odds(rows), expected)


def test_handles_empty_and_single_class_training_data():
    rows = np.ones((5, 2))
    assert list(fit_forest(rows[:0], np.ones(0), [0, 1]).probability(rows)) == [0.5] * 5
    assert fit_forest(rows, np.ones(5), [0, 1]).probability(rows).min() > 0.8
