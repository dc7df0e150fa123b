"""Tests for item-based predictions when the similarity table is too large to broadcast."""

import random
from collections import Counter

import pytest

from ludorec.operators.neighbourhood import predict_from_neighbours
from ludorec.plans.training import neighbour_baseline
from ludorec.runtime import settings
from ludorec.runtime.small_tables import create_local_relation
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    configured,
    run_sql_definition,
    append_rows,
    collect_sorted_rows,
    stage_totals,
)


def append_star_lines(data_dir, pairs, extra_lines=()):
    rng = random.Random(5)
    lines = [f"{user}::{title}::{rng.randrange(1, 11) / 2}" for user, title in pairs]
    numbered_lines = enumerate([*lines, *extra_lines])
    append_rows(
        data_dir,
        "star_lines",
        [(line_id, "stars.dat", line) for line_id, line in numbered_lines],
    )


def test_candidate_neighbours_are_not_shuffled(spark, tmp_path):
    append_star_lines(
        tmp_path, [(user, title) for user in range(100) for title in range(60)]
    )
    with configured(spark, {**LARGE_SCALE_CONF, settings.CHUNK_ROWS_KEY: "5000"}):
        with stage_totals(spark) as totals:
            actual = neighbour_baseline(spark, str(tmp_path)).toArrow()
    assert_same_rows(actual, run_sql_definition("neighbour_baseline", tmp_path))
    n_candidates = sum(
        n * (60 - n) for n in Counter(actual["user_id"].to_pylist()).values()
    )
    assert 0 < totals["shuffleWriteRecords"] < n_candidates


@pytest.mark.parametrize("chunk_rows", ["5", "20"])
def test_handles_title_skew_and_malformed_lines(spark, tmp_path, chunk_rows):
    pairs = [
        (user, title)
        for user in range(150)
        for title in (-1, user % 30, user % 7, user % 4)
    ]
    isolated_pairs = [(user, user) for user in range(200, 220)]
    unknown_titles = [(user, 300 + user) for user in range(20)]
    # Synthetic malformed lines for this test.
    malformed_lines = ["", "::1::3", "1::::3", "1::2::NaN"]
    append_star_lines(
        tmp_path,
        [*pairs, *pairs[::5], *isolated_pairs, *unknown_titles],
        malformed_lines,
    )
    with configured(spark, {**LARGE_SCALE_CONF, settings.CHUNK_ROWS_KEY: chunk_rows}):
        actual = neighbour_baseline(spark, str(tmp_path)).toArrow()
    assert_same_rows(actual, run_sql_definition("neighbour_baseline", tmp_path))


def test_handles_null_ids_and_duplicate_rows(spark, any_size):
    similar_ratings = [(1, 1, 5.0), (1, 2, 5.0), (1, 3, 2.0), (2, 2, 4.0), (2, 3, 2.0)]
    train = [*similar_ratings, *similar_ratings, (None, 1, 1.0), (3, 9, 2.5)]
    test = [
        (2, 1, None),
        (2, 1, None),
        (2, None, 1.0),
        (None, 1, 1.0),
        (3, 1, 1.0),
        (4, 1, 1.0),
    ]
    train, test = (
        create_local_relation(spark, rows, "pub_id INT, game_id INT, rating DOUBLE")
        for rows in (train, test)
    )
    expected = [
        (2, None, 1.0, 0, 3.0),
        *[(2, 1, None, 1, 4.0)] * 2,
        (3, 1, 1.0, 0, 2.5),
    ]
    assert collect_sorted_rows(predict_from_neighbours(train, test, 20)) == expected
