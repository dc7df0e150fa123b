"""Tests for metrics, exports and preservation of existing data across writes."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from ludorec.operators.metrics import summarize_predictions
from ludorec.plans import ratings, scoring
from ludorec.runtime.files import Location
from ludorec.runtime.scratch import get_checkpoint_dir
from ludorec.runtime.small_tables import create_local_relation
from ludorec.sources import reports
from ludorec.sources.tables import SCHEMAS
from ludorec.sources.versions import VersionedTable
from tests.support import collect_sorted_rows, snapshot_files

SCORED_SCHEMA = f"trial_id BIGINT, {reports.PREDICTION_FIELDS}"
OUTCOMES = [
    (1, 0.75),
    (1, 0.25),
    (1, 1.5),
    (1, 0),
    (0, 0.25),
    (0, 0.5),
    (0, 0),
    (0, -0.5),
]


def make_scored_df(spark, outcomes):
    rows = [(7, player_id, 90, *outcome) for player_id, outcome in enumerate(outcomes)]
    return create_local_relation(spark, rows, SCORED_SCHEMA)


def test_summary_matches_expected_metrics(spark):
    (summary,) = summarize_predictions(
        make_scored_df(spark, [*OUTCOMES, (1, None)]), ["trial_id"]
    ).collect()
    counts = (3, 2, 1, 2)
    ratios = (0.625, 0.6, 0.75, 0.5, 0.75, 0.5, 2 / 3)
    assert summary == pytest.approx((7, 9, 8, 4, 0.3046875, *counts, *ratios))


def test_confusion_matrix_excludes_nan_and_undefined_ratios_are_null(spark):
    outcomes = [(1, 0), (0, 0), (1, float("nan")), (float("nan"), 1)]
    (summary,) = summarize_predictions(
        make_scored_df(spark, outcomes), ["trial_id"]
    ).collect()
    assert (summary.tp, summary.fp, summary.fn, summary.tn) == (0, 0, 1, 1)
    assert (summary.precision, summary.recall, summary.f) == (None, 0, None)


def test_existing_metrics_are_not_overwritten(spark, tmp_path):
    root = Location(spark, str(tmp_path))
    trial_df = create_local_relation(
        spark, [(7, 10, 50, 0.01, 0.01)], SCHEMAS["model_trials"]
    )
    reports.write_metrics_files(
        summarize_predictions(make_scored_df(spark, OUTCOMES), ["trial_id"], trial_df),
        root,
    )
    before = snapshot_files(tmp_path)
    reports.write_metrics_files(
        summarize_predictions(make_scored_df(spark, []), ["trial_id"], trial_df), root
    )
    assert snapshot_files(tmp_path) == before
    line = "7,10,50,0.0100,0.0100,0.6250,0.6000,0.7500,0.5000,0.7500,0.5000,0.6667"
    assert collect_sorted_rows(reports.read_metrics_files(root)) == [(7, line)]


def test_exported_predictions_round_half_away_from_zero(spark, tmp_path):
    scored_df = make_scored_df(
        spark, [(1, 0.03125), (0, -0.03125), (3.04, 1e15), (0, -1e-9)]
    )
    reports.export_predictions(scored_df, Location(spark, str(tmp_path)))
    text = "".join(path.read_text() for path in sorted(tmp_path.rglob("part-*")))
    assert text.splitlines() == [
        "0\t90\t1.0\t0.0313",
        "1\t90\t0.0\t-0.0313",
        "2\t90\t3.04\t1000000000000000.0000",
        "3\t90\t0.0\t0.0000",
    ]


def test_prediction_export_is_sorted_and_idempotent(
    spark, odd_dir, tmp_path, as_if_huge
):
    first_run = collect_sorted_rows(
        scoring.write_predictions(spark, odd_dir, output=str(tmp_path))
    )
    assert (
        collect_sorted_rows(
            scoring.write_predictions(spark, odd_dir, output=str(tmp_path))
        )
        == first_run
    )
    files = sorted(tmp_path.glob("predictions/version=2/trial_id=3/part-*"))
    lines = [
        line.split("\t") for path in files for line in path.read_text().splitlines()
    ]
    keys = [(int(player_id), int(game_id)) for player_id, game_id, _, _ in lines]
    assert len(files) > 1 and keys == sorted(keys)


def test_merge_latest_ratings_is_idempotent(spark, odd_dir, tmp_path):
    first_run, second_run = (
        collect_sorted_rows(
            ratings.merge_latest_ratings(spark, odd_dir, output=str(tmp_path)).drop(
                "action"
            )
        )
        for _ in range(2)
    )
    assert first_run == second_run


def test_failed_write_leaves_table_readable(spark, tmp_path):
    table = VersionedTable(Location(spark, str(tmp_path)))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made-up"):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8, "made-up").isNull())
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.replace(table.read().filter("id = 1"))
    assert collect_sorted_rows(table.read()) == [(1,)]
    assert table.superseded() == [table.folder(1), table.folder(2)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
