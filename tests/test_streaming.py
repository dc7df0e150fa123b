"""Check that streams match batch results across micro-batches, restarts, late files and replays."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from ludorec.catalog import JOBS
from ludorec.operators import scoring
from ludorec.runtime.files import Location
from ludorec.runtime.small_tables import create_local_relation
from ludorec.sources.versions import Commit, VersionedTable
from ludorec.streaming import jobs
from ludorec.streaming.running import TriggerConfig
from ludorec.streaming.tables import TotalsTable, UpsertTable
from tests import brute_force, odd_tables
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    append_rows,
    collect_sorted_rows,
)

STATIC_TABLES = ("model_trials", "player_factors", "game_factors")
STREAMING_TABLES = ("saving_lines", "game_plays", "holdout_plays")


def run_with_interruptions(spark, job, tmp_path, monkeypatch):
    """Process three files in two runs; the first crashes between sink and checkpoint commits."""
    data_dir = tmp_path / "tables"
    tables = odd_tables.build_tables()
    options = {
        "output": str(tmp_path / "output"),
        "pace": TriggerConfig(files_per_batch=1),
    }
    for table in (*STATIC_TABLES, *STREAMING_TABLES):
        append_rows(
            data_dir,
            table,
            tables[table] if table in STATIC_TABLES else tables[table][0::3],
        )

    original_commit = VersionedTable.commit

    def commit_and_crash(table, content):
        original_commit(table, content)
        raise OSError("made-up crash")

    monkeypatch.setattr(VersionedTable, "commit", commit_and_crash)
    with pytest.raises(StreamingQueryException, match="made-up"):
        job(spark, str(data_dir), **options)
    monkeypatch.undo()
    for part in (1, 2):
        for table in STREAMING_TABLES:
            append_rows(data_dir, table, tables[table][part::3])
    return job(spark, str(data_dir), **options), str(data_dir)


def test_running_stream_picks_up_new_files(spark, tmp_path):
    output_dir = tmp_path / "output"
    table = VersionedTable(Location(spark, str(output_dir / "latest_ratings")))
    append_rows(tmp_path, "game_plays", [(1, 7, 90, 1, 2000.0, None)])
    with ThreadPoolExecutor(1) as pool:
        options = {
            "output": str(output_dir),
            "pace": TriggerConfig(every="100 milliseconds"),
        }
        future = pool.submit(
            jobs.stream_latest_ratings, spark, str(tmp_path), **options
        )
        try:
            while table.last_commit() is None and not future.done():
                time.sleep(0.1)
            append_rows(tmp_path, "game_plays", [(2, 7, 90, 2, 0.0, None)])
            while table.last_commit().batch_id == 0 and not future.done():
                time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result()) == [(7, 90, 2, 0.0)]


def check_fold_in_factors(result_df, data_dir):
    actual = brute_force.vectors_from_long_form(result_df)
    ratings = brute_force.load_ratings("holdout_ratings", data_dir)
    games = brute_force.load_vectors("game_factors", data_dir)
    assert set(actual) == {3, -4, 2**33}
    for trial in brute_force.load_trials(data_dir):
        expected = brute_force.solve_side(
            ratings, games[trial["trial_id"]], trial["reg_param"]
        )
        brute_force.assert_close(actual[trial["trial_id"]], expected)


def test_fold_in_uses_full_rating_history_after_restart(spark, tmp_path, monkeypatch):
    check_fold_in_factors(
        *run_with_interruptions(spark, jobs.stream_fold_in, tmp_path, monkeypatch)
    )


def test_fold_in_without_broadcasting_game_factors(spark, odd_dir, as_if_huge):
    check_fold_in_factors(jobs.stream_fold_in(spark, odd_dir), odd_dir)


def test_upserts_handle_replays_and_compaction(spark, tmp_path):
    root = Location(spark, str(tmp_path))
    table = UpsertTable(root, ["key"], newest_by=["time"], max_parts=2)
    batches = [
        (0, [("a", 5, "first"), ("b", None, "untimed")]),
        (1, [("a", 4, "late"), ("b", 1, "timed")]),
        (1, [("a", 9, "replayed")]),
        (2, [("c", 2, "older write")]),
        (3, [("c", 2, "newer write")]),
    ]
    for batch_id, rows in batches:
        table.upsert(
            create_local_relation(spark, rows, "key STRING, time INT, value STRING"),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [
        ("a", 5, "first"),
        ("b", 1, "timed"),
        ("c", 2, "newer write"),
    ]
    assert VersionedTable(root).last_commit().versions == [3, 4]


def test_totals_count_each_batch_once(spark, tmp_path):
    table = TotalsTable(Location(spark, str(tmp_path)), ["key"])
    for batch_id in (0, 1, 1):
        table.add(
            create_local_relation(spark, [("a", 2)], "key STRING, n BIGINT"), batch_id
        )
    assert collect_sorted_rows(table.read()) == [("a", 4)]


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_without_input_files_returns_no_rows(spark, tmp_path, name):
    tables = odd_tables.build_tables()
    for table in STATIC_TABLES:
        append_rows(tmp_path, table, tables[table])
    assert JOBS[name](spark, str(tmp_path)).collect() == []


def test_small_batches_do_not_rewrite_large_base_or_bloat_commit_metadata(
    spark, tmp_path
):
    root = Location(spark, str(tmp_path / "upserts"))
    table = UpsertTable(root, ["id"])
    table.upsert(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"), 0)
    for batch_id in range(1, 41):
        updates_df = create_local_relation(
            spark, [(batch_id % 7, batch_id)], "id BIGINT, value BIGINT"
        )
        table.upsert(updates_df, batch_id)
    versions = VersionedTable(root).last_commit().versions
    assert versions[0] == 1 and len(versions) <= 16 and table.read().count() == 50_000
    assert collect_sorted_rows(table.read().filter("id < 7")) == sorted(
        (n % 7, n) for n in range(34, 41)
    )
    commit = Commit([*range(1, 500), *range(501, 9999)])
    assert Commit.from_json(commit.to_json()) == commit and len(commit.to_json()) < 80


def test_large_factor_tables_are_measured_once_and_pruned_per_batch(
    spark, odd_dir, as_if_huge, monkeypatch
):
    measured_paths = []
    measure_bytes = scoring.measure_bytes

    def measure_bytes_spy(df):
        measured_paths.extend(df.inputFiles()[:1])
        return measure_bytes(df)

    monkeypatch.setattr(scoring, "measure_bytes", measure_bytes_spy)
    result_df = jobs.stream_daily_metrics(
        spark, odd_dir, pace=TriggerConfig(files_per_batch=1)
    )
    assert_same_rows(
        result_df.toArrow(), run_sql_definition("stream_daily_metrics", odd_dir)
    )
    assert sum("player_factors" in path for path in measured_paths) == 1
