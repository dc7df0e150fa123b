from collections import Counter
from contextlib import closing
from itertools import islice

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, length, lit, pmod, xxhash64

from ludorec.operators import als, least_squares
from ludorec.operators.als import AlsParams
from ludorec.operators.als.blocks import pack_blocks
from ludorec.operators.als.join_solver import JoinSolver
from ludorec.operators.als.sets import TrainingSets
from ludorec.operators.scoring import score
from ludorec.plans import training
from ludorec.plans.inputs import load_training_ratings
from ludorec.runtime import settings
from ludorec.runtime.small_tables import create_local_relation
from ludorec.sources.tables import SCHEMAS
from tests import brute_force
from tests.brute_force import assert_close, load_ratings, load_vectors, load_trials
from tests.support import (
    LARGE_SCALE_CONF,
    configured,
    get_physical_plan,
    collect_sorted_rows,
    stage_totals,
)

RATINGS_SCHEMA = "pub_id INT, game_id INT, rating DOUBLE"


@pytest.fixture(scope="module")
def planted(spark):
    """Return an 80/20 train/test split where a rating is 1 if player and game ID parity match."""
    rows = [(p, g, float(p % 2 == g % 2)) for p in range(40) for g in range(20)]
    train_df = create_local_relation(
        spark, [row for row in rows if (row[0] + row[1]) % 5], RATINGS_SCHEMA
    )
    return train_df, create_local_relation(
        spark, [row for row in rows if not (row[0] + row[1]) % 5], RATINGS_SCHEMA
    )


def split_factors_by_side(factors_df):
    rows = factors_df.collect()
    return (
        {row.id: np.array(row.features) for row in rows if row.side == side}
        for side in ("player", "game")
    )


def test_recovers_synthetic_preferences(planted):
    train_df, test_df = planted
    trials = {0: AlsParams(2, 10), 1: AlsParams(2, 10, alpha=1.0, implicit=True)}
    models = als.fit(train_df, trials).models
    scored_pdf = score(test_df, models.players, models.games).toPandas()
    explicit_pdf = scored_pdf[scored_pdf.trial_id == 0]
    implicit_pdf = scored_pdf[scored_pdf.trial_id == 1]
    assert len(explicit_pdf) == len(implicit_pdf) == 160
    assert ((explicit_pdf.rating - explicit_pdf.prediction) ** 2).mean() < 0.01
    assert brute_force.auc(implicit_pdf.rating, implicit_pdf.prediction) == 1


@pytest.mark.parametrize("implicit", [False, True])
def test_objective_matches_spark_ml_als(planted, implicit):
    train_df, _ = planted
    params = AlsParams(rank=3, reg_param=0.05, alpha=2.0, implicit=implicit)
    als_kwargs = {
        "userCol": "pub_id",
        "itemCol": "game_id",
        "numUserBlocks": 1,
        "numItemBlocks": 1,
    }
    estimator = ALS(
        rank=3,
        maxIter=2,
        regParam=0.05,
        alpha=2.0,
        implicitPrefs=implicit,
        **als_kwargs,
    )
    model = estimator.setSeed(1).fit(train_df)
    game_factors_df = model.itemFactors.select(
        lit(0).cast("long").alias("trial_id"), col("id").alias("game_id"), "features"
    )
    penalties = {0: params.penalty(least_squares.gram_matrices(game_factors_df)[0])}
    pairs_df = least_squares.pair_totals(train_df, implicit)
    player_factors_df = least_squares.fit_players(
        pairs_df, game_factors_df, penalties
    ).select("pub_id", "features")
    assert_close(
        dict(player_factors_df.collect()), dict(model.userFactors.collect()), 1e-5
    )


def test_all_solver_strategies_produce_same_models(spark, odd_dir, monkeypatch):
    ratings_df = load_training_ratings(spark, odd_dir).withColumn(
        "rating", col("play_id") % 7 / 3 - 1
    )
    trials = {
        0: AlsParams(rank=3, max_iter=2),
        1: AlsParams(rank=2, max_iter=2, alpha=2.0, implicit=True),
        2: AlsParams(rank=5, max_iter=1),
        3: AlsParams(rank=2, max_iter=2),
    }
    subsets = {1: col("play_id") % 3 > 0, 2: col("play_id") % 2 > 0, 3: lit(False)}

    def fit_and_collect(conf):
        with configured(spark, conf):
            models, trace = als.fit(ratings_df, trials, subsets)
        results = {("trace", *step[:2]): step[2:] for step in trace}
        for row in models.players.collect():
            results["player", row.trial_id, row.pub_id] = [
                *row.features,
                row.squared_error,
            ]
        for row in models.games.collect():
            results["game", row.trial_id, row.game_id] = [*row.features, row.n_ratings]
        return results

    expected = fit_and_collect({})
    many_blocks_conf = {
        **LARGE_SCALE_CONF,
        settings.BROADCAST_BYTES_KEY: "9000",
        settings.COLLECT_BYTES_KEY: "9000",
    }
    assert_close(fit_and_collect(many_blocks_conf), expected)
    assert_close(fit_and_collect(LARGE_SCALE_CONF), expected)
    monkeypatch.setattr(als.block_solver, "BYTES_PER_TEAM", 1)
    assert_close(fit_and_collect(many_blocks_conf), expected)


def collect_model_factors(models):
    factors_by_side = {"player": models.players, "game": models.games}
    return {
        (side, *row[:3]): row.features
        for side in factors_by_side
        for row in factors_by_side[side].collect()
    }


@pytest.mark.parametrize("implicit", [False, True])
def test_training_sets_sharing_blocks_match_separate_fits(spark, odd_dir, implicit):
    ratings_df = load_training_ratings(spark, odd_dir)
    params = AlsParams(3, 2, implicit=implicit)
    conditions = [
        "play_id % 11 > 0",
        "pub_id != 9 AND game_id != 3",
        f"game_id != {2**35}",
    ]
    subsets = dict(enumerate(map(expr, conditions)))
    expected = {}
    for trial_id, subset in subsets.items():
        expected |= collect_model_factors(
            als.fit(ratings_df.where(subset), {trial_id: params}).models
        )
    with configured(spark, {settings.CHUNK_ROWS_KEY: "60"}):
        by_player = als.RatingsByPlayer.of(ratings_df)
    assert by_player.hot is not None
    for precomputed in (None, by_player):
        joint_fit = als.fit(
            ratings_df, dict.fromkeys(subsets, params), subsets, by_player=precomputed
        )
        assert_close(collect_model_factors(joint_fit.models), expected)


def test_packing_eight_folds_adds_little_storage_overhead(spark, larger_sample_dir):
    ratings_df = load_training_ratings(spark, larger_sample_dir)
    bucket = pmod(xxhash64("play_id"), 64)
    # Two test inputs with four folds each, plus a training input shared by all fits.
    folds = {
        n: (bucket >= 8) | (floor(bucket / 4) == n // 4) & (bucket != n)
        for n in range(8)
    }

    def measure_packed_bytes(n_fits):
        training_sets = TrainingSets(
            ratings_df, dict.fromkeys(range(n_fits), AlsParams()), folds
        )
        return pack_blocks(training_sets).select(F.sum(length("block"))).first()[0]

    assert measure_packed_bytes(8) < 1.5 * measure_packed_bytes(1)


def test_trials_individually_within_collect_limit_avoid_join_solver(
    spark, planted, monkeypatch
):
    trials = {n: AlsParams(rank=4, max_iter=1, seed=n) for n in range(3)}
    expected = collect_model_factors(als.fit(planted[0], trials).models)
    monkeypatch.delattr(als.training, "JoinSolver")
    with configured(spark, {settings.COLLECT_BYTES_KEY: "3000"}):
        assert_close(
            collect_model_factors(als.fit(planted[0], trials).models), expected
        )


def test_stores_only_requested_vectors_but_keeps_all_squared_errors(spark, planted):
    trials = {0: AlsParams(3, 1)}
    requested_ids_df = create_local_relation(spark, [[3], [99]], "pub_id INT")
    full_df = als.fit(planted[0], trials).models.players
    partial_df = als.fit(
        planted[0], trials, vectors_for=requested_ids_df
    ).models.players
    assert collect_sorted_rows(partial_df.drop("features")) == collect_sorted_rows(
        full_df.drop("features")
    )
    assert collect_sorted_rows(partial_df.dropna()) == collect_sorted_rows(
        full_df.where("pub_id = 3")
    )


def test_rank_deficient_model_matches_brute_force(spark, planted):
    rng = np.random.default_rng(0)
    ratings = collect_sorted_rows(planted[0])
    game_factors = dict(enumerate(rng.random((20, 2)) @ rng.random((2, 9))))
    schema = "trial_id BIGINT, game_id BIGINT, features ARRAY<DOUBLE>"
    initial_factors_df = create_local_relation(
        spark, [(0, *game) for game in game_factors.items()], schema
    )
    models, trace = als.fit(
        planted[0], {0: AlsParams(9, 3, 0.1)}, start=initial_factors_df
    )
    steps = brute_force.retrain(ratings, game_factors, {"rank": 9, "reg_param": 0.1})
    *_, (game_factors, *loss) = islice(steps, 3)
    assert_close(
        dict(models.games.select("game_id", "features").collect()), game_factors
    )
    assert list(trace[-1][2:]) == pytest.approx(loss)


@pytest.fixture(scope="module")
def films(spark):
    """Return skewed ratings: 6,000 titles rated twice and one rated by all 3,000 users."""
    game_id_expr = "if(id < 3000, -1, id * 7 % 6001 % 6000) AS game_id"
    return spark.range(15_000).selectExpr(
        "id % 3000 AS pub_id", game_id_expr, "id % 11 / 2 AS rating"
    )


def test_only_small_catalogue_uses_block_solver_in_mixed_fit(films, monkeypatch):
    trials = {0: AlsParams(3, 2), 1: AlsParams(2, 2), 2: AlsParams(2, 1)}
    subsets = {1: col("game_id") < 50, 2: col("pub_id") % 9 > 0}
    block_trial_ids = set()
    solver_cls = als.block_solver.BlockSolver
    original_iterate = als.block_solver.BlockSolver.iterate
    monkeypatch.setattr(
        solver_cls,
        "iterate",
        lambda *args: block_trial_ids.update(args[1]) or original_iterate(*args),
    )
    actual = collect_model_factors(als.fit(films, trials, subsets).models)
    assert block_trial_ids == {1}
    monkeypatch.setattr(als.block_solver, "MAX_GAMES", 10_000)
    assert_close(actual, collect_model_factors(als.fit(films, trials, subsets).models))


def test_large_catalogue_iteration_shuffles_only_vectors(spark, films):
    def measure_transferred_bytes(max_iter):
        with stage_totals(spark) as metrics:
            als.fit(films, {0: AlsParams(10, max_iter)}, with_players=False)
        return np.array([metrics["shuffleWriteBytes"], metrics["resultSize"]])

    shuffle_bytes, result_bytes = (
        measure_transferred_bytes(3) - measure_transferred_bytes(1)
    ) / 2
    assert shuffle_bytes < 1.2 * 80 * (3000 + 6000)
    assert result_bytes < 100_000


def test_popular_titles_do_not_inflate_vector_shuffle(spark):
    def measure_shuffle_bytes(n_popular):
        game_id_expr = (
            "if(id < 8000, pmod(xxhash64(id), 1000), -(id div 1000)) AS game_id"
        )
        ids_df = spark.range(8000 + 1000 * n_popular)
        ratings_df = ids_df.selectExpr(
            "id % 1000 AS pub_id", game_id_expr, "id % 11 / 2 AS rating"
        )
        trials = {0: AlsParams(10, 1)}
        training_sets = TrainingSets(ratings_df, trials, {})
        features_expr = (
            "transform(sequence(1, 10), n -> sin(xxhash64(game_id, n))) AS features"
        )
        game_factors_df = training_sets.catalogues.selectExpr(
            "0L AS trial_id", "game_id", features_expr
        )
        with closing(
            JoinSolver(training_sets, trials, game_factors_df)
        ) as solver, stage_totals(spark) as metrics:
            solver.iterate(trials)
        return metrics["shuffleWriteBytes"]

    with configured(spark, {settings.CHUNK_ROWS_KEY: "70"}):
        assert measure_shuffle_bytes(8) < 1.2 * measure_shuffle_bytes(0)


def test_many_fits_on_large_input_read_each_block_once(spark, films, monkeypatch):
    solver_cls = als.block_solver.BlockSolver
    original_teams = als.block_solver.BlockSolver._teams
    groupings = []
    monkeypatch.setattr(
        solver_cls,
        "_teams",
        lambda *args: groupings.append(original_teams(*args)) or groupings[-1],
    )
    monkeypatch.setattr(als.block_solver, "BYTES_PER_TEAM", 200_000)
    ratings_df = films.withColumn("game_id", col("game_id") % 200)
    with configured(spark, {settings.CHUNK_ROWS_KEY: "200"}):
        als.fit(
            ratings_df,
            {n: AlsParams(4, 1, seed=n) for n in range(16)},
            with_players=False,
        )
    assert list(map(len, groupings)) == [1]


def test_folds_sharing_ratings_do_not_increase_partition_count(spark, films):
    folds = {n: col("pub_id") % 100 != n for n in range(8)}

    def count_partitions(n_fits):
        training_sets = TrainingSets(
            films, dict.fromkeys(range(n_fits), AlsParams()), folds
        )
        return pack_blocks(training_sets).rdd.getNumPartitions()

    with configured(spark, {settings.CHUNK_ROWS_KEY: "20"}):
        assert count_partitions(8) == count_partitions(1)


def test_low_ranks_are_packed_into_fewer_blocks(spark, films, monkeypatch):
    def count_blocks(rank):
        return pack_blocks(TrainingSets(films, {0: AlsParams(rank)}, {})).count()

    monkeypatch.setattr(settings, "iteration_tasks", lambda *_: 1)
    with configured(spark, {**LARGE_SCALE_CONF, settings.CHUNK_ROWS_KEY: "200"}):
        assert count_blocks(4) < count_blocks(60) / 3


def test_high_rank_fit_collects_vectors_instead_of_partial_sums(spark, films):
    ratings_df = films.withColumn("game_id", col("game_id") % 211)
    with stage_totals(spark) as metrics:
        als.fit(ratings_df, {0: AlsParams(76, 2)}, with_players=False)
    assert 2 * 211 * 76 * 8 < metrics["resultSize"] < 2_000_000


def test_players_with_all_zero_ratings_are_counted_but_not_solved(planted):
    ratings_df = planted[0].withColumn("rating", expr("if(pub_id < 10, rating, 0)"))
    packed = pack_blocks(TrainingSets(ratings_df, {0: AlsParams()}, {})).toArrow()
    (block,) = als.blocks.unpack_blocks(packed.to_batches())
    player_mask, *sides = block.of_set(0)
    assert player_mask.sum() == 40
    for problems in sides:
        assert problems.counts.sum() == 640
        assert sum(stack.weight.sum() for stack in problems.stacks) == 160


def test_pack_blocks_shuffles_ratings_once(spark, films):
    training_sets = TrainingSets(films, {0: AlsParams()}, {})
    with stage_totals(spark) as metrics:
        pack_blocks(training_sets).collect()
    assert metrics["shuffleWriteRecords"] == 15_000


def test_duplicate_pairs_of_hot_player_are_pre_aggregated(spark):
    columns = "if(id % 3 = 0, 0, id) AS pub_id", "id % 10 AS game_id", "1D AS rating"
    with configured(spark, {settings.CHUNK_ROWS_KEY: "100"}):
        training_sets = TrainingSets(
            spark.range(3000).selectExpr(*columns), {0: AlsParams()}, {}
        )
        (pairs_df,) = training_sets.pairs_by_player()
    hot_pairs_df = pairs_df.where("pub_id = 0").select("game_id", "weight")
    assert collect_sorted_rows(hot_pairs_df) == [(game, 100.0) for game in range(10)]


def test_fit_with_hot_player_matches_brute_force(spark, as_if_huge):
    rows = [(0, game, float(game % 2)) for game in range(60)]
    rows += [(1 + n // 4, n * 7 % 60, float(n % 3 == 0)) for n in range(120)]
    models = als.fit(
        create_local_relation(spark, rows, RATINGS_SCHEMA), {0: AlsParams(3, 1)}
    ).models
    game_factors = {
        row.game_id: np.array(row.features) for row in models.games.collect()
    }
    player_factors = models.players.select("pub_id", "features").collect()
    assert len(player_factors) == 31
    assert_close(dict(player_factors), brute_force.solve_side(rows, game_factors, 0.01))


def test_explicit_model_depends_on_seed_but_not_alpha(planted):
    variants = [AlsParams(2, 1), AlsParams(2, 1, alpha=40.0), AlsParams(2, 1, seed=7)]
    models = als.fit(planted[0], dict(enumerate(variants))).models
    features_by_trial = dict(
        models.games.where("game_id = 0").select("trial_id", "features").collect()
    )
    assert features_by_trial[0] == features_by_trial[1] != features_by_trial[2]


def test_fold_in_players(spark, odd_dir, any_size):
    ratings = load_ratings("holdout_ratings", odd_dir)
    player_factors, game_factors = (
        load_vectors(name, odd_dir) for name in ("player_factors", "game_factors")
    )
    actual = brute_force.vectors_from_long_form(
        training.fold_in_players(spark, odd_dir)
    )
    assert set(actual) == {3, -4, 2**33}
    for trial in load_trials(odd_dir):
        trial_id = trial["trial_id"]
        cold_start_ratings = [
            rating for rating in ratings if rating[0] not in player_factors[trial_id]
        ]
        expected = brute_force.solve_side(
            cold_start_ratings, game_factors[trial_id], trial["reg_param"]
        )
        assert_close(actual[trial_id], expected)


def test_fold_in_games_does_not_sort_pairs(spark, odd_dir):
    plan = get_physical_plan(training.fold_in_games(spark, odd_dir))
    assert "Sort " not in plan[plan.rindex("MapInArrow") :]


@pytest.mark.parametrize("n_ids", [3, 300])
def test_merges_unsorted_sums_in_bounded_memory(monkeypatch, n_ids):
    monkeypatch.setattr(least_squares, "HELD_BYTES", 500)
    ids = np.arange(600).reshape(-1, 6) % n_ids
    input_batches = (
        least_squares.build_sums_batch(0, batch_ids, np.ones((6, 4)))
        for batch_ids in ids
    )
    merged_batches = list(least_squares._merge_unsorted_sums(input_batches))
    totals_by_id = Counter()
    for row in (row for batch in merged_batches for row in batch.to_pylist()):
        totals_by_id[row["id"]] += row["sums"][0]
    assert totals_by_id == Counter(ids.ravel())
    assert max(batch.nbytes for batch in merged_batches) < 1500


@pytest.mark.parametrize(
    "job",
    [
        training.als_explicit,
        training.als_implicit,
        training.als_warm_start,
        training.als_convergence,
        training.fold_in_players,
        training.fold_in_games,
        training.train_and_recommend,
    ],
)
def test_empty_ratings_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_empty_trials_produce_no_models(planted):
    assert all(df.isEmpty() for df in als.fit(planted[0], {}).models)


def test_rejects_invalid_params_and_inputs(spark, planted):
    with pytest.raises(ValueError, match="above 0"):
        AlsParams(reg_param=0.0)
    for row in [(None, 1, 1.0), (1, 1, float("nan"))]:
        with pytest.raises(Exception, match="non-null ids and finite ratings"):
            als.fit(
                create_local_relation(spark, [row], RATINGS_SCHEMA), {0: AlsParams()}
            )
    initial_factors_df = create_local_relation(
        spark, [(0, 1, [0.5])], SCHEMAS["game_factors"]
    )
    with pytest.raises(Exception, match="differs from its trial's rank"):
        als.fit(planted[0], {0: AlsParams(rank=2)}, start=initial_factors_df)
