"""Check that results stay correct and partitions balanced when one key has a third of the rows."""

import re

import pytest
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    least,
    lit,
    rand,
    spark_partition_id,
    struct,
    when,
)

from ludorec.operators.joins import (
    joining_in_place,
    join_dimension,
    measure_bytes,
    with_row_id,
)
from ludorec.operators.ordering import (
    first_rows,
    with_copy_number,
    with_position,
    with_running_totals,
)
from ludorec.operators.profiles import profile_rating_matrices
from ludorec.operators.scoring import Scorer
from ludorec.plans.ratings import binarize_ratings
from ludorec.runtime import settings
from ludorec.runtime.scratch import checkpoint
from tests.support import configured, get_physical_plan, collect_sorted_rows

N_ROWS = 3000


@pytest.fixture
def facts(spark, as_if_huge):
    """Yield a skewed fact table with all duplicates of key 0 in one partition and one null key."""
    key = when(col("id") < N_ROWS // 3, 0).when(col("id") < N_ROWS - 1, col("id"))
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield spark.range(0, N_ROWS, numPartitions=3).select(key.alias("key"))


def max_partition_size(df):
    rows = df.withColumn("task", spark_partition_id()).toPandas()
    return rows.task.value_counts().max()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, facts, how):
    dimension_df = spark.range(0, N_ROWS, 2).selectExpr("id AS key", "-id AS value")
    joined_df = join_dimension(facts, dimension_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(dimension_df, "key", how)
    )
    assert max_partition_size(joined_df) < N_ROWS / 6


def test_salted_join_preserves_columns_of_any_name_and_type(spark, facts):
    tags = array(struct(create_map(lit("key"), "key").alias("tags")))
    extra_cols = {
        "_salt": lit("a"),
        "_PIECES": lit("b"),
        "meta.`url": lit("c"),
        "nested": tags,
    }
    facts = facts.withColumns(extra_cols)
    dimension_df = spark.range(0, N_ROWS, 2).selectExpr(
        "id AS key", "string(id) AS `as.text`"
    )
    joined_df = join_dimension(facts, dimension_df, ["key"])
    expected_df = facts.join(dimension_df, "key")
    assert joined_df.columns == expected_df.columns
    assert sorted(map(str, joined_df.collect())) == sorted(
        map(str, expected_df.collect())
    )
    assert max_partition_size(joined_df.select("key")) < N_ROWS / 6


def test_dimension_is_broadcast_only_within_threshold(spark, facts):
    dimension_df = spark.range(10).selectExpr(
        "id AS key", "array_repeat(id, 100) AS value"
    )
    size_bytes = measure_bytes(dimension_df)
    assert size_bytes > 10 * 100 * 8
    for threshold, salted in [(size_bytes, False), (size_bytes - 1, True)]:
        with configured(spark, {settings.BROADCAST_BYTES_KEY: str(threshold)}):
            assert (
                "_salt"
                in get_physical_plan(join_dimension(facts, dimension_df, ["key"]))
            ) == salted


def test_row_ids_are_stable_when_retry_reorders_input(spark):
    df = spark.range(0, 200, numPartitions=2).select((col("id") % 7).alias("key"))
    first_df, retry_df = (
        checkpoint(df.sortWithinPartitions(rand(seed))) for seed in (1, 2)
    )
    assert first_df.collect() != retry_df.collect()
    assert collect_sorted_rows(with_row_id(first_df, "tag")) == collect_sorted_rows(
        with_row_id(retry_df, "tag")
    )


def test_duplicate_keys_get_consecutive_positions(facts):
    numbered_df = with_position(facts, ["key"])
    expected = [(n, key, N_ROWS) for n, (key,) in enumerate(collect_sorted_rows(facts))]
    assert (
        collect_sorted_rows(numbered_df.select("position", "key", "group_size"))
        == expected
    )
    assert max_partition_size(numbered_df) < N_ROWS / 6


def test_running_totals_with_skewed_group(spark, facts):
    df = spark.range(N_ROWS).withColumn("group", least(col("id"), lit(5)))
    totals_df = with_running_totals(df, ["id"], ["id"], ["group"])
    expected = [(n, n, n, n) for n in range(5)]
    expected += [
        (n, 5, sum(range(5, n + 1)), sum(range(5, N_ROWS))) for n in range(5, N_ROWS)
    ]
    assert collect_sorted_rows(totals_df) == expected
    assert max_partition_size(totals_df) < N_ROWS / 3


@pytest.mark.parametrize("n", [0, 30, 2000])
def test_first_rows_merges_partitions_in_two_levels(spark, monkeypatch, n):
    monkeypatch.setattr(settings, "MAX_SUMMARIES", 4)
    df = spark.range(0, 1000, numPartitions=9).selectExpr("-(id div 4) AS key")
    top_n_df = first_rows(df, n, ["key"])
    assert list(map(tuple, top_n_df.collect())) == collect_sorted_rows(df)[:n]
    assert "Coalesce" not in get_physical_plan(top_n_df)


def test_duplicates_are_numbered_sequentially(facts):
    numbered_df = with_copy_number(facts)
    assert numbered_df.count() == N_ROWS
    assert collect_sorted_rows(numbered_df.where("key = 0")) == [
        (0, n) for n in range(N_ROWS // 3)
    ]
    assert max_partition_size(numbered_df) < N_ROWS / 6


def test_profile_partition_count_scales_with_rating_count(spark, as_if_huge):
    player_expr = f"if(id < {N_ROWS // 3}, 0, id div 2) AS pub_id"
    game_expr = "id % 5 AS game_id"
    ratings_df = spark.range(N_ROWS).selectExpr(
        player_expr, game_expr, "double(id % 2) AS rating"
    )
    profile_df = profile_rating_matrices(ratings_df, ratings_df.limit(0))
    partition_counts = re.findall(
        r"hashpartitioning\(.*pub_id.*?, (\d+)\)", get_physical_plan(profile_df)
    )
    assert N_ROWS / max(map(int, partition_counts)) <= 8 * settings.chunk_rows(spark)
    expected = ("train", 3000, 1500, 1001, 5, 2005, 2005 / 1001 / 5, 5, 5, 0, 1000, 600)
    assert collect_sorted_rows(profile_df.where("split = 'train'")) == [expected]


@pytest.mark.parametrize(("n_hot", "most"), [(0, 100), (N_ROWS // 3, N_ROWS / 6)])
def test_score_by_player_bounds_partition_size(spark, as_if_huge, n_hot, most):
    ids_df = spark.range(N_ROWS)
    pairs_df = ids_df.selectExpr(f"if(id < {n_hot}, 0, id) AS pub_id", "id AS game_id")
    players_df = ids_df.selectExpr(
        "1L AS trial_id", "id AS pub_id", "array(2F) AS features"
    )
    games_df = players_df.where("pub_id < 5").withColumnRenamed("pub_id", "game_id")
    conf = {settings.BROADCAST_BYTES_KEY: "1000", "spark.sql.shuffle.partitions": "16"}
    with configured(spark, conf), joining_in_place(spark):
        scored_df = checkpoint(
            Scorer(players_df, games_df).score_by_player(pairs_df, [1])
        )
    assert collect_sorted_rows(scored_df.groupBy("prediction").count()) == [
        (None, N_ROWS - 5),
        (4.0, 5),
    ]
    assert max_partition_size(scored_df) < most


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(binarize_ratings(spark, sample_dir))
    assert (
        "PushedFilters: [IsNotNull(pub_id), IsNotNull(game_id), IsNotNull(saving)]"
        in plan
    )
    assert "login_days" not in plan and "Exchange" not in plan
