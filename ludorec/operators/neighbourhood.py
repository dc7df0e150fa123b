"""Rating prediction with item-based collaborative filtering (Sarwar et al., 2001)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from ludorec.operators.joins import (
    joining_in_place,
    join_dimension,
    measure_bytes,
    salted_join,
)
from ludorec.operators.ordering import top_rows
from ludorec.operators.ratings import PAIR_KEY
from ludorec.operators.similarity import column_dot_products
from ludorec.runtime import settings
from ludorec.runtime.scratch import checkpoint_to_parquet

MIN_VECTOR_NORM = 1e-9
DECIMALS = 9
# Players with more than this many games to predict are salted across tasks.
HOT_KEY_QUERIES = 300
# Number of chunks of candidate neighbours and similarities joined per task.
CHUNKS_PER_TASK = 4


def predict_from_neighbours(train: DataFrame, test: DataFrame, k: int) -> DataFrame:
    """Add ``n_neighbours`` and ``prediction`` to the test rows of players with training ratings.

    Game similarity is the cosine of ratings centred on each player's mean (adjusted cosine). The
    prediction is that mean plus the weighted average deviation over the player's ``k`` most similar
    rated games, using positive similarities only.
    """
    pair_means = checkpoint_to_parquet(
        train.groupBy(PAIR_KEY).agg(avg("rating").alias("average"))
    )
    player_means = checkpoint_to_parquet(
        pair_means.groupBy("pub_id").agg(avg("average").alias("mean"))
    )
    rated = checkpoint_to_parquet(join_dimension(pair_means, player_means, ["pub_id"]))
    deviation = col("average") - col("mean")
    similarities = _positive_cosines(rated.select(*PAIR_KEY, deviation.alias("value")))
    neighbours = _find_similar_rated_games(
        test.select(PAIR_KEY).distinct(), rated, similarities
    )

    # The ranked rows are already sorted, so a window aggregates them without a hash table of queries.
    query_key = [*PAIR_KEY, "piece"]
    n_neighbours, total_weight, weighted_sum = (
        aggregate.over(Window.partitionBy(query_key))
        for aggregate in (
            count("*"),
            F.sum("similarity"),
            F.sum(col("similarity") * deviation),
        )
    )
    offsets = (
        top_rows(neighbours, k, [desc("similarity"), "other_id"], query_key)
        .withColumns(
            {
                "n_neighbours": n_neighbours.cast("int"),
                "shift": weighted_sum / total_weight,
            }
        )
        .filter("place = 1")
        .select(*PAIR_KEY, "n_neighbours", "shift")
    )
    with joining_in_place(train.sparkSession):
        offsets = checkpoint_to_parquet(offsets)
    test_with_means = join_dimension(test, player_means, ["pub_id"])
    return join_dimension(test_with_means, offsets, PAIR_KEY, "left").select(
        *test.columns,
        zeroifnull("n_neighbours").alias("n_neighbours"),
        (col("mean") + zeroifnull("shift")).alias("prediction"),
    )


def _find_similar_rated_games(
    query_pairs: DataFrame, rated: DataFrame, similarities: DataFrame
) -> DataFrame:
    """For each query pair, return the player's rated games that have a ``similarity`` to its game.

    Unless the similarities can be broadcast, each pair is shuffled to its game's partition as one
    row holding the player's rating history. Pairs for hot games are salted by ``piece``.
    """
    rating = struct("average", col("game_id").alias("other_id"))
    histories = (
        rated.groupBy("pub_id")
        .agg(
            first("mean").alias("mean"),
            count("*").alias("n_rated"),
            sort_array(collect_list(rating)).alias("history"),
        )
        .select("pub_id", "mean", "n_rated", "history.other_id", "history.average")
    )
    queries = salted_join(query_pairs, histories, ["pub_id"], hot_rows=HOT_KEY_QUERIES)
    candidate_columns = [
        *PAIR_KEY,
        "piece",
        "mean",
        inline(arrays_zip("other_id", "average")),
    ]
    join_keys = ["other_id", "game_id"]
    n_bytes = measure_bytes(similarities)
    if n_bytes <= settings.max_broadcast_bytes(query_pairs.sparkSession):
        candidates = queries.withColumn("piece", lit(0)).select(candidate_columns)
        return join_dimension(
            candidates, similarities, join_keys, dimension_bytes=n_bytes
        )
    n_games = rated.select(approx_count_distinct("game_id")).first()[0]
    queries, similarities = _copartition_by_game(queries, similarities, n_games)
    return queries.select(candidate_columns).join(similarities, [*join_keys, "piece"])


def _copartition_by_game(
    queries: DataFrame, similarities: DataFrame, n_games: int
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both tables by game and salt (``piece``), sizing partitions by row count.

    A game's similarities, at most one per other game, are replicated to each of its salt buckets.
    The split threshold is at least twice that size, so the replicated rows stay fewer than the
    candidates they join to.
    """
    rows_per_task = CHUNKS_PER_TASK * settings.chunk_rows(queries.sparkSession)
    queries = queries.withColumn("game_id", col("game_id").cast("long"))
    candidate_counts = checkpoint_to_parquet(
        queries.groupBy("game_id").agg(F.sum("n_rated").alias("load"))
    )
    n_rows = (
        candidate_counts.select(zeroifnull(F.sum("load"))).first()[0]
        + similarities.count()
    )
    required_buckets = ceil(col("load") / max(rows_per_task, 2 * n_games))
    hot_games = candidate_counts.select(
        "game_id", required_buckets.alias("n_pieces")
    ).filter("n_pieces > 1")
    hot_games_bytes = measure_bytes(hot_games)
    n_buckets = coalesce("n_pieces", lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = join_dimension(
            df, hot_games, ["game_id"], "left", hot_games_bytes
        ).withColumn("piece", salt)
        return salted.drop("n_pieces").repartition(
            n_rows // rows_per_task + 1, "game_id", "piece"
        )

    # A shuffle hash join cannot spill, so use it only if each game's similarities fit in one task.
    join_hint = "shuffle_hash" if n_games <= rows_per_task else "merge"
    return (
        salt_and_repartition(queries, pmod(xxhash64("pub_id"), n_buckets)),
        salt_and_repartition(
            similarities, explode(sequence(lit(0), n_buckets - 1))
        ).hint(join_hint),
    )


def _positive_cosines(deviations: DataFrame) -> DataFrame:
    norms = [sqrt(name) for name in ("square_a", "square_b")]
    cosine = F.round(try_divide("product", norms[0] * norms[1]), DECIMALS)
    upper_triangle = checkpoint_to_parquet(
        column_dot_products(deviations)
        .filter(least(*norms) >= MIN_VECTOR_NORM)
        .select("game_a", "game_b", cosine.alias("similarity"))
        .filter("similarity > 0")
    )
    symmetric = upper_triangle.union(
        upper_triangle.select("game_b", "game_a", "similarity")
    )
    return symmetric.toDF("game_id", "other_id", "similarity")
