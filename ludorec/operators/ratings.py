"""Build ratings from play records: binarization, zero padding, deduplication and upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from ludorec.functions.grades import PAYMENT_THRESHOLD, binary_rating

PAIR_KEY = ["pub_id", "game_id"]


def binarize(
    plays: DataFrame, *passthrough_cols: str, threshold: float = PAYMENT_THRESHOLD
) -> DataFrame:
    """Rate each complete record independently: 1 if ``saving`` is at least the threshold, else 0."""
    is_complete = isnotnull("pub_id") & isnotnull("game_id") & isnotnull("saving")
    rating = binary_rating(col("saving"), threshold).alias("rating")
    return plays.filter(is_complete).select(
        "play_id", *PAIR_KEY, rating, *passthrough_cols
    )


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets, labeling each row with a leading ``split`` column."""
    return train.select(lit("train").alias("split"), "*").unionByName(
        test.select(lit("test").alias("split"), "*"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class Padding:
    """Synthetic players with zero ratings, so that every catalogue game appears in training.

    Player ``first_player + i`` rates game ``i`` in the train set and ``test_game`` in the test set.
    """

    first_player: int = 50_000_000
    n_games: int = 220
    test_game: int = 90

    def append_to(self, ratings: DataFrame) -> DataFrame:
        """Append the train and test padding rows, with their ``split`` and an ``is_padding`` flag."""
        games = ratings.sparkSession.range(0, self.n_games, numPartitions=1)
        train = games.select(
            (games.id + self.first_player).alias("pub_id"),
            games.id.alias("game_id"),
            lit(0.0).alias("rating"),
        ).to(ratings.select(*PAIR_KEY, "rating").schema)
        padding = union_splits(train, train.withColumn("game_id", lit(self.test_game)))
        return ratings.withColumn("is_padding", lit(False)).unionByName(
            padding.withColumn("is_padding", lit(True)), allowMissingColumns=True
        )

    def collisions(self, ratings: DataFrame, *group_cols: str) -> DataFrame:
        """Return the real players whose ids collide with synthetic ids, with their ``n_ratings``."""
        last_player = self.first_player + self.n_games - 1
        colliding = ratings.filter(
            col("pub_id").between(self.first_player, last_player)
        )
        return colliding.groupBy(*group_cols, "pub_id").agg(
            count("*").alias("n_ratings")
        )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest record per pair by ``updated_at`` (null is oldest), then ``play_id``."""
    latest = F.max(struct("updated_at", "play_id", "rating")).alias("newest")
    return ratings.groupBy(PAIR_KEY).agg(latest).select(*PAIR_KEY, "newest.*")


def upsert_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two tables of latest ratings, recording the ``action`` taken for each pair.

    An incoming row replaces the existing one unless it is older. Each batch numbers its records
    independently, so ``play_id`` is not compared.
    """
    record = struct("updated_at", "play_id", "rating")
    joined = existing.select(*PAIR_KEY, record.alias("old")).join(
        incoming.select(*PAIR_KEY, record.alias("new")), PAIR_KEY, "full"
    )
    is_not_older = isnull("old.updated_at") | (
        col("new.updated_at") >= col("old.updated_at")
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnotnull("new") & is_not_older, "updated")
        .otherwise("kept")
    )
    latest = when(action == "kept", col("old")).otherwise(col("new"))
    return joined.select(
        *PAIR_KEY, latest.alias("winner"), action.alias("action")
    ).select(*PAIR_KEY, "winner.*", "action")
