"""Jobs that derive ratings from play reports and activity data."""

from pyspark.sql import DataFrame, SparkSession

from ludorec.functions.grades import PAYMENT_THRESHOLD
from ludorec.operators import parsing
from ludorec.operators.quintiles import (
    approx_quintile_boundaries,
    exact_quintile_boundaries,
    grade_activity,
)
from ludorec.operators.ratings import (
    PAIR_KEY,
    Padding,
    binarize,
    latest_ratings,
    upsert_ratings,
    union_splits,
)
from ludorec.plans.ingest import drop_header_copies
from ludorec.plans.inputs import holdout_ratings, load_training_ratings
from ludorec.runtime.scratch import resolve_output_dir
from ludorec.sources.reports import report_collisions
from ludorec.sources.tables import read_table
from ludorec.sources.versions import VersionedTable

MEASURES = ["login_days", "saving"]


def binarize_ratings(
    spark: SparkSession, data_dir: str, *, threshold: float = PAYMENT_THRESHOLD
) -> DataFrame:
    """Rate each play report 1 if ``saving`` is at least the threshold, and 0 otherwise."""
    return binarize(read_table(spark, data_dir, "game_plays"), threshold=threshold)


def union_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and holdout ratings without deduplicating."""
    return union_splits(
        load_training_ratings(spark, data_dir), holdout_ratings(spark, data_dir)
    )


def quintile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quintile boundaries of ``login_days`` and ``saving`` in the activity data."""
    return exact_quintile_boundaries(_load_activity(spark, data_dir), MEASURES)


def approx_quintile_cuts(
    spark: SparkSession, data_dir: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate ``login_days`` and ``saving`` quintile boundaries in one pass over play reports."""
    return approx_quintile_boundaries(
        read_table(spark, data_dir, "game_plays"), MEASURES, accuracy
    )


def quintile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each activity line from 0 to 4.04 by its ``saving`` and ``login_days`` quintiles."""
    ratings = grade_activity(_load_activity(spark, data_dir))
    return ratings.select("line_id", *PAIR_KEY, "login_score", "saving_score", "rating")


def pad_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    padding: Padding = Padding(),
    output: str | None = None,
) -> DataFrame:
    """Append zero ratings to both splits, so that every catalogue game occurs in training.

    Real players whose id collides with a padding id are kept, and reported in
    ``<output>/padding_collisions``.
    """
    ratings = union_ratings(spark, data_dir).drop("play_id")
    report_collisions(
        padding.collisions(ratings, "split"), resolve_output_dir(spark, output)
    )
    return padding.append_to(ratings)


def merge_latest_ratings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the holdout reports as a new batch into the table of each pair's latest rating.

    If ``<output>/current_ratings`` does not exist, it is initialized from the training reports.
    Rerunning the merge changes no ratings, and an interrupted merge leaves the table unchanged.
    """
    table = VersionedTable(resolve_output_dir(spark, output) / "current_ratings")
    if table.last_commit() is None:
        table.replace(
            latest_ratings(load_training_ratings(spark, data_dir, "updated_at"))
        )
    updates = latest_ratings(holdout_ratings(spark, data_dir, "updated_at"))
    table.replace(upsert_ratings(table.read(), updates))
    return table.read().select(*PAIR_KEY, "play_id", "rating", "action")


def _load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = drop_header_copies(spark, data_dir)
    return parsing.filter_valid_rows(parsing.parse_lines(lines, parsing.ACTIVITY))
