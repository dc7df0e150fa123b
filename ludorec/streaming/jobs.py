"""Streaming jobs over the input table files. Each returns the table it maintains.

By default a job processes all available files and returns; set an interval in ``pace`` to keep it
running. When restarted with the same ``output``, even after a crash, it resumes without losing or
duplicating rows. The table is empty until the first file arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    isnotnull,
    to_date,
)

from ludorec.functions.grades import binary_rating
from ludorec.functions.measures import (
    CONFUSION_COUNTS,
    confusion_counts,
    n_positive,
    squared_error,
)
from ludorec.operators import als, least_squares, parsing
from ludorec.operators.ratings import PAIR_KEY, binarize, latest_ratings
from ludorec.operators.scoring import Scorer
from ludorec.plans.inputs import load_factors, load_trial_params
from ludorec.runtime.scratch import resolve_output_dir
from ludorec.sources.quarantine import select_malformed_lines, quarantine_table
from ludorec.sources.tables import read_table, stream_table
from ludorec.sources.versions import VersionedTable
from ludorec.streaming.running import TriggerConfig, materialize_batches, run_stream
from ludorec.streaming.state import (
    deduplicate_stream,
    merge_sum_pieces,
    accumulate_least_squares_sums,
)
from ludorec.streaming.tables import TotalsTable, UpsertTable


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append incoming lines to a table of binary ratings and quarantine malformed lines."""
    output_dir = resolve_output_dir(spark, output)
    layout = parsing.INTERACTIONS
    table = VersionedTable(output_dir / "ratings")
    rating = binary_rating(col("amount"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table(output_dir).append(
            select_malformed_lines(batch_df, layout.damage), batch_id
        )
        valid_df = parsing.filter_valid_rows(batch_df)
        table.append(
            valid_df.select("line_id", "input_path", *PAIR_KEY, rating.alias("rating")),
            batch_id,
        )

    lines = stream_table(spark, data_dir, "saving_lines", pace.files_per_batch)
    parsed_df = parsing.clear_valid_line_text(
        parsing.parse_lines(lines, layout), layout
    )
    run_stream(
        parsed_df,
        materialize_batches(write_batch),
        output_dir / "checkpoints/ratings",
        pace,
    )
    return table.read()


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest rating per player and game; a late report never replaces a newer one."""
    output_dir = resolve_output_dir(spark, output)
    table = UpsertTable(
        output_dir / "latest_ratings", PAIR_KEY, newest_by=["updated_at", "play_id"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(latest_ratings(batch_df), batch_id)

    ratings = _ratings(spark, data_dir, "game_plays", pace)
    run_stream(ratings, write_batch, output_dir / "checkpoints/latest_ratings", pace)
    return table.read().select(*PAIR_KEY, "play_id", "rating")


def stream_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate incoming reports and score them with the stored models."""
    output_dir = resolve_output_dir(spark, output)
    table = VersionedTable(output_dir / "scored_reports")
    scorer = Scorer(*load_factors(spark, data_dir))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(scorer.score_batch(batch_df), batch_id)

    reports = deduplicate_stream(
        _ratings(spark, data_dir, "holdout_plays", pace).drop("updated_at")
    )
    run_stream(
        reports,
        materialize_batches(write_batch),
        output_dir / "checkpoints/scored_reports",
        pace,
    )
    return table.read()


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track daily MSE and confusion counts per model; late rows count toward their event date."""
    output_dir = resolve_output_dir(spark, output)
    keys = ["trial_id", "day"]
    table = TotalsTable(output_dir / "daily_metrics", keys)
    scorer = Scorer(*load_factors(spark, data_dir))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = scorer.score_batch(batch_df)
        error = F.sum(squared_error()).alias("squared_error")
        sums = scored_df.groupBy(keys).agg(
            count("*").alias("n_scored"), error, *confusion_counts()
        )
        table.add(sums, batch_id)

    ratings = _with_event_day(_ratings(spark, data_dir, "holdout_plays", pace))
    run_stream(ratings, write_batch, output_dir / "checkpoints/daily_metrics", pace)
    mse = (col("squared_error") / col("n_scored")).alias("mse")
    return table.read().select(*keys, "n_scored", mse, *CONFUSION_COUNTS)


def stream_game_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    window_days: int = 7,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track each game's share of paying reports over sliding windows to decide when to retrain.

    Only daily counts are stored; windows are aggregated from those rather than from raw reports.
    """
    output_dir = resolve_output_dir(spark, output)
    keys = ["game_id", "day"]
    table = TotalsTable(output_dir / "daily_reports", keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            batch_df.groupBy(keys).agg(count("*").alias("n_ratings"), n_positive()),
            batch_id,
        )

    reports = deduplicate_stream(
        _with_event_day(_ratings(spark, data_dir, "game_plays", pace)).drop("pub_id")
    )
    run_stream(
        reports,
        materialize_batches(write_batch),
        output_dir / "checkpoints/daily_reports",
        pace,
    )
    window_starts = array(*(date_sub("day", days) for days in range(window_days)))
    return (
        table.read()
        .withColumn("window_start", explode(window_starts))
        .groupBy("game_id", "window_start")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("n_positive").alias("n_positive"),
        )
        .withColumn("positive_share", col("n_positive") / col("n_ratings"))
    )


def stream_fold_in(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update player vectors as ratings arrive, holding the game vectors fixed.

    Each batch solves only for the affected players, using running sums instead of full history.
    """
    output_dir = resolve_output_dir(spark, output)
    trials = load_trial_params(spark, data_dir)
    table = UpsertTable(output_dir / "player_vectors", ["trial_id", "pub_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        solved_df = least_squares.solve_normal_equations(
            merge_sum_pieces(batch_df), als.explicit_penalties(trials)
        )
        vectors = solved_df.select(
            "trial_id", col("id").alias("pub_id"), "n_ratings", "features"
        )
        table.upsert(vectors, batch_id)

    ratings = least_squares.per_rating_totals(
        _ratings(spark, data_dir, "holdout_plays", pace)
    )
    game_factors = read_table(spark, data_dir, "game_factors")
    observations = least_squares.build_observations(
        ratings, "pub_id", game_factors, "game_id", trials
    )
    sums = accumulate_least_squares_sums(
        observations, max((params.rank for params in trials.values()), default=1)
    )
    run_stream(
        sums,
        materialize_batches(write_batch),
        output_dir / "checkpoints/player_vectors",
        pace,
    )
    return least_squares.explode_vectors(table.read(), "pub_id")


def _ratings(
    spark: SparkSession, data_dir: str, table: str, pace: TriggerConfig
) -> DataFrame:
    return binarize(
        stream_table(spark, data_dir, table, pace.files_per_batch), "updated_at"
    )


def _with_event_day(ratings: DataFrame) -> DataFrame:
    """Replace ``updated_at`` with a ``day`` date column, dropping rows with a null timestamp."""
    timestamped_df = ratings.filter(isnotnull("updated_at"))
    return timestamped_df.withColumn("day", to_date("updated_at")).drop("updated_at")
