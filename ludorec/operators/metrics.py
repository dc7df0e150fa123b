"""Error metrics and confusion matrices for scored rows, and comparisons between trials."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from ludorec.functions.grades import power_of_two_bucket
from ludorec.functions.measures import (
    CONFUSION_COUNTS,
    confusion_counts,
    confusion_ratios,
    n_positive,
    squared_error,
)
from ludorec.operators.ratings import PAIR_KEY

# Within any trial, ratings that match on these columns have the same prediction and error.
CASE_KEY = [*PAIR_KEY, "rating"]


def summarize_predictions(
    scored: DataFrame,
    keys: Sequence[str],
    groups: DataFrame | None = None,
    prediction_cut: float = 0.0,
) -> DataFrame:
    """Compute row counts, ``mse``, and confusion matrix counts and ratios per key.

    ``n_test`` counts all rows; other metrics cover only the ``n_scored`` rows with a prediction.
    If ``groups`` is given, the metrics are left-joined to it, keeping groups with no scored rows.
    """
    summary = scored.groupBy(*keys).agg(
        count("*").alias("n_test"),
        count("prediction").alias("n_scored"),
        count_if(isnotnull("prediction") & (col("rating") > 0)).alias("n_positive"),
        avg(squared_error()).alias("mse"),
        *confusion_counts(prediction_cut=prediction_cut),
    )
    if groups is not None:
        count_columns = ["n_test", "n_scored", "n_positive", *CONFUSION_COUNTS]
        summary = groups.join(summary, list(keys), "left").fillna(0, count_columns)
    return summary.withColumns(confusion_ratios())


def summarize_by_history(scored: DataFrame, plays: DataFrame) -> DataFrame:
    """Compute MSE per trial and ``history_band`` (distinct games played, floored to a power of 2)."""
    game_counts = plays.select(PAIR_KEY).dropna().distinct().groupBy("pub_id").count()
    player_metrics = scored.groupBy("trial_id", "pub_id").agg(
        count("*").alias("n_scored"),
        n_positive(),
        F.sum(squared_error()).alias("error"),
    )
    return (
        player_metrics.join(game_counts, "pub_id", "left")
        .groupBy("trial_id", power_of_two_bucket(col("count")).alias("history_band"))
        .agg(
            count("*").alias("n_players"),
            F.sum("n_scored").alias("n_scored"),
            F.sum("n_positive").alias("n_positive"),
            (F.sum("error") / F.sum("n_scored")).alias("mse"),
        )
    )


def count_distinct_cases(ratings: DataFrame) -> DataFrame:
    """Return one row per distinct player, game and rating, with its row count ``n``."""
    return ratings.groupBy(CASE_KEY).agg(count("*").alias("n"))


def build_leaderboard(scored_cases: DataFrame) -> DataFrame:
    """Rank the trials that have predictions by their error on the ratings scored by all of them.

    Trials cover different players and games, so their overall errors are not comparable.
    """
    n = col("n")
    by_coverage = (
        scored_cases.withColumn("reach", count("*").over(Window.partitionBy(CASE_KEY)))
        .groupBy("trial_id", "reach")
        .agg(
            F.sum(n).alias("n"),
            F.sum(n * squared_error()).alias("squared"),
            F.sum(n * F.abs(col("rating") - col("prediction"))).alias("absolute"),
        )
    )
    # Only a few rows per trial remain at this point, so unpartitioned windows are safe.
    n_trials = size(collect_set("trial_id").over(Window.partitionBy()))
    n_common, squared_error_sum, absolute_error_sum = (
        F.sum(when(col("common"), col(name))) for name in ("n", "squared", "absolute")
    )
    return (
        by_coverage.withColumn("common", col("reach") == n_trials)
        .groupBy("trial_id")
        .agg(
            coalesce(n_common, lit(0)).alias("n_common"),
            (squared_error_sum / n_common).alias("mse"),
            (absolute_error_sum / n_common).alias("mae"),
        )
        .withColumn(
            "place", row_number().over(Window.orderBy(F.round("mse", 9), "trial_id"))
        )
    )


def paired_differences(scored_cases: DataFrame) -> DataFrame:
    """Compute the mean difference in squared error and its standard error for each pair of trials.

    Each case has one outcome per trial, and the pairwise comparisons are aggregated map-side.
    ``only_a_right`` and ``only_b_right`` are the discordant counts of McNemar's test.
    """
    is_correct = (col("rating") > 0) == (col("prediction") > 0)
    outcome = struct(
        "trial_id", squared_error().alias("error"), is_correct.alias("right")
    )
    later_outcomes = F.slice("outcomes", col("index") + 2, size("outcomes"))
    error_diff = col("a.error") - col("b.error")
    by_weight = (
        scored_cases.groupBy(*CASE_KEY, "n")
        .agg(sort_array(collect_list(outcome)).alias("outcomes"))
        .select("n", "outcomes", posexplode("outcomes").alias("index", "a"))
        .select("n", "a", explode(later_outcomes).alias("b"))
        .groupBy(
            col("a.trial_id").alias("trial_a"), col("b.trial_id").alias("trial_b"), "n"
        )
        .agg(
            F.sum("n").alias("rows"),
            avg(error_diff).alias("mean"),
            var_pop(error_diff).alias("variance"),
            count_if(col("a.right") & ~col("b.right")).alias("only_a"),
            count_if(col("b.right") & ~col("a.right")).alias("only_b"),
        )
    )
    # Spark has no weighted variance, so cases of equal weight are pooled by the law of total
    # variance, which unlike raw sums of squares stays accurate for nearly identical trials.
    n_rows = col("rows")
    pair_window = Window.partitionBy("trial_a", "trial_b")
    overall_mean = F.sum(n_rows * col("mean")).over(pair_window) / F.sum(n_rows).over(
        pair_window
    )
    sum_squared_deviations = F.sum(
        n_rows * (col("variance") + F.pow(col("mean") - col("overall"), 2))
    )
    return (
        by_weight.withColumn("overall", overall_mean)
        .groupBy("trial_a", "trial_b")
        .agg(
            F.sum(n_rows).alias("n_common"),
            F.max("overall").alias("mean_diff"),
            sqrt(
                try_divide(sum_squared_deviations, F.sum(n_rows) - 1) / F.sum(n_rows)
            ).alias("std_error"),
            F.sum(col("n") * col("only_a")).alias("only_a_right"),
            F.sum(col("n") * col("only_b")).alias("only_b_right"),
        )
    )
