"""Exact and approximate quintile boundaries, and the graded rating derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
)

from ludorec.functions.grades import bucketize
from ludorec.operators.ordering import with_running_totals
from ludorec.runtime import settings
from ludorec.runtime.scratch import checkpoint

N_GRADES = 5


def exact_quintile_boundaries(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each measure's ascending values at 1-based positions ``k * floor(N / 5)``, k = 1..4.

    Spark's percentile functions use different positions. Values are aggregated into a histogram
    before sorting, so even a very frequent value takes only one row.
    """
    histogram = checkpoint(
        df.unpivot([], list(measures), "measure", "cut")
        .groupBy("measure", "cut")
        .count()
    )
    n_values = histogram.select(F.sum("count")).collect()[0][0] or 0
    if n_values < N_GRADES * len(measures):
        raise ValueError(f"quintiles need at least {N_GRADES} rows")
    last_position = col("count_so_far")
    return (
        with_running_totals(histogram, ["count"], ["cut"], ["measure"])
        .withColumn("k", explode(sequence(lit(1), lit(N_GRADES - 1))))
        .withColumn("cut_position", expr(f"k * (count_total div {N_GRADES})"))
        .filter(
            col("cut_position").between(last_position - col("count") + 1, last_position)
        )
        .select("measure", "k", "cut_position", "cut")
    )


def approx_quintile_boundaries(
    df: DataFrame, measures: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Estimate quintile boundaries in one pass, with a rank error of at most ``N / accuracy``.

    Null and NaN values are skipped, and a measure with fewer than five values returns no rows. Each
    group of partitions merges its sketches into evenly spaced quantiles that represent its values.
    """
    is_single_group = df.rdd.getNumPartitions() <= settings.MAX_SUMMARIES
    # With several groups, split the error budget evenly between sketches and quantile spacing.
    sketch_accuracy, n_points = (
        (accuracy, N_GRADES) if is_single_group else (2 * accuracy, 2 * accuracy)
    )
    probabilities = ", ".join(
        f"{point / n_points}D" for point in range(1, n_points + 1)
    )
    quantiles = percentile_approx(
        "value", expr(f"array({probabilities})"), sketch_accuracy
    )
    points = (
        df.select(*(col(measure).cast("double") for measure in measures))
        .unpivot([], list(measures), "measure", "value")
        .dropna()
        .withColumn("group", floor(spark_partition_id() / settings.MAX_SUMMARIES))
        .groupBy("measure", "group")
        .agg(count("*").alias("weight"), quantiles.alias("cuts"))
        .select("measure", "weight", explode("cuts").alias("cut"))
    )
    window = Window.partitionBy("measure")
    return (
        points.withColumn("so_far", F.sum("weight").over(window.orderBy("cut")))
        .withColumn("total", F.sum("weight").over(window))
        .withColumn("k", explode(sequence(lit(1), lit(N_GRADES - 1))))
        .filter(N_GRADES * col("so_far") >= col("k") * col("total"))
        .groupBy("measure", "k", expr(f"total div {n_points}").alias("n_values"))
        .agg(F.min("cut").alias("cut"))
        .filter(col("n_values") >= N_GRADES)
    )


def grade_activity(activity: DataFrame) -> DataFrame:
    """Add ``login_score`` and ``saving_score`` (0 to 4) and their combined ``rating``.

    A value on a boundary gets the lower score. Saving dominates the rating, and login days only
    break ties between equal saving scores: ``saving_score + login_score / 100``.
    """
    score_cols = {"login_days": "login_score", "saving": "saving_score"}
    boundaries = exact_quintile_boundaries(activity, list(score_cols)).collect()
    scored = activity.withColumns(
        {
            score_col: bucketize(
                col(measure), [row.cut for row in boundaries if row.measure == measure]
            )
            for measure, score_col in score_cols.items()
        }
    )
    return scored.withColumn("rating", col("saving_score") + col("login_score") / 100)
