"""Blend several models into one predictor using ridge regression on their predictions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, isnull, lit, when, zeroifnull

from ludorec.functions.ridge import Penalty
from ludorec.operators import least_squares
from ludorec.operators.joins import joining_in_place, join_dimension
from ludorec.operators.ratings import PAIR_KEY
from ludorec.operators.scoring import Scorer, replicate_per_trial
from ludorec.runtime.scratch import checkpoint_to_parquet
from ludorec.runtime.small_tables import create_local_relation


class Blend(NamedTuple):
    """A linear blend stored as ``weight`` per ``trial_id``; the null trial holds the mean rating."""

    terms: DataFrame

    def predict(self, df: DataFrame, scorer: Scorer) -> DataFrame:
        """Add ``n_models`` and ``prediction``: the mean plus each model's weighted deviation from it."""
        mean = self.terms.filter(isnull("trial_id")).first().weight
        weighted_scores = join_dimension(
            scorer.score(df.select(PAIR_KEY).distinct()), self.terms, ["trial_id"]
        )
        deviations = weighted_scores.groupBy(PAIR_KEY).agg(
            count("*").cast("int").alias("n_models"),
            F.sum(col("weight") * (col("prediction") - mean)).alias("lead"),
        )
        return join_dimension(
            df, checkpoint_to_parquet(deviations), PAIR_KEY, "left"
        ).select(
            *df.columns,
            zeroifnull("n_models").alias("n_models"),
            (mean + zeroifnull("lead")).alias("prediction"),
        )


def fit_blend(
    ratings: DataFrame,
    scorer: Scorer,
    trial_ids: Sequence[int],
    reg_param: float = 0.01,
) -> Blend:
    """Fit one weight per trial, imputing missing predictions with the mean rating.

    Each pair is scored once, in the task that holds its player. Each task aggregates its pairs into
    one row of normal equations.
    """
    trial_ids, mean = sorted(trial_ids), ratings.select(avg("rating")).first()[0] or 0.0
    pairs = least_squares.pair_totals(
        ratings.withColumn("rating", col("rating") - mean)
    )
    deviations = [
        zeroifnull(F.max(when(col("trial_id") == trial_id, col("prediction") - mean)))
        for trial_id in trial_ids
    ]
    observations = (
        scorer.score_by_player(pairs, trial_ids)
        .groupBy(pairs.columns)
        .agg(array(deviations).cast("array<double>").alias("features"))
        .withColumns(dict.fromkeys(["trial_id", "id"], lit(0).cast("long")))
    )
    solution = least_squares.solve_normal_equations(
        least_squares.partial_sums(observations), {0: Penalty(reg_param)}
    )
    with joining_in_place(ratings.sparkSession):
        weights = next(
            (row.features for row in solution.collect()), [0.0] * len(trial_ids)
        )
    terms = [(None, mean), *zip(trial_ids, weights)]
    return Blend(
        create_local_relation(
            ratings.sparkSession, terms, "trial_id BIGINT, weight DOUBLE"
        )
    )
