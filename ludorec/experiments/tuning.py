"""Model selection using a validation split or cross-validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    count,
    row_number,
    sqrt,
    try_divide,
    var_samp,
)

from ludorec.operators import als
from ludorec.operators.metrics import summarize_predictions
from ludorec.operators.ratings import PAIR_KEY
from ludorec.operators.scoring import FactorModels, score
from ludorec.operators.splits import hash_split, in_split
from ludorec.runtime.scratch import checkpoint_to_parquet
from ludorec.runtime.small_tables import create_local_relation

CANDIDATES_SCHEMA = (
    "trial_id BIGINT, rank INT, reg_param DOUBLE, n_validated BIGINT, validation_mse DOUBLE, "
    "chosen BOOLEAN"
)


def tune(
    ratings: DataFrame,
    candidates: Mapping[int, als.AlsParams],
    validation_fraction: float = 0.2,
) -> tuple[DataFrame, FactorModels]:
    """Return validation metrics per candidate and the lowest-MSE model refitted on all ratings.

    Splitting by (player, game) pair keeps duplicates from leaking into validation. Ties go to the
    lowest trial id. The split is checkpointed because hashing costs more than any pass over it.
    """
    split = checkpoint_to_parquet(
        hash_split(ratings.select(*PAIR_KEY, "rating"), PAIR_KEY, validation_fraction)
    )
    models = als.fit(split.filter(in_split("train")), candidates).models.as_stored()
    predictions = score(split.filter(in_split("test")), models.players, models.games)
    metrics = summarize_predictions(predictions, ["trial_id"], models.trials)
    rows = metrics.select("trial_id", "rank", "reg_param", "n_scored", "mse").collect()
    best_trial_id = min(
        rows, key=lambda row: (row.mse is None, row.mse, row.trial_id)
    ).trial_id
    candidate_rows = [(*row, row.trial_id == best_trial_id) for row in rows]
    best_model = als.fit(
        split, {best_trial_id: candidates[best_trial_id]}
    ).models.as_stored()
    return (
        create_local_relation(ratings.sparkSession, candidate_rows, CANDIDATES_SCHEMA),
        best_model,
    )


def rank_trials_across_folds(summaries: DataFrame) -> DataFrame:
    """Rank each dataset's trials (``place``) by mean MSE, ignoring folds with no scored rows.

    ``std_error`` is the standard error of the mean; smaller gaps between trials are within noise.
    """
    window = Window.partitionBy("dataset").orderBy(
        asc_nulls_last("mean_mse"), "trial_id"
    )
    return (
        summaries.groupBy("dataset", "trial_id", "rank", "reg_param", "alpha")
        .agg(
            count("mse").alias("n_folds"),
            F.sum("n_scored").alias("n_scored"),
            avg("mse").alias("mean_mse"),
            sqrt(try_divide(var_samp("mse"), count("mse"))).alias("std_error"),
        )
        .withColumn("place", row_number().over(window))
    )
