"""Calibrate raw predictions to payment probabilities using exact isotonic regression.

The pool adjacent violators algorithm (PAVA) gives the same curve for any merge order. Each task
therefore pools its own range of predictions, and only the few remaining steps are merged per trial.
"""

from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ludorec.functions.batches import Batches, ArrowRows, group_by_trial, split_runs
from ludorec.runtime.shipping import map_batches
from ludorec.runtime.small_tables import collect_settings_rows

STEPS_SCHEMA = (
    "trial_id BIGINT, low DOUBLE, high DOUBLE, n_ratings BIGINT, total DOUBLE"
)


def fit_calibration_curves(scored: DataFrame) -> DataFrame:
    """Fit a step function per trial, mapping predictions in ``[low, high]`` to a ``probability``."""
    sort_cols = ["trial_id", "low"]
    return (
        scored.groupBy(
            "trial_id", *(col("prediction").alias(bound) for bound in ("low", "high"))
        )
        .agg(count("*").alias("n_ratings"), F.sum("rating").alias("total"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .transform(map_batches, _pool_partition, STEPS_SCHEMA)
        .repartition("trial_id")
        .sortWithinPartitions(*sort_cols)
        .transform(map_batches, _pool_partition, STEPS_SCHEMA)
        .withColumn("probability", col("total") / col("n_ratings"))
    )


def apply_calibration_curves(scored: DataFrame, curves: DataFrame) -> DataFrame:
    """Add ``probability`` by linear interpolation between steps, clamped at both ends.

    Trials without a curve get null. A curve's step count is roughly the cube root of its rating
    count. The number of steps is checked before they are broadcast.
    """
    steps = collect_settings_rows(
        curves.select("trial_id", "low", "high", "probability")
    )
    curves_by_trial = {
        trial_id: np.array([step[1:] for step in trial_steps])
        for trial_id, trial_steps in groupby(steps, lambda step: step.trial_id)
    }
    interpolate = partial(
        _interpolate, curves=scored.sparkSession.sparkContext.broadcast(curves_by_trial)
    )
    return map_batches(
        scored, interpolate, f"{scored.schema.toDDL()}, probability DOUBLE"
    )


def _pool_partition(steps: Batches) -> Batches:
    pending = []
    for batch in filter(len, steps):
        *completed, last = map(
            _pool_adjacent_violators,
            split_runs(pa.Table.from_batches([*pending, batch]), "trial_id"),
        )
        yield from completed
        pending = [last]
    yield from pending


def _pool_adjacent_violators(steps: ArrowRows) -> pa.RecordBatch:
    """Merge one trial's adjacent steps until their means are strictly increasing."""
    trial_id, low, high, counts, totals = (
        column.to_numpy() for column in steps.columns
    )
    while len(
        starts := np.flatnonzero(np.diff(totals / counts, prepend=-np.inf) > 0)
    ) < len(low):
        low = low[starts]
        high = np.maximum.reduceat(high, starts)
        counts = np.add.reduceat(counts, starts)
        totals = np.add.reduceat(totals, starts)
    return pa.record_batch(
        [trial_id[: len(low)], low, high, counts, totals], schema=steps.schema
    )


def _interpolate(scored: Batches, curves: Broadcast) -> Batches:
    for batch in scored:
        for trial_id, trial_batch in group_by_trial(batch, "prediction"):
            probabilities = pa.nulls(len(trial_batch), pa.float64())
            if (steps := curves.value.get(trial_id)) is not None:
                knots = steps[:, :2].ravel(), steps[:, 2].repeat(2)
                probabilities = pa.array(
                    np.interp(trial_batch["prediction"].to_numpy(), *knots)
                )
            yield trial_batch.append_column("probability", probabilities)
