"""Backtesting of periodic retraining, to measure how prediction error changes with model age."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, lit, timestamp_diff

from ludorec.operators import als
from ludorec.operators.scoring import score


def run_backtest(
    ratings: DataFrame, refit_dates: Sequence[date], params: als.AlsParams
) -> DataFrame:
    """Score each distinct rating from the first refit onward with the latest model at its time.

    Each refit trains on all ratings with ``updated_at`` before midnight on its date, including
    late arrivals. Ratings with a null ``updated_at`` are ignored. Adds ``refit_date``, the model's
    ``age_weeks``, and ``prediction``, which is null for players or games unseen by that model.
    """
    dates = sorted(set(refit_dates))
    if not dates:
        raise ValueError("a backtest needs a refit date")
    event_time = col("updated_at")
    cutoffs = [lit(day).cast("timestamp_ntz") for day in dates]
    train_filters = {
        trial_id: event_time < cutoff for trial_id, cutoff in enumerate(cutoffs)
    }
    models = als.fit(
        ratings, dict.fromkeys(train_filters, params), train_filters
    ).models.as_stored()
    refit_index = sum((event_time >= cutoff).cast("int") for cutoff in cutoffs) - 1
    refit_time = get(array(*cutoffs), refit_index)
    test_ratings = (
        ratings.filter(event_time >= cutoffs[0])
        .distinct()
        .withColumns(
            {
                "trial_id": refit_index.cast("long"),
                "refit_date": refit_time.cast("date"),
                "age_weeks": timestamp_diff("WEEK", refit_time, event_time).cast("int"),
            }
        )
    )
    return score(test_ratings, models.players, models.games, keep_unscored=True).drop(
        "trial_id"
    )
