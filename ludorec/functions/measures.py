"""Error and confusion-matrix expressions over ``rating`` and ``prediction`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, lit, nanvl, try_divide, when

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
CONFUSION_RATIOS = (
    "accuracy",
    "precision",
    "recall",
    "fallout",
    "sensitivity",
    "specificity",
    "f",
)


def squared_error() -> Column:
    """Return the per-row squared error between rating and prediction."""
    error = col("rating") - col("prediction")
    return error * error


def n_positive() -> Column:
    """Return an aggregate that counts rows with a rating above 0."""
    return count_if(col("rating") > 0).alias("n_positive")


def confusion_counts(
    rating_cut: float = 0.0, prediction_cut: float = 0.0
) -> list[Column]:
    """Aggregate ``CONFUSION_COUNTS``, skipping null and NaN. Values above a cutoff are positive."""
    actual = nanvl("rating", lit(None)) > rating_cut
    predicted = nanvl("prediction", lit(None)) > prediction_cut
    return [
        count_if(actual & predicted).alias("tp"),
        count_if(~actual & predicted).alias("fp"),
        count_if(actual & ~predicted).alias("fn"),
        count_if(~actual & ~predicted).alias("tn"),
    ]


def confusion_ratios(*names: str) -> dict[str, Column]:
    """Compute the named ``CONFUSION_RATIOS`` from the ``CONFUSION_COUNTS`` columns.

    Returns all ratios by default. A ratio is null where it is undefined.
    """
    tp, fp, fn, tn = map(col, CONFUSION_COUNTS)
    recall = try_divide(tp, tp + fn)
    ratios = {
        "accuracy": try_divide(tp + tn, tp + fp + fn + tn),
        "precision": try_divide(tp, tp + fp),
        "recall": recall,
        "fallout": try_divide(fp, fp + tn),
        "sensitivity": recall,
        "specificity": try_divide(tn, fp + tn),
        "f": when(tp > 0, 2 * tp / (2 * tp + fp + fn)),
    }
    return {name: ratios[name] for name in names or CONFUSION_RATIOS}
