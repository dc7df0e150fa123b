"""Matrix factorisation by alternating least squares, for explicit and implicit feedback.

The objectives match ``pyspark.ml.recommendation.ALS``. That estimator is not used because it sends
all ratings of a game to one task, supports only 32-bit ids, cannot warm-start from stored factors
and does not report the objective. This implementation avoids skew from popular games by computing
partial sums within the player partitions, and trains several models in each pass over the data.
"""

from ludorec.operators.als.params import AlsParams, explicit_penalties, stored_params
from ludorec.operators.als.sets import RatingsByPlayer
from ludorec.operators.als.training import Progress, Training, fit

__all__ = [
    "AlsParams",
    "Progress",
    "RatingsByPlayer",
    "Training",
    "explicit_penalties",
    "fit",
    "stored_params",
]
