"""ALS hyperparameters and per-iteration loss metrics."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ludorec.functions.ridge import Penalty
from ludorec.runtime.small_tables import collect_settings_rows


@dataclass(frozen=True)
class AlsParams:
    """Model hyperparameters. The confidence weight ``alpha`` applies only if ``implicit``."""

    rank: int = 10
    max_iter: int = 50
    reg_param: float = 0.01
    alpha: float = 0.01
    implicit: bool = False
    seed: int = 42

    def __post_init__(self):
        if (
            self.rank < 1
            or self.max_iter < 1
            or not self.reg_param > 0
            or not self.alpha >= 0
        ):
            raise ValueError(
                f"rank, max_iter, reg_param must be above 0, alpha at least 0: {self}"
            )

    @property
    def effort(self) -> float:
        """Estimated cost of an iteration relative to rank 10; rank 40 takes twice as long."""
        return (20 + self.rank) / 30

    def penalty(self, gram_matrix: np.ndarray | None = None) -> Penalty:
        """Build the ridge penalty. Implicit feedback needs the Gram matrix of the fixed factors."""
        if self.implicit:
            return Penalty(self.reg_param, self.alpha, gram_matrix)
        return Penalty(self.reg_param)


class Loss(NamedTuple):
    """A model's loss metrics, summed over all its ratings at the end of an iteration."""

    n_ratings: int
    squared_error: float
    objective: float


def stored_params(trials: DataFrame) -> dict[int, AlsParams]:
    """Collect the hyperparameters from a trials table, keyed by ``trial_id``."""
    rows = collect_settings_rows(
        trials.select("trial_id", "rank", "max_iter", "reg_param", "alpha")
    )
    return {trial_id: AlsParams(*values) for trial_id, *values in rows}


def explicit_penalties(trials: Mapping[int, AlsParams]) -> dict[int, Penalty]:
    """Return each trial's ridge penalty for explicit-feedback fold-in."""
    return {trial_id: Penalty(params.reg_param) for trial_id, params in trials.items()}
