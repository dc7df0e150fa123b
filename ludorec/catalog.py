"""Registry of jobs by name. Each job takes a SparkSession and the input table directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ludorec.plans import (
    diagnostics,
    ingest,
    quality,
    ratings,
    scoring,
    serving,
    splitting,
    training,
    trials,
)
from ludorec.streaming import jobs as streams

_MODULES = (
    ingest,
    ratings,
    splitting,
    diagnostics,
    trials,
    training,
    scoring,
    quality,
    serving,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if not name.startswith("_")
    and getattr(function, "__module__", None) == module.__name__
}
