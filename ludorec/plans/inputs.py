"""Input table loaders shared by the batch jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ludorec.experiments import Dataset, Experiment, Protocol
from ludorec.experiments.datasets import input_paths, read_datasets
from ludorec.operators.als import AlsParams, stored_params
from ludorec.operators.ratings import binarize
from ludorec.operators.scoring import score
from ludorec.runtime.files import Location
from ludorec.runtime.scratch import get_checkpoint_dir
from ludorec.sources.tables import read_table
from ludorec.sources.text import export_lines, scan_export, scan_inputs


def saving_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main text input for parsing, repartitioning it if most cores would be idle."""
    lines = read_table(spark, data_dir, "saving_lines")
    parallelism = spark.sparkContext.defaultParallelism
    if 4 * lines.rdd.getNumPartitions() <= parallelism:
        return lines.repartition(parallelism, "line_id")
    return lines


def load_training_ratings(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load ``game_plays`` as binary ratings."""
    return binarize(read_table(spark, data_dir, "game_plays"), *extra_columns)


def holdout_ratings(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load ``holdout_plays`` as binary ratings."""
    return binarize(read_table(spark, data_dir, "holdout_plays"), *extra_columns)


def load_trial_params(spark: SparkSession, data_dir: str) -> dict[int, AlsParams]:
    """Load the hyperparameters of the stored trials, keyed by ``trial_id``."""
    return stored_params(read_table(spark, data_dir, "model_trials"))


def load_factors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the player and game factors of the stored trials."""
    players = read_table(spark, data_dir, "player_factors")
    return players, read_table(spark, data_dir, "game_factors")


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each holdout rating with every stored trial that has its player and game vectors."""
    return score(holdout_ratings(spark, data_dir), *load_factors(spark, data_dir))


def export_text(lines: DataFrame, root: str | None = None) -> Location:
    """Export lines as text files and return the export directory (temporary by default)."""
    spark = lines.sparkSession
    export_dir = (
        Location(spark, root)
        if root
        else get_checkpoint_dir(spark).new_temporary_folder() / "text"
    )
    export_lines(lines, export_dir)
    return export_dir


def scan_dataset_text(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[Dataset],
    input_root: str | None,
    strict: bool = False,
) -> DataFrame:
    """Scan the datasets' text files under ``input_root``, or from ``saving_lines`` if not set."""
    paths = input_paths(datasets)
    if input_root is not None:
        return scan_inputs(Location(spark, input_root), paths, strict)
    lines = read_table(spark, data_dir, "saving_lines")
    return scan_export(export_text(lines.filter(col("input_path").isin(paths))))


def resolve_datasets(
    spark: SparkSession, data_dir: str, dataset_specs: Sequence[Sequence[str]]
) -> list[Dataset]:
    """Build datasets from (name, train path, test path) tuples, defaulting to ``dataset_files``."""
    return [Dataset(*spec) for spec in dataset_specs] or read_datasets(spark, data_dir)


def build_table_experiment(
    spark: SparkSession,
    data_dir: str,
    protocol: Protocol,
    output: str | None,
    strict: bool = False,
    datasets: Sequence[Dataset] = (),
) -> Experiment:
    """Build an experiment that reads its input from the ``saving_lines`` table."""
    lines = saving_lines(spark, data_dir)
    return Experiment(
        lines, resolve_datasets(spark, data_dir, datasets), protocol, output, strict
    )
