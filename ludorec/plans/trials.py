"""Jobs that run trials end to end, from raw text lines to saved predictions and metrics.

Each job writes a ``ResultFolder`` to ``output``, alongside its quarantined input lines. With
``strict``, malformed lines fail the job instead. Datasets default to those in ``dataset_files``.
"""

import math
import time
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, get, isnotnull, isnull, lit

from ludorec.experiments import (
    CrossValidation,
    Dataset,
    Experiment,
    Grid,
    LeadingRows,
    PaddedTest,
    PairFolds,
    RandomHoldout,
    ResultFolder,
    SuppliedTest,
    log_space,
)
from ludorec.experiments.evaluation import Fit, FitKey, evaluate
from ludorec.experiments.tuning import rank_trials_across_folds
from ludorec.functions.measures import CONFUSION_COUNTS, CONFUSION_RATIOS
from ludorec.operators.als import AlsParams
from ludorec.operators.joins import union_all
from ludorec.operators.quintiles import grade_activity
from ludorec.operators.ratings import PAIR_KEY, Padding
from ludorec.operators.splits import hash_split, in_split
from ludorec.plans.ingest import (
    parse_activity,
    parse_star_ratings,
    parse_wide_interactions,
)
from ludorec.plans.inputs import (
    resolve_datasets,
    scan_dataset_text,
    export_text,
    build_table_experiment,
)
from ludorec.runtime.files import Location
from ludorec.runtime.scratch import resolve_output_dir, checkpoint_to_parquet
from ludorec.sources.tables import read_table
from ludorec.sources.text import scan_export, scan_inputs

SMALL_GRID = Grid(ranks=(4,), reg_params=(0.01, 0.1), alphas=(0.01,), shuffled=False)
# A higher-capacity model and a low-rank, strongly regularised one.
TWO_MODELS = (AlsParams(rank=10, reg_param=0.01), AlsParams(rank=4, reg_param=0.1))
# The name, path and layout of each input with graded ratings.
GRADED_INPUTS = (
    ("activity", "activity_lines", "activity"),
    ("stars", "star_lines", "stars"),
)

PREDICTION_COLUMNS = [*PAIR_KEY, "rating", "prediction"]
FOLD_REPORT_COLUMNS = [
    "dataset",
    "fold",
    "n_train",
    "n_test",
    "n_scored",
    "n_positive",
    "train_mse",
    "mse",
]


def parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Sequence[Dataset] = (),
    grid: Grid = Grid(),
    max_trials: int = 3,
    seed: int = 42,
    input_root: str | None = None,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the first trials of a shuffled grid, each on its own random holdout of the training text.

    Text files are read from ``input_root`` if given, or else first exported from ``saving_lines``.
    Rerunning with the same ``output`` resumes the sweep, even with a larger ``max_trials``.
    """
    experiment = _build_text_experiment(
        spark, data_dir, datasets, seed, input_root, output, strict
    )
    return _build_sweep_report(experiment.sweep(grid, seed, max_trials))


def parameter_sweep_until_stopped(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Sequence[Dataset] = (),
    grid: Grid = Grid(),
    seconds: float = math.inf,
    trials_at_once: int = 3,
    seed: int = 42,
    input_root: str | None = None,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Sweep the full shuffled grid until stopped, saving every completed trial.

    Once an ``<output>/STOP`` file appears or the optional ``seconds`` timeout expires, the running
    trials finish and the sweep stops. Rerunning with the same ``output`` resumes it.
    """
    deadline = time.monotonic() + seconds
    experiment = _build_text_experiment(
        spark, data_dir, datasets, seed, input_root, output, strict
    )
    summaries = experiment.sweep(
        grid,
        seed,
        trials_at_once=trials_at_once,
        should_stop=lambda: time.monotonic() >= deadline,
    )
    return _build_sweep_report(summaries)


def parameter_sweep_implicit(
    spark: SparkSession,
    data_dir: str,
    *,
    params: AlsParams = AlsParams(),
    n_alphas: int = 2,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Sweep the implicit-feedback confidence weight (alpha), scoring each dataset's test input."""
    trials = {
        trial_id: replace(params, alpha=alpha, implicit=True)
        for trial_id, alpha in enumerate(log_space(0.01, 50, n_alphas))
    }
    scored_df = (
        build_table_experiment(spark, data_dir, SuppliedTest(), output, strict)
        .run(trials)
        .scored
    )
    alphas = lit([trial.alpha for trial in trials.values()])
    alpha = get(alphas, col("trial_id").cast("int")).alias("alpha")
    return scored_df.select(
        "dataset", "trial_id", "line_id", alpha, *PREDICTION_COLUMNS
    )


def holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Sequence[Dataset] = (),
    params: AlsParams = AlsParams(),
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fit on each dataset's training input and score its test input."""
    experiment = build_table_experiment(
        spark, data_dir, SuppliedTest(), output, strict, datasets
    )
    return experiment.run({0: params}).scored.select(
        "dataset", "line_id", *PREDICTION_COLUMNS
    )


def holdout_leading_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    n_rows: int = 3000,
    params: AlsParams = AlsParams(),
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Hold out the first ``n_rows`` training ratings, fit on the rest, and return all test rows."""
    experiment = build_table_experiment(
        spark, data_dir, LeadingRows(n_rows), output, strict
    )
    test_df = experiment.run({0: params}).tested.withColumn(
        "scored", isnotnull("prediction")
    )
    return test_df.select(
        "dataset", "line_id", *PAIR_KEY, "rating", "scored", "prediction"
    )


def holdout_padded(
    spark: SparkSession,
    data_dir: str,
    *,
    padding: Padding = Padding(),
    params: AlsParams = AlsParams(),
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run one trial with zero-rating padding, so that every catalogue game can be scored.

    ``row_id`` is the ``line_id`` for real ratings and a zero-based index for padding rows.
    """
    experiment = build_table_experiment(
        spark, data_dir, PaddedTest(padding), output, strict
    )
    row_id = coalesce("line_id", col("pub_id").cast("long") - padding.first_player)
    scored_df = experiment.run({0: params}).scored.withColumn(
        "is_padding", isnull("line_id")
    )
    return scored_df.select(
        "dataset", "is_padding", row_id.alias("row_id"), *PREDICTION_COLUMNS
    )


def cross_validate_augmented(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = 4,
    params: AlsParams = AlsParams(),
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cross-validate over blocks of the test input, with the training input added to every fit."""
    experiment = build_table_experiment(
        spark, data_dir, CrossValidation(n_folds), output, strict
    )
    return experiment.run({0: params}).summaries.select(
        *FOLD_REPORT_COLUMNS, *CONFUSION_COUNTS
    )


def cross_validate_within(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = 1000,
    max_folds: int = 1,
    params: AlsParams = AlsParams(),
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cross-validate on the test input alone, running only the first ``max_folds`` folds."""
    protocol = CrossValidation(n_folds, add_training_input=False, max_folds=max_folds)
    experiment = build_table_experiment(spark, data_dir, protocol, output, strict)
    return experiment.run({0: params}).summaries.select(
        *FOLD_REPORT_COLUMNS, *CONFUSION_COUNTS
    )


def cross_validated_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: Grid = SMALL_GRID,
    n_folds: int = 4,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cross-validate every point of a small grid, and rank the trials by their mean error."""
    experiment = build_table_experiment(
        spark, data_dir, CrossValidation(n_folds), output, strict
    )
    return rank_trials_across_folds(experiment.sweep(grid))


def sweep_rating_layouts(
    spark: SparkSession,
    data_dir: str,
    *,
    inputs: Sequence[Sequence[str]] = GRADED_INPUTS,
    grid: Sequence[AlsParams] = TWO_MODELS,
    n_folds: int = 4,
    seed: int = 42,
    input_root: str | None = None,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cross-validate a grid on text inputs in any layout, such as graded activity or star ratings.

    Each input is a (name, path, layout) tuple. The path is resolved against ``input_root`` if
    given; otherwise it names a table of lines that is exported first. ``mean_rating`` is the mean
    of a fold's scored ratings.
    """
    layouts = {path: layout for _, path, layout in inputs}
    if input_root is None:
        tables = (
            read_table(spark, data_dir, table_name).withColumn(
                "input_path", lit(table_name)
            )
            for table_name in layouts
        )
        lines = scan_export(export_text(union_all(tables)))
    else:
        lines = scan_inputs(Location(spark, input_root), list(layouts), strict)
    datasets = [Dataset(name, path, path) for name, path, _ in inputs]
    experiment = Experiment(
        lines, datasets, PairFolds(n_folds, seed), output, strict, layouts
    )
    evaluation = experiment.run(
        {trial_id: replace(params, seed=seed) for trial_id, params in enumerate(grid)}
    )
    mean_ratings = evaluation.scored.groupBy("fit").agg(
        avg("rating").alias("mean_rating")
    )
    return evaluation.summaries.join(mean_ratings, "fit", "left").select(
        *FitKey._fields, "n_test", "n_scored", "mean_rating", "train_mse", "mse"
    )


def holdout_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    params: AlsParams = AlsParams(),
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fit on a deterministic 80% split of the ten-field export's ratings and score the rest."""
    output_dir = resolve_output_dir(spark, output)
    ratings = parse_wide_interactions(
        spark, data_dir, output=output_dir.uri, strict=strict
    )
    return _evaluate_pair_holdout("wide", ratings, params, output_dir)


def holdout_graded(
    spark: SparkSession,
    data_dir: str,
    *,
    params: AlsParams = AlsParams(),
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Bucket activity into quintile ratings, fit on a deterministic 80% and score the rest."""
    output_dir = resolve_output_dir(spark, output)
    ratings = grade_activity(
        parse_activity(spark, data_dir, output=output_dir.uri, strict=strict)
    )
    return _evaluate_pair_holdout("activity", ratings, params, output_dir)


def holdout_star_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    params: AlsParams = AlsParams(),
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fit on a deterministic 80% split of the film star ratings and score the rest."""
    output_dir = resolve_output_dir(spark, output)
    star_ratings = parse_star_ratings(
        spark, data_dir, output=output_dir.uri, strict=strict
    )
    ratings = star_ratings.withColumnsRenamed(
        {"user_id": "pub_id", "title_id": "game_id"}
    )
    scored_df = _evaluate_pair_holdout("stars", ratings, params, output_dir)
    return scored_df.withColumnsRenamed({"pub_id": "user_id", "game_id": "title_id"})


def _build_text_experiment(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[Dataset],
    seed: int,
    input_root: str | None,
    output: str | None,
    strict: bool,
) -> Experiment:
    datasets = resolve_datasets(spark, data_dir, datasets)
    lines = scan_dataset_text(spark, data_dir, datasets, input_root, strict)
    return Experiment(lines, datasets, RandomHoldout(seed=seed), output, strict)


def _build_sweep_report(summaries: DataFrame) -> DataFrame:
    n_ratings = (col("n_train") + col("n_test")).alias("n_ratings")
    trial_cols = ["dataset", "trial_id", "rank", "reg_param", "alpha"]
    metric_cols = ["n_test", "n_scored", "train_mse", "mse"]
    return summaries.select(
        *trial_cols, n_ratings, *metric_cols, *CONFUSION_COUNTS, *CONFUSION_RATIOS
    )


def _evaluate_pair_holdout(
    dataset_name: str, ratings: DataFrame, params: AlsParams, output: Location
) -> DataFrame:
    """Evaluate and record one fit on a (player, game) hash split; return the scored test rows."""
    results = ResultFolder(output)
    results.require_settings(dataset_name, params)
    split_df = checkpoint_to_parquet(
        hash_split(ratings.select("line_id", *PAIR_KEY, "rating"), PAIR_KEY)
    )
    evaluation = evaluate(
        split_df,
        {FitKey(dataset_name): Fit(params, in_split("train"), in_split("test"))},
    )
    results.record(evaluation)
    return evaluation.scored.select("line_id", *PREDICTION_COLUMNS)
