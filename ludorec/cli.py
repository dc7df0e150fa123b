"""The command line: run a job on tables, or a trial or a sweep on folders of text files."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace

from ludorec.catalog import JOBS
from ludorec.experiments import (
    CrossValidation,
    Dataset,
    Experiment,
    Grid,
    LeadingRows,
    PaddedTest,
    PairFolds,
    RandomHoldout,
    SuppliedTest,
)
from ludorec.experiments.datasets import input_paths
from ludorec.experiments.formats import FORMATS
from ludorec.operators.als import AlsParams
from ludorec.runtime.files import Location
from ludorec.session import build_session
from ludorec.sources.patterns import to_input_scan, scan_patterns
from ludorec.sources.text import scan_inputs

SPLIT_PROTOCOLS = {
    "supplied": lambda args: SuppliedTest(),
    "padded": lambda args: PaddedTest(),
    "random": lambda args: RandomHoldout(args.test_share, args.seed),
    "leading": lambda args: LeadingRows(args.test_rows),
    "folds": lambda args: CrossValidation(args.folds, True, args.max_folds),
    "folds-within": lambda args: CrossValidation(args.folds, False, args.max_folds),
    "pair-folds": lambda args: PairFolds(args.folds, args.seed),
}
SUMMARY_DISPLAY_COLUMNS = [
    "dataset",
    "trial_id",
    "fold",
    "rank",
    "reg_param",
    "alpha",
    "n_scored",
    "mse",
    "f",
]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ludorec").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    options = _parse_job_options(job, args.options)
    result = job(build_session(), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _run_trial(args: argparse.Namespace) -> None:
    params = AlsParams(
        args.rank, args.max_iter, args.reg_param, args.alpha, args.implicit, args.seed
    )
    _build_experiment(args).run({0: params}).summaries.select(
        SUMMARY_DISPLAY_COLUMNS
    ).show()


def _run_sweep(args: argparse.Namespace) -> None:
    grid = Grid(args.ranks, args.reg_params, args.alphas, args.max_iter, args.implicit)
    summaries = _build_experiment(args).sweep(
        grid, args.seed, args.max_trials, args.trials_at_once
    )
    summaries.select(SUMMARY_DISPLAY_COLUMNS).orderBy(
        summaries["mse"].asc_nulls_last()
    ).show()


def _build_experiment(args: argparse.Namespace) -> Experiment:
    spark = build_session()
    datasets = [Dataset(*spec) for spec in args.dataset]
    root = Location(spark, args.input_root)
    paths = input_paths(datasets)
    if args.globs:
        lines = to_input_scan(scan_patterns(root, dict(zip(paths, paths)), args.strict))
    else:
        lines = scan_inputs(root, paths, args.strict)
    protocol = SPLIT_PROTOCOLS[args.protocol](args)
    return Experiment(lines, datasets, protocol, args.output, args.strict, args.layout)


def _parse_job_options(job: Callable, overrides: Sequence[str]) -> dict:
    """Build job kwargs from ``name=value`` overrides, or ``name.field=value`` for dataclasses."""
    options = dict(job.__kwdefaults__ or {})
    for override in overrides:
        key, _, raw_value = override.partition("=")
        name, _, field = key.partition(".")
        if name not in options or bool(field) != is_dataclass(options[name]):
            raise SystemExit(
                f"{job.__name__} has no option {key}; it has {', '.join(options)}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        options[name] = replace(options[name], **{field: value}) if field else value
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ludorec", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", help="run a job on a folder of tables")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("data_dir", help="URI of the folder that holds the input tables")
    run.add_argument(
        "options", nargs="*", help="job options, such as k=20 or params.rank=4"
    )
    run.add_argument(
        "--save", metavar="URI", help="write the result as Parquet to a new folder"
    )

    trial = commands.add_parser(
        "trial", help="evaluate one set of parameters on text inputs"
    )
    trial.set_defaults(command=_run_trial)
    _add_experiment_arguments(trial, protocol="supplied")
    trial.add_argument("--rank", type=int, default=AlsParams.rank)
    trial.add_argument("--reg-param", type=float, default=AlsParams.reg_param)
    trial.add_argument("--alpha", type=float, default=AlsParams.alpha)

    sweep = commands.add_parser(
        "sweep", help="start or resume a parameter sweep on text inputs"
    )
    sweep.set_defaults(command=_run_sweep)
    _add_experiment_arguments(sweep, protocol="random")
    sweep.add_argument("--ranks", type=int, nargs="+", default=Grid.ranks)
    sweep.add_argument("--reg-params", type=float, nargs="+", default=Grid.reg_params)
    sweep.add_argument("--alphas", type=float, nargs="+", default=Grid.alphas)
    sweep.add_argument(
        "--max-trials", type=int, help="default: until a file OUTPUT/STOP appears"
    )
    sweep.add_argument("--trials-at-once", type=int, default=3)
    return parser


def _add_experiment_arguments(parser: argparse.ArgumentParser, protocol: str) -> None:
    parser.add_argument(
        "input_root", help="URI of the folder for inputs that are not full URIs"
    )
    parser.add_argument("output", help="URI of the folder for predictions and metrics")
    parser.add_argument(
        "--dataset",
        nargs=3,
        action="append",
        required=True,
        metavar=("NAME", "TRAIN", "TEST"),
    )
    parser.add_argument(
        "--globs", action="store_true", help="inputs are comma lists of patterns"
    )
    parser.add_argument("--layout", choices=FORMATS, default="plain")
    parser.add_argument(
        "--strict", action="store_true", help="fail on damaged or missing input"
    )
    parser.add_argument("--protocol", choices=SPLIT_PROTOCOLS, default=protocol)
    parser.add_argument("--test-share", type=float, default=RandomHoldout.test_share)
    parser.add_argument("--test-rows", type=int, default=LeadingRows.n_test)
    parser.add_argument("--folds", type=int, default=CrossValidation.n_folds)
    parser.add_argument("--max-folds", type=int)
    parser.add_argument(
        "--implicit", action="store_true", help="fit implicit-feedback models"
    )
    parser.add_argument("--max-iter", type=int, default=AlsParams.max_iter)
    parser.add_argument("--seed", type=int, default=AlsParams.seed)
