"""Command-line interface: ``python -m joulebook JOB --data FOLDER --out FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from joulebook.plans import (
    audits,
    backtests,
    cleaning,
    dashboard,
    emissions,
    features,
    ingestion,
    predictors,
    profiling,
    selection,
    serving,
    training,
)
from joulebook.session import build_session
from joulebook.settings import load_settings
from joulebook.sources.downloads import load_download
from joulebook.sources.tables import is_csv_file
from joulebook.sources.workspace import Workspace

_JOB_MODULES = (
    ingestion,
    profiling,
    audits,
    cleaning,
    emissions,
    predictors,
    features,
    training,
    selection,
    backtests,
    serving,
    dashboard,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result.

    With ``--out``, a job that writes no outputs of its own has its result published as ``results/<job>``.
    """
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters

    options = {
        "csv_dir": args.csv_dir,
        "experiment": args.experiment,
        "entries": args.entries,
    }
    if args.settings or args.set:
        try:
            options["settings"] = load_settings(args.settings, args.set)
        except (OSError, ValueError) as error:
            parser.error(str(error))
    options = {name: value for name, value in options.items() if value is not None}
    if unsupported := sorted(set(options) - set(job_params)):
        parser.error(f"{args.job} takes no {', '.join(unsupported)}")
    if "out_dir" in job_params:
        options["out_dir"] = args.out

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    try:
        if args.out and "out_dir" not in job_params and is_csv_file(args.data):
            load_download(Workspace(spark, args.out), args.data)
        result = job(spark, args.data, **options)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{args.job}: {error}\n")
    if args.out and (args.save_result or "out_dir" not in job_params):
        result = Workspace(spark, args.out).publish(f"results/{args.job}", result)
    result.show(args.show)


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name:28} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="joulebook",
        description="Building energy and emissions analytics on Apache Spark.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data",
        default=".",
        help="folder of the input tables, a CSV file or a workspace",
    )
    parser.add_argument("--out", help="workspace folder; without it nothing is kept")
    parser.add_argument(
        "--save-result",
        action="store_true",
        help="publish the result beside the job's outputs",
    )
    parser.add_argument(
        "--csv-dir", help="read deliveries from this folder of CSV files"
    )
    parser.add_argument(
        "--settings", help="TOML file that changes the default settings"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="change a setting",
    )
    parser.add_argument("--experiment", help="the experiment whose best run is wanted")
    parser.add_argument(
        "--entries", type=int, help="how many recent predictions are wanted"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    return parser
