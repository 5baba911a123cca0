"""Command-line interface for the corpus jobs: ``python -m joulebook.llm JOB INPUT... --out FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from joulebook.llm import jobs
from joulebook.session import build_session
from joulebook.sources.workspace import Workspace

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, publish its result as ``results/<job>`` if a workspace is given, and show its first rows."""
    parser = argparse.ArgumentParser(
        prog="joulebook.llm",
        description="Preparing text corpora on Apache Spark.",
        epilog="jobs:\n"
        + "\n".join(f"  {name:24} {inspect.getdoc(job)}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "inputs",
        nargs="+",
        metavar="INPUT",
        help="the folder of tables, then the job's other paths",
    )
    parser.add_argument("--out", help="workspace folder; without it nothing is kept")
    args = parser.parse_args(argv)

    spark = build_session()
    result = JOBS[args.job](spark, *args.inputs)
    if args.out:
        result = Workspace(spark, args.out).publish(f"results/{args.job}", result)
    result.show()


if __name__ == "__main__":
    main()
