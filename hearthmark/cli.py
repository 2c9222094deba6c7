"""Run a job from the command line: `python -m hearthmark JOB --data-dir FOLDER`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from pyspark.sql import DataFrame

from hearthmark import plans, streaming
from hearthmark.functions.splits import DEFAULT_SEED, TEST_FRACTION, FitScope
from hearthmark.models.catalog import FULL_CATALOG, QUICK_CATALOG
from hearthmark.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}


def build_parser(
    jobs: Jobs = JOBS, program: str = "hearthmark"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, program: str = "hearthmark"
) -> None:
    options = vars(build_parser(jobs, program).parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hearthmark").setLevel(logging.INFO)

    result_df = job(build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument(
        "--result-dir",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        option = f"--{name.replace('_', '-')}"
        if name == "output_dir":
            parser.add_argument(
                option, required=True, help="folder for the files the job writes"
            )
        elif name == "pricer_dir":
            parser.add_argument(
                option, help="the pricer folder of an earlier training run"
            )
        elif name == "tokenizer_dir":
            parser.add_argument(
                option, help="folder of the vocabularies (default: TOKENIZER_DIR)"
            )
        elif name == "catalog":
            parser.add_argument(
                "--quick",
                dest=name,
                action="store_const",
                const=QUICK_CATALOG,
                default=FULL_CATALOG,
                help="train with few trees and epochs",
            )
        elif name == "options":
            parser.add_argument(
                "--test-share",
                type=float,
                default=TEST_FRACTION,
                help="default: %(default)s",
            )
            parser.add_argument(
                "--seed", type=int, default=DEFAULT_SEED, help="of the split"
            )
            parser.add_argument(
                "--fit-on",
                choices=get_args(FitScope),
                default="all",
                help="the rows that the preprocessing learns from",
            )
        elif isinstance(parameter.default, int):
            parser.add_argument(
                option, type=int, default=parameter.default, help="default: %(default)s"
            )
