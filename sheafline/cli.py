"""Run one job from the command line, or list them all."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from sheafline.catalog import JOBS
from sheafline.session import build_session
from sheafline.sources.outputs import HOME_SETTING, OutputStore


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the named job, write its output to the ``result`` table and show the first rows."""
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.job == "list":
        for name, job in jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.data_dir is None:
        parser.error("a job needs the folder of the input tables")
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job, spark = jobs[args.job], build_session()
    if spark.conf.get(HOME_SETTING, None) is None:
        # Unlike a local session's shared directory, the warehouse persists after the process exits.
        spark.conf.set(
            HOME_SETTING, f"{spark.conf.get('spark.sql.warehouse.dir')}/sheafline"
        )
    outputs = OutputStore(spark, args.output_dir)
    job_kwargs = {
        "output_dir": outputs.folder,
        "store_dir": args.store_dir,
        "rebuild": args.rebuild,
    }
    job_params = inspect.signature(job).parameters
    result = job(
        spark,
        args.data_dir,
        **{name: job_kwargs[name] for name in job_kwargs.keys() & job_params},
    )
    outputs.table("result", result).show()


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sheafline", description=__doc__)
    parser.add_argument(
        "job",
        choices=["list", *job_names],
        metavar="job",
        help="a job's name, or 'list'",
    )
    parser.add_argument("data_dir", nargs="?", help="the folder of the input tables")
    parser.add_argument("--output-dir", help="where to publish; default: a new folder")
    parser.add_argument(
        "--store-dir", help="where the clean table and the saved models are kept"
    )
    parser.add_argument(
        "--rebuild", action="store_true", help="rebuild the stored clean table"
    )
    return parser
