"""Command-line interface for listing, describing and running jobs."""

import argparse
import inspect
import json
from collections.abc import Sequence

from martwright.plans.job import Job, discover_jobs
from martwright.session import build_session


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    jobs = jobs or discover_jobs()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(
            f"there is no job named {args.job}; 'martwright list' shows them all"
        )
    job = jobs[args.job]
    if args.command == "describe":
        print(_describe_job(job))
        return
    if unknown_options := sorted(
        dict(args.option).keys() - _get_job_options(job).keys()
    ):
        parser.error(f"{args.job} has no option {', '.join(unknown_options)}")
    _run_job(job, args)


def _run_job(job: Job, args: argparse.Namespace) -> None:
    spark = build_session(args.master, dict(args.conf))
    result = job(
        spark,
        args.sources,
        **{name: _parse_option_value(value) for name, value in args.option},
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martwright", description="Build, refresh, query and tune a warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job")
    subparsers.add_parser(
        "describe", help="show a job's purpose, options and columns"
    ).add_argument("job")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job")
    run_parser.add_argument("sources", help="the folder of source tables")
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }
    run_parser.add_argument(
        "--option",
        help="an option of the job; numbers, lists and null are written as JSON",
        **key_value_kwargs,
    )
    run_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    return parser


def _describe_job(job: Job) -> str:
    options = ", ".join(
        f"{name}={json.dumps(default)}"
        for name, default in _get_job_options(job).items()
    )
    details = {"Options": options, "Columns": job.columns, "Key": ", ".join(job.key)}
    return "\n".join(
        [
            inspect.getdoc(job),
            "",
            *(f"{label}: {text or 'none'}" for label, text in details.items()),
        ]
    )


def _get_job_options(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_option_value(value: str) -> object:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value
