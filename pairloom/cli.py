"""Run one job on a folder of input tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pairloom.catalog import JOBS
from pairloom.session import get_session

_EXAMPLES = """\
examples:
  pairloom list
  pairloom run_all_stages --data /data --out /runs/first --set 'skip=["encode"]'
  pairloom evaluate_translations --data /data --set table=results --set 'by=[]'
  pairloom translate_table --data /data --out /runs/notes --make translator=my_models:tuned_translator
"""


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """List the jobs, describe one, or run one and show or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job == "list":
        print(
            "\n".join(
                f"{name:28}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job}; 'list' shows them all")
    job = jobs[args.job]
    if args.data is None:
        print(
            f"{inspect.getdoc(job)}\n\nGive --data to run it. Parameters: {', '.join(_get_job_parameters(job)) or 'none'}."
        )
        return

    job_kwargs = {name: _parse_value(text) for name, text in args.set} | (
        {"out_dir": args.out} if args.out else {}
    )
    if unknown_params := {*job_kwargs, *dict(args.make)} - {*_get_job_parameters(job)}:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown_params))}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pairloom").setLevel(logging.INFO)
    spark = get_session(args.master)
    factory_kwargs = {
        name: pkgutil.resolve_name(factory)() for name, factory in args.make
    }
    result_df = job(spark, args.data, **job_kwargs, **factory_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pairloom",
        description=__doc__,
        epilog=_EXAMPLES,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    assignment_opts = {"action": "append", "default": [], "type": _parse_assignment}
    parser.add_argument("job", help="the name of a job, or 'list'")
    parser.add_argument(
        "--data",
        help="the folder of input tables; without it, the job is only described",
    )
    parser.add_argument("--out", help="the folder for whatever the job saves")
    parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a parameter, as JSON or plain text",
        **assignment_opts,
    )
    parser.add_argument(
        "--make",
        metavar="NAME=MODULE:FUNCTION",
        help="a parameter made by a function",
        **assignment_opts,
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to show (default: 20)",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser


def _get_job_parameters(job: Callable) -> list[str]:
    """Return a job's parameter names, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters)[2:]


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _parse_value(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text
