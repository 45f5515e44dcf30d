"""Command-line interface: ``python -m tramita JOB --data FOLDER [options]``.

Each job's options are derived from the keyword parameters of its function.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from types import UnionType

from tramita.config import Employer
from tramita.jobs import JOBS
from tramita.operators.lookup import LookupRule
from tramita.session import build_session
from tramita.sources.scratch import releasing_steps
from tramita.sources.store import Store, Table


def employer_file(path: str) -> Employer:
    """Load an ``Employer`` from a JSON file containing a single object with its fields."""
    return Employer(**json.loads(Path(path).read_text(encoding="utf-8")))


def rules_file(path: str) -> list[LookupRule]:
    """Load rules from a JSON file containing a list of objects with ``LookupRule`` fields."""
    return [
        LookupRule(**rule)
        for rule in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


OUTPUT_FORMATS = ("parquet", "json")

# Keyword arguments passed to ``add_argument`` for each job parameter type.
ARGPARSE_KWARGS_BY_TYPE = {
    str: {"metavar": "PATH"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "DAY"},
    Employer: {"type": employer_file, "metavar": "JSON_FILE"},
    Sequence[str]: {"nargs": "+", "metavar": "NAME"},
    Sequence[date]: {"nargs": "*", "type": date.fromisoformat, "metavar": "DAY"},
    Sequence[LookupRule]: {"type": rules_file, "metavar": "JSON_FILE"},
}

# Help text is shared because a parameter has the same meaning in every job that accepts it.
OPTION_HELP = {
    "count_decoded": "log how many rows each dictionary decodes, at the cost of another scan",
    "employer": "the company that files, and its representative",
    "endpoints": "only these portal endpoints",
    "files": "read JSON files below this folder instead of the input table",
    "files_per_batch": "the most input files per micro-batch",
    "filing_day": "day of the next month on which a month is filed",
    "flows": "only these of alta, anexo and baja",
    "horizon_days": "how many days to look ahead",
    "landed": "folder of landed pulls, whose rows count as part of the reports",
    "ledger": "folder in which the authority's results are recorded",
    "loads": "merge in up to this many steps",
    "max_days_apart": "how far apart the two dates may be",
    "max_gap_days": "most days from one spell's end to the next one's start",
    "min_share": "share of a tenant's rows from which a rut is reported",
    "model": "score with the model in this earlier output instead of training one",
    "months_per_load": "how many months to publish at a time",
    "output": "folder in which to publish (default: a new scratch folder)",
    "per_flow": "how many rows to show of each flow",
    "recorded": "folder of recorded portal results, which count as posted",
    "redo": "rebuild the months of these days although they are finished",
    "require_ledger": "fail if there is no ledger, instead of taking it for empty",
    "rules": "the dictionary rules to apply, in order",
    "run_date": "the day as of which to run (default: today)",
    "since": "leave out the days before this one",
    "strict": "fail if any code has no label",
    "tenants": "only these tenants",
    "train_before": "train on rows before this day, and score the rest",
}


def get_job_options(job: Callable) -> dict[str, object]:
    """Map a job's keyword parameter names to their types, unwrapping ``T | None`` to ``T``."""
    hints, options = typing.get_type_hints(job), {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            options[name] = hints[name]
        elif parameter.kind is parameter.VAR_KEYWORD:
            options |= typing.get_type_hints(typing.get_args(hints[name])[0])
    return {
        name: (
            typing.get_args(option_type)[0]
            if isinstance(option_type, UnionType)
            else option_type
        )
        for name, option_type in options.items()
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tramita", description="Compliance filing on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="store the result, don't show it"
        )
        subparser.add_argument(
            "--format",
            choices=OUTPUT_FORMATS,
            default=OUTPUT_FORMATS[0],
            help="for --save",
        )
        for option, option_type in get_job_options(job).items():
            default = date.today() if option == "run_date" else argparse.SUPPRESS
            flag = "--" + option.replace("_", "-")
            kwargs = {
                "default": default,
                "help": OPTION_HELP[option],
                **ARGPARSE_KWARGS_BY_TYPE[option_type],
            }
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show the first rows or save the full result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tramita").setLevel(logging.INFO)

    job = JOBS[args.job]
    spark = build_session(args.master)
    options = {
        name: value
        for name, value in vars(args).items()
        if name in get_job_options(job)
    }
    with releasing_steps():
        result_df = job(spark, args.data, **options)
        if args.save:
            table = Table(args.job, result_df.schema, format=args.format)
            Store(spark, args.save).publish(table, result_df)
        else:
            result_df.show(truncate=40)
