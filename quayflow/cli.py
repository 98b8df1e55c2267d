"""Command-line interface with one subcommand per job and one flag per job parameter."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from quayflow.jobs import JOBS, Job, writes_outputs
from quayflow.session import build_session
from quayflow.sinks.jdbc import Database
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as `250ms`, `10s`, `5m`, `1.5h` or `2d`."""
    match = re.fullmatch(rf"(\d+(?:\.\d+)?)({'|'.join(_UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 250ms, 10s, 5m, 6h or 2d"
        )
    return timedelta(**{_UNITS[match[2]]: float(match[1])})


def json_value(text: str) -> Any:
    """Parse inline JSON, or load it from `@file` to keep secrets off the command line."""
    return json.loads(
        Path(text[1:]).read_text(encoding="utf-8") if text.startswith("@") else text
    )


_TYPE_PARSERS: dict[Any, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    timedelta: duration,
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs."""
    parser = argparse.ArgumentParser(
        prog="quayflow", description="Run an event analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(JOBS.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_run_flags(
            subparser,
            needs_input=inspect.signature(job).parameters["source"].default is not None,
        )
        group = subparser.add_argument_group("parameters of the job")
        for param_name, (hint, default) in _get_job_parameters(job).items():
            _add_parameter(group, param_name, hint, default)
    return parser


def run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments. A report is written to a table of the same name."""
    job = JOBS[arguments.job]
    options = _build_options(arguments)
    kwargs = {
        name: _get_argument_value(arguments, name, hint)
        for name, (hint, _) in _get_job_parameters(job).items()
    }
    if writes_outputs(job):
        job(spark, arguments.input, options, **kwargs)
    else:
        table = Run(spark, arguments.job, arguments.input, options).table(whole=True)
        table.deliver(job(spark, arguments.input, **kwargs))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    try:
        _build_options(arguments)
    except ValueError as error:
        parser.error(str(error))
    run_job(build_session(f"quayflow {arguments.job}"), arguments)


def _add_run_flags(subparser: argparse.ArgumentParser, needs_input: bool) -> None:
    add = subparser.add_argument_group("input and output").add_argument
    add(
        "--input",
        required=needs_input,
        help="folder of input tables or files, or kafka://host:port",
    )
    add("--output", help="folder for the outputs; without one, they are printed")
    add(
        "--checkpoint",
        help="folder for progress and state (default: inside the output folder)",
    )
    add("--lookups", help="folder of the lookup tables (default: the input folder)")
    add(
        "--console",
        type=int,
        nargs="?",
        const=True,
        metavar="ROWS",
        help="print all rows, or so many of each batch",
    )
    add("--file-rows", type=int, metavar="N", help="most rows in one output file")
    add("--broker", metavar="HOST:PORT", help="also send message outputs to Kafka")
    add(
        "--topics",
        type=json_value,
        default={},
        metavar="JSON",
        help="lists of Kafka topics by feed",
    )
    add(
        "--kafka",
        type=json_value,
        default={},
        metavar="JSON",
        help="options of the Kafka connector",
    )
    add("--jdbc-url", metavar="URL", help="also write table outputs to a database")
    add(
        "--jdbc-properties",
        type=json_value,
        default={},
        metavar="JSON",
        help="user, password and the like",
    )

    add = subparser.add_argument_group("way of running").add_argument
    add(
        "--live",
        action="store_true",
        help="keep running, and wait only so long for late rows",
    )
    add(
        "--once",
        action="store_true",
        help="with --live, stop when the input is used up",
    )
    add(
        "--trigger",
        type=duration,
        default=BACKLOG_OPTIONS.trigger,
        help="time between live micro-batches",
    )
    add(
        "--start",
        choices=["earliest", "latest"],
        default=BACKLOG_OPTIONS.start,
        help="where a new checkpoint begins",
    )
    add(
        "--batch-limit",
        type=int,
        metavar="N",
        help="most files or offsets per micro-batch",
    )


def _build_options(arguments: argparse.Namespace) -> Options:
    kwargs = {
        field.name: vars(arguments).get(field.name)
        for field in dataclasses.fields(Options)
    }
    if arguments.console is None:
        kwargs["console"] = not arguments.output
    if arguments.jdbc_url:
        kwargs["database"] = Database(arguments.jdbc_url, arguments.jdbc_properties)
    return Options(**kwargs)


def _get_job_parameters(job: Job) -> dict[str, tuple[Any, Any]]:
    """Return the type hint and default value of each keyword-only parameter."""
    hints = get_type_hints(job)
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: (hints[p.name], p.default)
        for p in parameters
        if p.kind is p.KEYWORD_ONLY
    }


def _add_parameter(
    group: argparse._ArgumentGroup, name: str, hint: Any, default: Any
) -> None:
    """Add a flag for a parameter, or one per field for a dataclass. Lists and mappings are parsed as JSON."""
    flag = f"--{name.replace('_', '-')}"
    if dataclasses.is_dataclass(hint):
        for field, field_hint in get_type_hints(hint).items():
            _add_parameter(group, field, field_hint, getattr(default, field))
    elif hint is bool:
        group.add_argument(flag, action="store_true")
    else:
        hint = get_args(hint)[0] if get_origin(hint) is UnionType else hint
        type_parser = _TYPE_PARSERS.get(hint, json_value)
        group.add_argument(
            flag, type=type_parser, default=default, help="default: %(default)s"
        )


def _get_argument_value(arguments: argparse.Namespace, name: str, hint: Any) -> Any:
    if dataclasses.is_dataclass(hint):
        return hint(
            **{
                field.name: getattr(arguments, field.name)
                for field in dataclasses.fields(hint)
            }
        )
    return getattr(arguments, name)
