"""Command-line interface: ``python -m labtally COMMAND --data FOLDER ...``.

A command is any public function that takes ``(spark, data_dir)``, ``(store, warehouse)`` or ``(store)``. Its
keyword-only parameters become options, and its docstring becomes the help text.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import cache
from types import UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labtally import jobs, models, plans, streaming
from labtally.functions.calendar import WorkCalendar
from labtally.rules import STANDARD_RULES, Rules
from labtally.session import build_session
from labtally.sources.store import Store
from labtally.sources.warehouse import Warehouse

_COMMAND_SIGNATURES = (["spark", "data_dir"], ["store", "warehouse"], ["store"])
_ARGUMENT_PROVIDERS: dict[str, Callable[[SparkSession, argparse.Namespace], Any]] = {
    "spark": lambda spark, options: spark,
    "data_dir": lambda spark, options: options.data,
    "warehouse": lambda spark, options: Warehouse(spark, options.data),
    "store": lambda spark, options: Store(spark, options.output),
}


def discover_commands() -> dict[str, Callable[..., Any]]:
    """Return all report, job, streaming and model commands, keyed by name."""
    commands = {}
    for package in (plans, jobs, streaming, models):
        for _, module_name, _ in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_name
                    and _is_command(member)
                ):
                    commands[name] = member
    return commands


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("labtally").setLevel(logging.INFO)
    result = _run_command(options.command, build_session(), options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and options.save:
        result.write.parquet(options.save)
    elif isinstance(result, DataFrame):
        result.show(options.show, truncate=False)
    elif result:
        print(*result, sep="\n")


def _is_command(function: Callable[..., Any]) -> bool:
    return (
        not function.__name__.startswith("_")
        and inspect.getfullargspec(function).args in _COMMAND_SIGNATURES
    )


def _run_command(
    command: Callable[..., Any], spark: SparkSession, options: argparse.Namespace
) -> Any:
    def resolve_argument(name: str) -> Any:
        if name == "rules":
            calendar = WorkCalendar(frozenset(options.holidays))
            return Rules(
                options.date_floor,
                options.excluded_segment or None,
                calendar,
                options.one_flag_per_case,
            )
        return (
            _ARGUMENT_PROVIDERS[name](spark, options)
            if name in _ARGUMENT_PROVIDERS
            else getattr(options, name)
        )

    return command(
        **{
            name: resolve_argument(name)
            for name in inspect.signature(command).parameters
        }
    )


@cache
def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="labtally", description="Daily marts and scorecards for dental labs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in discover_commands().items():
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        signature = inspect.signature(command)
        for parameter in signature.parameters.values():
            _add_options(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save",
                metavar="FOLDER",
                help="write the result to a new Parquet folder",
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=50,
                metavar="ROWS",
                help="rows to print otherwise",
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    match parameter.name:
        case "spark":
            pass
        case "data_dir" | "warehouse":
            parser.add_argument(
                "--data",
                required=True,
                metavar="FOLDER",
                help="where the source tables lie",
            )
        case "store" | "output":
            required = parameter.name == "store"
            parser.add_argument(
                "--output",
                required=required,
                metavar="FOLDER",
                help="where tables are published",
            )
        case "rules":
            help_text = "'' for none; default: %(default)s"
            parser.add_argument(
                "--date-floor",
                type=_day_or_none,
                default=STANDARD_RULES.date_floor,
                help=help_text,
            )
            parser.add_argument(
                "--excluded-segment",
                default=STANDARD_RULES.excluded_segment,
                help=help_text,
            )
            parser.add_argument(
                "--holidays",
                type=date.fromisoformat,
                nargs="+",
                default=(),
                metavar="DAY",
            )
            parser.add_argument(
                "--one-flag-per-case",
                action="store_true",
                help="treat conflicting flags as unknown",
            )
        case name:
            required = parameter.default is parameter.empty
            kwargs = (
                {"required": True}
                if required
                else {"default": parameter.default, "help": "default: %(default)s"}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                **kwargs,
                **_get_argparse_kwargs(parameter.annotation),
            )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` kwargs for a parameter annotated as ``T`` or ``T | None``."""
    value_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    kwargs_by_type = {
        bool: {"action": "store_true"},
        date: {"type": date.fromisoformat},
        datetime: {"type": _moment},
        Sequence[str]: {"nargs": "+"},
        Sequence[date]: {"nargs": "+", "type": date.fromisoformat},
    }
    return kwargs_by_type.get(value_type, {"type": value_type})


def _day_or_none(text: str) -> date | None:
    return date.fromisoformat(text) if text else None


def _moment(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
