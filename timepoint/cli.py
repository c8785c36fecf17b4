"""CLI that exposes each job and named query as a subcommand, with its parameters as options."""

import argparse
import datetime as dt
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from timepoint import jobs
from timepoint.catalog import get_named_queries, get_public_functions
from timepoint.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one of the jobs or named queries."""
    run_command(build_parser().parse_args(argv), spark)


def run_command(args: argparse.Namespace, spark: SparkSession | None = None) -> None:
    """Run a parsed command. A resulting DataFrame is printed, or written to ``--save``."""
    options = vars(args)
    command, save_path, num_rows = (
        options.get(name) for name in ("command", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("timepoint").setLevel(logging.INFO)
    options["spark"] = spark or build_session(f"timepoint {command.__name__}")
    result = _call_with_options(command, options)
    if save_path:
        result.write.parquet(save_path)
    elif isinstance(result, DataFrame):
        result.printSchema()
        result.show(num_rows, truncate=False)
    elif result is not None:
        print(result)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for ``timepoint <job> ...`` and ``timepoint query <name> ...``."""
    parser = argparse.ArgumentParser(
        "timepoint", description="Public-transport punctuality."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in get_public_functions(jobs).items():
        add_command(subparsers, name.replace("_", "-"), job)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, function in get_named_queries().items():
        add_command(query_subparsers, name, function)
    return parser


def add_command(subparsers: Any, name: str, function: Callable) -> None:
    """Register a function as a subcommand, with parameters as options and docstring as help."""
    help_text = _get_help_text(function)
    parser = subparsers.add_parser(
        name, help=help_text.splitlines()[0], description=help_text
    )
    parser.set_defaults(command=function)
    _add_options(parser, function)
    if inspect.signature(function).return_annotation is DataFrame:
        parser.add_argument(
            "--save", metavar="PATH", help="a new Parquet folder for the result"
        )
        parser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )


def _add_options(parser: Any, function: Callable) -> None:
    """Add one option per parameter. A dataclass expands to a group with one option per field."""
    for name, parameter in inspect.signature(function).parameters.items():
        annotation = parameter.annotation
        if is_dataclass(annotation):
            _add_options(
                parser.add_argument_group(name, _get_help_text(annotation)), annotation
            )
        elif annotation is not SparkSession:
            kwargs = _get_argument_kwargs(annotation)
            if parameter.default is parameter.empty:
                kwargs["required"] = True
            else:
                kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
            parser.add_argument("--" + name.replace("_", "-"), **kwargs)


def _call_with_options(function: Callable, options: dict[str, Any]) -> Any:
    def resolve_argument(name: str, annotation: Any) -> Any:
        return (
            _call_with_options(annotation, options)
            if is_dataclass(annotation)
            else options[name]
        )

    parameters = inspect.signature(function).parameters
    return function(
        *(resolve_argument(name, parameters[name].annotation) for name in parameters)
    )


def _get_help_text(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "")


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if annotation is bool:
        return {"action": "store_true"}
    if origin is typing.Literal:
        return {"choices": type_args}
    if origin is types.UnionType:
        return _get_argument_kwargs(type_args[0])
    if origin is Sequence:
        return _get_argument_kwargs(type_args[0]) | {"nargs": "+"}
    if annotation is dt.datetime:
        return {"type": _instant}
    return {"type": getattr(annotation, "fromisoformat", annotation)}


def _instant(text: str) -> dt.datetime:
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.UTC)
