"""The `loanloom` command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from loanloom.commands import COMMANDS
from loanloom.registry import all_queries
from loanloom.session import build_session
from loanloom.sources.catalog import Database
from loanloom.sources.scratch import tidy_scratch


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if parameter.name == "database":
        parser.add_argument(
            "--database", required=True, help="created if it is missing"
        )
        parser.add_argument(
            "--location", help="the folder that holds the database's tables"
        )
        parser.add_argument(
            "--table-format", default="parquet", help="default: parquet"
        )
    elif parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name)
    elif isinstance(default, bool):
        parser.add_argument(option, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(
            option, nargs=len(default), default=default, metavar=default
        )
    else:
        help_text = f"default: {default}" if default else None
        parser.add_argument(option, type=type(default), default=default, help=help_text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loanloom", description="Spark jobs for a consumer loan book."
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows of the result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.name != "spark":
                _add_parameter(subparser, parameter)
    return parser


def _run_command(command: Callable, args: dict) -> None:
    spark = args["spark"] = build_session(f"loanloom {command.__name__}")
    if "database" in args:
        database = Database.open(
            spark, args["database"], args["location"], args["table_format"]
        )
        database.attach_folders()
        args["database"] = database
    with tidy_scratch(spark):
        result = command(
            **{name: args[name] for name in inspect.signature(command).parameters}
        )
        if result is not None and args["rows"]:
            result.show(args["rows"], truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in all_queries().items():
            print(f"{name:33}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    _run_command(args.command, vars(args))
