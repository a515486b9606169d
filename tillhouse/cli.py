"""Run tillhouse's queries and jobs from a shell or a scheduler."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import discover_queries
from tillhouse.commands import COMMANDS
from tillhouse.errors import (
    CheckFailed,
    ConcurrentModificationError,
    ConstraintViolationError,
    ConfigurationError,
)
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger("tillhouse")


def build_parser() -> ArgumentParser:
    """Build the parser, with subcommands for the built-in queries and each warehouse job."""
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=20, help="rows of a result to print"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    subparsers.add_parser("list", help="list the ready-made queries")
    describe_parser = subparsers.add_parser(
        "describe", help="say what a ready-made query returns"
    )
    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    for subparser in (describe_parser, query_parser):
        subparser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("inputs", help="folder of input tables")

    for name, command in COMMANDS.items():
        job_parser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        job_parser.add_argument("warehouse", help="folder of the warehouse")
        job_parser.set_defaults(grain="day")
        for argument, settings in command.arguments:
            job_parser.add_argument(argument, **settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 1 for a failed load or check, 2 for a usage error, and 0 on success."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    if options.command == "describe":
        print(inspect.getdoc(discover_queries()[options.name]))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = _run_command(
            spark or build_session(f"tillhouse {options.command}"), options
        )
    except ConstraintViolationError as exc:
        log.error("Refused, nothing was changed: %s", exc)
        return 1
    except ConcurrentModificationError as exc:
        log.error("Gave up, because other jobs kept changing %s", exc)
        return 1
    except CheckFailed as exc:
        log.error("Check failed: %s", exc)
        return 1
    except ConfigurationError as exc:
        log.error("%s", exc)
        return 2
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.show, truncate=False)
    return 0


def _run_command(spark: SparkSession, options: Namespace) -> DataFrame | None:
    if options.command == "query":
        return discover_queries()[options.name](spark, options.inputs)
    warehouse = Warehouse(spark, options.warehouse, options.grain)
    if options.command != "setup" and warehouse.snapshot().version == 0:
        raise ConfigurationError(
            f"There is no warehouse at {warehouse.root}; run setup first"
        )
    return COMMANDS[options.command].run(warehouse, options)
