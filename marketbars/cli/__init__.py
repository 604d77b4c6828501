"""Command-line interface with one subcommand per job, each runnable as a scheduler task."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketbars.cli.commands import COMMANDS
from marketbars.cli.options import OPTIONS
from marketbars.errors import DataError, SettingError
from marketbars.functions.calendar import Period
from marketbars.session import get_spark_session
from marketbars.sources.warehouse import Warehouse

log = logging.getLogger("marketbars")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per command and a matching option per parameter."""
    parser = argparse.ArgumentParser(
        "marketbars", description="A daily share-price warehouse."
    )
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    parser.add_argument(
        "--web-ui", action="store_true", help="serve Spark's web page meanwhile"
    )
    parser.add_argument(
        "--period",
        type=Period,
        choices=Period,
        default=Period.MONTH,
        help="by what a new warehouse partitions its facts (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            flag, kwargs = OPTIONS[name]
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 on a data or configuration error, 0 on success."""
    options = vars(build_parser().parse_args(argv))
    command, root, web_ui = (
        options.pop(name) for name in ("command", "warehouse", "web_ui")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or get_spark_session(f"marketbars {command.__name__}", web_ui)
    try:
        warehouse = Warehouse(spark, root, options.pop("period"))
        command(warehouse, **options)
    except (DataError, SettingError) as error:
        log.error("%s", error)
        return 1
    return 0
