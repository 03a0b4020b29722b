"""The command line. Its exit status is 1 if data fails a quality gate, 2 if it was misused."""

import sys
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Sequence
from datetime import date

from spendloom import commands
from spendloom.catalog import QUERIES
from spendloom.quality.checks import QualityError
from spendloom.session import get_or_create_session
from spendloom.storage.warehouse import MissingTable
from spendloom.streaming.jobs import STREAM_JOBS

_FOLDER_HELP = "a warehouse, or a folder of raw tables named <table>.parquet"


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {_get_docstring_summary(query)}")
        return 0
    try:
        args.action(get_or_create_session(args.master), args)
    except (QualityError, MissingTable) as failure:
        print(failure, file=sys.stderr)
        return 1 if isinstance(failure, QualityError) else 2
    return 0


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "spendloom", description="A campaign-performance warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    choices = parser.add_subparsers(dest="command", required=True, metavar="command")
    choices.add_parser("list", help="List the named queries.")

    def command(
        action: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = _get_docstring_summary(action)
        own = choices.add_parser(name, help=summary, description=summary)
        own.set_defaults(action=action)
        for add_arguments in groups:
            add_arguments(own)
        return own

    command(commands.deploy, _warehouse, _inputs)
    command(commands.refresh, _warehouse, _inputs)
    command(commands.gated_run, _warehouse, _inputs, _all_checks, _volumes)
    command(commands.publish_sound, _warehouse)
    readmit = command(commands.readmit, _warehouse)
    readmit.add_argument("lines", help="folder with landing_lines.parquet")
    command(commands.restate, _warehouse, _deliveries, _all_checks)
    command(commands.apply_deliveries, _warehouse, _deliveries, _all_checks)

    reprocess = command(commands.reprocess, _warehouse, _seeds)
    reprocess.add_argument("first_day", type=date.fromisoformat)
    reprocess.add_argument("last_day", type=date.fromisoformat)

    command(commands.check, _volumes).add_argument("folder", help=_FOLDER_HELP)

    query = command(commands.query, _output)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("folder", help=_FOLDER_HELP)
    command(commands.sql, _warehouse, _output).add_argument("statement")
    share = command(commands.share, _warehouse)
    share.add_argument(
        "--prefix", default="", help="put in front of each schema's name"
    )
    command(commands.history, _warehouse, _output)
    command(commands.abandon, _warehouse).add_argument("run_id")
    command(commands.unused, _warehouse)

    stream = command(commands.stream, _stream_job, _arrivals)
    stream.add_argument(
        "--tables", help=f"the fixed tables: {_FOLDER_HELP}; by default the inbox"
    )
    command(commands.ingest, _arrivals)
    return parser


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("warehouse", help="the warehouse's root folder")


def _seeds(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--seeds", help="folder with fx_rates.parquet or dma_region_map.parquet"
    )


def _inputs(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--extracts", help="folder with the four CSV and JSON extracts")
    source.add_argument("--lines", help="folder with landing_lines.parquet")
    source.add_argument("--tables", help="folder with the four raw tables as Parquet")
    _seeds(parser)
    parser.add_argument(
        "--by-day",
        action=BooleanOptionalAction,
        default=True,
        help="partition daily raw tables by date",
    )
    parser.add_argument(
        "--run-id", help="name the run; give a stopped run's id to resume it"
    )


def _deliveries(parser: ArgumentParser) -> None:
    parser.add_argument(
        "deliveries", help="folder with both <platform>_ads_deliveries.parquet"
    )
    parser.add_argument(
        "--lookback-days", type=int, default=7, help="oldest restatement taken"
    )
    parser.add_argument(
        "--gated", action="store_true", help="merge only if the checks pass"
    )


def _all_checks(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--all-checks", action="store_true", help="gate on all six, not just two"
    )


def _volumes(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--volumes", action="store_true", help="also check the latest row counts"
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=commands.MAX_DISPLAY_ROWS, help="rows to print"
    )
    parser.add_argument(
        "--output", help="write all rows as Parquet to this new folder instead"
    )


def _stream_job(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=STREAM_JOBS)


def _arrivals(parser: ArgumentParser) -> None:
    parser.add_argument("inbox", help="folder in which Parquet files arrive")
    parser.add_argument("output", help="folder for the job's tables and progress")
    parser.add_argument(
        "--every", help="interval such as '1 minute'; else catch up and stop"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="most files that a batch takes"
    )
