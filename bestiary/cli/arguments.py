"""Command-line argument parsing."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import datetime, timezone

from bestiary.cli import commands
from bestiary.functions.urls import PAGE_SIZE
from bestiary.sources.http import RequestPolicy


def build_parser(description: str) -> ArgumentParser:
    """Build the CLI parser. The parsed namespace holds the selected command's handler as ``run``."""
    parser = ArgumentParser(prog="bestiary", description=description)
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="COMMAND")

    def add_command(
        name: str, run: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name,
            parents=[_lake_options(), *parents],
            help=run.__doc__,
            description=run.__doc__,
        )
        command.set_defaults(run=run)
        return command

    peek = add_command("peek", commands.peek, _source_options())
    peek.add_argument("--name", help="also show this name's document")

    refresh = add_command(
        "refresh",
        commands.refresh_all,
        _source_options(),
        _pagination_options(),
        _guard_options(),
    )
    mode_group = refresh.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--resume",
        metavar="ID",
        help="journal the stages under this id; skip those it has finished",
    )
    mode_group.add_argument(
        "--audit",
        metavar="TABLE",
        help="tell there how many of each page's entries became documents",
    )

    listing = add_command(
        "listing",
        commands.load_listing,
        _source_options(),
        _pagination_options(),
        _guard_options(),
    )
    listing.add_argument("--mode", choices=["replace", "merge"], default="replace")

    details = add_command(
        "details", commands.load_details, _source_options(), _guard_options()
    )
    details.add_argument(
        "--mode", choices=["replace", "top-up", "retry"], default="replace"
    )

    typed = add_command("typed", commands.load_typed)
    typed_modes = ["replace", "plain", "strict", "upsert", "delete-retired", "upgrade"]
    typed.add_argument("--mode", choices=typed_modes, default="replace")

    migrate = add_command("migrate", commands.migrate)
    migrate.add_argument("destination", help="the new lake's folder")
    migrate.add_argument(
        "--format",
        choices=["parquet", "orc", "delta"],
        help="default: Delta if installed, else ORC",
    )

    derive = add_command("derive", commands.derive)
    derive.add_argument("table", choices=commands.DERIVED_TABLES)

    snapshot = add_command("snapshot", commands.snapshot)
    snapshot.add_argument("table", help="the table to write")
    snapshot.add_argument(
        "--before",
        type=_parse_timestamp,
        help="an ISO time, UTC unless stated (default: the last run)",
    )

    stream = add_command("stream", commands.stream)
    stream.add_argument("table", choices=commands.STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="Parquet files arrive below INBOX/<source table>"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute' (default: catch up)",
    )

    compact = add_command("compact", commands.compact)
    compact.add_argument("table")

    query = add_command("query", commands.query)
    query.add_argument(
        "name", choices=commands.QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--rows",
        type=int,
        default=PAGE_SIZE,
        help="rows to show (default: %(default)s)",
    )
    query.add_argument(
        "--save-as",
        metavar="TABLE",
        help="store the result in the lake instead of showing it",
    )
    return parser


def _lake_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("lake", help="the lake's folder, such as s3a://bucket/lake")
    parser.add_argument(
        "--path",
        action="append",
        default=[],
        type=_parse_table_path,
        metavar="TABLE=PATH",
        help="keep a table elsewhere",
    )
    return parser


def _source_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--url", help="ask the live service at this collection URL"
    )
    source_group.add_argument(
        "--logs",
        metavar="LAKE",
        help="replay this lake's response logs (default: the lake's own)",
    )
    parser.add_argument(
        "--concurrency",
        type=int,
        default=RequestPolicy.max_concurrent,
        help="requests in flight",
    )
    parser.add_argument(
        "--timeout",
        type=float,
        default=RequestPolicy.timeout_seconds,
        help="seconds per request",
    )
    parser.add_argument(
        "--max-requests",
        type=int,
        default=RequestPolicy.max_requests,
        help="attempts per key",
    )
    parser.add_argument(
        "--continue-run",
        action="store_true",
        help="skip the names that the last run has settled",
    )
    return parser


def _pagination_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--page-size",
        type=int,
        default=PAGE_SIZE,
        help="entries per page (default: %(default)s)",
    )
    parser.add_argument(
        "--last-offset",
        type=int,
        help="greatest offset, such as 200 (default: the whole catalog)",
    )
    return parser


def _guard_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--max-loss",
        type=float,
        default=1,
        metavar="SHARE",
        help="refuse a plain load that loses more, such as 0.05",
    )
    return parser


def _parse_table_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if not table or not path:
        raise ArgumentTypeError(f"expected TABLE=PATH, not {text}")
    return table, path


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
