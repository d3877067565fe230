"""Command-line interface for scheduled and manual runs: ``python -m heatledger --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from heatledger import schemas
from heatledger.operators.updates import valid_updates
from heatledger.plans import catalog, collection, derived, markers, transfer, trends
from heatledger.plans.corrections import CorrectionRun
from heatledger.plans.database_nightly import DatabaseNight
from heatledger.plans.nightly import IncompleteRunError, NightlyRun
from heatledger.plans.range_collection import collect_ranges
from heatledger.queries import all_queries
from heatledger.session import build_session
from heatledger.settings import BadSettingError, RunSettings, require
from heatledger.sources.database import Database
from heatledger.sources.export import write_export
from heatledger.sources.landing import LANDING_FORMATS, read_landing_stream
from heatledger.sources.store import Store
from heatledger.sources.weather_service import HttpService
from heatledger.streaming import responses, sessions, updates

log = logging.getLogger("heatledger")

ACCESS_KEY_ENV_VAR = "HEATLEDGER_ACCESS_KEY"

# Unhandled exceptions exit with 1, so a scheduler can distinguish a crash from these exit codes.
EXIT_BAD_SETTINGS = 2
EXIT_FAILED_CALLS = 3
EXIT_DEFERRED_DAYS = 4

# Each job takes a store, the run settings, and whether to maintain change markers.
JOBS = {
    "apply-updates": trends.apply_waiting_updates,
    "apply-numbers": partial(trends.apply_waiting_updates, keep_raw_text=True),
    "advance-markers": lambda store, run, _: trends.mark_days(
        store, valid_updates(store.updates), run.marker
    ),
    "collect-weather": collection.collect_weather,
    "replay-responses": collection.replay_responses,
    "refresh-degree-days": derived.refresh_degree_days,
    "rebuild-degree-days": lambda store, *_: derived.rebuild_degree_days(store),
    "propagate-aliases": derived.propagate_aliases,
    "repair-aliases": derived.repair_aliases,
    "repair-markers": lambda store, run, _: markers.repair_markers(store, run),
    "repair-reference-points": lambda store, *_: catalog.repair_reference_points(store),
    "merge-duplicate-points": catalog.merge_duplicate_points,
}
STREAMS = {
    "response-archive": (schemas.RESPONSES, responses.start_response_archive),
    "station-readings": (schemas.RESPONSES, responses.start_station_readings),
    "call-health": (schemas.RESPONSES, responses.start_call_health),
    "trend-upsert": (
        schemas.UPDATES,
        partial(updates.start_trend_upsert, keep_markers=True),
    ),
    "degree-days": (
        schemas.UPDATES,
        partial(updates.start_degree_days, keep_markers=True),
    ),
    "alias-fanout": (schemas.UPDATES, updates.start_alias_fanout),
    "current-conditions": (schemas.UPDATES, updates.start_current_conditions),
    "reporting-sessions": (schemas.UPDATES, sessions.start_reporting_sessions),
}


def _build_settings(
    options: argparse.Namespace, default_time: datetime | None = None
) -> RunSettings:
    return RunSettings(
        options.as_of or default_time, options.lookback_months, options.calls_per_run
    )


def _store(options: argparse.Namespace) -> Store:
    spark = build_session()
    return (
        Store.over(spark, options.store, options.input)
        if options.input
        else Store(spark, options.store)
    )


def _create_service(
    options: argparse.Namespace,
) -> tuple[HttpService | None, str | None]:
    """Return the weather service client and its access key, or ``(None, None)`` if no service URL is set."""
    if not options.service_url:
        return None, None
    access_key = os.environ.get(ACCESS_KEY_ENV_VAR)
    require(**{ACCESS_KEY_ENV_VAR: access_key})
    return (
        HttpService(options.service_url, options.connections, options.calls_per_second),
        access_key,
    )


def _run_nightly(options: argparse.Namespace) -> None:
    """Run or resume the nightly pipeline: collect weather, refresh degree days and populate alias points."""
    run_args = (
        _build_settings(options),
        options.keep_markers,
        *_create_service(options),
    )
    store = _store(options)
    if options.database:
        DatabaseNight(
            store, *run_args, database=Database.from_environment(store.spark)
        ).finish()
    else:
        NightlyRun(store, *run_args).finish()


def _collect_ranges(options: argparse.Namespace) -> None:
    """Backfill missing days with one API call per outage for each group of co-located stations."""
    settings = _build_settings(options)
    service_args = _create_service(options)
    collect_ranges(
        _store(options), settings, *service_args, options.keep_markers
    ).raise_for_failures()


def _apply_corrections(options: argparse.Namespace) -> None:
    """Merge revised responses and pending updates, and propagate them to degree days and alias points."""
    CorrectionRun(_store(options), _build_settings(options, datetime.now(UTC))).finish()


def _run_jobs(options: argparse.Namespace) -> None:
    """Run maintenance jobs on a store, in order, as a single commit. The run time defaults to now."""
    settings = _build_settings(options, datetime.now(UTC))
    store = _store(options)
    for name in options.names:
        JOBS[name](store, settings, options.keep_markers)
    store.commit()
    log.info("committed version %d of %s", store.version, store.root)


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files in a landing folder."""
    store, (table, start_stream) = _store(options), STREAMS[options.name]
    if options.input:
        store.commit()
    start_stream(
        store,
        read_landing_stream(store.spark, options.landing, table, options.format),
        options.every,
    ).awaitTermination()


def _export(options: argparse.Namespace) -> None:
    """Write a store's trend table as delimited text."""
    write_export(_store(options).readings, options.folder)


def _load_export(options: argparse.Namespace) -> None:
    """Replace a store's trend table with a delimited export."""
    store = _store(options)
    transfer.load_export(store, options.folder, options.expected_rows)
    store.commit()


def _compact(options: argparse.Namespace) -> None:
    """Compact the given tables of a store into one folder each."""
    store = _store(options)
    tables = [table for table in schemas.GROWING_TABLES if table.name in options.tables]
    store.require(*tables)
    for table in tables:
        store.compact(table)
    store.commit()


def _list_unused_folders(options: argparse.Namespace) -> None:
    """List the folders of a store that its latest version does not reference."""
    for folder in _store(options).unused_folders():
        print(folder)


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query, and show its first rows or write the full result as Parquet."""
    query = all_queries()[options.name]
    pass_settings = options.as_of and "run" in inspect.signature(query).parameters
    result = query(
        build_session(),
        options.input,
        **({"run": _build_settings(options)} if pass_settings else {}),
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list_queries(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:34} {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    run_parser = argparse.ArgumentParser(add_help=False)
    run_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the run time, such as 2024-04-15T00:00",
    )
    run_parser.add_argument(
        "--lookback-months", type=int, default=RunSettings.lookback_months
    )
    run_parser.add_argument(
        "--calls-per-run",
        type=int,
        help="defer the days beyond so many calls; no limit by default",
    )
    marker_parser = argparse.ArgumentParser(add_help=False)
    marker_parser.add_argument(
        "--keep-markers",
        action="store_true",
        help="mark the days written, as a database would",
    )
    service_parser = argparse.ArgumentParser(add_help=False)
    service_parser.add_argument(
        "--service-url",
        help=f"fetch from this service with the key in {ACCESS_KEY_ENV_VAR}",
    )
    service_parser.add_argument(
        "--connections", type=int, default=HttpService.connections
    )
    service_parser.add_argument("--calls-per-second", type=float)
    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument("--store", required=True, help="the folder of the store")
    store_parser.add_argument(
        "--input",
        help="a folder of <table>.parquet that supplies the tables the store lacks",
    )

    parser = argparse.ArgumentParser(prog="heatledger")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, action, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    nightly_parser = add_command(
        "nightly", _run_nightly, store_parser, run_parser, marker_parser, service_parser
    )
    nightly_parser.add_argument(
        "--database",
        action="store_true",
        help="use the database named by HEATLEDGER_DB_URL",
    )

    add_command(
        "collect-ranges",
        _collect_ranges,
        store_parser,
        run_parser,
        marker_parser,
        service_parser,
    )
    add_command("corrections", _apply_corrections, store_parser, run_parser)
    add_command("job", _run_jobs, store_parser, run_parser, marker_parser).add_argument(
        "names", nargs="+", choices=JOBS
    )

    stream_parser = add_command("stream", _run_stream, store_parser)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="the folder in which files land"
    )
    stream_parser.add_argument("--format", choices=LANDING_FORMATS, default="parquet")
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )

    add_command("export", _export, store_parser).add_argument("folder")
    load_export_parser = add_command("load-export", _load_export, store_parser)
    load_export_parser.add_argument("folder")
    load_export_parser.add_argument("--expected-rows", type=int)

    query_parser = add_command("query", _run_query, run_parser)
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query_parser.add_argument(
        "--input", required=True, help="a folder of <table>.parquet, or a store"
    )
    query_parser.add_argument("--output", help="a new folder for the result")

    compactable_tables = [table.name for table in schemas.GROWING_TABLES]
    add_command("compact", _compact, store_parser).add_argument(
        "tables", nargs="+", choices=compactable_tables
    )
    add_command("unused", _list_unused_folders, store_parser)
    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.action(options)
    except IncompleteRunError as error:
        log.error("%s", error)
        return EXIT_FAILED_CALLS if error.stations else EXIT_DEFERRED_DAYS
    except (BadSettingError, FileNotFoundError, transfer.BadExportError) as error:
        log.error("%s", error)
        return EXIT_BAD_SETTINGS
    return 0
