"""Acquire, store and account for satellite scenes with Apache Spark."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import fields
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from scenelake.functions.links import SearchQuery
from scenelake.functions.tile_filter import DEFAULT_TILE_FILTER
from scenelake.jobs.acquisition import Acquisition, day_totals
from scenelake.jobs.books import bootstrap_ledger
from scenelake.jobs.csv_load import CSV_RECEIPT, load_uploads
from scenelake.jobs.harvest import harvest, extract_product_files
from scenelake.jobs.logbook import logging_failures
from scenelake.jobs.maintenance import (
    apply_changes,
    rejected_changes_table,
    validate_with_hub,
)
from scenelake.jobs.migration import migrate
from scenelake.jobs.notifications import Notifier
from scenelake.jobs.transfer import Transfer, verify_store
from scenelake.operators.evolution import CURRENT_VERSION
from scenelake.plans.index import all_plans
from scenelake.schemas import LEDGER_TABLES, GRANULE, INPUT_TABLES, build_change_table
from scenelake.session import build_session
from scenelake.settings import (
    DAYS_GAP,
    DEFAULT_BUCKET,
    IN_FLIGHT_LIMIT,
    LEVEL,
    PLATFORM,
    Collection,
    RunClock,
    RunSettings,
)
from scenelake.sources.csv_files import read_upload_files
from scenelake.sources.downloads import Fetcher, read_downloads
from scenelake.sources.feed import read_page_files
from scenelake.sources.filesystem import SharedPath
from scenelake.sources.hub import Hub, UrlReader
from scenelake.sources.ledger import Ledger
from scenelake.sources.object_store import ObjectStore
from scenelake.sources.tables import register_views, table_path

Action = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_BOOKS = {table.name: table for table in LEDGER_TABLES}
# Hub downloads take minutes per file, so commit to the ledger far more often than for stored files.
_FILES_PER_SAVE_AND_CALL = 10


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result, if any, or write it to ``--out``."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, plan in all_plans().items():
            print(f"{name:28} {inspect.getdoc(plan).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        result_df = options.action(spark, options)
    except ValueError as error:
        raise SystemExit(f"scenelake {options.command}: {error}") from error
    if result_df is not None and options.out:
        result_df.write.parquet(options.out)
    elif result_df is not None:
        result_df.show(options.show, truncate=80)


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    plan = all_plans()[options.plan]
    settings = dict(options.set)
    valid_names = list(inspect.signature(plan).parameters)[2:]
    if unknown := settings.keys() - valid_names:
        raise ValueError(
            f"{options.plan} has no setting {unknown.pop()!r}; it has: {', '.join(valid_names) or 'none'}"
        )
    return plan(spark, options.data, **settings)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.data:
        existing_tables = [
            table
            for table in INPUT_TABLES
            if SharedPath(spark, table_path(options.data, table)).exists()
        ]
        register_views(spark, options.data, *existing_tables)
    if options.ledger:
        ledger = Ledger(spark, options.ledger, options.version)
        for table in ledger.tables:
            ledger.read(table).createOrReplaceTempView(table.name)
    return spark.sql(options.statement, dict(options.set))


def _init(spark: SparkSession, options: argparse.Namespace) -> None:
    ledger = Ledger(spark, options.ledger)
    if options.data:
        bootstrap_ledger(ledger, options.data, copy=True)
    migrate(ledger, CURRENT_VERSION, _utc_now())


def _acquire(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not options.hub and not (options.pages and options.files):
        raise ValueError("give --hub, or both --pages and --files")
    if options.catch_up and not options.pages:
        raise ValueError("--catch-up works on the stored feed in --pages")
    setting_names = {setting.name for setting in fields(RunSettings)}
    overrides = {
        name: value
        for name, value in vars(options).items()
        if name in setting_names and value is not None
    }
    defaults = (
        {}
        if options.files
        else {"save_every": _FILES_PER_SAVE_AND_CALL * options.in_flight}
    )
    settings = RunSettings(
        collections=(Collection(options.platform, options.level),),
        **defaults | overrides,
    )
    clock = RunClock(datetime.combine(settings.today, settings.start_time))
    ledger = Ledger(spark, options.ledger)
    store = ObjectStore(options.store)

    with logging_failures(ledger, clock):
        hub = _build_hub(options) if options.hub else None
        if options.pages:
            pages, missing_pages = read_page_files(spark, options.pages), None
        else:
            query = SearchQuery(options.platform, options.level, settings.tile_filter)
            pages, missing_pages = harvest(ledger, hub, settings.days, clock, query)
        if options.files:
            fetcher = (
                Fetcher.from_folder(spark, options.downloads)
                if options.downloads
                else None
            )
            transfer = Transfer(
                read_downloads(spark, options.files), store, fetcher=fetcher
            )
        else:
            transfer = Transfer(
                extract_product_files(pages), store, fetcher=hub.fetcher
            )

    notifier = Notifier(spark, options.notify) if options.notify else None
    job = Acquisition(ledger, transfer, settings, clock=clock, notifier=notifier)
    results = (
        job.catch_up(pages, options.catch_up)
        if options.catch_up
        else job.nightly(pages, missing_pages)
    )
    return day_totals(results).orderBy("query_day")


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    granules = validate_with_hub(Ledger(spark, options.ledger), _build_hub(options))
    return granules.groupBy("download_status", "validated").count()


def _verify_store(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return verify_store(
        Ledger(spark, options.ledger).read(GRANULE), ObjectStore(options.store)
    )


def _apply_changes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    ledger = Ledger(spark, options.ledger)
    table = _BOOKS[options.table]
    apply_changes(
        ledger,
        spark.read.schema(build_change_table(table).ddl).parquet(options.requests),
        table,
    )
    return ledger.read(rejected_changes_table(table)).orderBy(
        "change_id", ascending=False
    )


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    ledger = Ledger(spark, options.ledger)
    load_uploads(
        ledger, read_upload_files(spark, options.folder), _BOOKS[options.table]
    )
    return ledger.read(CSV_RECEIPT).orderBy("upload_id", ascending=False)


def _migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    migrate(Ledger(spark, options.ledger), options.to, _utc_now())


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    ledger = Ledger(spark, options.ledger)
    tables = {table.name: table for table in ledger.tables}
    if unknown := set(options.tables) - tables.keys():
        raise ValueError(
            f"the ledger has no table {unknown.pop()!r}; it has: {', '.join(tables) or 'none'}"
        )
    for name in options.tables or tables:
        ledger.compact(tables[name])


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in Ledger(spark, options.ledger).unused_folders(options.keep):
        print(folder)


def _build_hub(options: argparse.Namespace) -> Hub:
    return Hub(options.hub, UrlReader(options.netrc), options.in_flight)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as JSON or an ISO date or datetime and falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    for parse in (json.loads, date.fromisoformat, datetime.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scenelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the plans")

    def add_command(
        name: str, action: Action, help_text: str, needs_ledger: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        if needs_ledger:
            subparser.add_argument(
                "--ledger", required=True, help="folder of the ledger"
            )
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--out", help="write the whole result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print without --out",
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command(
        "run", _run_plan, "run a plan over a folder of tables", needs_ledger=False
    )
    run_parser.add_argument("plan", choices=all_plans(), metavar="PLAN")
    run_parser.add_argument(
        "--data", required=True, help="folder of NAME.parquet tables"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting",
    )

    sql_parser = add_command(
        "sql",
        _run_sql,
        "answer a SQL query over a ledger, a folder of tables, or both",
        needs_ledger=False,
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--data", help="folder of NAME.parquet tables")
    sql_parser.add_argument("--ledger", help="folder of the ledger")
    sql_parser.add_argument(
        "--version",
        type=int,
        help="read this version of the ledger instead of the latest",
    )
    sql_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="binds :NAME",
    )

    init_parser = add_command(
        "init", _init, "start a ledger's books, empty or from existing tables"
    )
    init_parser.add_argument(
        "--data", help="folder with the granule, job and job_log tables to copy"
    )

    _add_acquire_options(
        add_command(
            "acquire", _acquire, "fetch the default day and sweep the days before it"
        )
    )

    _add_hub_options(
        add_command(
            "validate", _validate, "check the downloads against the hub's checksums"
        ),
        required=True,
    )

    verify_parser = add_command(
        "verify-store",
        _verify_store,
        "read the stored objects back and list the missing or damaged",
    )
    verify_parser.add_argument(
        "--store", required=True, help="folder that holds the buckets"
    )

    changes_parser = add_command(
        "apply-changes",
        _apply_changes,
        "apply post, put and delete requests and list the refused ones",
    )
    changes_parser.add_argument("requests", help="Parquet table of requests")
    changes_parser.add_argument("--table", choices=_BOOKS, default=GRANULE.name)

    load_parser = add_command(
        "load-csv", _load_csv, "upsert a folder's new CSV files into a table"
    )
    load_parser.add_argument("folder")
    load_parser.add_argument("--table", choices=_BOOKS, default=GRANULE.name)

    migrate_parser = add_command(
        "migrate", _migrate, "move a ledger's books to another schema version"
    )
    migrate_parser.add_argument("--to", type=int, default=CURRENT_VERSION)

    compact_parser = add_command(
        "compact", _compact, "write a ledger's tables anew, each in one piece"
    )
    compact_parser.add_argument(
        "tables", nargs="*", metavar="TABLE", help="by default all of them"
    )

    unused_parser = add_command(
        "unused", _unused, "list the folders that only old versions of a ledger need"
    )
    unused_parser.add_argument(
        "--keep",
        type=int,
        default=100,
        metavar="VERSIONS",
        help="latest versions to keep readable",
    )
    return parser


def _add_hub_options(parser: argparse.ArgumentParser, required: bool) -> None:
    hub_group = parser.add_argument_group("the hub")
    hub_group.add_argument(
        "--hub", required=required, metavar="URL", help="address of the hub"
    )
    hub_group.add_argument(
        "--netrc",
        metavar="FILE",
        help="file on the executors with the login for the hub",
    )
    hub_group.add_argument(
        "--in-flight",
        type=int,
        default=IN_FLIGHT_LIMIT,
        help="most calls to the hub at once",
    )


def _add_acquire_options(parser: argparse.ArgumentParser) -> None:
    now = _utc_now()
    _add_hub_options(parser, required=False)

    offline_group = parser.add_argument_group(
        "stored pages and files, in place of the hub"
    )
    offline_group.add_argument("--pages", help="folder of feed pages as JSON files")
    offline_group.add_argument(
        "--files", help="Parquet table of uuid, file_path and content"
    )
    offline_group.add_argument(
        "--downloads",
        help="folder to read the files from by base name, in place of content",
    )

    run_group = parser.add_argument_group("the run")
    run_group.add_argument(
        "--store", required=True, help="folder that holds the buckets"
    )
    run_group.add_argument("--bucket", default=DEFAULT_BUCKET)
    run_group.add_argument("--today", type=date.fromisoformat, default=now.date())
    run_group.add_argument(
        "--start-time",
        type=time.fromisoformat,
        default=now.time(),
        help="UTC time of day",
    )
    run_group.add_argument(
        "--days-gap", type=int, default=DAYS_GAP, help="age of the default day"
    )
    run_group.add_argument("--budget", type=int, help="most granules to fetch per day")
    run_group.add_argument(
        "--platform", default=PLATFORM, help="the hub's name for the platform"
    )
    run_group.add_argument(
        "--level", default=LEVEL, help="the hub's name for the processing level"
    )
    run_group.add_argument(
        "--notify",
        metavar="FOLDER",
        help="publish download notifications here, for the monitors",
    )
    run_group.add_argument("--tile-filter", default=",".join(DEFAULT_TILE_FILTER))
    run_group.add_argument(
        "--allow-repeat", action="store_true", help="fetch held granules again"
    )
    run_group.add_argument(
        "--main-only", action="store_true", help="leave out the sweep"
    )
    run_group.add_argument(
        "--save-every",
        type=int,
        metavar="FILES",
        help="save the books after so many files",
    )
    run_group.add_argument(
        "--catch-up",
        type=int,
        metavar="WAVES",
        help="handle all days of --pages, in so many waves",
    )
