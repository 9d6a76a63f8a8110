"""Command line for the scheduled jobs and the named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirescope import schemas
from hirescope.etl import (
    analysis_tables,
    dashboard,
    loads,
    paging,
    plain_csv,
    postings_table,
    warehouse,
)
from hirescope.etl.cleaning import clean
from hirescope.functions.dates import ISO_ONLY, DateLayout
from hirescope.operators.frames import literal_df
from hirescope.plans import catalog
from hirescope.scratch import KEEP_FILES_CONF
from hirescope.session import build_session
from hirescope.settings import SEARCH_TERMS, TITLE_RULES, US_STATES, TitleRule
from hirescope.sources import search_service
from hirescope.sources.csv_files import read_csv, write_csv
from hirescope.sources.database import Database
from hirescope.sources.files import read_landing, read_landing_stream
from hirescope.sources.store import Store
from hirescope.sources.tables import Tables
from hirescope.streaming import board_feed, search_feed

_Command = Callable[[SparkSession, Namespace], int | None]

# Maps each command-line argument to its argparse `add_argument` options.
_ARGUMENTS = {
    "name": {"help": "a query from `hirescope list`"},
    "data_dir": {"help": "folder of input tables, each named <table>.parquet"},
    "store": {"help": "folder of the versioned tables"},
    "table": {"help": "table name"},
    "pages": {"help": "landing folder of result pages"},
    "staged": {"help": "Parquet folder of staged search results"},
    "history": {"help": "Parquet folder of postings stored by an earlier system"},
    "listings": {"help": "Parquet folder of the job board's listings"},
    "skills": {"help": "Parquet folder of the job board's skills rows"},
    "postings_csv": {"help": "folder of delivered postings files"},
    "skills_csv": {"help": "folder of delivered skills files"},
    "csv_path": {"help": "CSV file, or folder of files that share one header"},
    "extract": {"help": "folder for this load's CSV extract"},
    "run_id": {
        "type": int,
        "help": "number of this extract run; later runs need higher ones",
    },
    "load_id": {"help": "name of this load; a name that was loaded before is skipped"},
    "--settings": {
        "help": "folder of settings tables to use in place of the built-in values"
    },
    "--date-layouts": {
        "nargs": "+",
        "type": DateLayout.named,
        "default": ISO_ONLY,
        "help": "layouts to try in turn: iso, us, or a pattern such as DD.MM.YYYY",
    },
    "--keywords": {
        "action": "store_true",
        "help": "also store the postings' keywords and skills",
    },
    "--runs-per-load": {"type": int, "default": 10, "help": "runs to commit at a time"},
    "--prefix": {"help": "prefix for a skill that has the name of another column"},
    "--strict": {
        "action": "store_true",
        "help": "fail on an invalid time, not quarantine it",
    },
    "--interval": {
        "help": "keep running and look for new files this often, e.g. '5 minutes'"
    },
    "--sort-by": {
        "nargs": "+",
        "default": (),
        "help": "columns to order the new files by",
    },
    "--keep": {
        "action": "store_true",
        "help": "keep the tables that the query writes on its way",
    },
    "--parquet": {"help": "write the rows to this new Parquet folder"},
    "--csv": {"help": "write the rows to this CSV folder"},
    "--append-to": {"help": "append the rows to this table of the configured database"},
}
_OUTPUT_OPTIONS = ("--parquet", "--csv", "--append-to")

_COMMANDS: dict[str, tuple[_Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, named_query in catalog.get_all_queries().items():
            print(f"{name:28} {catalog.get_query_summary(named_query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("hirescope").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    return handler(build_session(), args) or 0


def _register_command(*arguments: str) -> Callable[[_Command], _Command]:
    def register(handler: _Command) -> _Command:
        _COMMANDS[handler.__name__.replace("_", "-")] = (handler, arguments)
        return handler

    return register


@_register_command("name", "data_dir", "--keep", *_OUTPUT_OPTIONS)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    queries = catalog.get_all_queries()
    if args.name not in queries:
        raise SystemExit(f"There is no query {args.name}; see `hirescope list`.")
    if args.keep:
        spark.conf.set(KEEP_FILES_CONF, "true")
    _output_results(queries[args.name](spark, args.data_dir), args)


@_register_command("store", "table", *_OUTPUT_OPTIONS)
def export(spark: SparkSession, args: Namespace) -> None:
    """Show or export a table maintained by one of the jobs."""
    store = Store(spark, args.store)
    is_sightings = args.table == search_feed.SIGHTINGS
    _output_results(
        search_feed.read_sightings(store) if is_sightings else store.read(args.table),
        args,
    )


@_register_command("csv_path", *_OUTPUT_OPTIONS)
def convert(spark: SparkSession, args: Namespace) -> None:
    """Show or convert any CSV data, reading missing values as null and inferring numeric types."""
    _output_results(read_csv(spark, args.csv_path), args)


@_register_command("store", "table", "--sort-by")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact an appended table's small files. Run only while no other job writes to the store."""
    store = Store(spark, args.store)
    if args.table == search_feed.SIGHTINGS:
        search_feed.compact_sightings(store)
    else:
        store.compact(args.table, args.sort_by)


@_register_command("run_id", "pages", "--settings")
def fetch(spark: SparkSession, args: Namespace) -> int:
    """Fetch one run of searches from the live service. Exits with 1 if a search failed."""
    if search_service.URL_VARIABLE not in os.environ:
        raise SystemExit(
            f"Set {search_service.URL_VARIABLE} to the address of the service."
        )
    service = search_service.LiveService(os.environ[search_service.URL_VARIABLE])
    terms = dict(enumerate(SEARCH_TERMS))
    if args.settings:
        terms = Tables(spark, args.settings).search_terms()
    run_df = literal_df(spark, [[args.run_id]], "run_id bigint")
    report = paging.land_pages(paging.plan_searches(run_df, terms), service, args.pages)
    report.orderBy("term_pos").show(len(terms), truncate=False)
    return 0 if report.where(col("outcome") == "failed").isEmpty() else 1


@_register_command("history", "store")
def adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize the postings table from historical data."""
    with Store(spark, args.store).update() as txn:
        postings_table.adopt_history(txn, spark.read.parquet(args.history))


@_register_command(
    "pages", "extract", "store", "--keywords", "--date-layouts", "--settings"
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Clean newly landed pages, export them as CSV and merge them into the postings table."""
    store = Store(spark, args.store)
    states = _load_states(spark, args)
    tagger = _build_tagger(spark, args) if args.keywords else None
    loads.load_new_pages(
        args.pages, args.extract, store, states, args.date_layouts, tagger
    )


@_register_command("staged", "table", "--settings")
def load_database(spark: SparkSession, args: Namespace) -> None:
    """Clean staged results and merge them into a table of the configured database."""
    cleaned = clean(
        read_landing(spark, args.staged, schemas.RAW_POSTINGS),
        _load_states(spark, args),
    )
    loads.merge_into_database(cleaned, Database.from_environment(spark), args.table)


@_register_command("staged", "store", "--runs-per-load", "--settings")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the postings table from staged runs; rerun to resume."""
    staged = read_landing(spark, args.staged, schemas.RAW_POSTINGS)
    loads.backfill(
        staged, Store(spark, args.store), args.runs_per_load, _load_states(spark, args)
    )


@_register_command(
    "postings_csv", "skills_csv", "store", "--prefix", "--strict", "--settings"
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the jobs and skills tables from delivered CSV files."""
    store = Store(spark, args.store)
    rules = _load_title_rules(spark, args)
    analysis_tables.publish_tables(
        args.postings_csv, args.skills_csv, store, rules, args.prefix, args.strict
    )


@_register_command(
    "postings_csv", "skills_csv", "store", "--date-layouts", "--settings"
)
def analyze(spark: SparkSession, args: Namespace) -> None:
    """Publish the jobs and skills tables from any CSV files, keeping all of their columns."""
    store = Store(spark, args.store)
    rules = _load_title_rules(spark, args)
    plain_csv.build_analysis_tables(
        args.postings_csv, args.skills_csv, store, rules, args.date_layouts
    )


@_register_command("load_id", "listings", "skills", "store")
def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Append one job board export to the warehouse tables."""
    exports = spark.read.parquet(args.listings), spark.read.parquet(args.skills)
    warehouse.bulk_load(Store(spark, args.store), args.load_id, *exports)


@_register_command("listings", "skills", "store", "--settings")
def refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the dashboard's tables."""
    exports = spark.read.parquet(args.listings), spark.read.parquet(args.skills)
    dashboard.refresh(
        *exports, Store(spark, args.store), _load_title_rules(spark, args)
    )


@_register_command("pages", "store", "--interval", "--settings")
def stream_pages(spark: SparkSession, args: Namespace) -> None:
    """Merge newly landed pages into the postings table."""
    pages = read_landing_stream(spark, args.pages, schemas.SEARCH_PAGES)
    store = Store(spark, args.store)
    states = _load_states(spark, args)
    search_feed.ingest_pages(pages, store, states, args.interval).awaitTermination()


@_register_command("pages", "store", "--interval")
def stream_health(spark: SparkSession, args: Namespace) -> None:
    """Update the daily counts of failed and empty pages."""
    pages = read_landing_stream(spark, args.pages, schemas.SEARCH_PAGES)
    store = Store(spark, args.store)
    search_feed.monitor_fetch_health(pages, store, args.interval).awaitTermination()


@_register_command("staged", "store", "--interval")
def stream_sightings(spark: SparkSession, args: Namespace) -> None:
    """Update each posting's first-seen and last-seen times."""
    staged = read_landing_stream(spark, args.staged, schemas.RAW_POSTINGS)
    search_feed.track_sightings(
        staged, Store(spark, args.store), args.interval
    ).awaitTermination()


@_register_command("postings_csv", "skills_csv", "store", "--interval")
def stream_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Load newly delivered CSV files into the warehouse tables."""
    input_dirs = {"postings": args.postings_csv, "skills": args.skills_csv}
    board_feed.load_deliveries(
        input_dirs, Store(spark, args.store), args.interval
    ).awaitTermination()


@_register_command("postings_csv", "skills_csv", "store", "--interval", "--settings")
def stream_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Load newly delivered CSV files into the warehouse and update the dashboard metrics."""
    input_dirs = {"postings": args.postings_csv, "skills": args.skills_csv}
    store = Store(spark, args.store)
    rules = _load_title_rules(spark, args)
    board_feed.maintain_dashboard(
        input_dirs, store, rules, args.interval
    ).awaitTermination()


@_register_command("skills", "store", "--interval")
def stream_top_skills(spark: SparkSession, args: Namespace) -> None:
    """Update the ten most mentioned skills."""
    skills_df = read_landing_stream(spark, args.skills, schemas.JOB_SKILLS)
    store = Store(spark, args.store)
    board_feed.maintain_top_skills(
        skills_df, store, interval=args.interval
    ).awaitTermination()


@_register_command("listings", "store", "--interval", "--settings")
def stream_role_share(spark: SparkSession, args: Namespace) -> None:
    """Update each role group's share over a one-week sliding window."""
    listings_df = read_landing_stream(spark, args.listings, schemas.JOB_POSTINGS)
    store = Store(spark, args.store)
    rules = _load_title_rules(spark, args)
    board_feed.maintain_role_share(
        listings_df, store, rules, interval=args.interval
    ).awaitTermination()


@_register_command("listings", "skills", "store", "--interval", "--settings")
def stream_role_skills(spark: SparkSession, args: Namespace) -> None:
    """Update the skill counts per role group."""
    board_feed.maintain_role_skill_counts(
        read_landing_stream(spark, args.listings, schemas.JOB_POSTINGS),
        read_landing_stream(spark, args.skills, schemas.JOB_SKILLS),
        Store(spark, args.store),
        _load_title_rules(spark, args),
        args.interval,
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hirescope", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _output_results(df: DataFrame, args: Namespace) -> None:
    if args.parquet:
        df.write.parquet(args.parquet)
    if args.csv:
        write_csv(df, args.csv)
    if args.append_to:
        Database.from_environment(df.sparkSession).append(args.append_to, df)
    if not (args.parquet or args.csv or args.append_to):
        df.show(truncate=60)


def _load_states(spark: SparkSession, args: Namespace) -> Sequence[str]:
    return Tables(spark, args.settings).states() if args.settings else US_STATES


def _build_tagger(spark: SparkSession, args: Namespace) -> loads.Tagger:
    if not args.settings:
        return loads.Tagger()
    reader = Tables(spark, args.settings)
    return loads.Tagger(reader.skill_dictionary(), reader.stop_words())


def _load_title_rules(spark: SparkSession, args: Namespace) -> Sequence[TitleRule]:
    return Tables(spark, args.settings).title_rules() if args.settings else TITLE_RULES
