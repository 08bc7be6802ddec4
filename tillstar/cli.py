"""The command line. Run ``python -m tillstar --help`` for its commands."""

import argparse
import configparser
import inspect
import json
import logging
import re
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import JobError
from tillstar.plans import (
    adjusted_kpis,
    consolidation,
    daily_revenue,
    findings,
    full_load,
    incremental_load,
    maintenance,
    serving,
    stored_analyses,
)
from tillstar.registry import named_queries
from tillstar.session import build_session
from tillstar.sources import operational, workbooks
from tillstar.storage.jdbc import Database
from tillstar.storage.retention import DEFAULT_RETENTION, expired_folders
from tillstar.storage.store import Store
from tillstar.streaming.country_revenue import COUNTRY_REVENUE
from tillstar.streaming.customer_profiles import CUSTOMER_PROFILES
from tillstar.streaming.fact_load import FACT_LOAD
from tillstar.streaming.marketplace_revenue import MARKETPLACE_REVENUE
from tillstar.streaming.reversal_alerts import REVERSAL_ALERTS
from tillstar.warehouse import catalog, product_history
from tillstar.warehouse.lines import to_lines
from tillstar.warehouse.loader import load_in_chunks
from tillstar.warehouse.star import open_warehouse, read_star

STREAM_JOBS = {
    job.name: job
    for job in (
        FACT_LOAD,
        COUNTRY_REVENUE,
        CUSTOMER_PROFILES,
        REVERSAL_ALERTS,
        MARKETPLACE_REVENUE,
    )
}

# The tables that cannot be read from their files alone, which may hold superseded rows.
MUTABLE_TABLES = {
    table.name: table
    for table in (
        *(table for job in STREAM_JOBS.values() for table in job.tables),
        daily_revenue.DAILY_REVENUE,
        product_history.PRODUCT_HISTORY,
        product_history.CATALOG_ENTRIES,
    )
}

# The optional arguments that some named queries take, with how to read them and what they mean.
QUERY_OPTIONS = {
    "target": (str, "where the query keeps what it stores"),
    "warehouse": (str, "a stored star to use instead of loading one"),
    "as_of": (date.fromisoformat, "the day from which a report looks back"),
    "since": (date.fromisoformat, "the day with which it compares"),
    "cutoff": (date.fromisoformat, "the last day that a model may learn from"),
    "home": (str, "the country in which the business is based"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or write its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in named_queries().items():
            print(f"{name:<31} {inspect.getdoc(function).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        result = args.handler(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(args.rows, truncate=60)
    except (JobError, AnalysisException, OSError) as error:
        raise SystemExit(f"tillstar {args.command}: {error}") from error


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a folder of input tables."""
    function = named_queries()[args.query]
    given = {name: getattr(args, name) for name in QUERY_OPTIONS if getattr(args, name)}
    if unknown := given.keys() - inspect.signature(function).parameters.keys():
        raise JobError(f"{args.query} has no use for {', '.join(sorted(unknown))}")
    return function(spark, args.data, **given)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add a source to a warehouse, skipping the rows that it already has."""
    if (args.chunks or args.replace) and args.kind != "lines":
        raise JobError("--chunks and --replace apply only to lines")
    if args.kind == "workbooks":
        uploads = workbooks.read_new_files(Store(spark, args.warehouse), args.input)
        full_load.load_workbooks(uploads, args.warehouse)
    elif args.kind == "transactions":
        incremental_load.append_transactions(
            spark.read.parquet(args.input), args.warehouse
        )
    elif args.kind == "marketplace":
        incremental_load.load_marketplace(
            spark.read.parquet(args.input), args.warehouse
        )
    elif args.chunks:
        load_in_chunks(
            Store(spark, args.warehouse), spark.read.parquet(args.input), args.chunks
        )
    else:
        full_load.load_with_audits(
            spark.read.parquet(args.input), args.warehouse, args.replace
        )
    return full_load.count_rows_by_table(open_warehouse(spark, args.warehouse))


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a warehouse anew from spreadsheet lines and the operational rows that overlap them."""
    inputs = map(spark.read.parquet, (args.lines, args.transactions))
    return full_load.count_rows_by_table(
        consolidation.consolidate(*inputs, args.warehouse)
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Revise the stored history of products by a batch of catalog entries."""
    product_history.upsert_catalog_entries(spark.read.parquet(args.input), args.target)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restate a warehouse's customer segments and first orders after further loads."""
    return incremental_load.refresh_customers(spark, args.warehouse)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the new rows of a database's operational table into a stored raw table."""
    transactions = operational.read_transactions(
        _load_database_config(spark, args.connection), args.table
    )
    operational.extract_new_rows(Store(spark, args.target), transactions)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow a landing folder with one of the streaming jobs."""
    stream = STREAM_JOBS[args.job].start(spark, args.landing, args.target, args.every)
    try:
        stream.awaitTermination()
    except StreamingQueryException as failure:
        # What a batch raised comes back from Spark only as the text of its traceback.
        if refusal := re.search(
            r"^tillstar\.errors\.\w+: (.*)", str(failure), re.MULTILINE
        ):
            raise JobError(refusal[1]) from failure
        raise


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the business analyses of a warehouse, and show the headline figures."""
    return findings.write_findings(spark, args.warehouse, args.target, args.as_of)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one analysis on a warehouse."""
    return stored_analyses.run_analysis(
        spark, args.warehouse, args.name, args.as_of, args.without_reversals
    )


def _flag(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flag the large cancelled orders among the raw lines that a warehouse was loaded from."""
    lines = to_lines(spark.read.parquet(args.input))
    adjusted_kpis.flag_reversals(open_warehouse(spark, args.warehouse), lines)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over a warehouse's tables and KPI views."""
    parameters = dict(parameter.split("=", 1) for parameter in args.param)
    return catalog.run_sql(read_star(spark, args.warehouse), args.statement, parameters)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register a warehouse's tables and KPI views in the session's catalog."""
    publish = adjusted_kpis.publish_adjusted if args.adjusted else catalog.publish
    publish(open_warehouse(spark, args.warehouse), args.database)
    return serving.view_totals(spark, args.database)


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a warehouse into a relational database."""
    database = _load_database_config(spark, args.connection)
    return serving.export_with_report(
        read_star(spark, args.warehouse), database, args.only_new
    )


def _deploy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give an exported warehouse its foreign keys and KPI views."""
    return serving.deploy_with_report(_load_database_config(spark, args.connection))


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the small files that many batches have left in a warehouse."""
    return maintenance.compact_star(spark, args.warehouse)


def _expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of any target that have long been out of use and may be removed."""
    store = _open_existing_store(spark, args.target)
    for folder in expired_folders(store, timedelta(days=args.days)):
        print(f"{store.root}/{folder}")


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Read a table from any target folder, or list its tables, progress, model and scores."""
    store = _open_existing_store(spark, args.target)
    if args.table in MUTABLE_TABLES and args.table in store.table_names():
        return store.read(MUTABLE_TABLES[args.table], extras=True)
    if args.table:
        return store.read_named(args.table)
    if args.output:
        raise JobError("Name the table that --output is to receive")
    overview = {"version": store.version, "tables": store.table_names(), **store.state}
    print(json.dumps(overview, indent=2))
    return None


def _open_existing_store(spark: SparkSession, path: str) -> Store:
    store = Store(spark, path)
    if not store.version:
        raise JobError(f"Nothing has been stored in {path}")
    return store


def _load_database_config(spark: SparkSession, settings_file: str) -> Database:
    """Connection settings come from a file, so that no password shows in the process list."""
    settings = configparser.ConfigParser(interpolation=None)
    settings.optionxform = str
    with open(settings_file, encoding="utf-8") as file:
        settings.read_file(file)
    options = dict(settings["jdbc"])
    url = options.pop("url")
    connections = options.pop("connections", Database.connections)
    return Database(spark, url, options, int(connections))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="Retail warehousing on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add(
        handler, *required: str, has_result: bool = True
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        purpose = handler.__doc__
        command = commands.add_parser(name, help=purpose, description=purpose)
        command.set_defaults(handler=handler)
        for option in required:
            command.add_argument(option, required=True)
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        if has_result:
            command.add_argument(
                "--output", help="write the whole result to this Parquet folder"
            )
            command.add_argument(
                "--rows", type=int, default=50, help="or show this many rows"
            )
        return command

    run = add(_run, "--data")
    run.add_argument("query", choices=named_queries(), metavar="QUERY")
    for name, (kind, meaning) in QUERY_OPTIONS.items():
        run.add_argument(f"--{name.replace('_', '-')}", type=kind, help=meaning)

    load = add(_load, "--warehouse")
    load.add_argument(
        "kind", choices=["lines", "workbooks", "transactions", "marketplace"]
    )
    load.add_argument("input", help="Parquet data in that layout, or .xlsx files")
    mode = load.add_mutually_exclusive_group()
    mode.add_argument(
        "--chunks", type=int, help="commit in this many steps; rerun to resume"
    )
    mode.add_argument(
        "--replace", action="store_true", help="replace the warehouse's content"
    )

    add(_consolidate, "--lines", "--transactions", "--warehouse")
    add(_history, "--target", has_result=False).add_argument("input")
    add(_refresh, "--warehouse")

    extract = add(_extract, "--connection", "--target", has_result=False)
    extract.add_argument("--table", default="transactions")

    stream = add(_stream, "--landing", "--target", has_result=False)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    add(_report, "--warehouse", "--target").add_argument(
        "--as-of", type=date.fromisoformat
    )

    analyse = add(_analyse, "--warehouse")
    analyse.add_argument("name", choices=stored_analyses.ANALYSES)
    analyse.add_argument("--as-of", type=date.fromisoformat)
    analyse.add_argument(
        "--without-reversals", action="store_true", help="see the flag command"
    )

    add(_flag, "--warehouse", has_result=False).add_argument("input")

    sql = add(_sql, "--warehouse")
    sql.add_argument("statement")
    sql.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")

    publish = add(_publish, "--warehouse", "--database")
    publish.add_argument(
        "--adjusted", action="store_true", help="also without flagged orders"
    )

    export = add(_export, "--warehouse", "--connection")
    export.add_argument(
        "--only-new", action="store_true", help="skip the keys already exported"
    )

    add(_deploy, "--connection")
    add(_compact, "--warehouse")
    expired = add(_expired, "--target", has_result=False)
    expired.add_argument("--days", type=float, default=DEFAULT_RETENTION.days)
    add(_show, "--target").add_argument("table", nargs="?")
    return parser
