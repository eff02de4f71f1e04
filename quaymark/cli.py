"""Load, validate and query a port data warehouse, and run its container yard jobs."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quaymark.jobs import yard_service
from quaymark.jobs.append import append_deliveries
from quaymark.jobs.audit import run_all_audits
from quaymark.jobs.call_updates import (
    APPLIED_UPDATES,
    REFUSED_UPDATES,
    apply_call_updates,
)
from quaymark.jobs.export import export_csv
from quaymark.jobs.load import LoadOptions, extend_warehouse, full_refresh
from quaymark.jobs.monthly_totals import refresh_monthly_totals
from quaymark.jobs.publish import publish_marts, publish_report
from quaymark.jobs.scorecard import load_to_scorecard
from quaymark.jobs.yard_load import load_yard
from quaymark.model.holidays import NATIONAL_HOLIDAYS
from quaymark.model.period import Period
from quaymark.model.tables import (
    CALL_UPDATES,
    REQUESTS,
    RESERVATION_CHANGES,
    RESERVATIONS,
    YARD_TABLES,
    Table,
    to_ddl_schema,
)
from quaymark.model.vocabulary import ENDPOINTS
from quaymark.plans.marts.catalog import ALL_MARTS
from quaymark.queries import QUERIES
from quaymark.session import start_session
from quaymark.sources.deliveries import read_delivery_folders
from quaymark.sources.scratch import Scratch
from quaymark.sources.store import ConcurrentWriteError, TableStore
from quaymark.sources.warehouse import YEARS_SETTING, Warehouse
from quaymark.streaming import events, facts, yard
from quaymark.streaming.feed import Feed
from quaymark.views import register_views

STREAMS = {
    "event-landing": events.start_event_landing,
    "hourly-counts": events.start_hourly_counts,
    "final-hourly-counts": events.start_final_hourly_counts,
    "delay-alerts": facts.start_delay_alerts,
    "monthly-throughput": facts.start_monthly_throughput,
    "cargo-matching": facts.start_cargo_matching,
    "event-intake": yard.start_event_intake,
    "container-state": yard.start_container_state,
    "yard-occupancy": yard.start_yard_occupancy,
    "yard-service": yard.start_yard_service,
}

_YARD_TABLES = {table.name: table for table in YARD_TABLES}
_OPTION_TYPE_PARSERS = {
    str: str,
    int: int,
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    date: date.fromisoformat,
    datetime: lambda text: (
        datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    try:
        result_df = args.action(start_session(), args)
    except (
        ValueError,
        LookupError,
        FileNotFoundError,
        ConcurrentWriteError,
        AnalysisException,
    ) as error:
        parser.exit(1, f"{parser.prog}: {str(error).strip().splitlines()[0]}\n")
    if result_df is not None and args.output:
        result_df.write.options(header=True, escape='"').save(
            args.output, format=args.format
        )
    elif result_df is not None:
        result_df.show(args.rows, truncate=False)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query or job. Date options default to the current time or the last 30 days."""
    query, now = QUERIES[args.name], datetime.now(UTC)
    defaults = {
        "moment": now,
        "first_day": now.date() - timedelta(days=29),
        "last_day": now.date(),
    }
    date_options = {
        name: value
        for name, value in defaults.items()
        if name in inspect.signature(query).parameters
    }
    if args.years:
        spark.conf.set(YEARS_SETTING, "{}-{}".format(*args.years))
    return query(spark, args.data, **date_options | _parse_options(query, args.options))


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the tables, dimensions, staging views and marts."""
    register_views(Warehouse.open(spark, args.data), args.statement)
    return spark.sql(args.statement)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a directory of CSV files into the warehouse as a full refresh or an incremental load."""
    options = LoadOptions(
        args.strict,
        Period(*args.years) if args.years else None,
        args.holidays,
        args.thorough,
    )
    return (args.job or full_refresh)(spark, args.csv_dir, args.data, options)


def _append(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append deliveries from numbered subdirectories, committing each one atomically."""
    with Scratch(spark) as scratch:
        return append_deliveries(
            TableStore(spark, args.data),
            read_delivery_folders(spark, args.deliveries, scratch),
        )


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the dimensions and facts as CSV files."""
    return (
        export_csv(Warehouse.open(spark, args.data), args.target)
        .groupBy("table_name")
        .count()
    )


def _load_yard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the yard tables and their dimensions, and write them sorted for lookups by container or day."""
    return (
        load_yard(Warehouse.open(spark, args.data), args.target)
        .groupBy("table_name", "outcome")
        .count()
    )


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Materialise all nine marts in the warehouse for use by dashboards and report queries."""
    return publish_marts(
        Warehouse.open(spark, args.data), TableStore(spark, args.data), ALL_MARTS
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the results of the seven standard report queries to the warehouse."""
    return publish_report(
        Warehouse.open(spark, args.data), TableStore(spark, args.data)
    )


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all audits and write their findings to the warehouse."""
    return run_all_audits(
        Warehouse.open(spark, args.data),
        TableStore(spark, args.data),
        args.pooled_vessels,
    )


def _serve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply gate-in, move and event requests from files to the container master and event log."""
    store = TableStore(spark, args.data)
    requests_df = _read_feed(spark, args, REQUESTS)
    result = yard_service.apply_requests(
        store, requests_df, args.endpoint, guard_blocks=args.guard_blocks
    )
    return yard_service.count_request_outcomes(result)


def _reserve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate maintenance reservations from files and insert the valid ones."""
    outcomes_df = yard_service.ingest_reservations(
        TableStore(spark, args.data), _read_feed(spark, args, RESERVATIONS)
    )
    return outcomes_df.groupBy("outcome").count()


def _reschedule(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply cancellations and extensions from files to the maintenance reservations."""
    snapshot = yard_service.apply_reservation_changes(
        TableStore(spark, args.data), _read_feed(spark, args, RESERVATION_CHANGES)
    )
    outcomes_df = snapshot.read(yard_service.APPLIED_CHANGES).union(
        snapshot.read(yard_service.REFUSED_CHANGES)
    )
    return outcomes_df.groupBy("outcome").count()


def _correct(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply late-arriving corrections from files to the port calls."""
    snapshot = apply_call_updates(
        TableStore(spark, args.data), _read_feed(spark, args, CALL_UPDATES)
    )
    return (
        snapshot.read(APPLIED_UPDATES)
        .union(snapshot.read(REFUSED_UPDATES))
        .groupBy("reason")
        .count()
    )


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite one yard table, such as the blocks, from files. Rows are not validated; see the audit command."""
    store = TableStore(spark, args.data)
    table = _YARD_TABLES[args.table]
    return (
        yard_service.replace_yard_table(store, table, _read_feed(spark, args, table))
        .groupBy()
        .count()
    )


def _read_feed(spark: SparkSession, args: Namespace, table: Table) -> DataFrame:
    reader = spark.read.schema(to_ddl_schema(table.types)).option("mode", "FAILFAST")
    df = reader.load(args.feed, format=args.feed_format)
    if not df.filter(f"{table.id_column} IS NULL").isEmpty():
        raise ValueError(f"{args.feed} has rows without a {table.id_column}")
    return df.distinct()


def _totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge newly appended facts into the monthly totals."""
    return refresh_monthly_totals(TableStore(spark, args.data))


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job."""
    source = args.source or args.data
    feed = Feed(
        spark,
        source,
        args.target,
        args.data,
        args.interval,
        args.files_per_batch,
        args.feed_format,
    )
    STREAMS[args.job](feed).awaitTermination()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table that has accumulated many small files."""
    with TableStore(spark, args.data).transaction() as txn:
        txn.compact(args.table)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List directories referenced only by older versions, which can be deleted once those versions have no readers."""
    print(*TableStore(spark, args.data).unused_folders(), sep="\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quaymark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries and jobs.")

    def add_command(name: str, action: Callable) -> ArgumentParser:
        cmd = subparsers.add_parser(
            name,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        cmd.set_defaults(action=action)
        cmd.add_argument("--data", required=True, help="the warehouse folder")
        cmd.add_argument(
            "--output", help="write the result to this new folder instead of showing it"
        )
        cmd.add_argument(
            "--format",
            choices=("parquet", "csv", "json"),
            default="parquet",
            help="of the output",
        )
        cmd.add_argument("--rows", type=int, default=50, help="how many rows to show")
        return cmd

    run_cmd = add_command("run", _run)
    run_cmd.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    run_cmd.add_argument(
        "--set", dest="options", action="append", default=[], metavar="OPTION=VALUE"
    )
    add_command("sql", _sql).add_argument("statement")
    load_cmd = add_command("load", _load)
    load_cmd.add_argument("csv_dir")
    load_cmd.add_argument(
        "--strict",
        action="store_true",
        help="abort at any bad row instead of setting it aside",
    )
    mode_group = load_cmd.add_mutually_exclusive_group()
    for flag, job, help_text in (
        (
            "--scorecard",
            load_to_scorecard,
            "also write the staging tables and the scorecard",
        ),
        ("--keep", extend_warehouse, "keep the stored rows and add to them"),
    ):
        mode_group.add_argument(
            flag, dest="job", action="store_const", const=job, help=help_text
        )
    for cmd in (run_cmd, load_cmd):
        cmd.add_argument(
            "--years",
            type=int,
            nargs=2,
            metavar=("FIRST", "LAST"),
            help="the span of the calendar",
        )
    load_cmd.add_argument(
        "--thorough",
        action="store_true",
        help="also check text limits and unique codes",
    )
    load_cmd.add_argument(
        "--holidays",
        nargs="+",
        choices=NATIONAL_HOLIDAYS,
        default=(),
        help="add national holidays",
    )
    add_command("append", _append).add_argument("deliveries")
    add_command("export", _export).add_argument("target")
    add_command("load-yard", _load_yard).add_argument("target")
    add_command("publish", _publish)
    add_command("report", _report)
    pooled_help = "keys of vessel rows that each stand for many ships"
    add_command("audit", _audit).add_argument(
        "--pooled-vessels", type=int, nargs="+", default=(), help=pooled_help
    )
    add_command("totals", _totals)
    serve_cmd = add_command("serve", _serve)
    serve_cmd.add_argument(
        "--endpoint", choices=ENDPOINTS, help="serve only this kind of request"
    )
    serve_cmd.add_argument(
        "--guard-blocks",
        action="store_true",
        help="refuse moves into inactive or reserved blocks",
    )
    import_cmd = add_command("import", _import)
    import_cmd.add_argument("table", choices=_YARD_TABLES)
    ingest_actions = {
        "reserve": _reserve,
        "reschedule": _reschedule,
        "correct": _correct,
    }
    ingest_cmds = (
        serve_cmd,
        import_cmd,
        *(add_command(name, action) for name, action in ingest_actions.items()),
    )
    for ingest_cmd in ingest_cmds:
        ingest_cmd.add_argument("feed", help="a file or a folder of files")
    follow_cmd = add_command("follow", _follow)
    follow_cmd.add_argument("job", choices=STREAMS)
    follow_cmd.add_argument(
        "--target",
        required=True,
        help="where the job keeps its tables and its progress",
    )
    follow_cmd.add_argument(
        "--source", help="where the files arrive, if not in the warehouse folder"
    )
    follow_cmd.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )
    follow_cmd.add_argument("--files-per-batch", type=int)
    for feed_cmd in (*ingest_cmds, follow_cmd):
        feed_cmd.add_argument(
            "--feed-format", choices=("parquet", "json"), default="parquet"
        )
    add_command("compact", _compact).add_argument("table")
    add_command("unused", _unused)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_options(query: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments. Complex types, such as slicers, are read as JSON or text."""
    hints = get_type_hints(query)
    options = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        parsers = (
            parse
            for type_, parse in _OPTION_TYPE_PARSERS.items()
            if hints.get(name) in (type_, type_ | None)
        )
        try:
            options[name] = next(parsers, _json_or_text)(text)
        except (ValueError, KeyError) as error:
            raise ValueError(f"{name} can't be {text!r}") from error
    try:
        inspect.signature(query).bind(None, None, **options)
    except TypeError as error:
        raise ValueError(f"{query.__name__} {error}") from error
    return options


def _json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text
