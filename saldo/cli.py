"""Run warehouse jobs, one per invocation, from a shell or any scheduler.

The exit status is 0 on success, 1 if the job failed, 2 for invalid arguments, and 3 if the job
finished but rejected some input files or set some of their dates to null.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo import queries, schemas
from saldo.jobs import (
    client_cleanup,
    continuity_repair,
    intake,
    loads,
    loan_mart,
    month_end,
    reconciliation,
    report_exchange,
    reporting,
    restatements,
)
from saldo.jobs.daily_marts import DailyMartsRun
from saldo.jobs.file_log import read_file_log
from saldo.periods import Period
from saldo.session import build_session
from saldo.sources.report_files import Dialect
from saldo.sources.text_files import LEGACY_ENCODING
from saldo.sources.warehouse import Warehouse
from saldo.streaming.alerts import BreakAlerts
from saldo.streaming.live_table import LiveTable
from saldo.streaming.postings import HourlyLoads, LiveClosingBalances, LiveTurnover
from saldo.streaming.versions import LiveAccounts, LiveClients

EXIT_FILES_REJECTED = 3

Handler = Callable[[Warehouse, Namespace], int | None]
Argument = tuple[str, dict[str, Any]]

_COMMANDS: dict[str, tuple[Handler, tuple[Argument, ...]]] = {}
_FEEDS = {
    "detail": schemas.DETAIL_FEEDS,
    "raw": schemas.RAW_FEEDS,
    **{feed.file_name: (feed,) for feed in schemas.LOAD_FEEDS},
}
_STRATEGIES = {"merge": loads.merge, "reload": loads.reload, "append": loads.append}
_LIVE_TABLES = {
    "turnover": LiveTurnover,
    "hourly-loads": HourlyLoads,
    "accounts": LiveAccounts,
    "clients": LiveClients,
    "break-alerts": BreakAlerts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return its exit status."""
    parser = ArgumentParser(prog="saldo", description=__doc__)
    parser.add_argument(
        "-w", "--warehouse", required=True, help="the folder that holds the tables"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("saldo").setLevel(logging.INFO)
    return args.handler(Warehouse(build_session(), args.warehouse), args) or 0


def _arg(flag: str, description: str, **options: Any) -> Argument:
    return flag, {"help": description, **options}


def _command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


_PERIOD_ARG = _arg(
    "period", "the days, as FIRST..LAST or a single date", type=Period.parse
)
_REPORT_DATE_ARG = _arg(
    "report_date", "the day after the reported period", type=date.fromisoformat
)
# If neither a flag nor its --no- form is given, a mart reuses the rule from its last write.
_RULE_ARGS = (
    _arg(
        "--rate-in-force",
        "also use rates of earlier days",
        action=BooleanOptionalAction,
    ),
    _arg(
        "--unknown-is-passive",
        "count unknown types as passive",
        action=BooleanOptionalAction,
    ),
)
_DIALECT_ARGS = (
    _arg("--separator", "between fields", choices=(";", ","), default=";"),
    _arg("--bom", "start the file with a byte-order mark", action="store_true"),
)
_OUTPUT_ARGS = (
    _arg(
        "--output", "write all rows to this new Parquet folder instead of showing some"
    ),
    _arg("--rows", "how many rows to show", type=int, default=20),
)
_STREAM_ARGS = (
    _arg("folder", "where the source's files arrive, under <table>.parquet"),
    _arg("--every", "keep running at this interval, such as '1 minute'"),
)


@_command(
    "init",
    _arg("--source", "a folder of <table>.parquet with initial rows, read in place"),
)
def _init(warehouse: Warehouse, args: Namespace) -> None:
    """Create the tables that don't exist yet."""
    warehouse = Warehouse(warehouse.spark, warehouse.root, args.source)
    for table in schemas.TABLES:
        warehouse.create(table)


@_command(
    "receive",
    _arg("inbox", "a file, or a folder of files"),
    _arg("--fallback-encoding", "for files that aren't UTF-8", default=LEGACY_ENCODING),
    _arg("--quoted-line-breaks", "let a quoted field span lines", action="store_true"),
    _arg("--utf16", "recognise UTF-16 by its byte-order mark", action="store_true"),
)
def _receive(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest text files for subsequent loads."""
    dialect = {"quoted_line_breaks": args.quoted_line_breaks, "utf16": args.utf16}
    intake.receive_files(warehouse, args.inbox, args.fallback_encoding, **dialect)


@_command("quarantine")
def _quarantine(warehouse: Warehouse, args: Namespace) -> int:
    """List the received lines that a load would reject."""
    return (
        EXIT_FILES_REJECTED
        if intake.quarantine_bad_lines(warehouse, schemas.LOAD_FEEDS)
        else 0
    )


@_command("stage")
def _stage(warehouse: Warehouse, args: Namespace) -> int:
    """Write the parsed rows of accepted files to staging tables."""
    return (
        EXIT_FILES_REJECTED
        if intake.stage_deliveries(warehouse, schemas.LOAD_FEEDS)
        else 0
    )


@_command(
    "load",
    _arg("feeds", "a layer or a feed's file name", nargs="+", choices=_FEEDS),
    _arg(
        "--mode",
        "what happens to the stored rows",
        choices=_STRATEGIES,
        default="merge",
    ),
    _arg(
        "--any-day-first",
        "also read dates such as 9-1-2018 and 09/01/2018",
        action="store_true",
    ),
    _arg("--retries", "how often to try a failed feed again", type=int, default=0),
)
def _load(warehouse: Warehouse, args: Namespace) -> int:
    """Load the received files into their tables."""
    selected_feeds = dict.fromkeys(feed for name in args.feeds for feed in _FEEDS[name])
    feeds = [replace(feed, any_day_first=args.any_day_first) for feed in selected_feeds]
    results = loads.load_feeds(
        warehouse, feeds, _STRATEGIES[args.mode], args.retries
    ).values()
    return (
        EXIT_FILES_REJECTED
        if any(result.files_failed or result.dates_lost for result in results)
        else 0
    )


@_command(
    "marts",
    _PERIOD_ARG,
    _arg("--resume", "skip finished days", action="store_true"),
    *_RULE_ARGS,
)
def _build_marts(warehouse: Warehouse, args: Namespace) -> None:
    """Compute daily turnover and balances for a period."""
    run = _create_marts_run(warehouse, args)
    (run.resume if args.resume else run.build)(args.period)


@_command("turnover", _PERIOD_ARG, *_RULE_ARGS)
def _recompute_turnover(warehouse: Warehouse, args: Namespace) -> None:
    """Recompute only the turnover for a period."""
    _create_marts_run(warehouse, args).fill_turnover(args.period.days)


@_command(
    "seed", _arg("day", "the day of the source balances", type=date.fromisoformat)
)
def _seed(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite one day of the balance mart with the source system's balances."""
    DailyMartsRun(warehouse).seed_balances(args.day)


@_command("balances", _PERIOD_ARG, *_RULE_ARGS)
def _recompute_balances(warehouse: Warehouse, args: Namespace) -> None:
    """Recompute only the balances for a period."""
    _create_marts_run(warehouse, args).fill_balances(args.period)


@_command(
    "report",
    _arg("dates", "the days after the periods", nargs="+", type=date.fromisoformat),
)
def _build_report(warehouse: Warehouse, args: Namespace) -> None:
    """Build the trial balance from the daily marts."""
    reporting.build_reports(warehouse, args.dates)


@_command(
    "close",
    _REPORT_DATE_ARG,
    _arg("path", "the file to export the trial balance to"),
    _arg("--append-postings", "keep the stored postings", action="store_true"),
    _arg(
        "--carry-forward",
        "fail unless the month before is finished",
        action="store_true",
    ),
    _arg(
        "--from-start",
        "repeat the finished stages of a failed close",
        action="store_true",
    ),
)
def _close(warehouse: Warehouse, args: Namespace) -> None:
    """Run the month-end close: load, marts, trial balance and export. Resumes a failed run."""
    month_end.close_month(
        warehouse,
        args.report_date,
        args.path,
        append_postings=args.append_postings,
        carry_forward=args.carry_forward,
        from_start=args.from_start,
    )


@_command(
    "restate-postings",
    _PERIOD_ARG,
    _arg("closed_at", "when the period was closed", type=datetime.fromisoformat),
    *_OUTPUT_ARGS,
)
def _restate_postings(warehouse: Warehouse, args: Namespace) -> None:
    """Apply postings that arrived after the close, and list the balances that changed."""
    _write_or_show(
        restatements.apply_late_postings(warehouse, args.period, args.closed_at), args
    )


@_command("restate-rates", _REPORT_DATE_ARG, *_OUTPUT_ARGS)
def _restate_rates(warehouse: Warehouse, args: Namespace) -> None:
    """Load corrected exchange rates, and list the trial balance totals that changed."""
    _write_or_show(
        restatements.apply_rate_corrections(warehouse, args.report_date), args
    )


@_command(
    "reconcile", _arg("day", "a day of the balance mart", type=date.fromisoformat)
)
def _reconcile(warehouse: Warehouse, args: Namespace) -> None:
    """Reconcile a day's carried-forward balances with the source system's extract."""
    reconciliation.reconcile_balances(warehouse, args.day)


@_command(
    "export",
    _arg("path", "the file to write"),
    _arg("--table", "the report or a copy of it", default=schemas.TRIAL_BALANCE.name),
    _arg("--period", "only this period, as FIRST..LAST", type=Period.parse),
    *_DIALECT_ARGS,
)
def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Export the trial balance to a single sorted text file."""
    table = warehouse.table(args.table)
    report_exchange.export_report(
        warehouse, args.path, table, args.period, _build_dialect(args)
    )


@_command("import", _arg("path", "an exported, perhaps edited, file"), *_OUTPUT_ARGS)
def _import(warehouse: Warehouse, args: Namespace) -> None:
    """Import a trial balance file into the report's copy, and list the differences."""
    report_exchange.import_report_file(warehouse, args.path)
    _write_or_show(report_exchange.compare_with_copy(warehouse), args)


@_command(
    "adjust",
    _arg("folder", "where to keep the exported and the edited file"),
    _arg("edits", "such as 'balance_out_rub=balance_out_rub + 1000'", nargs="+"),
    _arg("--first", "how many rows to edit", type=int, default=3),
    *_DIALECT_ARGS,
    *_OUTPUT_ARGS,
)
def _adjust(warehouse: Warehouse, args: Namespace) -> None:
    """Export the trial balance, edit its first rows, re-import it and list the differences."""
    edits = {
        name: F.expr(value) for name, value in _parse_assignments(args.edits).items()
    }
    report_exchange.adjust_report_via_file(
        warehouse, args.folder, edits, args.first, _build_dialect(args)
    )
    _write_or_show(report_exchange.compare_with_copy(warehouse), args)


@_command("dedup-clients")
def _dedup_clients(warehouse: Warehouse, args: Namespace) -> None:
    """Remove duplicate client versions."""
    client_cleanup.deduplicate_clients(warehouse)


@_command("refresh-loans")
def _refresh_loans(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the loan holiday mart from the stored tables."""
    loan_mart.refresh_mart(warehouse)


@_command("preview-reload")
def _preview_reload(warehouse: Warehouse, args: Namespace) -> None:
    """Preview the changes a full reload would make to the deals."""
    loan_mart.preview_reload(warehouse)


@_command("restore-loans", _PERIOD_ARG)
def _restore_loans(warehouse: Warehouse, args: Namespace) -> None:
    """Reload deals and products in full, rebuild the loan holiday mart and measure its gaps."""
    loan_mart.restore_mart(warehouse, args.period)


@_command("repair-balances")
def _repair_balances(warehouse: Warehouse, args: Namespace) -> None:
    """Repair continuity breaks in daily client balances, then rebuild and validate their mart."""
    continuity_repair.repair_continuity(warehouse)


@_command("stream", _arg("name", "the live table", choices=_LIVE_TABLES), *_STREAM_ARGS)
def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Update a live table, once or continuously."""
    live_table = _LIVE_TABLES[args.name](warehouse)
    live_table.follow(args.folder, args.every).awaitTermination()


@_command("stream-closing", _PERIOD_ARG, *_STREAM_ARGS)
def _stream_closing(warehouse: Warehouse, args: Namespace) -> None:
    """Update a period's live closing balances, once or continuously."""
    LiveClosingBalances(warehouse, args.period).follow(
        args.folder, args.every
    ).awaitTermination()


@_command(
    "query",
    _arg("name", "the query; without one, all are listed", nargs="?"),
    _arg("options", "such as period=2018-01-01..2018-01-31", nargs="*"),
    *_OUTPUT_ARGS,
)
def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a predefined read-only query on the warehouse tables."""
    catalogue = queries.catalogue()
    if args.name is None:
        for name, query in catalogue.items():
            print(f"{name}: {query.__doc__}")
        return
    if args.name not in catalogue:
        raise SystemExit(f"there is no query {args.name}; 'query' alone lists them")
    query = catalogue[args.name]
    options = _parse_query_options(query, _parse_assignments(args.options))
    _write_or_show(query(warehouse.spark, warehouse.root, **options), args)


@_command("show", _arg("table", "the table's name"), *_OUTPUT_ARGS)
def _show(warehouse: Warehouse, args: Namespace) -> None:
    """Show a table, or export it as plain Parquet."""
    live_table = _get_started_live_tables(warehouse).get(args.table)
    _write_or_show(
        (
            live_table.read()
            if live_table
            else warehouse.read(warehouse.table(args.table))
        ),
        args,
    )


@_command(
    "sql", _arg("statement", "a query that names the warehouse's tables"), *_OUTPUT_ARGS
)
def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run Spark SQL on the current rows of the batch and live tables."""
    warehouse.register_views()
    for name, live_table in _get_started_live_tables(warehouse).items():
        if name in args.statement.lower():
            live_table.read().createOrReplaceTempView(name)
    _write_or_show(warehouse.spark.sql(args.statement), args)


@_command("compact", _arg("table", "the table's name"))
def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact a table into evenly sized files."""
    with warehouse.step(args.table, "compaction") as run:
        run.rows_processed = warehouse.compact(warehouse.table(args.table))


@_command("superseded", _arg("table", "the table's name"))
def _list_superseded(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders that a table no longer uses."""
    for folder in warehouse.superseded_folders(warehouse.table(args.table)):
        print(folder)


@_command(
    "audit",
    _arg("--files", "the log of single files", action="store_true"),
    *_OUTPUT_ARGS,
)
def _show_audit_log(warehouse: Warehouse, args: Namespace) -> None:
    """Show the audit log, latest first."""
    records = read_file_log(warehouse) if args.files else warehouse.audit.read()
    _write_or_show(records.orderBy(F.desc("start_time")), args)


def _create_marts_run(warehouse: Warehouse, args: Namespace) -> DailyMartsRun:
    return DailyMartsRun(
        warehouse,
        rate_in_force=args.rate_in_force,
        unknown_is_passive=args.unknown_is_passive,
    )


def _get_started_live_tables(warehouse: Warehouse) -> dict[str, LiveTable]:
    tables = [table_cls(warehouse) for table_cls in _LIVE_TABLES.values()]
    tables += LiveClosingBalances.started_in(warehouse)
    return {table.name: table for table in tables if table.last_batch >= 0}


def _build_dialect(args: Namespace) -> Dialect:
    return Dialect(args.separator, byte_order_mark=args.bom)


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    if malformed := [text for text in assignments if "=" not in text]:
        raise SystemExit(f"expected NAME=VALUE instead of {malformed[0]}")
    return {
        name.strip(): value
        for name, _, value in (text.partition("=") for text in assignments)
    }


def _parse_query_options(
    query: Callable[..., DataFrame], raw_options: dict[str, str]
) -> dict[str, Any]:
    """Parse each option as the type of the matching query parameter's default value."""
    parsers = {
        int: int,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        Period: Period.parse,
        tuple: lambda text: tuple(map(date.fromisoformat, text.split(","))),
    }
    _, _, *parameters = inspect.signature(query).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    if unknown := raw_options.keys() - defaults.keys():
        raise SystemExit(
            f"unknown option {min(unknown)}; the query has: {', '.join(defaults)}"
        )
    return {
        name: parsers[type(defaults[name])](text) for name, text in raw_options.items()
    }


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
