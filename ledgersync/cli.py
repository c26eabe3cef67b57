"""Sync accounting data with a CRM, populate invoice lines and post invoices."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgersync.jobs import accounts, invoicing, runs, sync
from ledgersync.jobs.database_sync import Books, run_database_posting, run_database_sync
from ledgersync.jobs.targets import ALL_TARGETS, SyncTarget
from ledgersync.operators.links import DUPLICATE_POLICIES
from ledgersync.plans import all_queries
from ledgersync.presets import DEFAULT_LINE_CONFIG, LineRules
from ledgersync.session import build_session
from ledgersync.sources.catalog import read_article_catalog
from ledgersync.sources.database import Database
from ledgersync.sources.feeds import read_feed
from ledgersync.sources.schemas import SCHEMAS
from ledgersync.sources.store import Store
from ledgersync.sources.tables import Tables, read_table
from ledgersync.streaming import invoicing as invoice_streams
from ledgersync.streaming import monitoring, refresh

TARGETS = {target.name: target for target in ALL_TARGETS}


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name.strip(), value.strip()


OPTIONS = {
    "book": {"choices": list(TARGETS), "help": "what the CRM accounts are linked to"},
    "ledger": {"choices": ["customer", "vendor"], "help": "which flat ledger table"},
    "name": {"help": "the query to run; see the command 'queries'"},
    "table_name": {"help": "the table to print; see the command 'tables'"},
    "--source": {
        "required": True,
        "help": "folder of NAME.parquet tables, or table:DATABASE",
    },
    "--table": {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=PLACE",
        "help": "take one input table from elsewhere; may be repeated",
    },
    "--target": {"required": True, "help": "folder in which results are published"},
    "--marker": {
        "help": "the words in front of the ledger number in an account's notes"
    },
    "--ref-width": {
        "type": int,
        "help": "how many characters behind the marker hold the number",
    },
    "--on-duplicate": {
        "choices": DUPLICATE_POLICIES,
        "default": DUPLICATE_POLICIES[0],
        "help": "which account, by id, feeds a number that several claim",
    },
    "--reload": {
        "action": "store_true",
        "help": "discard earlier results and start from the source's tables alone",
    },
    "--catalog": {
        "required": True,
        "help": "the article file, or a folder of its parts",
    },
    "--separator": {
        "default": ";",
        "help": "what separates the fields of the catalogue",
    },
    "--crlf": {"action": "store_true", "help": "the catalogue has Windows line breaks"},
    "--requests": {
        "required": True,
        "help": "Parquet path of the line requests, or table:NAME",
    },
    "--action": {
        "default": DEFAULT_LINE_CONFIG.action,
        "help": "the action of new invoice lines",
    },
    "--income-account": {
        "default": DEFAULT_LINE_CONFIG.income_account,
        "help": "the account of new lines",
    },
    "--regex": {
        "action": "store_true",
        "help": "read search terms as basic regular expressions",
    },
    "--complete": {
        "action": "store_true",
        "help": "carry out auto-complete on flagged lines",
    },
    "--export": {
        "required": True,
        "help": "folder in which finished letters are published",
    },
    "--postings": {
        "required": True,
        "help": "Parquet path of the posting orders, or table:NAME",
    },
    "--feed": {
        "required": True,
        "help": "folder into which Parquet files keep arriving",
    },
    "--posting-feed": {"required": True, "help": "the same for posting orders"},
    "--files-per-batch": {
        "type": int,
        "help": "read at most this many files at a time",
    },
    "--every": {
        "help": "keep running at this interval, e.g. '5 minutes'; else drain and stop"
    },
    "--url": {"required": True, "help": "JDBC address of the database"},
    "--properties": {
        "type": Path,
        "help": "file of NAME=VALUE lines, such as user and password",
    },
    "--crm-schema": {"required": True, "help": "the schema that holds the accounts"},
    "--ledger-schema": {
        "required": True,
        "help": "the schema that holds the tables to update",
    },
    "--connections": {"type": int, "default": 8, "help": "connections per table"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
}
_LOCATION_OPTIONS = ("--source", "--table", "--target")
_LINK_OPTIONS = ("--marker", "--ref-width")
_CATALOG_OPTIONS = ("--catalog", "--separator", "--crlf")
_LINE_RULE_OPTIONS = ("--action", "--income-account", "--regex")
_FEED_OPTIONS = ("--feed", "--files-per-batch", "--every")
_DATABASE_OPTIONS = (
    "--url",
    "--properties",
    "--connections",
    "--ledger-schema",
    "--table",
)


class Call(argparse.Namespace):
    """Parsed CLI arguments, with lazy access to the tables and stores they refer to."""

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def tables(self) -> Tables:
        return Tables(self.spark, self.source, **dict(self.table))

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.target)

    @cached_property
    def articles(self) -> DataFrame:
        line_separator = "\r\n" if self.crlf else "\n"
        return read_article_catalog(
            self.spark, self.catalog, self.separator, line_separator
        )

    @cached_property
    def line_rules(self) -> LineRules:
        return LineRules(self.action, self.income_account, self.regex)

    @cached_property
    def database(self) -> Database:
        lines = self.properties.read_text().splitlines() if self.properties else []
        settings = (line for line in lines if "=" in line and not line.startswith("#"))
        return Database(
            self.spark, self.url, dict(map(_assignment, settings)), self.connections
        )

    def sync_target(self, name: str) -> SyncTarget:
        link = TARGETS[name].link
        marker = self.marker or link.marker
        width = self.ref_width or link.width
        return TARGETS[name].linked_by(replace(link, marker=marker, width=width))

    def stream(self, table: str, feed_dir: str | None = None) -> DataFrame:
        return read_feed(self.spark, feed_dir or self.feed, table, self.files_per_batch)


Command = Callable[[Call], StreamingQuery | None]
COMMANDS: dict[Command, Sequence[str]] = {}


def register_command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name that accepts the given ``OPTIONS``."""

    def decorator(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return decorator


@register_command("book", *_LOCATION_OPTIONS, *_LINK_OPTIONS)
def audit(call: Call) -> None:
    """Report mismatched, duplicate, missing and dangling links."""
    report_df = sync.run_audit(call.tables, call.store, call.sync_target(call.book))
    report_df.groupBy("check_no", "message_type").count().orderBy("check_no").show()


@register_command(
    "book", *_LOCATION_OPTIONS, *_LINK_OPTIONS, "--on-duplicate", "--reload"
)
def sync_one(call: Call) -> None:
    """Audit the links to one book and copy account names and addresses into it."""
    target = call.sync_target(call.book)
    sync.run_sync(call.tables, call.store, target, call.on_duplicate, call.reload)


@register_command(*_LOCATION_OPTIONS, "--on-duplicate", "--reload")
def sync_all(call: Call) -> None:
    """Audit and sync all three books from one CRM snapshot, or resume an interrupted run."""
    counts_df = sync.run_scheduled_sync(
        call.tables, call.store, on_duplicate=call.on_duplicate, reload=call.reload
    )
    counts_df.show()


@register_command("ledger", *_LOCATION_OPTIONS, *_LINK_OPTIONS)
def sync_edits(call: Call) -> None:
    """Incrementally sync a ledger with the CRM edits made since the last run."""
    updates_df = accounts.run_incremental_sync(
        call.tables, call.store, call.sync_target(call.ledger)
    )
    print(f"{updates_df.count()} rows updated")


@register_command(
    "book",
    *_DATABASE_OPTIONS,
    "--crm-schema",
    "--target",
    *_LINK_OPTIONS,
    "--on-duplicate",
)
def sync_database(call: Call) -> None:
    """Sync a SQL database in a single transaction and publish the audit to the target."""
    books = Books(call.database, call.crm_schema, call.ledger_schema, dict(call.table))
    n_rows = run_database_sync(
        books, call.sync_target(call.book), call.on_duplicate, call.store
    )
    print(f"{n_rows} rows written")


@register_command("book", *_LOCATION_OPTIONS, *_LINK_OPTIONS, "--on-duplicate")
def stage_changes(call: Call) -> None:
    """Stage only the rows that a sync would change, for the ledger to apply."""
    sync.run_staging(
        call.tables, call.store, call.sync_target(call.book), call.on_duplicate
    )


@register_command(*_LOCATION_OPTIONS)
def merge_snapshot(call: Call) -> None:
    """Merge the CRM change feed into the stored accounts."""
    accounts.run_snapshot_merge(call.tables, call.store)


@register_command(*_LOCATION_OPTIONS)
def address_history(call: Call) -> None:
    """Write the validity periods of each name and billing address."""
    accounts.run_address_history(call.tables, call.store)


@register_command(*_LOCATION_OPTIONS)
def merge_duplicates(call: Call) -> None:
    """Merge duplicate accounts into one record per company and sync both ledgers from the result."""
    accounts.run_account_merge(call.tables, call.store)


@register_command(*_CATALOG_OPTIONS, "--target")
def load_catalog(call: Call) -> None:
    """Load the article catalog file into a table."""
    invoicing.run_catalog_load(call.articles, call.store)


@register_command(*_CATALOG_OPTIONS, "--requests", "--target", *_LINE_RULE_OPTIONS)
def fill_lines(call: Call) -> None:
    """Build invoice lines from article search requests."""
    requests_df = read_table(call.spark, call.requests, SCHEMAS["line_requests"])
    invoicing.run_line_fill(call.articles, requests_df, call.store, call.line_rules)


@register_command(
    *_CATALOG_OPTIONS, *_LOCATION_OPTIONS, *_LINE_RULE_OPTIONS, "--complete"
)
def append_entries(call: Call) -> None:
    """Build invoice lines and append them to the entries of open invoices."""
    invoicing.run_entry_append(
        call.articles, call.tables, call.store, call.line_rules, call.complete
    )


@register_command(*_LOCATION_OPTIONS, "--reload")
def post_invoices(call: Call) -> None:
    """Set each invoice's posting fields from its latest posting order."""
    invoicing.run_posting(call.tables, call.store, call.reload)


@register_command(*_DATABASE_OPTIONS, "--postings")
def post_in_database(call: Call) -> None:
    """Set the posting fields of invoices in a SQL database, in a single transaction."""
    postings_df = read_table(call.spark, call.postings, SCHEMAS["invoice_postings"])
    table = dict(call.table).get("invoices", "invoices")
    n_rows = run_database_posting(call.database, call.ledger_schema, postings_df, table)
    print(f"{n_rows} rows written")


@register_command(*_LOCATION_OPTIONS)
def export_letters(call: Call) -> None:
    """Export the address block, lines and total of each sales invoice."""
    invoicing.run_letter_export(call.tables, call.store)


@register_command(*_LOCATION_OPTIONS, "--on-duplicate")
def sync_and_post(call: Call) -> None:
    """Ingest new ledger data, sync all three books and post the invoices."""
    runs.run_sync_and_post(call.tables, call.store, call.on_duplicate)


@register_command(*_LOCATION_OPTIONS, "--export", *_LINE_RULE_OPTIONS)
def billing_run(call: Call) -> None:
    """Refresh customers, add requested lines, post invoices and export letters for newly billed sales."""
    export_store = Store(call.spark, call.export)
    billed_df = runs.run_billing(call.tables, call.store, export_store, call.line_rules)
    billed_df.groupBy("letter").count().orderBy("letter").show()


@register_command(
    "book", *_FEED_OPTIONS, *_LOCATION_OPTIONS, *_LINK_OPTIONS, "--on-duplicate"
)
def stream_sync(call: Call) -> StreamingQuery:
    """Update one book and its audit from a stream of CRM edits."""
    changes_df = call.stream("crm_account_changes")
    target = call.sync_target(call.book)
    return refresh.refresh_on_change(
        changes_df, call.tables, call.store, target, call.on_duplicate, call.every
    )


@register_command(*_FEED_OPTIONS, *_LOCATION_OPTIONS)
def stream_findings(call: Call) -> StreamingQuery:
    """Update the link audit findings for both ledgers from a stream of CRM edits."""
    changes_df = call.stream("crm_account_changes")
    return refresh.watch_links(changes_df, call.tables, call.store, call.every)


@register_command(*_FEED_OPTIONS, "--target")
def stream_change_rate(call: Call) -> StreamingQuery:
    """Compute daily counts over a stream of CRM edits."""
    changes_df = call.stream("crm_account_changes")
    return monitoring.count_changes_per_day(changes_df, call.store, every=call.every)


@register_command(*_FEED_OPTIONS, "--target")
def stream_bursts(call: Call) -> StreamingQuery:
    """Sessionize a stream of CRM edits into bursts of rapid saves."""
    changes_df = call.stream("crm_account_changes")
    return monitoring.track_edit_bursts(changes_df, call.store, every=call.every)


@register_command(*_FEED_OPTIONS, *_CATALOG_OPTIONS, "--target", *_LINE_RULE_OPTIONS)
def stream_lines(call: Call) -> StreamingQuery:
    """Build invoice lines from a stream of requests."""
    requests_df = call.stream("line_requests")
    return invoice_streams.start_line_fill_stream(
        requests_df, call.articles, call.store, call.line_rules, call.every
    )


@register_command(*_FEED_OPTIONS, *_LOCATION_OPTIONS)
def stream_postings(call: Call) -> StreamingQuery:
    """Apply a stream of posting orders to the invoices."""
    postings_df = call.stream("invoice_postings")
    return invoice_streams.start_posting_stream(
        postings_df, call.tables, call.store, call.every
    )


@register_command(*_FEED_OPTIONS, "--target")
def stream_autocomplete(call: Call) -> StreamingQuery:
    """Update the autocomplete lookup table from a stream of invoice entries."""
    return invoice_streams.start_autocomplete_stream(
        call.stream("invoice_entries"), call.store, call.every
    )


@register_command(*_FEED_OPTIONS, "--posting-feed", *_LOCATION_OPTIONS)
def stream_alerts(call: Call) -> StreamingQuery:
    """Emit an alert for each streamed request whose invoice has just been billed."""
    streams = call.stream("line_requests"), call.stream(
        "invoice_postings", call.posting_feed
    )
    return invoice_streams.alert_on_late_requests(
        *streams, call.tables["invoices"], call.store, every=call.every
    )


@register_command()
def queries(_: Call) -> None:
    """List the predefined queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:32}{query_fn.__doc__}")


@register_command("name", "--source", "--target")
def query(call: Call) -> None:
    """Run a predefined query and publish the result as a table of the same name."""
    query_fn = all_queries().get(call.name)
    if not query_fn:
        raise LookupError(f"There is no query {call.name}")
    with call.store.publish() as txn:
        txn.replace(**{call.name: query_fn(call.spark, call.source)})


@register_command("--target")
def tables(call: Call) -> None:
    """List a target's current tables and their Parquet directories."""
    snapshot = call.store.current()
    for name in sorted(snapshot):
        locations = (
            ["(amended; compact first)"]
            if snapshot.is_amended(name)
            else snapshot.folders(name)
        )
        print(name, *locations, sep="\t")


@register_command("table_name", "--target", "--rows")
def show(call: Call) -> None:
    """Preview the rows of a published table."""
    call.store.current()[call.table_name].show(call.rows, truncate=100)


@register_command("--target")
def compact(call: Call) -> None:
    """Compact appended directories, then list the unused ones. Nothing is deleted."""
    call.store.compact()
    print(*call.store.unused_folders(), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgersync", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Audit findings do not count as a failure."""
    call = _build_parser().parse_args(argv, Call())
    try:
        if streaming_query := call.run(call):
            streaming_query.awaitTermination()
    except (ValueError, LookupError, OSError, PySparkException) as error:
        print(f"ledgersync: {error}", file=sys.stderr)
        return 1
    return 0
