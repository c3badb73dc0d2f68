"""Reconcile merchant settlements with the general ledger."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import UTC, date, datetime
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tiepoint.analysis.exceptions import get_supporting_records
from tiepoint.analysis.matching import match_items
from tiepoint.analysis.notes import draft_notes
from tiepoint.analysis.symptoms import diagnose_exceptions
from tiepoint.audit.comparison import detect_fact_drift
from tiepoint.audit.dictionary import describe_tables
from tiepoint.audit.summary import replay_fingerprint
from tiepoint.catalog import all_queries
from tiepoint.controls import feeds
from tiepoint.controls.checks import ERROR, PASS, summarize_results
from tiepoint.ledger.books import Books
from tiepoint.ledger.tieout import get_first_page
from tiepoint.ledger.views import publish_views
from tiepoint.plans.certify import certify
from tiepoint.plans.close import check_close, close, read_stored_outputs
from tiepoint.plans.evidence import log_run, write_extract
from tiepoint.plans.gated import gated_close
from tiepoint.plans.loading import load_extracts, snapshot_merchants
from tiepoint.plans.refresh import apply_changes
from tiepoint.plans.retention import (
    archive_runs,
    dispose_expired,
    build_retention_register,
)
from tiepoint.plans.stored_books import StoredBooks
from tiepoint.plans.warehouse import Run, Warehouse
from tiepoint.policy import DEFAULT_POLICY, Policy
from tiepoint.session import build_session
from tiepoint.sources.extracts import audit_load, read_extract_files
from tiepoint.sources.files import Location
from tiepoint.sources.raw import Sources, read_table
from tiepoint.sources.schemas import EVENTS, FEED_SCHEMAS
from tiepoint.sources.scratch import ScratchDirectory
from tiepoint.sources.tables import Table
from tiepoint.streaming.alerts import VarianceAlerts
from tiepoint.streaming.fact import LiveFact
from tiepoint.streaming.job import materialize_merchant_entities, read_change_stream
from tiepoint.streaming.landing import RawHistory
from tiepoint.streaming.monitors import FeedGapMonitor, FeedHealthMonitor
from tiepoint.streaming.tieout import LiveTieout

EXIT_FAILURE = 1

SOURCE_FORMATS = {
    "parquet": Sources.read,
    "csv": Sources.read_csv,
    "multiline-csv": partial(Sources.read_csv, multiline=True),
    "loaded": lambda spark, path: Warehouse(Location(spark, path)).loaded_sources(),
}


class Invocation:
    """Parsed command-line arguments and the objects lazily built from them."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args

    @cached_property
    def policy(self) -> Policy:
        """The default policy with the ``--policy`` overrides applied."""
        return replace(DEFAULT_POLICY, **dict(self.args.policy))

    @cached_property
    def output(self) -> Location:
        """The ``--output`` directory."""
        return Location(self.spark, self.args.output)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The tables and logs under ``--output``."""
        return Warehouse(self.output)

    @cached_property
    def books(self) -> Books:
        """The relations derived from ``--sources``."""
        return Books(
            SOURCE_FORMATS[self.args.format](self.spark, self.args.sources), self.policy
        )

    @cached_property
    def run(self) -> Run:
        """Metadata for the current run, with the start time set on first access."""
        now = datetime.now(UTC).replace(tzinfo=None)
        return Run(
            self.args.invocation_id or str(uuid4()),
            self.args.run_date or now.date(),
            now,
            self.args.target,
        )

    def changes(self, feed: str = EVENTS) -> DataFrame:
        """Read the change stream for ``feed`` from ``--inbox``."""
        return read_change_stream(self.spark, self.args.inbox, feed)

    def present(self, df: DataFrame) -> None:
        """Write all rows to ``--save`` as Parquet, or print the first ``--limit`` rows."""
        if self.args.save:
            df.write.parquet(self.args.save)
        else:
            df.show(self.args.limit, truncate=False)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return args.command(Invocation(spark or build_session(dict(args.conf)), args)) or 0


def _close(call: Invocation) -> int:
    """Build or update the fact table and the tie-out, record the control results, and log the run."""
    if call.warehouse.run_log.has(call.run.invocation_id):
        print(f"{call.run.invocation_id} has already been logged; nothing was changed")
    close(
        call.books,
        call.warehouse,
        call.run,
        full_refresh=call.args.full_refresh,
        controls=call.args.controls,
    )
    return (
        _exit_status(call.warehouse.control_results.read(call.run.invocation_id))
        if call.args.strict
        else 0
    )


def _gated_close(call: Invocation) -> int:
    """Build or update with blocking controls; fail if any relation did not pass."""
    outcomes = gated_close(
        call.books, call.warehouse, call.run, full_refresh=call.args.full_refresh
    )
    for outcome in outcomes:
        print(f"{outcome.outcome:8}{outcome.model_name}")
    return 0 if all(outcome.passed for outcome in outcomes) else EXIT_FAILURE


def _refresh(call: Invocation) -> None:
    """Incrementally apply the rows that landed since a given time, regardless of business date."""
    sources = call.books.sources
    since = call.args.since
    apply_changes(
        sources.landed_before(since),
        sources.landed_since(since),
        call.warehouse,
        call.run,
        call.policy,
    )
    log_run(call.warehouse, call.run)


def _controls(call: Invocation) -> int:
    """Run and record all declared controls; fail on errors but not on warnings."""
    results_df = check_close(call.books, call.warehouse, call.run)
    summarize_results(results_df).orderBy("relation_name").show(truncate=False)
    call.present(results_df.filter(col("status") != PASS))
    return _exit_status(results_df)


def _exit_status(results_df: DataFrame) -> int:
    return 0 if results_df.filter(col("status") == ERROR).isEmpty() else EXIT_FAILURE


def _freshness(call: Invocation) -> None:
    """Show the current age of each source's latest record."""
    call.present(
        feeds.freshness(
            call.books.sources, [call.run.started_at], call.policy.freshness_days
        )
    )


def _load(call: Invocation) -> None:
    """Load CSV extracts into typed raw tables, and show a load audit covering every line."""
    with ScratchDirectory(call.spark) as scratch:
        lines = read_extract_files(call.spark, call.args.files, scratch)
        load_extracts(lines, call.warehouse)
        call.present(audit_load(lines))


def _snapshot(call: Invocation) -> None:
    """Merge the current merchants into the stored merchant history."""
    snapshot_merchants(call.books.staged_merchants, call.warehouse)


def _certify(call: Invocation) -> None:
    """Mark approved months with no open exceptions as FINAL."""
    table_names = ("exception_resolutions", "period_approvals")
    certify(
        call.warehouse,
        *(read_table(call.spark, call.args.sources, name) for name in table_names),
    )
    call.present(call.warehouse.periods.read())


def _evidence(call: Invocation) -> None:
    """Write the stored tie-out as an immutable evidence extract."""
    write_extract(call.warehouse, call.warehouse.tieout.read(), call.run)
    print(call.warehouse.evidence(call.run.invocation_id).path)


def _report(call: Invocation) -> None:
    """Show the first rows of the stored tie-out."""
    call.present(get_first_page(call.warehouse.tieout.read(), call.args.limit))


def _log(call: Invocation) -> None:
    """Show the run log, latest run first."""
    if call.warehouse.run_log.exists():
        call.present(
            call.warehouse.run_log.read().orderBy(
                desc("run_started_at_utc"), "invocation_id"
            )
        )
    else:
        print("no run has been logged")


def _catalog(call: Invocation) -> None:
    """Show the data dictionary for the stored fact table and tie-out, with checks and null statistics."""
    call.present(describe_tables(read_stored_outputs(call.warehouse)))


def _retain(call: Invocation) -> None:
    """Archive new evidence runs, delete expired runs, and show the retention register."""
    evidence_df = read_table(call.spark, call.args.sources, "evidence_archive")
    archive_runs(call.warehouse, evidence_df, call.policy.retention_years)
    dispose_expired(call.warehouse, call.run.run_date)
    call.present(build_retention_register(call.warehouse))


def _fingerprint(call: Invocation) -> None:
    """Show the stored tie-out's row count and fingerprint, to compare two runs."""
    call.present(replay_fingerprint(call.warehouse.tieout.read()))


def _drift(call: Invocation) -> None:
    """Show where the stored fact table differs from a full rebuild."""
    call.present(
        detect_fact_drift(call.warehouse.fact.read(), call.books.settlement_fact)
    )


def _notes(call: Invocation) -> None:
    """Draft an investigation note for each stored exception."""
    resolutions_df = read_table(call.spark, call.args.sources, "exception_resolutions")
    call.present(
        draft_notes(
            diagnose_exceptions(StoredBooks(call.books, call.warehouse)), resolutions_df
        )
    )


def _match(call: Invocation) -> None:
    """Match events to journal lines for each stored exception to isolate the items causing its variance."""
    stored_books = StoredBooks(call.books, call.warehouse)
    call.present(
        match_items(get_supporting_records(stored_books.tieout, stored_books.records))
    )


def _superseded(call: Invocation) -> None:
    """List directories that no current table references, so retention rules can expire them."""
    for table in call.warehouse.stored().values():
        if isinstance(table, Table):
            for path in table.superseded():
                print(path)


def _sql(call: Invocation) -> None:
    """Run Spark SQL over the sources, the staging and intermediate views, and the stored tables."""
    publish_views(call.books)
    stored_dfs = {name: table.read() for name, table in call.warehouse.stored().items()}
    for name, df in (call.books.sources.by_name() | stored_dfs).items():
        df.createOrReplaceTempView(name)
    call.present(call.spark.sql(call.args.statement))


def _query(call: Invocation) -> None:
    """Run a built-in query on a directory of Parquet source tables."""
    call.present(all_queries()[call.args.name](call.spark, call.args.folder))


def _stream_history(call: Invocation) -> None:
    """Append a change stream exactly once to a directory that other commands can read as a source."""
    feed = call.args.feed
    RawHistory(call.output, call.args.interval, feed).start(
        call.changes(feed)
    ).awaitTermination()


def _stream_fact(call: Invocation) -> None:
    """Stream updates to an operational copy of the event fact table."""
    job = LiveFact(call.output, call.args.interval)
    job.start(
        call.changes(), materialize_merchant_entities(call.books.staged_merchants)
    ).awaitTermination()


def _stream_tieout(call: Invocation) -> None:
    """Maintain an intraday tie-out from all three change streams."""
    job = (VarianceAlerts if call.args.alerts else LiveTieout)(
        call.output, call.args.interval, call.policy
    )
    job.start({feed: call.changes(feed) for feed in FEED_SCHEMAS}).awaitTermination()


def _stream_health(call: Invocation) -> None:
    """Maintain hourly volume and data quality metrics for the event feed."""
    FeedHealthMonitor(call.output, call.args.interval).start(
        call.changes(), call.policy.lookback_days
    ).awaitTermination()


def _stream_gaps(call: Invocation) -> None:
    """Monitor the event feed for gaps in activity."""
    job = FeedGapMonitor(call.output, call.args.interval)
    job.start(
        call.changes(), materialize_merchant_entities(call.books.staged_merchants)
    ).awaitTermination()


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _parse_policy_setting(text: str) -> tuple[str, object]:
    name, value = _parse_setting(text)
    defaults = asdict(DEFAULT_POLICY)
    try:
        return name, type(defaults[name])(value)
    except (KeyError, ValueError, ArithmeticError):
        raise ArgumentTypeError(
            f"expected a number for one of {', '.join(defaults)}"
        ) from None


def _build_parser() -> ArgumentParser:
    sources, output, policy, run, display, stream = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    sources.add_argument("--sources", required=True, help="folder of source tables")
    sources.add_argument(
        "--format",
        choices=SOURCE_FORMATS,
        default="parquet",
        help="NAME.parquet, NAME.csv, or the output folder of the load command",
    )
    output.add_argument("--output", required=True, help="folder of the stored tables")
    policy.add_argument(
        "--policy",
        type=_parse_policy_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    run.add_argument(
        "--run-date", type=date.fromisoformat, help="default: today in UTC"
    )
    run.add_argument("--invocation-id", help="default: a random id")
    run.add_argument(
        "--target", default="default", help="environment name for the run log"
    )
    display.add_argument("--limit", type=int, default=100, help="rows to print")
    display.add_argument(
        "--save", help="new folder to write the result to, instead of printing it"
    )
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder with a subfolder of Parquet files per feed",
    )
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; default: work off what has arrived and stop",
    )

    parser = ArgumentParser(prog="tiepoint", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parent_parsers: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parent_parsers,
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="SPARK_SETTING=VALUE",
        )
        subparser.set_defaults(command=handler)
        return subparser

    job_options = (sources, output, policy, run)
    close_parser = add_command("close", _close, *job_options)
    controls_group = close_parser.add_mutually_exclusive_group()
    controls_group.add_argument(
        "--no-controls",
        dest="controls",
        action="store_false",
        help="leave them to a later run",
    )
    controls_group.add_argument(
        "--strict",
        action="store_true",
        help="store everything, but fail on errors of controls",
    )
    for command_parser in (
        close_parser,
        add_command("gated-close", _gated_close, *job_options),
    ):
        command_parser.add_argument(
            "--full-refresh",
            action="store_true",
            help="rebuild all uncertified history",
        )
    add_command("refresh", _refresh, *job_options).add_argument(
        "--since", type=datetime.fromisoformat, required=True
    )
    add_command("controls", _controls, *job_options, display)
    add_command("freshness", _freshness, sources, policy, run, display)
    add_command("load", _load, output, display).add_argument(
        "--files", required=True, help="folder of FEED*.csv files"
    )
    add_command("snapshot", _snapshot, sources, output, policy)
    add_command("certify", _certify, sources, output, display)
    add_command("evidence", _evidence, output, run)
    add_command("report", _report, output, display)
    add_command("log", _log, output, display)
    add_command("catalog", _catalog, output, display)
    add_command("retain", _retain, *job_options, display)
    add_command("fingerprint", _fingerprint, output, display)
    add_command("drift", _drift, sources, output, policy, display)
    add_command("notes", _notes, sources, output, policy, display)
    add_command("match", _match, sources, output, policy, display)
    add_command("superseded", _superseded, output)
    add_command("sql", _sql, sources, output, policy, display).add_argument("statement")
    query_parser = add_command("query", _query, display)
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument("folder")
    add_command("stream-history", _stream_history, stream, output).add_argument(
        "--feed", choices=FEED_SCHEMAS, default=EVENTS
    )
    add_command("stream-fact", _stream_fact, stream, sources, output, policy)
    add_command("stream-tieout", _stream_tieout, stream, output, policy).add_argument(
        "--alerts", action="store_true"
    )
    add_command("stream-health", _stream_health, stream, output, policy)
    add_command("stream-gaps", _stream_gaps, stream, sources, output, policy)
    return parser
