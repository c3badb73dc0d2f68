"""Investigation queries and balance reports, each computed from a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiepoint.analysis import balances, exceptions, journal, matching, notes, symptoms
from tiepoint.ledger.books import Books
from tiepoint.ledger.tieout import GRAIN
from tiepoint.schedule import CLOSE
from tiepoint.sources.raw import read_table
from tiepoint.sources.scratch import ScratchDirectory


def exception_support_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the supporting events and journal lines for each tie-out exception."""
    books = Books.read(spark, source_dir).held(ScratchDirectory(spark))
    return exceptions.get_supporting_records(books.tieout, books.records).select(
        "side",
        "record_id",
        "tieout_key",
        *GRAIN,
        "reconciliation_status",
        "amount",
        "source_record_fingerprint"
    )


def variance_by_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down each exception by the merchants whose settlements and postings differ."""
    books = Books.read(spark, source_dir)
    return exceptions.compute_merchant_variances(books.tieout, books.records)


def variance_item_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each exception's events to their journal lines; unmatched items explain the variance."""
    books = Books.read(spark, source_dir).held(ScratchDirectory(spark))
    return matching.match_items(
        exceptions.get_supporting_records(books.tieout, books.records)
    )


def exception_symptoms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate how much of each variance comes from duplicate postings, fees, accruals, or a wrong date or entity."""
    return symptoms.diagnose_exceptions(Books.read(spark, source_dir))


def assisted_investigation_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draft a note for each exception from its records and the resolutions of similar exceptions."""
    return notes.draft_notes(
        exception_symptoms(spark, source_dir),
        read_table(spark, source_dir, "exception_resolutions"),
    )


def open_exception_aging(
    spark: SparkSession, source_dir: str, *, as_of: date = CLOSE.date()
) -> DataFrame:
    """Summarize the size and age of the backlog of exceptions without a documented resolution."""
    resolutions = read_table(spark, source_dir, "exception_resolutions")
    return exceptions.summarize_open_exceptions(
        Books.read(spark, source_dir).tieout, resolutions, as_of
    )


def timing_difference_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair exceptions with offsetting variances on nearby dates, which can be cleared as timing differences."""
    return exceptions.find_timing_pairs(Books.read(spark, source_dir).tieout)


def duplicate_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payable journal lines that were posted again under a different ID."""
    return journal.find_duplicate_postings(
        Books.read(spark, source_dir).payable_entries
    )


def journal_correction_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace each reversal and repost to the root journal line of its correction chain."""
    return journal.trace_correction_chains(Books.read(spark, source_dir).staged_journal)


def payable_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll the merchant payable balance forward by month for the settlement and GL sides."""
    return balances.roll_forward(Books.read(spark, source_dir).tieout)


def merchant_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each merchant's daily statement with a running total of net settlements."""
    return balances.build_merchant_statements(
        Books.read(spark, source_dir).final_events
    )


def settlement_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each settlement's remaining balance, flagging those over-returned or never settled."""
    return balances.summarize_settlement_outcomes(
        Books.read(spark, source_dir).final_events
    )


def pending_exposure(
    spark: SparkSession, source_dir: str, *, as_of: date = CLOSE.date()
) -> DataFrame:
    """Summarize the total amount and age of pending events."""
    books = Books.read(spark, source_dir)
    return balances.summarize_pending_by_age(
        books.staged_events, books.staged_merchants, as_of
    )


def unmapped_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find merchants whose finalized events map to no legal entity and therefore cannot match the ledger."""
    books = Books.read(spark, source_dir)
    return balances.find_unmapped_merchants(books.final_events, books.staged_merchants)


def active_merchant_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate daily and monthly distinct merchant and settlement counts per legal entity."""
    return balances.estimate_distinct_activity(
        Books.read(spark, source_dir).signed_events
    )
