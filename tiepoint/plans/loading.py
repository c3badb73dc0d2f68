"""Ingest source data into the warehouse: CSV extracts and snapshots of the merchant master data."""

from functools import partial

from pyspark.sql import DataFrame

from tiepoint.concurrency import run_concurrently
from tiepoint.ledger.history import merge_snapshot, to_open_history_rows
from tiepoint.plans.warehouse import Warehouse
from tiepoint.sources.extracts import get_loaded_records, parse_feed, get_rejected_lines
from tiepoint.sources.raw import Sources
from tiepoint.sources.schemas import FEED_SCHEMAS


def load_feed(lines: DataFrame, feed: str, warehouse: Warehouse) -> DataFrame:
    """Parse a feed, overwrite its typed raw table and its rejects table, and return the stored raw table."""
    parsed = parse_feed(lines, feed).persist()
    try:
        warehouse.rejects(feed).replace(get_rejected_lines(parsed).hint("rebalance"))
        warehouse.raw(feed).replace(get_loaded_records(parsed, feed))
    finally:
        parsed.unpersist()
    return warehouse.raw(feed).read()


def load_extracts(lines: DataFrame, warehouse: Warehouse) -> Sources:
    """Load all three feeds, and return their raw tables as the sources of a close."""
    run_concurrently(
        warehouse.spark,
        *(partial(load_feed, lines, feed, warehouse) for feed in FEED_SCHEMAS)
    )
    return warehouse.loaded_sources()


def snapshot_merchants(staged_merchants: DataFrame, warehouse: Warehouse) -> None:
    """Merge the current merchant snapshot into the history table, creating the table on the first call."""
    history_table = warehouse.merchant_history
    if history_table.exists():
        history_table.replace(merge_snapshot(history_table.read(), staged_merchants))
    else:
        history_table.replace(to_open_history_rows(staged_merchants))
