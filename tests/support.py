"""Helpers for building test inputs and comparing results. All companies, merchants and amounts are fictional."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from tiepoint.ledger.books import Books
from tiepoint.sources.raw import Sources
from tiepoint.sources.schemas import FEED_SCHEMAS, TABLE_SCHEMAS

DAY = "2025-04-20"

_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def event(event_id, net=100, day=DAY, **overrides) -> dict:
    return {
        "event_id": event_id,
        "settlement_id": f"stl_{event_id}",
        "merchant_id": "mer_1",
        "event_type": "SETTLED",
        "event_ts": f"{day} 10:00",
        "gross_amount": net,
        "fee_amount": 0,
        "net_amount": net,
        "currency": "USD",
        "status": "FINAL",
        "source_updated_at": f"{day} 10:05",
        "landed_at": f"{day} 10:10",
    } | overrides


def line(je_id, net=100, day=DAY, **overrides) -> dict:
    return {
        "je_id": je_id,
        "posting_date": day,
        "account": 2100,
        "entity": "North",
        "debit": max(-Decimal(net), 0),
        "credit": max(Decimal(net), 0),
        "currency": "USD",
        "memo": f"Payout to mer_1 as {je_id}",
        "created_at": f"{day} 23:00",
        "landed_at": f"{day} 23:05",
    } | overrides


def merchant(
    merchant_id="mer_1", legal_entity="North", updated_at="2025-01-01", **overrides
) -> dict:
    return {
        "merchant_id": merchant_id,
        "merchant_name": "Corner Shop",
        "legal_entity": legal_entity,
        "country": "US",
        "onboarded_at": "2024-01-01",
        "updated_at": updated_at,
        "landed_at": updated_at or "2025-01-01",
    } | overrides


def make_ticket(resolution_id, day=DAY, **overrides) -> dict:
    return {
        "resolution_id": resolution_id,
        "posting_date": day,
        "legal_entity": "North",
        "currency": "USD",
        "root_cause": "TIMING",
        "note": "Posted a day late.",
        "resolved_at": "2025-04-30",
    } | overrides


def make_approval(period_start, legal_entity="North", approved_at="2025-05-01") -> dict:
    return {
        "approval_id": 1,
        "legal_entity": legal_entity,
        "period_start": period_start,
        "approved_at": approved_at,
    }


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table with a source table's schema from dicts. Dates, timestamps and decimals may be strings."""

    def parse_value(field, value):
        parser = _PARSERS.get(type(field.dataType))
        return parser(str(value)) if parser and value is not None else value

    records = [
        {
            field.name: parse_value(field, row.get(field.name))
            for field in TABLE_SCHEMAS[table_name]
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_source_df(spark, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_sources(spark, events=(), lines=(), merchants=(merchant(),)) -> Sources:
    rows_by_feed = dict(
        zip(FEED_SCHEMAS, map(list, (events, lines, merchants)), strict=True)
    )
    return Sources(lambda feed: make_source_df(spark, feed, rows_by_feed[feed]))


def make_books(spark, *feeds, **named_feeds) -> Books:
    return Books(make_sources(spark, *feeds, **named_feeds))


def write_tables(folder: Path, **tables) -> str:
    """Write all source tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_stream_file(input_dir: Path, feed: str, rows) -> None:
    """Write a new Parquet file to a change stream's input directory."""
    feed_dir = input_dir / feed
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(feed, rows),
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted nulls first, with dates and timestamps converted to strings."""
    rows = (df.select(*columns) if columns else df).collect()
    tuples = [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in rows
    ]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def to_multiset(rows) -> Counter:
    """Return rows as a multiset for order-insensitive comparison, rounding floats to 9 significant digits."""
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


@cache
def duck(folder: str):
    """Return an in-memory DuckDB connection with a view for each source table in ``folder``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_with_plan_check(df: DataFrame) -> list:
    """Collect rows, asserting the plan has no Python UDFs or cross joins, and broadcast hints only on left semi joins."""
    execution = df._jdf.queryExecution()
    assert not re.findall(
        "Python|Pandas|Cartesian|NestedLoop", execution.executedPlan().toString()
    )
    hinted_joins = re.findall(
        "Join .*strategy=broadcast", execution.optimizedPlan().toString()
    )
    assert all("LeftSemi" in join for join in hinted_joins)
    return df.collect()


@contextmanager
def work_done(spark) -> Iterator[Counter]:
    """Capture Spark stage metrics for the block: ``read``, ``shuffled`` and ``wrote`` row counts, and ``shuffled_bytes``."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = Counter()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)

    first_stage_id = run_marker_stage() + 1
    yield metrics
    # Long sessions evict skipped stages from the status store first. They did no work, so they are safe to ignore.
    for stage_id in filter(
        tracker.getStageInfo, range(first_stage_id, run_marker_stage())
    ):
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            wrote=stage.outputRecords(),
        )
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())
