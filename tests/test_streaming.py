"""Tests that streaming jobs match batch results despite late data, redeliveries, restarts and mid-batch failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_books,
    write_stream_file,
    event,
    line,
    merchant,
    collect_tuples,
    work_done,
)
from tiepoint.ledger.books import Books
from tiepoint.sources import tables
from tiepoint.sources.files import Location
from tiepoint.sources.schemas import EVENTS, FEED_SCHEMAS, JOURNAL, MERCHANTS
from tiepoint.streaming.alerts import VarianceAlerts
from tiepoint.streaming.fact import LiveFact
from tiepoint.streaming.job import read_change_stream
from tiepoint.streaming.landing import RawHistory
from tiepoint.streaming.monitors import FeedGapMonitor
from tiepoint.streaming.tieout import LiveTieout

LATER_UPDATE = {"source_updated_at": "2025-04-30"}


@pytest.fixture
def inbox(tmp_path):
    for feed in FEED_SCHEMAS:
        (tmp_path / "inbox" / feed).mkdir(parents=True)
    return tmp_path / "inbox"


def test_restart_without_new_rows_appends_nothing(spark, place, inbox):
    job = RawHistory(place / "job")
    write_stream_file(inbox, EVENTS, [event("a"), event("a")])
    for _ in range(2):
        job.start(read_change_stream(spark, str(inbox), EVENTS)).awaitTermination()
    assert (
        collect_tuples(job.read(), "event_id", "landed_date")
        == [("a", "2025-04-20")] * 2
    )
    assert Books.read(spark, (place / "job").path).final_events.count() == 1
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stale_version_does_not_undo_retraction(spark, place, inbox):
    job = LiveFact(place / "job")
    merchants_df = make_books(spark).staged_merchants
    batches = [
        ([event("a"), event("b", event_ts=None)], [("a", "2025-04-20"), ("b", None)]),
        (
            [
                event("a", status="PENDING", **LATER_UPDATE),
                event("b", day="2025-04-25"),
            ],
            [("b", "2025-04-25")],
        ),
        ([event("a"), event("b", event_ts=None)], [("b", "2025-04-25")]),
    ]
    for rows, expected in batches:
        write_stream_file(inbox, EVENTS, rows)
        job.start(
            read_change_stream(spark, str(inbox), EVENTS), merchants_df
        ).awaitTermination()
        assert (
            collect_tuples(job.fact.read(), "event_id", "accounting_date") == expected
        )


def test_redelivery_is_noop_and_new_event_is_appended(spark, place, inbox):
    job = LiveFact(place / "job")
    merchants_df = make_books(spark).staged_merchants
    files = []
    for rows in (
        [event("a"), event("b")],
        [event("a"), event("b", 1, source_updated_at="2025-01-01")],
        [event("c")],
    ):
        write_stream_file(inbox, EVENTS, rows)
        job.start(
            read_change_stream(spark, str(inbox), EVENTS), merchants_df
        ).awaitTermination()
        files.append(set(job.fact.read().inputFiles()))
    assert files[0] == files[1] < files[2]
    assert (job.fact.version(), job.fact.read().count()) == (2, 3)


def test_merchant_changes_do_not_scan_movements_table(spark, place, inbox):
    job = LiveTieout(place / "job")
    events = [event(str(i), day=f"2025-04-0{i % 5 + 1}") for i in range(2000)]

    def ingest_batch(feed: str, rows: list) -> None:
        write_stream_file(inbox, feed, rows)
        job.start(
            {feed: read_change_stream(spark, str(inbox), feed) for feed in FEED_SCHEMAS}
        ).awaitTermination()

    write_stream_file(inbox, MERCHANTS, [merchant()])
    ingest_batch(EVENTS, events)
    for change in (merchant("mer_2"), merchant("mer_1", "South", "2025-04-10")):
        with work_done(spark) as metrics:
            ingest_batch(MERCHANTS, [change])
        assert 0 < metrics["read"] < 100
    assert set(
        collect_tuples(job.tieout.read(), "legal_entity", "settlement_event_count")
    ) == {("South", 400)}


def test_micro_batch_is_aggregated_once_for_all_downstream_steps(spark, place, inbox):
    job, num_events = LiveTieout(place / "job"), 2000
    write_stream_file(inbox, EVENTS, [event(str(i)) for i in range(num_events)])
    write_stream_file(inbox, MERCHANTS, [merchant(f"mer_{i}") for i in range(40)])
    streams = {
        feed: read_change_stream(spark, str(inbox), feed)
        for feed in (EVENTS, MERCHANTS)
    }
    with work_done(spark) as metrics:
        job.start(streams).awaitTermination()
    # Each event is shuffled three times: to its state partition, to match its earlier movements, and by date.
    assert metrics["shuffled"] < 4 * num_events
    assert metrics["read"] < 9 * num_events
    assert collect_tuples(
        job.tieout.read(), "legal_entity", "settlement_event_count"
    ) == [("North", num_events)]


def test_totals_handle_null_keys_null_amounts_and_offsetting_corrections(
    spark, place, inbox
):
    # These records are synthetic and intentionally malformed.
    malformed = [
        event("blank", None, "2025-04-21"),
        event(None, 7, merchant_id=None, event_ts=None, currency=None),
    ]
    initial_events = [event("a", 10), event("a", 10), event("b", 20), *malformed]
    corrections = [event("a", 20, **LATER_UPDATE), event("b", 10, **LATER_UPDATE)]
    lines = [
        line("j", 30),
        line("j", 30),
        line("k", entity=None),
        line("blank", day="2025-04-22", debit=None),
    ]
    job = LiveTieout(place / "job")
    for batch in (
        {EVENTS: initial_events, JOURNAL: lines},
        {EVENTS: corrections, MERCHANTS: [merchant()]},
        {EVENTS: []},
    ):
        for feed, rows in batch.items():
            write_stream_file(inbox, feed, rows)
        job.start(
            {feed: read_change_stream(spark, str(inbox), feed) for feed in FEED_SCHEMAS}
        ).awaitTermination()
    tieout_df = job.tieout.read()
    assert collect_tuples(tieout_df) == collect_tuples(
        make_books(spark, initial_events + corrections, lines).tieout,
        *tieout_df.columns,
    )
    assert collect_tuples(job.merchant_totals.table.read()) == [
        (None, None, None, 7, 1),
        ("2025-04-20", "mer_1", "USD", 30, 2),
        ("2025-04-21", "mer_1", "USD", None, 1),
    ]


def test_old_movements_are_compacted_and_late_correction_is_applied(
    spark, place, inbox, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_DATE", 2)
    job = LiveTieout(place / "job")
    for year in (2025, 2026, 2027):
        write_stream_file(
            inbox, EVENTS, [event("a", year, source_updated_at=f"{year}-05-01")]
        )
        job.start(
            {EVENTS: read_change_stream(spark, str(inbox), EVENTS)}
        ).awaitTermination()
    assert collect_tuples(job.movements.table.read(), "amount", "records") == [
        (2027, 1)
    ]
    assert collect_tuples(job.merchant_totals.table.read(), "net", "records") == [
        (2027, 1)
    ]
    assert collect_tuples(
        job.tieout.read(), "settlement_net", "settlement_event_count"
    ) == [(2027, 1)]


def test_out_of_order_interleaved_feeds_match_batch_tieout(
    spark, place, inbox, hostile
):
    rng = random.Random(5)
    job = LiveTieout(place / "job")
    change_logs = {
        feed: pq.read_table(f"{hostile}/{feed}.parquet").to_pylist()
        for feed in FEED_SCHEMAS
    }
    pending = {
        feed: rng.sample(rows + rows[::5], len(rows + rows[::5]))
        for feed, rows in change_logs.items()
    }
    for fractions in (
        {EVENTS: 0.4},
        {MERCHANTS: 0.3, JOURNAL: 0.5},
        {EVENTS: 1, MERCHANTS: 0.5},
        dict.fromkeys(FEED_SCHEMAS, 1),
    ):
        for feed, fraction in fractions.items():
            batch_size = int(len(pending[feed]) * fraction)
            write_stream_file(inbox, feed, pending[feed][:batch_size])
            del pending[feed][:batch_size]
        job.start(
            {feed: read_change_stream(spark, str(inbox), feed) for feed in FEED_SCHEMAS}
        ).awaitTermination()
    tieout_df = job.tieout.read()
    assert collect_tuples(tieout_df) == collect_tuples(
        Books.read(spark, hostile).tieout, *tieout_df.columns
    )


def test_alerts_recover_from_failure_after_each_write_in_micro_batch(
    spark, place, inbox, monkeypatch
):
    def run_job() -> VarianceAlerts:
        job = VarianceAlerts(place / "job")
        job.start(
            {feed: read_change_stream(spark, str(inbox), feed) for feed in FEED_SCHEMAS}
        ).awaitTermination()
        return job

    events = [
        event("a", 60),
        event("b", 10, "2025-04-21"),
        event("a", 100, **LATER_UPDATE),
    ]
    lines = [line("j"), line("k", 30, "2025-04-21")]
    write_stream_file(inbox, EVENTS, events[:2])
    write_stream_file(inbox, JOURNAL, lines)
    run_job()
    write_stream_file(inbox, EVENTS, events[2:])
    write_stream_file(inbox, MERCHANTS, [merchant()])

    original_publish = Location.publish
    failure_points = ["movements", "live_tieout", "alert_transitions", "open_alerts"]

    def publish_then_fail(target, draft):
        original_publish(target, draft)
        if failure_points and f"/job/{failure_points[0]}/" in target.path:
            raise InterruptedError(failure_points.pop(0))

    monkeypatch.setattr(Location, "publish", publish_then_fail)
    for table_name in list(failure_points):
        with pytest.raises(
            StreamingQueryException, match=f"InterruptedError: {table_name}"
        ):
            run_job()
    job = run_job()

    assert collect_tuples(job.tieout.read(), "evidence_hash") == collect_tuples(
        make_books(spark, events, lines).tieout, "evidence_hash"
    )
    assert collect_tuples(job.open_alerts.read(), "posting_date", "variance") == [
        ("2025-04-21", -20)
    ]
    assert collect_tuples(
        job.transitions.read(), "batch_id", "posting_date", "legal_entity", "transition"
    ) == [
        *(
            (0, day, entity, "RAISED")
            for day in ("2025-04-20", "2025-04-21")
            for entity in (None, "North")
        ),
        (1, "2025-04-20", None, "CLEARED"),
        (1, "2025-04-20", "North", "CLEARED"),
        (1, "2025-04-21", None, "CLEARED"),
        (1, "2025-04-21", "North", "CHANGED"),
    ]


def test_late_event_splits_or_closes_feed_gap(spark, place, inbox):
    job = FeedGapMonitor(place / "job")
    merchants_df = make_books(spark).staged_merchants
    batches = [
        (["2025-03-08", "2025-03-11"], [3 * 86_400]),
        (["2025-03-09 00:00:00.5"], [86_400, 2 * 86_400 - 1]),
        (["2025-03-09", "2025-03-10"], []),
    ]
    for timestamps, expected in batches:
        write_stream_file(inbox, EVENTS, [event("a", event_ts=ts) for ts in timestamps])
        job.start(
            read_change_stream(spark, str(inbox), EVENTS), merchants_df
        ).awaitTermination()
        assert [
            seconds for (seconds,) in collect_tuples(job.gaps.read(), "gap_seconds")
        ] == expected
