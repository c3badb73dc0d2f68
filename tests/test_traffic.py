"""Tests for the shuffle volume of write jobs. IDs and memos are synthetic random text so they do not compress."""

import random

import pytest

from tests.support import (
    make_approval,
    make_books,
    write_stream_file,
    event,
    line,
    merchant,
    collect_tuples,
    work_done,
    write_tables,
)
from tiepoint.audit.comparison import detect_fact_drift
from tiepoint.controls.checks import accepted_values, evaluate_checks, unique
from tiepoint.functions.hashing import pack_digest
from tiepoint.ledger import subledger
from tiepoint.operators import joins
from tiepoint.operators.sieve import BloomFilter
from tiepoint.plans.close import build_fact, close
from tiepoint.plans.incremental import merge_recent_events
from tiepoint.plans.queries import withheld_changes
from tiepoint.plans.warehouse import Run
from tiepoint.schedule import CLOSE
from tiepoint.sources.schemas import EVENTS
from tiepoint.sources.scratch import ScratchDirectory
from tiepoint.streaming.fact import LiveFact
from tiepoint.streaming.job import read_change_stream

ROWS = 3000
# Combined size of the three hex digests in a fact row.
HASH_BYTES = 3 * 64
LONG_TEXT_LENGTH = 1000


def random_hex_string(seed: int) -> str:
    return random.Random(seed).randbytes(LONG_TEXT_LENGTH // 2).hex()


def test_micro_batch_does_not_shuffle_hashes(spark, place, tmp_path):
    job = LiveFact(place / "job")
    merchants_df = make_books(spark).staged_merchants
    batches = [event("0", day="2025-04-19")], [event(str(i)) for i in range(ROWS)]
    for rows in batches:
        write_stream_file(tmp_path / "inbox", EVENTS, rows)
        with work_done(spark) as metrics:
            job.start(
                read_change_stream(spark, str(tmp_path / "inbox"), EVENTS), merchants_df
            ).awaitTermination()
    assert 0 < metrics["shuffled_bytes"] < ROWS * HASH_BYTES
    assert collect_tuples(job.fact.read()) == collect_tuples(
        make_books(spark, batches[1]).settlement_fact
    )


def test_only_multi_version_records_are_ranked_and_materialized(spark):
    events = [event(str(i), settlement_id=random_hex_string(i)) for i in range(ROWS)]
    events += [events[0], event("1", day="2025-04-21"), event(None, 1), event(None, 2)]
    books = make_books(spark, events, [line("a"), line("b", 1), line("b", 2)])
    with ScratchDirectory(spark) as scratch:
        with work_done(spark) as metrics:
            materialized_books = books.held(scratch)
        assert (
            metrics["wrote"] < 100
            and metrics["shuffled_bytes"] < ROWS * LONG_TEXT_LENGTH / 10
        )
        assert collect_tuples(materialized_books.staged_events) == collect_tuples(
            books.staged_events
        )
        assert collect_tuples(materialized_books.staged_journal) == collect_tuples(
            books.staged_journal
        )


def test_uniqueness_check_prefilters_long_keys_by_hash(spark):
    key_expr = f"sha2(string(nullif(id % {ROWS}, 0)), 256) AS key"
    df = spark.range(ROWS + 5).selectExpr(key_expr, "string(id % 3) AS code")
    checks = {"rows": [unique("key"), accepted_values("code", ["0"])]}
    with ScratchDirectory(spark) as scratch, work_done(spark) as metrics:
        failures = collect_tuples(
            evaluate_checks({"rows": df}, checks, scratch), "check_name", "failures"
        )
    assert failures == [("accepted_values", 2), ("unique", 4)]
    assert metrics["shuffled_bytes"] < ROWS * 32


def test_daily_merge_does_not_shuffle_hashes(spark, warehouse):
    build_fact(make_books(spark, [event("0", day="2025-04-19")]), warehouse)
    books = make_books(spark, [event(str(i)) for i in range(ROWS)])
    with work_done(spark) as metrics:
        merge_recent_events(books, warehouse.fact)
    assert metrics["shuffled_bytes"] < ROWS * HASH_BYTES
    assert collect_tuples(warehouse.fact.read()) == collect_tuples(
        books.settlement_fact
    )


def test_build_fact_shuffles_single_version_events_once(spark, warehouse):
    books = make_books(
        spark, [event(str(i), settlement_id=random_hex_string(i)) for i in range(ROWS)]
    )
    with work_done(spark) as metrics:
        build_fact(books, warehouse)
    assert metrics["shuffled_bytes"] < 1.5 * ROWS * LONG_TEXT_LENGTH
    assert collect_tuples(warehouse.fact.read()) == collect_tuples(
        books.settlement_fact
    )


@pytest.mark.parametrize("max_broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_build_fact_shuffles_events_once_with_or_without_merchant_broadcast(
    spark, warehouse, configure, monkeypatch, max_broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(subledger, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    events = [
        event(
            str(i),
            day=f"2025-04-0{i % 3 + 1}",
            merchant_id=f"mer_{i % 50}",
            settlement_id=random_hex_string(i),
        )
        for i in range(ROWS)
    ]
    events += [
        events[0],
        event("1"),
        event(None),
        event("undated", event_ts=None),
        event("stray", merchant_id=None),
    ]
    merchants = [merchant(f"mer_{i}", f"Entity {i % 7}") for i in range(40)]
    merchants += [
        merchants[0],
        merchant("mer_2", "South", "2025-02-01"),
        merchant("mer_40", None),
        merchant(None),
    ]
    books = make_books(spark, events, merchants=merchants)
    with work_done(spark) as metrics:
        build_fact(books, warehouse)
    assert metrics["shuffled_bytes"] < 1.5 * ROWS * LONG_TEXT_LENGTH
    assert collect_tuples(warehouse.fact.read()) == collect_tuples(
        books.settlement_fact
    )


def test_build_fact_joins_broadcast_entities_after_shuffle(spark, warehouse):
    events = [
        event(str(i), day=f"2025-04-0{i // 1000 + 1}", merchant_id=f"mer_{i % 200}")
        for i in range(ROWS)
    ]
    books = make_books(
        spark,
        events,
        merchants=[merchant(f"mer_{i}", random_hex_string(i)) for i in range(200)],
    )
    with work_done(spark) as metrics:
        build_fact(books, warehouse)
    assert metrics["shuffled_bytes"] < ROWS * LONG_TEXT_LENGTH / 4
    assert len(warehouse.fact.read().inputFiles()) == 3
    assert collect_tuples(warehouse.fact.read()) == collect_tuples(
        books.settlement_fact
    )


def test_duplicate_detection_shuffles_under_ten_bytes_per_key(spark):
    num_keys = 100_000
    keys_df = spark.range(num_keys + 1, numPartitions=2).selectExpr(
        f"string(id % {num_keys}) AS key"
    )
    with ScratchDirectory(spark) as scratch:
        with work_done(spark) as metrics:
            duplicate_filter = BloomFilter.of_repeats(keys_df, scratch)
        assert metrics["shuffled_bytes"] < 10 * num_keys
        assert duplicate_filter.suspects(keys_df).filter("key = '0'").count() == 2


def test_hash_collisions_do_not_merge_distinct_keys(spark, monkeypatch):
    monkeypatch.setattr("tiepoint.operators.sieve.HASH_BITS", 4)
    books = make_books(
        spark, [*(event(str(i)) for i in range(20)), event("1", day="2025-04-21")]
    )
    with ScratchDirectory(spark) as scratch:
        assert collect_tuples(
            books.held(scratch, [EVENTS]).staged_events
        ) == collect_tuples(books.staged_events)
        results_df = evaluate_checks(
            {"raw": books.sources.settlement_events},
            {"raw": [unique("event_id")]},
            scratch,
        )
        assert collect_tuples(results_df, "failures") == [(1,)]


def test_lookup_by_date_splits_hot_key_on_skewed_date(spark):
    day_expr = "if(id < 1000, DATE '2025-01-01', date_add(DATE '2025-01-01', int(nullif(id % 3, 0)))) AS day"
    df = spark.range(1200).selectExpr(
        "id", day_expr, "if(id < 900, 1, nullif(id % 8, 0)) AS key"
    )
    lookup_df = spark.range(6).selectExpr("nullif(id, 0) AS key", "string(id) AS value")
    joined_df = joins.lookup_by_date(df, lookup_df, "key", "day", "id", slice_rows=100)
    assert collect_tuples(joined_df) == collect_tuples(
        joins.lookup(df, lookup_df, ["key"])
    )
    partition_counts = (
        joined_df.selectExpr("spark_partition_id() AS task", "day")
        .groupBy("task", "day")
        .count()
        .collect()
    )
    assert (
        sorted(row.task for row in partition_counts) == list(range(13))
        and max(row["count"] for row in partition_counts) < 150
    )
    assert joins.lookup_by_date(df.limit(0), lookup_df, "key", "day", "id").isEmpty()


def test_drift_detection_uses_packed_fingerprints(spark):
    def make_fact_df(version_expr: str):
        columns = (
            "DATE '2025-01-01' AS accounting_date",
            "'North' AS legal_entity",
            "1 AS signed_net_amount",
        )
        fingerprint = f"sha2(string({version_expr}), 256) AS source_record_fingerprint"
        return spark.range(ROWS).selectExpr("id AS event_id", fingerprint, *columns)

    with work_done(spark) as metrics:
        drift = collect_tuples(
            detect_fact_drift(make_fact_df("id"), make_fact_df("if(id = 7, -1, id)")),
            "event_id",
            "drift",
        )
    assert drift == [(7, "OLD_VERSION")] and metrics["shuffled_bytes"] < 2 * ROWS * 64

    strings_df = spark.createDataFrame(
        ["ab" * 32, "AB" * 32, "61" * 32, "a" * 32, "zz" * 32, "", None], "string"
    )
    assert strings_df.select(pack_digest("value")).distinct().count() == 7


def test_full_refresh_shuffles_single_version_events_once(spark, warehouse):
    books = make_books(
        spark,
        [event(str(i), settlement_id=random_hex_string(i)) for i in range(ROWS)],
        [line("a")],
    )
    with work_done(spark) as metrics:
        close(books, warehouse, Run.daily(CLOSE), full_refresh=True)
    assert metrics["shuffled_bytes"] < 1.5 * ROWS * LONG_TEXT_LENGTH
    assert collect_tuples(
        warehouse.tieout.read(), "settlement_event_count", "gl_entry_count"
    ) == [(ROWS, 1)]


def test_withheld_changes_does_not_shuffle_journal(spark, tmp_path):
    day = "2025-01-10"
    lines = [line(str(i), 1, day, memo=random_hex_string(i)) for i in range(ROWS)]
    source_dir = write_tables(
        tmp_path,
        settlement_events=[event("a", ROWS, day)],
        journal_entries=[*lines, line("late", 5, day, landed_at="2025-04-30")],
        merchants=[merchant()],
        period_approvals=[make_approval("2025-01-01")],
    )
    with work_done(spark) as metrics:
        withheld = collect_tuples(
            withheld_changes(spark, source_dir), "posting_date", "legal_entity"
        )
    assert (
        withheld == [(day, "North")]
        and metrics["shuffled_bytes"] < ROWS * LONG_TEXT_LENGTH / 2
    )


def test_withheld_merchant_entity_change_shuffles_events_once_per_build(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(subledger, "MAX_BROADCAST_BYTES", 0)
    day = "2025-01-10"
    source_dir = write_tables(
        tmp_path,
        settlement_events=[
            event(str(i), 1, day, settlement_id=random_hex_string(i))
            for i in range(ROWS)
        ],
        journal_entries=[line("a", ROWS, day)],
        merchants=[merchant(), merchant(legal_entity="South", updated_at="2025-04-30")],
        period_approvals=[make_approval("2025-01-01")],
    )
    with work_done(spark) as metrics:
        withheld = collect_tuples(
            withheld_changes(spark, source_dir), "posting_date", "legal_entity"
        )
    assert (
        withheld == [(day, "North")]
        and metrics["shuffled_bytes"] < 3 * ROWS * LONG_TEXT_LENGTH
    )
