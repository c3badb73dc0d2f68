"""Tests for staging, sign conventions, hashing and the tie-out against hand-computed results."""

from decimal import Decimal
from hashlib import md5, sha256

import pyarrow.parquet as pq
import pytest

from tests.support import (
    DAY,
    make_arrow_table,
    make_books,
    event,
    make_source_df,
    line,
    merchant,
    make_sources,
    collect_tuples,
)
from tiepoint.audit.summary import replay_fingerprint, summarize_tieout
from tiepoint.functions.hashing import evidence_hash
from tiepoint.ledger import history
from tiepoint.ledger.books import Books
from tiepoint.ledger.staging import stage_events
from tiepoint.ledger.subledger import build_fact_by_business_key
from tiepoint.ledger.views import publish_views
from tiepoint.policy import Policy
from tiepoint.sources.raw import Sources


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("values", "text"),
    [
        ("' a b ', '', NULL", "A B||_evidence_hash_null_"),
        ("'straße', '\\ta', 'x|y'", "STRASSE|\tA|X|Y"),
        ("CAST(-0.004 AS DECIMAL(18,2)), 0.50, true", "0.00|0.50|TRUE"),
        (
            "DATE '2025-03-09', TIMESTAMP_NTZ '2025-03-09 02:30:00.120', TIMESTAMP_NTZ '2025-03-09'",
            "2025-03-09|2025-03-09 02:30:00.12|2025-03-09 00:00:00",
        ),
    ],
)
def test_evidence_hash_normalizes_inputs(spark, values, text):
    df = spark.sql(f"SELECT * FROM VALUES ({values}) AS t(a, b, c)")
    assert df.select(evidence_hash("a", "b", "c")).first()[0] == digest(text)


def test_deduplication_keeps_latest_version_and_breaks_ties(spark):
    versions = [
        event("later", 1),
        event("later", 2, source_updated_at=f"{DAY} 11:00", landed_at="2025-01-01"),
        event("stamped", 3),
        event("stamped", 4, source_updated_at=None),
        event("tie_null", 5, settlement_id=None),
        event("tie_null", 6),
        event("tie_amount", 8),
        event("tie_amount", "7.005"),
    ]
    assert collect_tuples(
        stage_events(make_source_df(spark, "settlement_events", versions)),
        "event_id",
        "net_amount",
    ) == [
        ("later", 2),
        ("stamped", 3),
        ("tie_amount", Decimal("7.01")),
        ("tie_null", 6),
    ]


def test_sign_conventions_and_scope_filters(spark):
    books = make_books(
        spark,
        [
            event("adjusted", -5, event_type="ADJUSTED"),
            event("chargeback", -5, event_type="chargeback", status="final"),
            event("reversed", 5, event_type="REVERSED"),
            event("padded_type", 5, event_type="SETTLED "),
            event("padded_status", status="FINAL "),
            event("retracted"),
            event("retracted", status="PENDING", source_updated_at=f"{DAY} 12:00"),
            event("stranger", 5, merchant_id="mer_9"),
        ],
        [
            line("moved"),
            line("moved", account=4000, created_at="2025-04-21"),
            line("blank", debit=None),
        ],
    )
    assert collect_tuples(
        books.signed_events, "event_id", "legal_entity", "signed_net_amount"
    ) == [
        ("adjusted", "North", -5),
        ("chargeback", "North", -5),
        ("padded_type", "North", None),
        ("reversed", "North", -5),
        ("stranger", None, 5),
    ]
    assert collect_tuples(books.payable_entries, "je_id", "gl_net_amount") == [
        ("blank", None)
    ]


def test_statuses_and_priorities(spark):
    cases = {
        "2025-04-01": (["800", "-100", "25"], ["725"], "0", "PASS", "MATCHED", "LOW"),
        "2025-04-02": (
            ["600"],
            ["500.01"],
            "99.99",
            "FAIL",
            "AMOUNT_VARIANCE",
            "MEDIUM",
        ),
        "2025-04-03": (
            ["900"],
            ["600", "400"],
            "-100",
            "FAIL",
            "AMOUNT_VARIANCE",
            "HIGH",
        ),
        "2025-04-04": (["-50"], ["-50"], "0", "PASS", "MATCHED", "LOW"),
        "2025-04-05": ([], ["1"], "-1", "FAIL", "GL_ONLY", "HIGH"),
        "2025-04-06": (["1"], [], "1", "FAIL", "SETTLEMENT_ONLY", "HIGH"),
        "2025-04-07": (["100", "-100"], [], "0", "PASS", "SETTLEMENT_ONLY", "HIGH"),
    }
    events = [
        event(day + net, net, day) for day, case in cases.items() for net in case[0]
    ]
    lines = [
        line(day + net, net, day) for day, case in cases.items() for net in case[1]
    ]
    columns = (
        "posting_date",
        "variance",
        "variance_status",
        "reconciliation_status",
        "investigation_priority",
    )
    assert collect_tuples(make_books(spark, events, lines).tieout, *columns) == [
        (day, Decimal(variance), *classification)
        for day, (_, _, variance, *classification) in cases.items()
    ]


def test_hashes_and_output_fingerprint(spark):
    tieout = make_books(
        spark, [event("a", 600), event("b", 200)], [line("j", 750)]
    ).tieout
    key = digest("2025-04-20|NORTH|USD")
    evidence = digest(
        "2025-04-20|NORTH|USD|800.00|750.00|50.00|FAIL|AMOUNT_VARIANCE|TRUE|TRUE|2|1|"
        "BOTH SETTLEMENT AND GL ACTIVITY EXIST, BUT THE NET AMOUNTS DIFFER."
    )
    lineage = digest("2025-04-20|NORTH|USD|2025-04-20 10:05:00|2025-04-20 23:00:00|2|1")
    fingerprint_input = f"{key}|{evidence}|2025-04-20 23:00:00|{lineage}"
    assert collect_tuples(
        tieout, "tieout_key", "evidence_hash", "tieout_fingerprint"
    ) == [(key, evidence, lineage)]
    assert collect_tuples(summarize_tieout(tieout)) == [
        (1, 0, 1, 1, 0, 0, digest(fingerprint_input))
    ]
    assert collect_tuples(replay_fingerprint(tieout)) == [
        (1, md5(fingerprint_input.encode()).hexdigest())
    ]


def test_empty_tieout_summary(spark):
    tieout = make_books(spark).tieout
    assert collect_tuples(summarize_tieout(tieout)) == [
        (0, None, None, None, None, None, digest(""))
    ]
    assert collect_tuples(replay_fingerprint(tieout)) == [(0, None)]


def test_null_entity_join_keys_do_not_match(spark):
    tieout = make_books(
        spark, [event("a", merchant_id=None)], [line("j", entity=None)]
    ).tieout
    key = digest("2025-04-20|_evidence_hash_null_|USD")
    assert collect_tuples(tieout, "tieout_key", "reconciliation_status") == [
        (key, "GL_ONLY"),
        (key, "SETTLEMENT_ONLY"),
    ]


def test_fingerprint_ignores_row_order_and_duplicates(spark, hostile):
    sources = Sources.read(spark, hostile)
    duplicated = Sources.of(
        *(df.union(df).repartition(5) for df in sources.by_name().values())
    )
    assert collect_tuples(summarize_tieout(Books(duplicated).tieout)) == collect_tuples(
        summarize_tieout(Books(sources).tieout)
    )


def test_policy_changes_account_and_priority(spark):
    sources = make_sources(
        spark, [event("a", 100)], [line("j", 100), line("k", 95, account=2200)]
    )
    tieout = Books(
        sources, Policy(payable_account=2200, high_priority_variance=Decimal(5))
    ).tieout
    assert collect_tuples(tieout, "variance", "investigation_priority") == [(5, "HIGH")]


def test_deduplicates_resent_events_by_business_key(spark):
    later_update = {"source_updated_at": "2025-04-21"}
    books = make_books(
        spark,
        [
            event("a1", settlement_id="a"),
            event("a2", 90, settlement_id="a", **later_update),
            event("b1", settlement_id="b"),
            event("b2", settlement_id="b", status="PENDING", **later_update),
        ],
    )
    fact = build_fact_by_business_key(books.staged_events, books.staged_merchants)
    assert collect_tuples(fact, "event_id", "signed_net_amount", "id_count") == [
        ("a2", 90, 2)
    ]


def test_point_in_time_entity_attribution(spark):
    books = make_books(
        spark,
        [
            event(ts, event_ts=ts)
            for ts in (
                "2023-12-31",
                "2025-01-31 23:59:59.999999",
                "2025-02-01",
                "2025-03-01",
            )
        ],
        merchants=[
            merchant(),
            merchant(updated_at="2025-01-15", merchant_name="Renamed"),
            merchant(legal_entity="South", updated_at="2025-02-01"),
            merchant(updated_at="2025-03-01"),
        ],
    )
    assert collect_tuples(
        history.number_ranges(books.ownership_ranges).drop("merchant_id")
    ) == [
        (1, "North", "2024-01-01 00:00:00", "2025-02-01 00:00:00", False),
        (2, "South", "2025-02-01 00:00:00", "2025-03-01 00:00:00", False),
        (3, "North", "2025-03-01 00:00:00", None, True),
    ]
    attribution_df = history.compare_attribution(
        books.final_events, books.ownership_ranges, books.staged_merchants
    )
    assert [
        row[1:]
        for row in collect_tuples(
            attribution_df, "event_id", "entity_at_event", "is_restated"
        )
    ] == [
        (None, False),
        ("North", False),
        ("South", True),
        ("North", False),
    ]


def test_merge_snapshot_is_idempotent(spark):
    old_snapshot = make_books(spark).staged_merchants
    new_snapshot = make_books(
        spark, merchants=[merchant(legal_entity="South", updated_at="2025-02-01")]
    ).staged_merchants
    merged_df = history.merge_snapshot(
        history.to_open_history_rows(old_snapshot), new_snapshot
    )
    assert collect_tuples(merged_df, "legal_entity", "valid_to") == [
        ("North", "2025-02-01 00:00:00"),
        ("South", None),
    ]
    assert collect_tuples(
        history.merge_snapshot(merged_df, new_snapshot)
    ) == collect_tuples(merged_df)
    assert collect_tuples(
        history.merge_snapshot(merged_df, old_snapshot)
    ) == collect_tuples(merged_df)


def test_query_requires_only_referenced_tables(spark, tmp_path):
    pq.write_table(
        make_arrow_table("settlement_events", [event("a")]),
        tmp_path / "settlement_events.parquet",
    )
    assert Books.read(spark, str(tmp_path)).final_events.count() == 1


def test_views_can_be_queried_in_sql(spark):
    publish_views(make_books(spark, [event("a", 7, event_type="REVERSED")]))
    assert collect_tuples(
        spark.sql("SELECT legal_entity, signed_net_amount FROM signed_events")
    ) == [("North", -7)]
