"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest

from tests.support import event, get_final_plan, line, merchant, work_done, write_tables
from tiepoint.catalog import all_queries
from tiepoint.controls.checks import evaluate_checks
from tiepoint.controls.declared import STAGING_CHECKS
from tiepoint.ledger.books import Books
from tiepoint.ledger.subledger import to_fact
from tiepoint.operators.versions import VersionPrecedence
from tiepoint.plans import incremental
from tiepoint.plans.close import build_fact, close, rebuild, store_fact, store_tieout
from tiepoint.plans.warehouse import Run, Warehouse
from tiepoint.schedule import CLOSE, EARLIER_BUILD
from tiepoint.sources.scratch import ScratchDirectory

BRANCHING_QUERIES = ["exception_symptoms", "staging_controls", "subledger_controls"]


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_versions_are_partially_deduplicated_before_shuffle(spark, small):
    post_shuffle, pre_shuffle = get_physical_plan(
        Books.read(spark, small).staged_events
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle)
    assert "sha2" in post_shuffle and "sha2" not in pre_shuffle
    assert "landed_at" not in pre_shuffle


def test_hashes_are_computed_after_the_last_shuffle(spark, small):
    fact_df = to_fact(
        Books.read(spark, small).signed_events.hint("rebalance", "accounting_date")
    )
    assert "sha2" not in get_physical_plan(fact_df).split("Exchange", 1)[1]


def test_tieout_shuffles_each_side_once_per_key(spark, small):
    keys = re.findall(
        r"Exchange hashpartitioning\((?:coalesce\()?([a-z_]+)",
        get_physical_plan(Books.read(spark, small).tieout),
    )
    dedup_keys = ["event_id", "je_id", "merchant_id"]
    merchant_join_keys = ["merchant_id", "_probe_merchant_id"]
    assert sorted(keys) == sorted(
        [*dedup_keys, *merchant_join_keys, "accounting_date", "posting_date"]
    )


@pytest.mark.parametrize("name", BRANCHING_QUERIES)
def test_branches_share_one_scan_of_each_source(spark, small, name):
    plan = get_final_plan(all_queries()[name](spark, small))
    assert plan.count("settlement_events.parquet") == 1
    assert plan.count("journal_entries.parquet") <= 1
    assert "Broadcast" not in plan


def test_daily_update_pushes_down_filters_and_prunes_partitions(
    spark, small, warehouse
):
    books = Books.read(spark, small)
    build_fact(books, warehouse)
    events_plan = get_physical_plan(
        incremental.get_events_since_watermark(books, warehouse.fact.greatest_stamp())
    )
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(source_updated_at", events_plan
    )
    tieout_plan = get_physical_plan(
        incremental.tie_out_since(books, warehouse.fact.read(), date(2025, 4, 15))
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*accounting_date#\d+ >= 2025-04-15", tieout_plan
    )
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(created_at", tieout_plan
    )


def test_daily_update_shuffle_does_not_grow_with_history(spark, tmp_path, place):
    def measure_update(history_size: int):
        days = [f"2025-01-{i % 10 + 1:02}" for i in range(history_size)]
        late_arrival = {"landed_at": "2025-04-30"}
        events = [
            *(event(f"old {i}", day=day) for i, day in enumerate(days)),
            *(event(f"new {i}", day="2025-04-28") for i in range(50)),
            event("moved", day="2025-02-01"),
            event("moved", day="2025-04-28"),
        ]
        lines = [
            *(line(f"old {i}", day=day) for i, day in enumerate(days)),
            *(line(f"new {i}", day="2025-04-28") for i in range(50)),
            line("very old stamp", created_at="2001-01-01", **late_arrival),
        ]
        source_dir = write_tables(
            tmp_path / str(history_size),
            settlement_events=events,
            journal_entries=lines,
            merchants=[merchant()],
        )
        books = Books.read(spark, source_dir)
        warehouse = Warehouse(place / f"{history_size}/warehouse")
        rebuild(
            Books(books.sources.landed_before(EARLIER_BUILD)),
            warehouse,
            Run.daily(EARLIER_BUILD),
        )
        with work_done(spark) as metrics:
            store_fact(books, warehouse)
            store_tieout(books, warehouse, Run.daily(CLOSE))
        assert warehouse.fact.read().count() == history_size + 51
        return metrics

    baseline = measure_update(1_000)
    scaled = measure_update(10_000)
    assert (
        0 < scaled["shuffled"] <= 1.05 * baseline["shuffled"]
        and scaled["wrote"] == baseline["wrote"]
    )


def test_row_checks_use_single_aggregate_without_generator(spark, small):
    not_null_checks = [
        check for check in STAGING_CHECKS["staged_events"] if check.name == "not_null"
    ]
    plan = get_physical_plan(
        evaluate_checks(
            Books.read(spark, small).by_name("staged_events"),
            {"staged_events": not_null_checks},
        )
    )
    assert (
        len(not_null_checks) == 16
        and "Generate" not in plan
        and plan.count("FileScan") == 1
    )
    assert "Expand" not in plan.partition("partial_count")[2]


def test_initial_close_deduplicates_each_source_once(
    spark, small, warehouse, monkeypatch
):
    dedup_keys = []
    original_latest = VersionPrecedence.latest
    monkeypatch.setattr(
        VersionPrecedence,
        "latest",
        lambda self, df: dedup_keys.append(self.key) or original_latest(self, df),
    )
    close(Books.read(spark, small), warehouse, Run.daily(CLOSE))
    assert sorted(dedup_keys) == ["event_id", "je_id", "merchant_id"]
    assert "Window" not in get_physical_plan(
        Books.read(spark, small).held(ScratchDirectory(spark)).tieout
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("exception_support_records", 0), ("monetary_unit_sample", 1)],
)
def test_records_are_filtered_before_any_shuffle(
    spark, small, configure, name, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    plan = get_physical_plan(all_queries()[name](spark, small))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "Exchange hashpartitioning" not in plan.split("BroadcastHashJoin", 1)[1]
