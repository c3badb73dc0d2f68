"""End-to-end tests for the command-line interface."""

import pytest

from tests.support import (
    make_approval,
    make_books,
    write_stream_file,
    event,
    line,
    merchant,
    collect_tuples,
    write_tables,
)
from tiepoint.cli import main
from tiepoint.plans.close import rebuild, store_tieout
from tiepoint.plans.warehouse import Run
from tiepoint.schedule import CLOSE
from tiepoint.sources.schemas import FEED_SCHEMAS
from tiepoint.streaming.alerts import VarianceAlerts
from tiepoint.streaming.fact import LiveFact
from tiepoint.streaming.landing import RawHistory
from tiepoint.streaming.monitors import FeedGapMonitor, FeedHealthMonitor

# One synthetic record per feed.
CSV_RECORDS = {
    "settlement_events": "e,s,m,SETTLED,2025-04-20 10:00:00,2,1,1.0045,USD,FINAL,2025-04-20 10:05:00",
    "journal_entries": 'j,2025-04-20,2100,North,0,1.01,USD,"Payout, daily",2025-04-20 23:00:00',
    "merchants": "m,Corner Shop,North,US,2024-01-01 00:00:00,2025-01-01 00:00:00",
}


@pytest.fixture
def run(spark):
    return lambda command, *extra_args: main([*command.split(), *extra_args], spark)


def test_csv_to_report_pipeline(run, tmp_path, warehouse, capsys):
    for feed, record in CSV_RECORDS.items():
        (tmp_path / f"{feed}.csv").write_text(
            f"{','.join(FEED_SCHEMAS[feed].names)}\n{record}\n"
        )
    output = warehouse.root.path

    assert run(f"gated-close --sources {tmp_path} --format csv --output {output}") == 0
    assert run(f"load --files {tmp_path} --output {output}") == 0
    assert (
        run(
            f"close --sources {output} --format loaded --output {output} --full-refresh --no-controls"
        )
        == 0
    )
    assert (
        warehouse.run_log.read().groupBy("output_fingerprint").count().first()["count"]
        == 2
    )

    capsys.readouterr()
    expected_outputs = {
        "report": "MATCHED",
        "fingerprint": "row_count",
        "superseded": "=2025-04-20",
        "log": "SUCCESS",
        "catalog": "settlement_net less gl_net",
    }
    for command, expected in expected_outputs.items():
        assert run(f"{command} --output {output}") == 0
        assert expected in capsys.readouterr().out


def test_controls_fail_on_errors_but_not_on_warnings(run, tmp_path):
    for exit_code, overrides in enumerate([{}, {"currency": None}]):
        folder = write_tables(
            tmp_path / str(exit_code),
            settlement_events=[event("a", 5000, **overrides)],
            merchants=[merchant()],
        )
        assert run(f"controls --sources {folder} --output {folder}/out") == exit_code
        assert (
            run(f"close --strict --sources {folder} --output {folder}/out") == exit_code
        )


def test_month_end_workflow(run, spark, tmp_path, warehouse):
    base_tables = {"settlement_events": [event("a")], "merchants": [merchant()]}
    before = write_tables(tmp_path / "before", **base_tables)
    after = write_tables(
        tmp_path / "after",
        **base_tables,
        journal_entries=[line("j", account=2200, landed_at="2025-04-25")],
        period_approvals=[make_approval("2025-04-01")],
    )
    output = f"--output {warehouse.root.path}"
    policy = "--policy payable_account=2200"

    assert run(f"close --sources {before} {output} {policy} --no-controls") == 0
    assert run(f"refresh --sources {after} {output} {policy} --since 2025-04-24") == 0
    for command in ("certify", "snapshot", "drift", "retain"):
        assert run(f"{command} --sources {after} {output}") == 0
    assert run(f"freshness --sources {after}") == 0
    assert run(f"evidence {output} --invocation-id april") == 0
    assert warehouse.evidence("april").exists()

    statement = """
        SELECT reconciliation_status, certification_status FROM tieout JOIN merchant_history USING (legal_entity)"""
    assert (
        run(f"sql --sources {after} {output} --save {tmp_path}/answer", statement) == 0
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/answer")) == [
        ("MATCHED", "FINAL")
    ]


def test_investigation_commands_use_stored_outputs(run, spark, tmp_path, warehouse):
    rebuild(make_books(spark, [event("stored", 70)]), warehouse, Run.daily(CLOSE))
    sources = write_tables(
        tmp_path / "sources", settlement_events=[event("landed_later")]
    )
    for command, column in [("notes", "lead_merchant_id"), ("match", "merchant_id")]:
        assert (
            run(
                f"{command} --sources {sources} --output {warehouse.root.path} --save {tmp_path}/{command}"
            )
            == 0
        )
        assert collect_tuples(spark.read.parquet(f"{tmp_path}/{command}"), column) == [
            ("mer_1",)
        ]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/match"), "record_id", "unexplained_amount"
    ) == [("stored", 70)]


def test_match_reconciles_to_stored_variance_with_late_arriving_lines(
    run, spark, tmp_path, warehouse
):
    events = [event("recent", 20), event("old", 35, "2025-01-05")]
    lines = [
        line("part", 5, "2025-01-05"),
        line("rest", 30, "2025-01-05", landed_at="2025-04-25"),
    ]
    rebuild(make_books(spark, events, lines[:1]), warehouse, Run.daily(CLOSE))
    store_tieout(make_books(spark, events, lines), warehouse, Run.daily(CLOSE))
    sources = write_tables(
        tmp_path / "sources",
        journal_entries=[*lines, line("recent", 20, landed_at="2025-05-02")],
    )

    assert (
        run(
            f"match --sources {sources} --output {warehouse.root.path} --save {tmp_path}/match"
        )
        == 0
    )
    unmatched_df = spark.read.parquet(f"{tmp_path}/match").filter(
        "unexplained_amount <> 0"
    )
    assert collect_tuples(
        unmatched_df, "posting_date", "unexplained_amount"
    ) == collect_tuples(warehouse.tieout.read(), "posting_date", "variance")
    assert collect_tuples(unmatched_df, "record_id") == [
        ("CHANGED_SINCE_CLOSE",),
        ("recent",),
    ]


def test_runs_named_query(run, small, capsys):
    assert run(f"query exception_rate_check {small}") == 0
    assert "exception_pct" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "stored", "count"),
    [
        ("stream-history", lambda root: RawHistory(root).read(), 2),
        ("stream-fact --sources {}", lambda root: LiveFact(root).fact.read(), 2),
        (
            "stream-tieout --alerts",
            lambda root: VarianceAlerts(root).open_alerts.read(),
            1,
        ),
        ("stream-health", lambda root: FeedHealthMonitor(root).hours.read(), 2),
        ("stream-gaps --sources {}", lambda root: FeedGapMonitor(root).gaps.read(), 1),
    ],
)
def test_streaming_commands_write_expected_row_counts(
    run, tmp_path, place, command, stored, count
):
    feeds = dict(
        zip(
            FEED_SCHEMAS,
            ([event("a"), event("b", day="2025-04-25")], [line("j")], [merchant()]),
            strict=True,
        )
    )
    for feed, rows in feeds.items():
        write_stream_file(tmp_path / "inbox", feed, rows)
    sources = write_tables(tmp_path / "sources", **feeds)
    assert (
        run(
            f"{command.format(sources)} --inbox {tmp_path}/inbox --output {tmp_path}/job"
        )
        == 0
    )
    assert stored(place / "job").count() == count


@pytest.mark.parametrize(
    "setting",
    ["tolerance=1", "lookback_days=soon", "material_variance=much", "lookback_days"],
)
def test_rejects_invalid_policy(run, setting):
    with pytest.raises(SystemExit):
        run(f"close --sources a --output b --policy {setting}")
