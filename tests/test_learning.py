"""Tests that the models beat naive baselines on held-out data, avoid data leakage and handle edge cases."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr

from tests.support import (
    make_books,
    duck,
    event,
    make_source_df,
    merchant,
    make_ticket,
    collect_tuples,
    write_tables,
)
from tiepoint.analysis.symptoms import diagnose_exceptions
from tiepoint.learning import queries
from tiepoint.learning.finalization import score_pending
from tiepoint.learning.root_cause import suggest_causes
from tiepoint.learning.volume import forecast_volumes
from tiepoint.ledger.queries import settlement_daily_totals
from tiepoint.operators.frames import create_literal_df
from tiepoint.sources.raw import read_table

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)

LABELS_SQL = """
SELECT posting_date, legal_entity, upper(currency), arg_max(root_cause, resolution_id)
FROM exception_resolutions WHERE root_cause IS NOT NULL GROUP BY ALL"""

PENDING_IN_APRIL_SQL = """
SELECT event_id, first_seen_at,
    count(*) FILTER (upper(status) = 'FINAL' AND source_updated_at <= first_seen_at + INTERVAL 14 DAYS) > 0
FROM (SELECT *, min(source_updated_at) OVER (PARTITION BY event_id) AS first_seen_at FROM settlement_events)
WHERE first_seen_at >= '2025-04-01' GROUP BY event_id, first_seen_at
HAVING bool_and(upper(status) IS NOT DISTINCT FROM 'PENDING') FILTER (source_updated_at = first_seen_at)"""


def checked_scores(spark, folder) -> list[tuple]:
    labels = {
        row[:2]: row[2] for row in duck(folder).sql(PENDING_IN_APRIL_SQL).fetchall()
    }
    rows = queries.pending_finalization_model(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(labels)
    assert all(0 <= row.probability <= 1 for row in rows)
    return [
        (row.probability, labels[row[:2]])
        for row in rows
        if row.first_seen_at < datetime(2025, 4, 17)
    ]


def test_finalization_auc_on_held_out_events(spark, medium):
    scores = checked_scores(spark, medium)
    positives, negatives = (
        [score for score, label in scores if label is target]
        for target in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert u_statistic / (len(positives) * len(negatives)) >= 0.7


@pytest.mark.parametrize("check", [checked_scores])
def test_model_handles_edge_case_data(spark, hostile, check):
    assert check(spark, hostile)


def test_forecast_does_not_extrapolate_growth_from_single_event(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        settlement_events=[event("a", day="2025-03-31")],
        merchants=[merchant()],
    )
    assert (
        sum(
            row.expected_count
            for row in queries.daily_volume_forecast(spark, folder).collect()
        )
        < 30
    )


@pytest.mark.parametrize("peak_days", [1, 2])
def test_forecast_learns_month_end_peak_and_ignores_outliers(spark, peak_days):
    def get_baseline_count(day: date) -> int:
        return 2000 if (day + timedelta(days=peak_days)).month != day.month else 1000

    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(90)]
    counts = {day: get_baseline_count(day) for day in days} | {
        days[10]: 0,
        days[11]: 0,
        days[50]: 20_000,
    }
    totals = create_literal_df(
        spark,
        [(day, "North", "USD", count) for day, count in counts.items()],
        "posting_date date, legal_entity string, currency string, settlement_event_count bigint",
    )
    forecast = {
        row.posting_date: row.expected_count
        for row in forecast_volumes(totals, APRIL, 30).collect()
    }
    assert len(forecast) == 30 and forecast == pytest.approx(
        {day: get_baseline_count(day) for day in forecast}, rel=0.02
    )


def test_root_cause_model_trains_only_on_tickets_before_cutoff(spark):
    symptoms = diagnose_exceptions(
        make_books(
            spark, [event("old", day="2025-02-28"), event("new", day="2025-03-01")]
        )
    )
    tickets = [
        make_ticket(1, "2025-03-01", root_cause="FEED_GAP"),
        make_ticket(2, "2025-02-28"),
    ]
    for input_tickets, expected in [
        (tickets[:1], (None, None)),
        (tickets, ("TIMING", 1.0)),
    ]:
        predictions = suggest_causes(
            symptoms,
            make_source_df(spark, "exception_resolutions", input_tickets),
            MARCH,
        )
        assert collect_tuples(predictions, "predicted_cause", "confidence") == [
            expected
        ]


def test_scores_do_not_depend_on_later_versions(spark, small):
    events = read_table(spark, small, "settlement_events")
    first_seen_df = events.withColumn(
        "first", expr("min(source_updated_at) OVER (PARTITION BY event_id)")
    )
    censored_df = first_seen_df.filter(
        "source_updated_at < '2025-04-01' OR source_updated_at = first"
    ).drop("first")
    with_future, without_future = (
        dict(
            collect_tuples(
                score_pending(df, datetime(2025, 4, 1)), "event_id", "probability"
            )
        )
        for df in (events, censored_df)
    )
    assert without_future == pytest.approx(with_future, abs=1e-5)


def test_finalization_probability_defaults_to_half_without_history(spark):
    events = make_source_df(spark, "settlement_events", [event("a", status="pending")])
    assert collect_tuples(
        score_pending(events, datetime(2025, 4, 1)), "probability"
    ) == [(0.5,)]


def test_forecast_has_no_leakage_from_forecast_period(spark, small):
    totals = settlement_daily_totals(spark, small)
    with_future, without_future = (
        {
            row[:3]: row.expected_count
            for row in forecast_volumes(df, APRIL, 30).collect()
        }
        for df in (totals, totals.filter(col("posting_date") < APRIL))
    )
    assert without_future == pytest.approx(with_future)
