"""Tests that each control type passes on valid data and detects its target defect."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import lit

from tests.support import (
    make_books,
    duck,
    event,
    line,
    merchant,
    make_sources,
    collect_tuples,
)
from tiepoint.controls import checks, feeds, variances
from tiepoint.controls.declared import STAGING_CHECKS, declared_checks
from tiepoint.controls.queries import arrival_lag_quantiles
from tiepoint.controls.sql import SORTED_ARRIVAL_LAGS


def failed(relations) -> list[tuple]:
    results = checks.evaluate_checks(relations, declared_checks()).filter(
        "status <> 'pass'"
    )
    return collect_tuples(
        results, "relation_name", "check_name", "column_name", "failures", "status"
    )


def get_all_relations(books) -> dict:
    return books.sources.by_name() | books.by_name(
        *STAGING_CHECKS, "settlement_fact", "tieout"
    )


def test_declared_check_counts():
    assert [len(relation_checks) for relation_checks in declared_checks().values()] == [
        9,
        7,
        5,
        20,
        10,
        8,
        11,
        32,
    ]


def test_failure_counts_and_violations_by_check_type(spark):
    df = spark.sql(
        "VALUES ('it\\'s'), ('x'), ('x'), ('x'), (''), (NULL), (NULL) AS t(code)"
    )
    accepted_check = checks.accepted_values("code", ["it's"])
    unique_check = checks.unique("code")
    all_checks = [
        checks.not_null("code"),
        unique_check,
        accepted_check,
        checks.unique_combination(["code"]),
    ]
    assert collect_tuples(
        checks.evaluate_checks({"t": df}, {"t": all_checks}),
        "check_name",
        "checked_rows",
        "failures",
    ) == [
        ("accepted_values", 7, 2),
        ("not_null", 7, 2),
        ("unique", 7, 1),
        ("unique_combination", 7, 2),
    ]
    assert collect_tuples(checks.find_violations(df, all_checks[0])) == [
        (None,),
        (None,),
    ]
    assert collect_tuples(checks.find_violations(df, unique_check)) == [("x", 3)]
    assert collect_tuples(checks.find_violations(df, accepted_check)) == [
        ("", 1),
        ("x", 3),
    ]


def test_empty_relations_pass(spark):
    assert failed(get_all_relations(make_books(spark, merchants=[]))) == []


def test_variances_only_warn_and_staging_cleans_raw_defects(spark):
    books = make_books(
        spark, [event("a", 5000, status="final")], [line("j"), line("j")]
    )
    assert failed(get_all_relations(books)) == [
        ("journal_entries", "unique", "je_id", 1, "error"),
        ("settlement_events", "accepted_values", "status", 1, "error"),
        ("tieout", "exception_rate", "*", 1, "warn"),
        ("tieout", "material_variance", "*", 1, "warn"),
    ]


def test_thresholds_trigger_only_when_exceeded(spark):
    tieout = make_books(
        spark, [event("a"), event("b", 1000, "2025-04-21")], [line("j")]
    ).tieout
    assert failed({"tieout": tieout}) == []
    assert collect_tuples(variances.exception_rate(tieout)) == [(2, 1, 50, 50, "pass")]
    assert collect_tuples(variances.exception_rate(tieout, 49), "status") == [("warn",)]
    assert variances.filter_above_threshold(tieout).isEmpty()
    assert variances.filter_above_threshold(tieout, Decimal("999.99")).count() == 1


def test_detects_incorrect_reconciliation_status(spark):
    tieout = make_books(spark, [event("a", 101)], [line("j")]).tieout
    invalid_df = tieout.withColumn("reconciliation_status", lit("MATCHED"))
    assert failed({"tieout": invalid_df}) == [
        ("tieout", "valid_status", "*", 1, "error")
    ]


def test_freshness_boundary(spark):
    sources = make_sources(
        spark,
        [event("a", source_updated_at="2024-12-31 23:59:59.999999")],
        [],
        [merchant()],
    )
    assert collect_tuples(
        feeds.freshness(sources, [datetime(2025, 4, 1)]),
        "relation_name",
        "age_seconds",
        "status",
    ) == [
        ("journal_entries", None, "warn"),
        ("merchants", 90 * 86_400, "pass"),
        ("settlement_events", 90 * 86_400, "warn"),
    ]


def test_freshness_converts_timezone_aware_check_time_to_utc(spark):
    freshness_df = feeds.freshness(
        make_sources(spark), [datetime.fromisoformat("2025-01-01 02:00+02:00")]
    )
    assert collect_tuples(
        freshness_df.filter("relation_name = 'merchants'"), "age_seconds"
    ) == [(0,)]


def test_lag_percentiles_are_within_rank_error(spark, data_dir, hostile):
    for folder in (str(data_dir / "sf0.1"), hostile):
        exact_lags = {
            (kind, currency): lags
            for kind, currency, lags in duck(folder).sql(SORTED_ARRIVAL_LAGS).fetchall()
        }
        rows = arrival_lag_quantiles(spark, folder).collect()
        assert len(rows) == len(exact_lags)
        for row in rows:
            lags = exact_lags[row.lag_kind, row.currency]
            assert (row.row_count, row.max_seconds) == (len(lags), lags[-1])
            for pct in feeds.LAG_PERCENTILES:
                target, tolerance = pct / 100 * len(lags), 0.001 * len(lags) + 1
                assert row[f"p{pct}_seconds"] in {
                    lag
                    for rank, lag in enumerate(lags, 1)
                    if abs(rank - target) <= tolerance
                }
