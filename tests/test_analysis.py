"""Tests for item matching, exception symptoms, notes and estimates, which have no exact SQL equivalent."""

import random
from collections import defaultdict

import pytest

from tests.support import (
    DAY,
    make_books,
    collect_with_plan_check,
    duck,
    event,
    make_source_df,
    line,
    merchant,
    make_ticket,
    collect_tuples,
)
from tiepoint.analysis import queries, sql
from tiepoint.analysis.exceptions import get_supporting_records, find_timing_pairs
from tiepoint.analysis.matching import match_items
from tiepoint.analysis.notes import draft_notes
from tiepoint.analysis.symptoms import SYMPTOM_AMOUNTS, diagnose_exceptions


def make_payout_line(je_id, net, merchant_no=1, day=DAY, **overrides) -> dict:
    nightly_defaults = {
        "memo": f"Payout to mer_{merchant_no}",
        "created_at": "2025-04-21 02:00",
    }
    return line(je_id, net, day, **nightly_defaults | overrides)


def test_each_matching_rule(spark):
    def make_sale(event_id, net, merchant_no, **overrides):
        return event(event_id, net, merchant_id=f"mer_{merchant_no}", **overrides)

    events = [
        make_sale("run_1", 10, 1),
        make_sale("run_2", 20, 1),
        make_sale("corrected", 45, 2, source_updated_at="2025-04-25"),
        make_sale("batch_1", 1, 3),
        make_sale("batch_2", 2, 3),
        make_sale("single", 7, 4),
        make_sale("unposted", 8, 4),
        make_sale("upload_1", 100, 5),
        make_sale("upload_2", 200, 5),
    ]
    lines = [
        make_payout_line("run", 30),
        make_payout_line("first", 40, 2),
        make_payout_line("top_up", 5, 2, created_at="2025-04-26 02:00"),
        make_payout_line("batch", 3, 3),
        make_payout_line("again", 3, 3, created_at="2025-04-21 04:00"),
        make_payout_line("single_line", 7, 4),
        make_payout_line("upload", 300, memo="Spreadsheet upload"),
        make_payout_line("other_merchant", 8, 6),
        make_payout_line("blank", 0, debit=None),
    ]
    books = make_books(
        spark,
        events,
        lines,
        [merchant(f"mer_{merchant_no}") for merchant_no in range(1, 6)],
    )
    groups = defaultdict(set)
    for row in match_items(
        get_supporting_records(books.tieout, books.records)
    ).collect():
        groups[row.match_rule, row.match_id].add(row.record_id)
    assert sorted((rule, ids) for (rule, _), ids in groups.items()) == [
        ("BATCH_AMOUNT", {"batch_1", "batch_2", "batch"}),
        ("MERCHANT_TOTAL", {"corrected", "first", "top_up"}),
        ("POSTING_RUN", {"run_1", "run_2", "run"}),
        ("SINGLE_AMOUNT", {"single", "single_line"}),
        ("UNMATCHED", {"again", "unposted", "other_merchant", "blank"}),
        ("UNNAMED_LINE", {"upload_1", "upload_2", "upload"}),
    ]


def test_gl_line_matches_consecutive_subset_of_daily_events(spark):
    cases = [
        ([10, 20, 45, 80], [30], [0, 0, None, None]),
        ([45, 10, -5, 25, 80], [30], [None, 0, 0, 0, None]),
        ([7001, *[3] * 400, 9001], [1200], [None, *[0] * 400, None]),
        ([10, 20, 45, 80], [30, 65], [0, 0, None, None]),
        (
            [*(net for n in range(12) for net in (1000 * 2**n, 1)), 7],
            [1000 * 2**n + 1 for n in range(12)],
            None,
        ),
    ]
    events, lines, expected = [], [], {}
    for merchant_no, (event_amounts, line_amounts, line_indices) in enumerate(cases):
        events += [
            event(f"{merchant_no}-{i:03}", net, merchant_id=f"mer_{merchant_no}")
            for i, net in enumerate(event_amounts)
        ]
        lines += [
            make_payout_line(f"{merchant_no}-{i:03}", net, merchant_no)
            for i, net in enumerate(line_amounts)
        ]
        for i, line_index in enumerate(
            line_indices or [*(i // 2 for i in range(24)), None]
        ):
            expected[f"{merchant_no}-{i:03}"] = (
                None if line_index is None else f"GL:{merchant_no}-{line_index:03}"
            )
    books = make_books(
        spark,
        events,
        lines,
        [merchant(f"mer_{merchant_no}") for merchant_no in range(len(cases))],
    )
    matched_df = match_items(get_supporting_records(books.tieout, books.records))
    assert (
        dict(
            collect_tuples(
                matched_df.filter("side = 'SETTLEMENT'"), "record_id", "match_id"
            )
        )
        == expected
    )
    assert set(collect_tuples(matched_df, "match_rule")) == {
        ("CONSECUTIVE_EVENTS",),
        ("UNMATCHED",),
    }


def test_all_gl_lines_match_at_any_offset_in_long_event_sequence(spark):
    rng = random.Random(5)
    event_amounts = [rng.randrange(10**9, 10**12) for _ in range(3300)]
    spans = [
        *(range(start, start + 3) for start in range(10, 1000, 30)),
        range(1020, 1030),
        range(1500, 3200),
    ]
    events = [event(f"{i:04}", net) for i, net in enumerate(event_amounts)]
    lines = [
        make_payout_line(f"{span[0]:04}", sum(event_amounts[i] for i in span))
        for span in spans
    ]
    books = make_books(spark, events, lines)
    matched_df = match_items(get_supporting_records(books.tieout, books.records))
    actual = collect_tuples(
        matched_df.filter("side = 'SETTLEMENT' AND match_id IS NOT NULL"),
        "record_id",
        "match_id",
    )
    assert actual == [(f"{i:04}", f"GL:{span[0]:04}") for span in spans for i in span]


def test_each_root_cause_produces_expected_symptom(spark):
    days = [f"2025-04-0{n}" for n in range(1, 9)]
    events = [
        event(str(n), 100 + n, days[n], gross_amount=103 + n, fee_amount=3)
        for n in (0, 1, 4, 6, 7)
    ]
    lines = [
        make_payout_line("once", 100, day=days[0]),
        make_payout_line("twice", 100, day=days[0]),
        make_payout_line("gross", 104, day=days[1]),
        line("accrual", 500, days[2], memo="Manual accrual"),
        line("rounding", 1, days[3], memo="Rounding true-up"),
        make_payout_line("next_day", 104, day=days[5]),
        make_payout_line("elsewhere", 106, day=days[6], entity="South"),
        make_payout_line("blank", 107, day=days[7], debit=None),
    ]
    actual = [
        (str(row.posting_date), column, row[column])
        for row in diagnose_exceptions(make_books(spark, events, lines)).collect()
        for column in (*SYMPTOM_AMOUNTS, "blank_line_count")
        if row[column]
    ]
    assert sorted(actual) == [
        (days[0], "duplicated_amount", -100),
        (days[1], "fee_sized_amount", -3),
        (days[2], "accrual_amount", -500),
        (days[3], "rounding_amount", -1),
        (days[4], "other_day_amount", 104),
        (days[5], "other_day_amount", -104),
        (days[6], "other_entity_amount", -106),
        (days[6], "other_entity_amount", 106),
        (days[7], "blank_line_count", 1),
    ]


@pytest.mark.parametrize(
    ("events", "lines"),
    [
        pytest.param(
            [event(day, day=day) for day in ("2025-01-02", "2025-02-10", "2025-03-15")],
            [make_payout_line("far off", 100, day="2025-04-29")],
            id="months apart",
        ),
        pytest.param(
            [],
            [
                line("a", 500, "2025-04-18", memo="Reserve"),
                line("b", -500, memo="Bank charge"),
            ],
            id="no merchant",
        ),
        pytest.param(
            [
                event("posted", 980, gross_amount=1000, fee_amount=20),
                event("unposted", 20),
            ],
            [make_payout_line("j", 980)],
            id="short by the fees",
        ),
        pytest.param(
            [event("a", 980, gross_amount=1000, fee_amount=20)],
            [make_payout_line("j", 990)],
            id="over by less",
        ),
    ],
)
def test_coincidental_amounts_are_not_flagged_as_symptoms(spark, events, lines):
    symptoms = diagnose_exceptions(make_books(spark, events, lines))
    assert set(collect_tuples(symptoms, *SYMPTOM_AMOUNTS)) == {
        (0,) * len(SYMPTOM_AMOUNTS)
    }


def test_offsetting_amounts_are_paired_one_to_one_and_cited_in_notes(spark):
    events = [event(day, day=f"2025-04-{day}") for day in ("01", "09", "12", "20")]
    lines = [
        make_payout_line("late", 100, day="2025-04-10"),
        make_payout_line("elsewhere", 100, entity="South"),
    ]
    notes = draft_notes(
        diagnose_exceptions(make_books(spark, events, lines)),
        make_source_df(spark, "exception_resolutions", []),
    )
    assert [
        note.partition(" offset ")[2]
        for _, _, note in collect_tuples(notes, "posting_date", "legal_entity", "note")
    ] == [
        "",
        "100.00 on 2025-04-10.",
        "-100.00 on 2025-04-09.",
        "",
        "100.00 in South.",
        "-100.00 in North.",
    ]


def test_notes_cite_only_earlier_similar_tickets(spark):
    days = [f"2025-04-0{n}" for n in range(1, 6)]
    books = make_books(
        spark,
        [event(str(n), 100 + n, days[n]) for n in range(4)],
        [line("j", 5, days[4])],
    )
    causes = ["MISSING_BATCH", "MISSING_BATCH", "TIMING", "FEED_GAP"]
    tickets = make_source_df(
        spark,
        "exception_resolutions",
        [make_ticket(n, days[n], root_cause=cause) for n, cause in enumerate(causes)],
    )
    notes = (
        draft_notes(diagnose_exceptions(books), tickets)
        .orderBy("posting_date")
        .collect()
    )
    assert [
        (row.suggested_cause, row.similar_resolution_count, row.precedent_resolution_id)
        for row in notes
    ] == [
        (None, 0, None),
        ("MISSING_BATCH", 1, 0),
        ("MISSING_BATCH", 2, 1),
        ("MISSING_BATCH", 3, 1),
        (None, 0, None),
    ]
    assert "most of all mer_1 with 103.00" in notes[3].note
    assert (
        "2 of 3 earlier ticket(s) on similar exceptions found MISSING_BATCH"
        in notes[3].note
    )


def test_timing_pairs_match_closest_dates_first(spark):
    variance_by_day = {"01": 5, "03": -5, "04": 5, "05": -5, "21": 5}
    tieout = make_books(
        spark,
        [event(day, net, f"2025-04-{day}") for day, net in variance_by_day.items()],
    ).tieout
    assert collect_tuples(
        find_timing_pairs(tieout), "first_date", "second_date", "variance"
    ) == [
        ("2025-04-01", "2025-04-05", 5),
        ("2025-04-03", "2025-04-04", -5),
    ]


def test_active_merchant_estimates_are_within_tolerance(spark, data_dir, hostile):
    for folder in (str(data_dir / "sf0.1"), hostile):
        exact = {
            row[:3]: row[3:]
            for row in duck(folder).sql(sql.EXACT_ACTIVE_MERCHANTS).fetchall()
        }
        estimated = {
            row[:3]: row[3:]
            for row in collect_with_plan_check(
                queries.active_merchant_estimates(spark, folder)
            )
        }
        assert estimated.keys() == exact.keys()
        for period, (event_count, *counts) in exact.items():
            assert estimated[period][0] == event_count
            for estimate, count in zip(estimated[period][1:], counts, strict=True):
                assert abs(estimate - count) <= max(2, 0.05 * count)
