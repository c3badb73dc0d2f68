"""Tests for reading CSV extracts. The malformed lines are synthetic."""

import gzip
from decimal import Decimal

import pytest

from tests.support import make_source_df, collect_tuples
from tiepoint.plans.loading import load_feed
from tiepoint.sources.extracts import parse_feed, read_extract_files
from tiepoint.sources.raw import read_csv_feed, read_table
from tiepoint.sources.schemas import FEED_SCHEMAS
from tiepoint.sources.scratch import ScratchDirectory

FEED = "journal_entries"
HEADER = ",".join(FEED_SCHEMAS[FEED].names)


def record(**fields: str) -> str:
    return ",".join(fields.get(name, "") for name in FEED_SCHEMAS[FEED].names)


def make_extract_lines(spark, *lines):
    rows = [
        {
            "line_id": line_no,
            "feed": FEED,
            "file_name": "day.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate([HEADER, *lines], start=1)
    ]
    return make_source_df(spark, "extract_lines", rows)


def test_parses_valid_field_formats(spark):
    cases = [
        ("memo", '"a, ""b"" \\"', 'a, "b" \\'),
        ("memo", " é ", " é "),
        ("memo", '""', None),
        ("memo", '"' + 'x""' * 50_000 + '"', 'x"' * 50_000),
        ("debit", "1.0045", Decimal("1.005")),
        ("debit", '"-1.0045"', Decimal("-1.005")),
        ("account", "-2147483648", -(2**31)),
    ]
    parsed_df = parse_feed(
        make_extract_lines(spark, *(record(**{name: text}) for name, text, _ in cases)),
        FEED,
    )
    rows = parsed_df.filter("outcome = 'LOADED'").orderBy("line_no").collect()
    assert [row[name] for row, (name, _, _) in zip(rows, cases, strict=True)] == [
        value for _, _, value in cases
    ]


@pytest.mark.parametrize(
    ("outcome", "texts"),
    [
        ("SKIPPED", [None, ""]),
        (
            "BAD_SHAPE",
            [
                " ",
                record() + ",",
                *(record(memo=text) for text in ('"open', 'a"b', '"a"b', ' "a"')),
            ],
        ),
        (
            "BAD_VALUE",
            [
                record(debit=text)
                for text in ("1e3", "+1", "1.", ".5", " 1", "٣", "999999999999999.9995")
            ],
        ),
        ("BAD_VALUE", [record(account=text) for text in ("2147483648", "1.0")]),
        (
            "BAD_VALUE",
            [
                record(posting_date=text)
                for text in ("2025-02-29", "2025-2-3", "0000-01-01")
            ],
        ),
        (
            "BAD_VALUE",
            [
                record(created_at=f"2025-02-03{suffix}")
                for suffix in ("", " 24:00:00", "T10:00:00", " 10:00:00\n")
            ],
        ),
    ],
)
def test_skips_empty_lines_and_rejects_malformed_lines(spark, outcome, texts):
    parsed_df = parse_feed(make_extract_lines(spark, *texts), FEED).filter(
        "line_no > 1"
    )
    assert collect_tuples(parsed_df, "outcome") == [(outcome,)] * len(texts)


def test_load_overwrites_previous_load_and_stores_rejects(spark, warehouse):
    load_feed(make_extract_lines(spark, record(je_id="old"), "junk"), FEED, warehouse)
    loaded_df = load_feed(
        make_extract_lines(spark, record(debit="x"), record(je_id="new")),
        FEED,
        warehouse,
    )
    assert collect_tuples(loaded_df, "je_id") == [("new",)]
    assert collect_tuples(
        warehouse.rejects(FEED).read(), "file_name", "line_no", "reason"
    ) == [("day.csv", 2, "BAD_VALUE")]


def test_preserves_line_numbers_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    text = "".join(f"{line_no}\r\n" for line_no in range(1, 1001))
    (tmp_path / "merchants_1.csv").write_bytes(text.encode())
    (tmp_path / "other.csv.gz").write_bytes(gzip.compress(text.encode()))
    with ScratchDirectory(spark) as scratch:
        lines = read_extract_files(spark, str(tmp_path), scratch)
        assert collect_tuples(lines, "feed", "line_no", "line_text") == [
            (feed, line_no, str(line_no))
            for feed in ("merchants", "other")
            for line_no in range(1, 1001)
        ]


def test_journal_csv_round_trip(spark, medium, tmp_path):
    journal = read_table(spark, medium, FEED).drop("landed_at")
    assert not journal.filter("memo LIKE '%\\n%'").isEmpty()
    csv_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "escape": '"',
        "header": True,
    }
    journal.write.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", **csv_options
    ).csv(f"{tmp_path}/{FEED}.csv")
    assert collect_tuples(
        read_csv_feed(spark, str(tmp_path), FEED, multiline=True)
    ) == collect_tuples(journal)


def test_read_csv_feed_applies_schema_and_fails_fast(spark, tmp_path):
    path = tmp_path / f"{FEED}.csv"
    path.write_text(
        "\n".join(
            [
                HEADER,
                record(
                    debit="1.0045", memo='"a,""b"""', created_at="2025-03-09 02:30:00"
                ),
            ]
        )
    )
    assert collect_tuples(
        read_csv_feed(spark, str(tmp_path), FEED), "debit", "memo", "created_at"
    ) == [(Decimal("1.005"), 'a,"b"', "2025-03-09 02:30:00")]
    for invalid_csv in (
        [HEADER, record(debit="x")],
        [HEADER.replace("debit,credit", "credit,debit"), record(debit="1")],
    ):
        path.write_text("\n".join(invalid_csv))
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read_csv_feed(spark, str(tmp_path), FEED).collect()
