"""Small, seeded, synthetic source tables with deliberate data quality issues.

Values are drawn from small pools, so ties, duplicates and spelling variants are common. Rows that land in January
are clean. Later rows have nulls throughout, extreme dates and amounts, timestamps in the test time zone's
DST gap, and skewed keys: one merchant, one event and one journal line account for a large share of the rows.
"""

import random
from datetime import datetime, timedelta
from hashlib import sha256
from pathlib import Path

from tests.support import event, line, merchant, make_ticket, write_tables
from tiepoint.sources.schemas import FEED_SCHEMAS

DAYS = [
    "2025-02-03",
    "2025-02-04",
    "2025-02-06",
    "2025-03-09",
    "2025-04-14",
    "2025-04-15",
    "2025-04-22",
    "2025-04-29",
]
RARE_DAYS = ["0001-01-01", "1582-10-10", "1969-12-31", "2025-06-01", "9999-12-30"]
TIMES = [
    "00:00:00",
    "02:30:00",
    "02:30:00.000001",
    "02:59:59.12",
    "08:00:00",
    "23:59:59.999999",
]
ARRIVAL_TIMES = [
    f"2025-{timestamp}"
    for timestamp in (
        "02-01 08:00",
        "03-09 02:30",
        "04-24 07:59",
        "04-24 08:00",
        "04-29 09:00",
        "05-01",
    )
]
EVENT_TYPES = ["SETTLED", "settled", "ADJUSTED", "REVERSED", "CHARGEBACK"]
AMOUNTS = [
    "0",
    "0.004",
    "-0.004",
    "0.005",
    "-0.005",
    "50",
    "50",
    "-50",
    "100",
    "1000",
    "1000.005",
]
ENTITIES = [
    "North",
    "North",
    "South",
    "Öst",
    "NORTH",
    "North ",
    "Ａ Ltd",
    "\U0001d400 Ltd",
]
CURRENCIES = ["USD", "USD", "usd", "EUR", "EUR ", ""]
MALFORMED_FIELDS = [
    *('"', 'a"b', '"a"b', '"a""b"', '""', '"a,b"', " ", "\\", '"a\\"', "a,b"),
    *(
        "1e3",
        "+1",
        ".5",
        "5.",
        " 5",
        "-0",
        "007",
        "1.0045",
        "-1.0005",
        "999999999999999.9995",
        "2147483648",
        "٣",
    ),
    *(
        "2025-02-30",
        "2025-2-3",
        "0000-01-01",
        "2024-02-29",
        '"2025-02-03"',
        "2025-02-03T10:00:00",
    ),
    *(
        "2025-02-03 24:00:00",
        "2025-02-03 10:00:60",
        "2025-02-03 10:00:00.1234567",
        "2025-03-09 02:30:00.5",
    ),
]


class _RandomDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, common_values, rare_values=(None,), rate=0.06):
        return self.random.choice(
            rare_values if self.random.random() < rate else common_values
        )

    def key(self, prefix: str, count: int) -> str:
        base_key = f"{prefix}_{self.pick(range(1, count), [1], 0.3)}"
        return self.pick([base_key], [base_key.upper(), f"{base_key} "], 0.03)

    def day(self):
        return self.pick(DAYS, [None, None, *RARE_DAYS], 0.08)

    def time(self):
        day = self.day()
        return day and f"{day} {self.random.choice(TIMES)}"

    def stamp(self, landed_at: str):
        lag = timedelta(
            hours=self.random.choice([0, 1, 48, 49, 400]),
            microseconds=self.pick([0], range(-2, 600), 0.4),
        )
        return self.pick([datetime.fromisoformat(landed_at) - lag])

    def amount(self):
        return self.pick(
            AMOUNTS, [None, None, "999999999999999.999", "-999999999999999.999"]
        )

    def event(self) -> dict:
        landed_at = self.random.choice(ARRIVAL_TIMES)
        return {
            "event_id": self.key("evt", 400),
            "settlement_id": self.pick([self.key("stl", 60)]),
            "merchant_id": self.pick([self.key("mer", 25)]),
            "event_type": self.pick(EVENT_TYPES, [None, "", "SETTLED "]),
            "event_ts": self.time(),
            "gross_amount": self.amount(),
            "fee_amount": self.pick(["0", "1.5"]),
            "net_amount": self.amount(),
            "currency": self.pick(CURRENCIES),
            "status": self.pick(
                ["FINAL", "FINAL", "Final", "PENDING"], [None, "FINAL ", "VOID"]
            ),
            "source_updated_at": self.stamp(landed_at),
            "landed_at": landed_at,
        }

    def line(self) -> dict:
        landed_at = self.random.choice(ARRIVAL_TIMES)
        memos = [
            f"Payout to {self.key('mer', 25)} for mer_2",
            f'mer_x, "corrects -" corrects {self.key("jnl", 330)}; corrects jnl_2',
            "Manual accrual",
            "rounding | é",
        ]
        return {
            "je_id": self.key("jnl", 300),
            "posting_date": self.day(),
            "account": self.pick([2100, 2100, 2100, 4000]),
            "entity": self.pick(ENTITIES),
            "debit": self.pick(["0", "0", "50"]),
            "credit": self.amount(),
            "currency": self.pick(CURRENCIES),
            "memo": self.pick(memos, [None, ""]),
            "created_at": self.stamp(landed_at),
            "landed_at": landed_at,
        }

    def merchant(self) -> dict:
        return {
            "merchant_id": self.key("mer", 22),
            "merchant_name": self.pick([' "A", B ', "Café|店"]),
            "legal_entity": self.pick(ENTITIES),
            "country": self.pick(["US", "us", "se"]),
            "onboarded_at": self.pick(["2024-01-01 00:00:00", self.time()]),
            "updated_at": self.time(),
            "landed_at": self.random.choice(ARRIVAL_TIMES),
        }

    def archived(self) -> dict:
        run_id = self.random.randrange(6)
        return {
            "invocation_id": f"run-{run_id}",
            "loaded_at": f"2020-02-0{1 + self.pick([run_id // 2], [4])}",
            "posting_date": self.pick(["2020-01-01", "2020-01-02"]),
            "legal_entity": self.pick(["North", "NORTH"]),
            "currency": self.pick(["USD", "EUR"]),
            "variance": self.pick(["0", "0.5"]),
            "variance_status": self.pick(["PASS", "FAIL", "pass"]),
            "reconciliation_status": self.pick(
                ["MATCHED", "AMOUNT_VARIANCE", "GL_ONLY", "SETTLEMENT_ONLY"]
            ),
            "has_settlement_activity": self.pick([True, False]),
            "has_gl_activity": self.pick([True, False]),
            "evidence_hash": self.pick(
                [sha256(bytes([byte])).hexdigest() for byte in range(3)]
            ),
            "certification_status": self.pick(["PROVISIONAL", "FINAL", "final"]),
        }

    def csv_line(self, feed: str, row: dict):
        values = (
            "" if row[name] is None else str(row[name])
            for name in FEED_SCHEMAS[feed].names
        )
        fields = [
            '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text
            for text in values
        ]
        text = ",".join(self.pick([field], MALFORMED_FIELDS, 0.05) for field in fields)
        return self.pick([text], [None, "", text[:20], text + ","])


def _make_clean_january_rows() -> tuple[list, list, list]:
    """Build a clean, certifiable January dataset plus late-arriving events for that month."""
    days = ["2025-01-06", "2025-01-07", "2025-01-08"]
    events = [
        event(f"jan_{n}", 100, day, merchant_id="mer_100") for n, day in enumerate(days)
    ]
    lines = [
        line(f"jan_{n}", 100 - 10 * n, day, entity="Clean")
        for n, day in enumerate(days[:2])
    ]
    late_arrival = {
        "merchant_id": "mer_100",
        "source_updated_at": "2025-04-29",
        "landed_at": "2025-04-29",
    }
    events += [
        event("jan_0", 70, days[0], **late_arrival),
        event("jan_2", 100, "2025-01-09", **late_arrival),
    ]
    return events, lines, [merchant("mer_100", "Clean", "2024-12-01")]


def _make_journal_edge_cases() -> list[dict]:
    """Build journal lines with a long correction chain, a cycle, duplicate postings and offsetting variances."""
    late_arrival = {"landed_at": ARRIVAL_TIMES[0]}
    start_date = datetime(2025, 2, 3).date()
    return [
        *(
            line(
                f"chain_{n}",
                account=4000,
                memo=f"corrects chain_{n + 1}",
                **late_arrival,
            )
            for n in range(37)
        ),
        *(
            line(
                f"loop_{n}",
                account=4000,
                memo=f"corrects loop_{(n + 1) % 3}",
                **late_arrival,
            )
            for n in range(5)
        ),
        *(
            line(
                f"twice_{created_at}",
                memo="batch 7",
                entity=None,
                created_at=created_at,
                **late_arrival,
            )
            for created_at in [None, *DAYS[:2]]
        ),
        *(
            line(
                f"swing_{offset}",
                net_amount,
                start_date + timedelta(days=offset),
                entity="Swing",
                **late_arrival,
            )
            for offset, net_amount in [
                (0, 5),
                (2, -5),
                (3, 5),
                (4, -5),
                (5, -5),
                (21, 5),
                (38, -5),
            ]
        ),
    ]


def write_adversarial_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _RandomDataGenerator(seed)
    dirty_feeds = {
        "settlement_events": [generator.event() for _ in range(1200)],
        "journal_entries": [generator.line() for _ in range(600)],
        "merchants": [generator.merchant() for _ in range(160)],
    }
    feeds = {
        feed: clean_rows + rows + rows[::9]
        for clean_rows, (feed, rows) in zip(
            _make_clean_january_rows(), dirty_feeds.items(), strict=True
        )
    }
    feeds["journal_entries"] += _make_journal_edge_cases()
    csv_lines = [
        (feed, generator.csv_line(feed, row))
        for feed, rows in dirty_feeds.items()
        for row in rows
    ]
    grain_values = {"legal_entity": ENTITIES, "currency": CURRENCIES}
    return write_tables(
        output_dir,
        **feeds,
        extract_lines=[
            {
                "line_id": n,
                "feed": generator.pick([feed], [feed.upper()], 0.01),
                "file_name": f"part_{n // 500}.csv",
                "line_no": n % 500 + 1,
                "line_text": text,
            }
            for n, (feed, text) in enumerate(csv_lines)
        ],
        evidence_archive=[generator.archived() for _ in range(200)],
        materiality_thresholds=[
            {name: generator.pick(values) for name, values in grain_values.items()}
            | {
                "threshold_id": n,
                "threshold_amount": generator.pick(["0", "50", "5000"]),
                "set_at": generator.pick(DAYS[:2]),
            }
            for n in range(40)
        ],
        exception_resolutions=[
            *(
                make_ticket(-n, f"2025-01-0{n}", legal_entity="Clean", currency="usd")
                for n in (7, 8)
            ),
            *(
                make_ticket(
                    n,
                    generator.day(),
                    root_cause=generator.pick(["TIMING", "ROUNDING"]),
                    resolved_at=generator.pick(DAYS),
                )
                | {
                    name: generator.pick(values)
                    for name, values in (
                        grain_values | {"note": ["Done.", "\t", "  ", ""]}
                    ).items()
                }
                for n in range(150)
            ),
        ],
        period_approvals=[
            {
                "approval_id": -1,
                "legal_entity": "Clean",
                "period_start": "2025-01-01",
                "approved_at": "2025-02-05",
            },
            *(
                {
                    "approval_id": n,
                    "legal_entity": generator.pick(ENTITIES),
                    "period_start": generator.pick(
                        ["2025-02-01", "2025-03-01", "2025-03-09"]
                    ),
                    "approved_at": generator.pick(ARRIVAL_TIMES, rate=0.3),
                }
                for n in range(20)
            ),
        ],
    )
