"""Synthetic tables with as many edge cases as the table contracts allow.

The data is skewed: one id, one account, one batch and one duplicated row each make up about a third
of a table. Timestamps are coarse-grained, so ties and gaps exactly at a threshold are common.
"""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

from ledgergate.model import EVENT_TYPES, EVENT_FIELDS, SOURCES, STATUSES
from ledgergate.sources import tables
from tests.builders import START, message, uuid, write_file

ROW_COUNT = 450
HOT_ID = "00000000-0000-0000-0000-000000000000"
HOT_ACCOUNT = "ACCT-00000000"
TIME_STEPS = [
    timedelta(minutes=minutes) for minutes in (1, 1, 10, 30, 60, 24 * 60, 72 * 60)
]
SKEWED_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc),
    datetime(2099, 1, 1, tzinfo=timezone.utc),
]
AMOUNTS = [
    "0.00",
    "10.00",
    "10.00",
    "10.00",
    "10.01",
    "25.00",
    "31.40",
    "5000.00",
    "99999999.99",
]
EDGE_CASE_TEXT = [None, "", "  ", "\t", "ünknown", 'say "x",\n\\y', "🧾"]
EDGE_CASE_VALUES = {
    "event_id": [f" {uuid(1)} ", uuid(2).upper(), uuid(3) + "\n", "evt-1"],
    "event_type": [" Deposit", "fee_charge", "depsoit", "purchas"],
    "event_ts": [
        "2026",
        "2026-03",
        "2026-02-30",
        "1772323200",
        " 2026-03-01 00:01:00 ",
        "2026-03-01T05:00:00+05:00",
    ],
    "source": ["ATM ", "apm", "fax"],
    "account_id": [f" {HOT_ACCOUNT} ", "ACCT-unknown"],
    "amount": [
        "$1,250",
        "12,50",
        "007.5",
        "$",
        "$$5",
        "$ 5",
        "-5.00",
        "7.555",
        "100000000.00",
        "1.00\n",
    ],
    "status": ["posted", "CANCELLED", "POSTD"],
}
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe{}",
    "null",
    "[1]",
    "12",
    "plain words",
    '{"event_id":"cut',
    "{}",
    '{"Amount":"1"}',
]
NON_STRINGS = [None, True, 12, 7.555, 100.0, 1772323200, {"value": "1"}, ["a", 1]]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def sometimes(self, probability: float, alternatives, default):
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def moment(self) -> datetime:
        jitter = self.sometimes(0.2, [timedelta(microseconds=1)], timedelta())
        return (
            START + self.random.choice(TIME_STEPS) * self.random.randrange(12) + jitter
        )

    def typed(self) -> dict:
        choice = self.random.choice
        return {
            "schema_version": choice(["1.0", "1.1", None]),
            "event_id": self.sometimes(
                1 / 3,
                [HOT_ID],
                choice([str, str, str, str.upper])(uuid(choice(range(200)))),
            ),
            "event_type": choice(
                [*EVENT_TYPES, "purchase", "purchase", "reversal", "reversal"]
            ),
            "event_ts": self.sometimes(0.03, SKEWED_TIMESTAMPS, self.moment()),
            "source": self.sometimes(1 / 3, ["atm"], choice(SOURCES)),
            "account_id": self.sometimes(
                0.5, [HOT_ACCOUNT], f"ACCT-{choice(range(1, 8)):08}"
            ),
            "amount": Decimal(
                self.sometimes(0.5, AMOUNTS, f"{self.random.lognormvariate(3, 1):.2f}")
            ),
            "status": choice(STATUSES),
        }

    def spoiled(self, event: dict, fields, probability: float = 0.05) -> dict:
        overrides = {
            name: self.sometimes(
                probability, EDGE_CASE_TEXT + EDGE_CASE_VALUES[name], event[name]
            )
            for name in fields
        }
        return {**event, **overrides}

    def text(self) -> dict:
        event = self.typed()
        text_event = {
            **event,
            "event_ts": event["event_ts"].isoformat(),
            "amount": str(event["amount"]),
        }
        return self.spoiled(text_event, EVENT_FIELDS)

    def raw(self) -> dict:
        event = self.spoiled(
            self.typed(), ["event_id", "event_type", "source", "account_id", "status"]
        )
        event["event_ts"] = self.sometimes(0.05, [None], event["event_ts"])
        event["amount"] = self.sometimes(0.1, [None, -event["amount"]], event["amount"])
        return event

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + rows[:1] * (len(rows) // 2)
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def feed(self) -> list[dict]:
        rows = [
            {
                "batch_id": self.sometimes(1 / 3, [0], self.random.randrange(1, 12)),
                "received_at": self.moment(),
                "memo": self.random.choice(
                    [*EDGE_CASE_TEXT, " padded ", "\\N", "a\r\nb"]
                ),
                **self.text(),
            }
            for _ in range(ROW_COUNT)
        ]
        duplicate_batch = [
            {**row, "batch_id": 20} for row in reversed(rows) if row["batch_id"] == 3
        ]
        near_duplicate_batch = [
            {**row, "batch_id": 21} for row in duplicate_batch + duplicate_batch[:1]
        ]
        return [
            {"row_id": n, **row}
            for n, row in enumerate(rows + duplicate_batch + near_duplicate_batch)
        ]

    def corrections(self) -> list[dict]:
        def make_correction(correction_id: int) -> dict:
            field = self.random.choice(EVENT_FIELDS)
            return {
                "correction_id": correction_id,
                "row_id": self.sometimes(
                    1 / 3, [7], self.random.randrange(ROW_COUNT + 200)
                ),
                "field_name": self.sometimes(0.1, [None, "AMOUNT", "memo"], field),
                "new_value": self.text()[field],
                "corrected_at": self.sometimes(0.3, [None, START], self.moment()),
            }

        return [make_correction(n) for n in range(ROW_COUNT)]

    def messages(self) -> list[dict]:
        def make_payload():
            event = {
                key: self.sometimes(0.02, NON_STRINGS, value)
                for key, value in self.text().items()
            }
            extra_fields = self.sometimes(
                0.1, [{"device": {"amount": 1}}, {"Amount": 2.5}], {}
            )
            payload = {
                key: value
                for key, value in {**event, **extra_fields}.items()
                if self.random.random() > 0.02
            }
            return self.sometimes(
                0.08,
                MALFORMED_PAYLOADS,
                json.dumps(payload, ensure_ascii=self.random.random() < 0.5),
            )

        return [
            message(
                2 * n,
                make_payload(),
                msg_partition=self.sometimes(0.3, [1, 2], 0),
                msg_key=self.sometimes(
                    0.5, [None, b"", b"ACCT-00000001"], HOT_ACCOUNT.encode()
                ),
                msg_timestamp=self.moment().replace(microsecond=0),
            )
            for n in range(ROW_COUNT)
        ]

    def landed(self) -> list[dict]:
        offsets = self.random.sample(range(2 * ROW_COUNT), ROW_COUNT) + [5_000_000_000]
        return self.with_copies(
            [
                {
                    "kafka_offset": n,
                    "kafka_partition": self.sometimes(0.3, [1, 2], 0),
                    "kafka_timestamp": self.moment(),
                }
                | self.raw()
                for n in offsets
            ]
        )

    def history(self) -> list[dict]:
        # A chain of events linked alternately by case-insensitive id match and by time proximity.
        chain = [
            {
                **self.typed(),
                "event_type": "transfer",
                "account_id": "ACCT-chain",
                "amount": Decimal(link),
            }
            | {
                "event_id": convert_case(uuid(1000 + link + step)),
                "event_ts": START + timedelta(minutes=step),
            }
            for link in range(40)
            for step, convert_case in enumerate((str.upper, str))
        ]
        unique_events = [
            {**self.typed(), "event_id": uuid(2000 + n)} for n in range(ROW_COUNT)
        ]
        events = [self.typed() for _ in range(ROW_COUNT)] + chain + unique_events
        return self.with_copies(
            [
                {
                    "entry_id": n,
                    "loaded_at": START + timedelta(days=self.random.randrange(-40, 20)),
                    **event,
                }
                for n, event in enumerate(events)
            ]
        )

    def outbox(self) -> list[dict]:
        edge_case_amounts = [
            Decimal(text)
            for text in ("0.0010", "-7.5", "9999999999.99", "10000000000", "-0.0001")
        ]
        events = [self.raw() for _ in range(ROW_COUNT)]
        return [
            {
                **event,
                "outbox_id": n,
                "amount": self.sometimes(0.1, edge_case_amounts, event["amount"]),
            }
            for n, event in enumerate(events)
        ]

    def accounts(self) -> list[dict]:
        return [
            {
                "account_id": f"ACCT-{n:08}",
                "opened_at": self.random.choice([None, START, self.moment()]),
                "closed_at": self.random.choice([None, self.moment()]),
                "opening_balance": self.random.choice(
                    [None, Decimal("-12.34"), Decimal("999999999999.99")]
                ),
            }
            for n in range(6)
        ]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    generator = EdgeCaseGenerator(seed)
    return {
        tables.FEED.name: generator.feed(),
        tables.CORRECTIONS.name: generator.corrections(),
        tables.MESSAGES.name: generator.messages(),
        tables.LANDED.name: generator.landed(),
        tables.HISTORY.name: generator.history(),
        tables.OUTBOX.name: generator.outbox(),
        tables.ACCOUNTS.name: generator.accounts(),
    }


def write_tables(
    base_dir: Path, rows_by_table: dict[str, list[dict]], parts: int = 3
) -> str:
    """Write each table as `parts` Parquet files. Tables missing from `rows_by_table` are empty."""
    for table in tables.ALL:
        for part in range(parts):
            write_file(
                table.path(base_dir),
                f"part-{part}",
                rows_by_table.get(table.name, [])[part::parts],
                table.schema,
            )
    return str(base_dir)
