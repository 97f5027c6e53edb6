"""Small, random input tables that cover the edge cases the schemas allow.

Values come from low-cardinality pools to produce many ties, duplicates and hot keys. Batch IDs,
sequence numbers and timestamps are independent of one another. All names, addresses, phone numbers
and malformed messages are synthetic.
"""

import json
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from changeflow import orders
from changeflow.sources.datasets import SCHEMAS
from tests.support import make_arrow_table, at, make_message

NAMES = [
    None,
    "",
    "  ",
    "Ada Lo",
    " Ada Lo ",
    "ada lo",
    "Ada Lo\t",
    " Bo",
    "Zoë É",
    "😀",
    "ﬁ",
]
NAMES += ["Zoe\u0308  E\u0301"]
FINITE_AMOUNTS = [None, 0.0, -0.0, -5.5, 0.01, 19.99, 19.99, 250.0, 250.0]
AMOUNTS = [*FINITE_AMOUNTS, float("nan"), float("inf"), float("-inf")]
STATUSES = [
    *orders.STATUSES * 3,
    None,
    "",
    " NEW ",
    "new",
    "\tpending ",
    "OTHER",
    "ＮＥＷ",
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "unknown",
    "2025",
    "2025-02-30T10:00:00Z",
    "2025-03-09T02:30:00Z",
    "2025-03-09 02:30:00",
    "2025-03-09T04:30:00+02:00",
    "2025-03-09T02:30:01Z",
    "2025-03-01T23:59:59-05:00",
]
TIMESTAMPS = [
    None,
    at(days=6, hours=2, minutes=30),
    at(days=-1, microseconds=999_999),
    at(days=-30_000),
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "ping",
    "42",
    "null",
    '"text"',
    "[]",
    "[1]",
    "[null]",
    "[[{}]]",
]
MALFORMED_BODIES += [
    "{}",
    "{} {}",
    "{},{}",
    "{'a': 1}",
    '{"payload": 7}',
    '{"payload": {}}',
]
PROPERTY_VALUES = {
    "email": [
        *(f"p{n}@example.test" for n in range(60)),
        *[" Shop@Example.test", "", " "] * 6,
    ],
    "phone": [
        *(f"+999 (0) {n}" for n in range(40)),
        *(f"9990{n}" for n in range(40)),
        "none",
    ],
    "firstname": ["Ada", " ADA ", "Zoë", "", " ", None],
    "lastname": ["Lo", "lo ", "É", "", None],
    "company": ["Acme", "", None],
    "lifecyclestage": ["lead", "customer", None],
    "notes": ["long note " * 500, "short"],
    "Email": ["other@example.test"],
    None: [None, "stray"],
}
TPCH_LINEITEM_SCHEMA = pa.schema(
    {
        "l_orderkey": pa.int64(),
        "l_linenumber": pa.int32(),
        "l_quantity": pa.float64(),
        "l_extendedprice": pa.float64(),
        "l_shipdate": pa.timestamp("us"),
    }
)
TPCH_ORDERS_SCHEMA = pa.schema(
    {"o_orderkey": pa.int64(), "o_orderdate": pa.timestamp("us")}
)


class EdgeCaseTableGenerator(random.Random):
    """Generates random rows for each input table."""

    def write(self, folder: Path, empty: bool = False) -> Path:
        """Write all tables as Parquet files, with no rows if ``empty`` is set."""
        tables = {
            name: make_arrow_table(SCHEMAS[name], getattr(self, name)())
            for name in SCHEMAS
        }
        tables["lineitem"] = pa.table(
            list(zip(*self.lineitem())), schema=TPCH_LINEITEM_SCHEMA
        )
        order_dates = [self.day() for _ in range(25)]
        tables["orders"] = pa.table([range(25), order_dates], schema=TPCH_ORDERS_SCHEMA)
        for name, table in tables.items():
            pq.write_table(
                table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
            )
        return folder

    def key(self, upper_bound: int = 90) -> int | None:
        """Return a skewed key: about a third of rows share one hot key, and some are null."""
        return self.choices(
            [None, 2**40, self.randrange(-3, upper_bound)], [1, 4, 7]
        )[0]

    def time(self) -> datetime:
        """Return a timestamp on or very close to a window boundary."""
        return at(
            days=self.choice([0, 1, 4, 6, 7, 14, 16, 19, 21, 24, 27]),
            minutes=self.choice([0, 0, 10, 20, 30, 600]),
            microseconds=self.choice([0, 0, -1, 1, 1500]),
        )

    def day(self) -> datetime | None:
        return self.choice([None, *(datetime(1995, 1, day) for day in (1, 2, 3))])

    def values(self, amounts=AMOUNTS) -> tuple:
        return self.choice(NAMES), self.choice(amounts), self.choice(STATUSES)

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 4)
        return self.sample(rows, len(rows))

    def topic(self, bodies: list) -> list[dict]:
        positions = self.sample(
            [(o, p) for o in range(len(bodies)) for p in range(3)], len(bodies)
        )
        return [
            make_message(o, body, p, self.time())
            for (o, p), body in zip(positions, bodies)
        ]

    def body(self, payload) -> str | None:
        text = json.dumps(
            payload, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        malformed = [
            text[: self.randrange(len(text))],
            text + " x",
            self.choice(MALFORMED_BODIES),
        ]
        return self.choices([text, f"\n {text} ", *malformed], [16, 1, 1, 1, 3])[0]

    def loosened(self, fields: dict) -> dict:
        """Randomly drop fields, cast values to strings and inject values of the wrong type."""

        def fuzz_value(value):
            invalid = self.choice([True, 1.5, 2**63, "x-1", [1], {"a": 1}])
            quoted = None if value is None else str(value)
            return self.choices([value, quoted, invalid], [24, 3, 1])[0]

        return {
            name: fuzz_value(value)
            for name, value in fields.items()
            if self.random() < 0.95
        }

    def image(self):
        encoded = [
            "Opg=",
            "/w==",
            "AA==",
            "AlQL4/8=",
            "AlQL5AA=",
            "gAAAAAAAAAA=",
            "AAAAAAAAAAAB",
        ]
        amounts = [
            *FINITE_AMOUNTS * 2,
            *encoded,
            "Opg",
            "",
            "NaN",
            "12d",
            "true",
            "1e2",
        ]
        row = (self.key(), *self.values(amounts), self.choice(TIMESTAMP_STRINGS))
        extra = self.choice(
            [{}, {"currency": "EUR", "note": 'say "hi"\\\n'}, {"ID": 1, "": None}]
        )
        fields = self.loosened(dict(zip(orders.COLUMNS, row)) | extra)
        return self.choices([fields, None, "row", [fields]], [30, 2, 1, 1])[0]

    def order_messages(self) -> list:
        def make_payload() -> dict:
            op = self.choice([*"ccuuuurdd", "U", "t", None])
            timestamps = [1_740_000_000_000 + self.randrange(10**9), "17", -1, None]
            fields = {"op": op, "ts_ms": self.choices(timestamps, [9, 1, 1, 1])[0]}
            return {"before": self.image(), "after": self.image()} | fields

        bodies = [self.body({"payload": make_payload()}) for _ in range(700)]
        bodies += [self.body(make_payload()) for _ in range(60)]
        records = self.topic(self.with_repeats(bodies))
        keys = (self.body({"id": self.key()}) for _ in records)
        return [r | {"msg_key": key and key.encode()} for r, key in zip(records, keys)]

    def order_change_log(self) -> list:
        rows = [
            (
                seq,
                self.choice([-1, 0, 2, 3, 7]),
                self.choice([*"cccuuuurdd", "U", None]),
            )
            + (
                self.key(400),
                *self.values(),
                self.choice(TIMESTAMP_STRINGS),
                self.time(),
            )
            for seq in self.sample(range(-50, 9000), 1500)
        ]
        resubmitted = [
            (9000 + n, 3, "c", 1000 + n, "Ada Lo", 19.99, "NEW", None, self.time())
            for n in range(150)
        ]
        noop_batch = [(9999, 5, "t", 1, None, None, None, None, at(days=28))]
        return self.with_repeats(rows + resubmitted + noop_batch)

    def bronze_orders(self) -> list:
        rows = [
            (self.key(), *self.values(), self.choice(TIMESTAMP_STRINGS))
            for _ in range(250)
        ]
        return self.with_repeats(rows)

    def silver_orders(self) -> list:
        return [
            (
                key,
                self.choice(NAMES[1:]),
                self.choice(AMOUNTS[1:]),
                self.choice(orders.STATUSES),
            )
            + (self.choice(TIMESTAMPS), self.time())
            for key in [2**40, *self.sample(range(500), 300)]
        ]

    def rejected_orders(self) -> list:
        reasons = [*(rule.reason for rule in orders.RULES), "Retired rule"]
        return self.with_repeats(
            [
                (
                    self.key(),
                    *self.values(),
                    self.choice(TIMESTAMPS),
                    self.choice(reasons),
                    self.time(),
                )
                for _ in range(400)
            ]
        )

    def source_orders(self) -> list:
        amounts = [None, *map(Decimal, ("0", "19.99", "250", "-99999999.99"))]
        keys = [2**40, *self.sample(range(500), 300)]
        return [(key, *self.values(amounts), self.choice(TIMESTAMPS)) for key in keys]

    def events(self, count: int) -> list[tuple]:
        """Generate events from a fixed seed, so repeated calls overlap and simulate retries."""
        rng = EdgeCaseTableGenerator(0)
        event_types = [*["contact.propertyChange"] * 16, *["contact.creation"] * 4]
        event_types += ["contact.deletion", None]

        def make_event() -> tuple:
            name = rng.choice(
                [*PROPERTY_VALUES, "email", "email", "firstname", "lastname"]
            )
            ts_ms = (
                1_740_960_000_000
                + 1_800_000 * rng.randrange(14)
                + rng.choice([0, 0, 1])
            )
            ts_ms += rng.choice([0, 0, 0, 86_400_000 * rng.randrange(30)])
            return (
                *(
                    rng.key(300),
                    5,
                    rng.choice([1, 1, 1, 2, None]),
                    rng.choice([9, None]),
                ),
                *(rng.choices([ts_ms, None], [20, 1])[0], rng.choice(event_types)),
                *(self.choice([0, 1, None]), rng.key(50)),
                *(name, rng.choice(PROPERTY_VALUES[name])),
                *("FORM", rng.choice(["user:1", None])),
            )

        return [make_event() for _ in range(count)]

    def bronze_webhooks(self) -> list:
        return self.with_repeats(
            [(*e, self.time()) for e in self.events(900) + self.events(200)]
        )

    def webhook_messages(self) -> list:
        fields = """eventId subscriptionId portalId appId occurredAt subscriptionType attemptNumber
            objectId propertyName propertyValue changeSource sourceId""".split()
        events = [
            self.loosened(dict(zip(fields, values)))
            for values in self.events(1300)[700:]
        ]
        payloads = [self.sample(events, self.randint(1, 4)) for _ in range(400)]
        payloads += [
            *self.sample(events, 40),
            [events[0], "x"],
            [{"attemptNumber": 2**31}],
        ]
        return self.topic([self.body(payload) for payload in payloads])

    def table_commits(self) -> list:
        operations = ["WRITE", "MERGE", "MERGE", "DELETE", "merge"]
        return [
            (table, version, self.time(), self.choice(operations))
            + tuple(self.choice([None, 0, 0, 3, 40, 1001]) for _ in range(5))
            for table, num_commits in (
                ("bronze_orders", 250),
                ("silver_orders", 2),
                ("Other", 40),
            )
            for version in self.sample(range(300), num_commits)
        ]

    def table_files(self) -> list:
        def make_file_row(index: int) -> tuple:
            min_key = self.choice([self.randrange(-40, 1300), -(2**63), 2**40, None])
            max_key = (min_key or 0) + self.choice(
                [-1, 0, 0, 1, 15, 16, 17, 255, 256, 2**41]
            )
            return (
                f"part-{index}",
                self.choice(
                    ["bronze_orders", "bronze_orders", "rejected_orders", "Other"]
                ),
                self.choice([0, 0, 1000, 2**25, 2**27 - 1, 2**27]),
                at(days=-7, microseconds=self.choice([-1, 0, 1])),
                self.choices([self.randrange(320), None], [9, 1])[0],
                self.choice([self.randrange(320), None]),
                self.choice([None, None, None, at(days=-7), at(days=-8)]),
                None,
                min_key,
                self.choices([max(max_key, -(2**63)), 2**63 - 1, None], [18, 1, 1])[0],
            )

        return [make_file_row(index) for index in range(700)]

    def lineitem(self) -> list:
        rows = [
            (self.randrange(30), self.choice([1, 2, 3, 4, None]))
            + (self.choice(AMOUNTS), self.choice(AMOUNTS), self.day())
            for _ in range(300)
        ]
        return self.with_repeats(rows)
