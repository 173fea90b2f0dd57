"""Generate small tables with nulls, ties, duplicates, unmatched join keys and one hot key.

All rows, including the deliberately malformed JSON, are synthetic test data.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tallywake.sources import tables
from tests.support import add_file, at

_MICROSECOND = timedelta(microseconds=1)
_HOUR = timedelta(hours=1)
_EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1970, 1, 1) - _MICROSECOND,
    datetime(1970, 1, 1),
    at(days=-400),
]
_DELAYS = [timedelta(seconds=2)] * 8 + [
    _HOUR,
    _HOUR + _MICROSECOND,
    -_HOUR,
    -_HOUR - _MICROSECOND,
    100 * _HOUR,
]
_EVENT_TYPES = ["view", "view", "click", "purchase", "purchase", "error", "signup"]
_EDGE_CASE_EVENT_TYPES = [
    None,
    "",
    "  ",
    " Purchase ",
    "purchase\t",
    "purchaſe",
    "VIEW",
    "ÉVALUÉ",
    "a\xa0",
]
_EDGE_CASE_JSON_VALUES = [
    None,
    "7",
    7.0,
    1.5,
    1e30,
    True,
    [7],
    {"n": 7},
    2**63,
    -(2**40),
    "",
    'é\n"😀',
]
_REFERRERS = [
    None,
    "",
    3,
    "mail",
    "https://a.example/",
    "http://A.example:80/x y",
    "//b.example",
]
_EDGE_CASE_RAW_TIMESTAMPS = [
    "2024-02-30T10:00:00Z",
    "2024-03-10T02:30:00",
    "2024-03-10T24:00:00Z",
    1_700_000_000,
]


def write_messy_tables(data_dir: Path, seed: int) -> Path:
    generator = _MessyDataGenerator(seed)
    for source, rows in {
        tables.ACTIVITY_LOG: generator.with_copies(
            [generator.activity(n) for n in range(1500)]
        ),
        tables.APPS: [
            (1, "a", "web"),
            (2, "a", "web"),
            (3, "b", None),
            (9, "idle", "kiosk"),
        ],
        tables.EVENTS: generator.with_copies(
            [generator.plain_event() for _ in range(400)]
        ),
        tables.PROFILE_CHANGES: generator.with_copies(
            [generator.change(n) for n in range(300)]
        ),
        tables.UPLOAD_LINES: [generator.upload(n) for n in range(500)],
        tables.REGION: [(0, "EAST"), (1, "WEST"), (2, None)],
        tables.NATION: [
            (0, "A", 0),
            (1, "A", 0),
            (2, "B", 1),
            (3, None, 2),
            (4, "C", 7),
        ],
        tables.CUSTOMER: [generator.customer(n) for n in range(25)],
        tables.PART: [
            (key, "name", brand, None, 1, 0.0) for key, brand in enumerate(["A", None])
        ],
        tables.SUPPLIER: [(0, "S", 0, 0.0), (1, None, 0, 0.0), (2, "S", None, 0.0)],
        tables.ORDERS: [generator.order(n) for n in range(300)],
        tables.LINEITEM: generator.with_copies([generator.line() for _ in range(700)]),
    }.items():
        add_file(data_dir, source, rows[::2])
        add_file(data_dir, source, rows[1::2])
    return data_dir


class _MessyDataGenerator(random.Random):
    def mostly(self, default, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else default

    def key(self, cardinality):
        return 1 if self.random() < 1 / 3 else self.randrange(cardinality)

    def with_copies(self, rows):
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )
        return self.sample(rows, len(rows))

    def moment(self):
        day_offset = self.choice([-9, -1, -1, 0, 0, 0, 1, 6, 7, 15])
        return (
            at(15 * self.randrange(96), days=day_offset)
            + self.mostly(0, [-1, 1]) * _MICROSECOND
        )

    def price(self):
        return self.choice(
            [None, 0.0, -5.0, 100.0, 100.0, self.uniform(1, 900), self.random()]
        )

    def order_date(self):
        return self.mostly(
            datetime(self.randint(1996, 1999), 9, self.randint(1, 3)), [None]
        )

    def json_text(self, fields):
        payload = {
            self.mostly(key, [key, key, key.title()]): value
            for key, value in fields.items()
        }
        text = json.dumps(payload, ensure_ascii=self.random() < 0.5)
        malformed = [
            "",
            text[:-3],
            text * 2,
            f"[{text}]",
            f"{text}]",
            text[:-1] + ",}",
            "null",
        ]
        return self.mostly(text, [*malformed, text.replace('"', "'"), f" \n{text}\t"])

    def value(self, default):
        return self.mostly(default, _EDGE_CASE_JSON_VALUES)

    def cart_entry(self):
        sku = self.value(self.choice(["A-1", "a-1", " A-1", "Ü-2"]))
        entry = {
            "sku": sku,
            "qty": self.value(self.randint(-1, 3)),
            "price_cents": self.value(499),
        }
        return self.value(entry)

    def activity(self, event_id):
        event_time = self.moment()
        page = {"path": self.value(self.choice(["/", "/shop", "/help"]))}
        page["ref"] = self.choice(_REFERRERS)
        props = {
            "page": self.value(page),
            "device": {"os": self.value("tornux")},
            "load_ms": self.value(self.randrange(40)),
            "error": self.value({"code": self.value(500)}),
            "cart": self.value([self.cart_entry() for _ in range(self.randrange(5))]),
        }
        return (
            event_id,
            self.mostly(self.key(40), [None]),
            self.mostly(self.key(5), [None]),
            self.mostly(self.choice(_EVENT_TYPES), _EDGE_CASE_EVENT_TYPES),
            self.mostly(event_time, _EDGE_CASE_TIMESTAMPS),
            event_time + self.choice(_DELAYS),
            self.choice([None, None, 0, -300, 1999, 2**40]),
            self.mostly(self.json_text(props), [None]),
        )

    def plain_event(self):
        return (
            self.randrange(300),
            self.mostly(self.moment(), _EDGE_CASE_TIMESTAMPS),
            self.key(10),
            self.mostly(self.choice(_EVENT_TYPES), _EDGE_CASE_EVENT_TYPES),
            self.mostly(self.price(), [None, math.nan]),
            self.mostly(
                self.json_text({"k": self.value(self.choice([1, 5, 2**63 - 1]))}),
                [None],
            ),
        )

    def change(self, change_id):
        change_time = self.mostly(self.moment(), [at(150), at(days=-300)])
        segment = self.choice(["free", "free", "plus", "Plus", " plus", None])
        name = self.choice([None, "", "Zoë"])
        market = self.choice([None, "north"])
        is_deleted = self.random() < 0.2
        return (
            change_id,
            self.key(35),
            change_time,
            self.moment(),
            is_deleted,
            name,
            segment,
            market,
        )

    def upload(self, line_id):
        timestamp = self.moment().isoformat() + self.choice(
            ["Z", "+05:45", "-18:00", "+18:01"]
        )
        fields = {
            "event_id": self.value(2**60 + self.key(150)),
            "ts": self.mostly(timestamp, _EDGE_CASE_RAW_TIMESTAMPS),
            "user_id": self.value(self.key(40)),
            "event_type": self.value(self.choice(_EVENT_TYPES)),
            "amount_cents": self.value(self.randrange(5000)),
        }
        file_id = self.key(8)
        return (
            line_id,
            f"file-{file_id}.jsonl",
            at(days=file_id % 3),
            self.json_text(fields),
        )

    def customer(self, key):
        nation_key = self.mostly(self.key(6), [None])
        return key, "name", nation_key, 0.0, self.choice(["AUTO", "auto", "HOME", None])

    def order(self, key):
        status = self.choice(["F", "O", None])
        priority = self.choice(["1", "2", "2 ", None])
        price = math.nan if key % 97 == 50 else self.price()
        return (
            key,
            self.mostly(self.key(30), [None]),
            status,
            price,
            self.order_date(),
            priority,
        )

    def line(self):
        return_flag = self.choice(["R", "N", "N", "r", "R ", None])
        status = self.choice(["F", "O", None])
        price = math.nan if self.random() < 0.005 else self.price()
        amounts = self.choice([None, 3.0]), price, self.choice([None, 0.0, 0.07]), 0.0
        part_key = self.mostly(self.key(2), [None, 9])
        supplier_key = self.mostly(self.key(3), [None, 9])
        return (
            self.key(330),
            part_key,
            supplier_key,
            1,
            *amounts,
            return_flag,
            status,
            self.order_date(),
        )
