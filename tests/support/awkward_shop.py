"""Generate a small shop dataset with edge cases for every table schema.

All data, including the malformed CSV text, is synthetic. Values are drawn from small pools so that
ties, duplicates and boundary values are common. Tables are skewed: one hot key or duplicated row
accounts for a large share of each.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartpath.functions.stages import PAYMENT, STAGES, VIEW
from cartpath.schemas import SHOP_TABLES

EXTERNAL_LOG_SCHEMA = pa.schema(
    {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": pa.string(),
        "value": pa.float64(),
    }
)
SCHEMAS = {name: to_arrow_schema(schema) for name, schema in SHOP_TABLES.items()}
SCHEMAS["events"] = EXTERNAL_LOG_SCHEMA

TICK = timedelta(microseconds=1)
LAST_DAY = datetime(2024, 12, 1)
# Includes both 2024 North American DST transitions and the boundaries of every lookback window.
DAYS_BACK = [0, 1, 7, 8, 27, 28, 29, 30, 61, 89, 90, 91, 179, 180, 266]
DAYS_BACK += [364, 365, 366, 455, 729, 800]
OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, 1, 59, 60, 1800, 3600, 7200, 9000, 86399)
]
OFFSETS += [TICK, timedelta(minutes=30) + TICK, timedelta(hours=2) + TICK]
DELAYS = [timedelta(hours=h) for h in (0, 0, 0, 0, 1, 24, -24, 24 * 40, 24 * 300)]
DELAYS += [timedelta(hours=24) + TICK, -timedelta(hours=24) - TICK]

EDGE_CASE_STRINGS = [
    "",
    " u1",
    "U1",
    "u1 ",
    'a,"b"',
    "two\nlines",
    "é" * 64,
    "é" * 65,
    "😀",
    "～",
    None,
]
USERS = [f"u{n}" for n in range(120)] + ["guest"] * 60 + EDGE_CASE_STRINGS
MALFORMED_EVENT_TYPES = [
    "ADD TO CART",
    " product\u00a0view ",
    "Chec\u212aout Initiated",
    "Add to Cart\n",
]
EVENT_TYPES = (
    [*STAGES] * 8
    + MALFORMED_EVENT_TYPES
    + ["Payment Failed", "Coupon Applied", "x" * 33, "", None]
)
AMOUNTS = [
    Decimal(text)
    for text in ("0", "-5.25", "0.01", "0.50", "10", "190", "9999999999.99")
]
AMOUNTS += [Decimal("10")] * 6 + [Decimal(n * 7) for n in range(12)] + [None] * 2

TIMESTAMP_STRINGS = ["2024-02-29 23:59:59"] * 14 + [
    "2023-02-29 10:00:00",
    "2024-03-10 02:30:00",
    "2024-01-01 24:00:00",
    "2024-01-01T10:00:00",
    "2024-1-1 10:00:00",
    "2024-01-01 10:00:00.5",
    "0000-01-01 00:00:00",
    " 2024-01-01 10:00:00",
    "",
]
AMOUNT_STRINGS = ["10.5"] * 8 + [
    "-0.01",
    "007",
    "9999999999.99",
    "10000000000",
    "1.234",
    "1.",
    ".5",
]
AMOUNT_STRINGS += ["+1", "1e3", "1299,00", "₹5", " 5", "५", ""]


class _ShopDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def time(self, day: datetime | None = None) -> datetime:
        return (day or LAST_DAY - timedelta(self.pick(DAYS_BACK))) + self.pick(OFFSETS)

    def or_null(self, value: object) -> object:
        return None if self.random.random() < 0.04 else value

    def delivery(
        self,
        event_id: str,
        user: str,
        session: str,
        event_time: datetime,
        event_type: str,
    ) -> tuple:
        device = self.pick(["app", "mobile", "Mobile", "unknown", "", None])
        received_at = event_time + self.pick(DELAYS)
        value = self.pick(AMOUNTS)
        return (
            event_id,
            user,
            session,
            self.or_null(event_time),
            event_type,
            value,
            device,
            received_at,
        )

    def user_events(self) -> list[tuple]:
        rows = []
        for i in range(350):
            session = self.pick([f"s{i}"] * 25 + ["", "s" * 65, None, None])
            user, start = self.pick(USERS), self.time()
            for _ in range(self.random.randint(1, 6)):
                event_time = self.time(start if self.random.random() < 0.9 else None)
                event_user = user if self.random.random() < 0.98 else self.pick(USERS)
                event_id = f"e{self.random.randrange(4000)}"
                rows.append(
                    self.delivery(
                        event_id,
                        event_user,
                        session,
                        event_time,
                        self.pick(EVENT_TYPES),
                    )
                )
        crawl_start = LAST_DAY - timedelta(7)
        for i in range(700):
            event_time = crawl_start + timedelta(seconds=self.random.randrange(900))
            event_type = self.pick([VIEW] * 6 + list(STAGES))
            event_user = self.pick(["bot", None])
            rows.append(
                self.delivery(
                    f"c{i % 650}", event_user, "crawl", event_time, event_type
                )
            )
        for link in range(25):
            for user in (f"chain{link * 7 % 26}", f"chain{(link + 1) * 7 % 26}"):
                rows.append(
                    self.delivery(
                        f"l{link}{user}", user, f"link{link}", self.time(), VIEW
                    )
                )
        retried_event = self.delivery("stuck", "guest", "retry", self.time(), PAYMENT)
        return rows + self.random.sample(rows, 100) + [retried_event] * 600

    def order_id(self) -> str:
        return f"o{self.random.randrange(260)}"

    def customer_id(self) -> str:
        return f"c{self.random.randrange(220)}"

    def raw_orders(self) -> list[tuple]:
        def make_order(order_id: str, customer_id: str | None) -> tuple:
            status = self.pick(
                ["delivered", "delivered", "canceled", "unavailable", None]
            )
            return order_id, customer_id, self.or_null(self.time()), status

        rows = [
            make_order(self.order_id(), self.or_null(self.customer_id()))
            for _ in range(250)
        ]
        rows += [make_order(self.order_id(), "busy") for _ in range(120)]
        return [*rows, make_order("o1", "crowded"), *[make_order("o2", "c2")] * 120]

    def raw_payments(self) -> list[tuple]:
        def make_payment(order_id: str | None) -> tuple:
            method = self.pick(["card", "card", "Card", "voucher", "", None])
            return order_id, self.pick(AMOUNTS), 1, method, self.time()

        rows = [make_payment(self.or_null(self.order_id())) for _ in range(400)]
        return [
            *rows,
            make_payment("o1"),
            *[make_payment("o2")] * 150,
            *[make_payment(None)] * 100,
        ]

    def raw_customers(self) -> list[tuple]:
        def make_customer(customer_id: str) -> tuple:
            state = self.pick(["XA", "XB", "xa", "", None])
            return customer_id, self.pick(USERS), self.pick(EDGE_CASE_STRINGS), state

        ids = (
            [self.customer_id() for _ in range(250)]
            + ["busy", "busy", "c2"]
            + ["crowded"] * 130
        )
        return [make_customer(customer_id) for customer_id in ids]

    def store_orders(self) -> list[tuple]:
        categories = ["Toys"] * 6 + ["toys", "Books", "", None]
        rows = [
            (
                f"ORD_{i}",
                self.pick(USERS),
                self.or_null(self.time()),
                self.pick(AMOUNTS),
                self.pick(categories),
                self.pick(EDGE_CASE_STRINGS),
            )
            for i in range(400)
        ]
        return [*rows, ("ORD_alone", "u1", LAST_DAY, Decimal(1), "Lamps", None)]

    def unpaid_sessions(self) -> list[tuple]:
        gaps = [None, [], [2], [0, -3, None], [5, 4, 3, 2, 1], [2**31 - 1]]
        return [
            (
                self.pick([f"VIS_{i}", f"ORD_{i}"]),
                self.pick(USERS),
                self.or_null(self.time()),
                self.pick(AMOUNTS),
                self.pick([0, 1, 2, 2, 3, -1, 9, None]),
                self.pick([True, False, None]),
                self.pick(gaps),
            )
            for i in range(300)
        ]

    def csv_line(self, fields: list[str]) -> str:
        fields = self.pick([fields] * 12 + [fields[:-1], fields[:2], [*fields, ""], []])
        quote_all = self.random.random() < 0.2
        return ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if quote_all or set(field) & set(',"')
                else field
            )
            for field in fields
        )

    def csv_id(self) -> str:
        return self.pick(
            [user for user in USERS if user is not None and "\n" not in user]
        )

    def event_csv_lines(self) -> list[tuple]:
        lines = [
            None,
            "",
            "event_id",
            '"event_id","user_id"',
            "event_id,a,b,2024-01-01 00:00:00,c",
        ]
        for _ in range(600):
            event_id = self.pick([f"e{self.random.randrange(500)}"] * 2 + ["again"])
            event_type = self.pick(
                [*STAGES, *STAGES, "Other, with comma", "é" * 32, "é" * 33, ""]
            )
            timestamp = self.pick(TIMESTAMP_STRINGS)
            amount = self.pick(AMOUNT_STRINGS)
            user, session = self.csv_id(), self.csv_id()
            lines.append(
                self.csv_line([event_id, user, session, timestamp, event_type, amount])
            )
        return [(i * 3, "kiosk.csv", line) for i, line in enumerate(lines)]

    def order_csv_files(self) -> list[tuple]:
        default_header = [
            "order_id",
            "user_id",
            "order_timestamp",
            "transaction_amount_inr",
        ]
        headers = [
            default_header,
            default_header[::-1],
            default_header[:3],
            ["note", *default_header, ""],
            default_header[1:],
            [" order_id"],
        ]
        pools = {
            "order_timestamp": TIMESTAMP_STRINGS,
            "transaction_amount_inr": AMOUNT_STRINGS,
        }
        contents = [
            None,
            "",
            "\n",
            ",".join(default_header),
            "\n" + ",".join(default_header) + "\na,b,c,d",
        ]
        for num_rows in [150] + [6] * 40:
            header = default_header if num_rows > 6 else self.pick(headers)
            records = [
                [
                    self.pick(pools[name]) if name in pools else self.csv_id()
                    for name in header
                ]
                for _ in range(num_rows)
            ]
            line_ending = self.pick(["\n", "\r\n"])
            lines = map(self.csv_line, [header, *records])
            contents.append(line_ending.join(lines) + self.pick([line_ending, ""]))
        return [(i, f"{i}.csv", content) for i, content in enumerate(contents)]

    def fx_rates(self) -> list[tuple]:
        rates = [
            Decimal(text) for text in ("18.5", "19.01", "19.0300", "19.5", "0", "-1")
        ] + [None]
        last_date: date = LAST_DAY.date()
        return [
            (last_date - timedelta(days), self.pick(rates))
            for days in range(7, 500, 11)
        ]

    def events(self) -> list[tuple]:
        event_types = [
            "view",
            "click",
            "click",
            "signup",
            "purchase",
            "error",
            VIEW,
            None,
        ]
        values = [1.005, 2.675, -0.125, 10.0, 1e10, float("nan"), float("inf"), None]
        return [
            (
                event_id,
                self.or_null(self.time()),
                self.or_null(self.random.randrange(9)),
                self.pick(event_types),
                self.pick(values),
            )
            for event_id in range(500)
        ]


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to ``<name>.parquet``. Values must follow the schema's column order."""
    schema = SCHEMAS[name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def write_edge_case_shop(folder: Path, seed: int = 1) -> str:
    """Generate every shop table and write its rows in random order."""
    generator = _ShopDataGenerator(seed)
    for name in SCHEMAS:
        rows = getattr(generator, name)()
        write_table(folder, name, generator.random.sample(rows, len(rows)))
    return str(folder)


def write_empty_shop(folder: Path) -> str:
    """Write every shop table with its schema and no rows."""
    for name in SCHEMAS:
        write_table(folder, name, [])
    return str(folder)
