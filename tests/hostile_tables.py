"""Small synthetic tables of edge-case values.

Only the platform's guarantees hold: keys and required fields. Other columns contain ties,
duplicates and outliers: 62-bit and negative sequence numbers, empty symbols, negative and infinite
numbers, and timestamps centuries away or on minute, day and time-limit boundaries.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import (
    COMMAND_TOPIC,
    EVENT_TOPIC,
    PRICE_COLUMNS,
    TABLE_SCHEMAS,
    TRADE_TOPIC,
)

LISTED_SYMBOLS = ["QX7", "NAN", "ĐÔ1", "007", "A B", "NULL"]
SYMBOLS = [*LISTED_SYMBOLS, "QX7", "QX7", "QX7", "qx7", " QX7", "", "GONE", None]
SECTORS = ["Cafés & Co", "Cafés & Co", "", "007", "a=b%20", "Cafés & Co"]
USERS = ["1", "9", "10", "01", "", "ü", None]
EMAILS = ["a@b.example", "A@b.example", "c@d.example"]
ORDER_IDS = [f"order-{number}" for number in range(40)]
ROUTES = ["login"] * 4 + ["place"] * 3 + ["register", "logout", "cancel"]
VENDOR_DAYS = ["10-09", "10-10", "10-11", "10-31", "11-27", "11-28", "11-29", "11-31"]
STATUSES = ["PENDING", "PARTIALLY_FILLED", "FILLED", "CANCELLED", "filled", ""]
DOUBLES = [
    10.0,
    10.0,
    10.1,
    9.9,
    2.675,
    0.0,
    -3.0,
    1e-7,
    99999999.995,
    math.nan,
    math.inf,
    None,
]
QUANTITIES = [1, 100, 500, 500, 1001, 0, -700, 3_000_000_000, None]
NUMERIC_STRINGS = [
    "10",
    "2.675",
    "1.015",
    "41e2",
    "4100.75",
    "-0.005",
    "+.5",
    "7.",
    "0.155",
] * 3
NUMERIC_STRINGS += ["", " 3", "NaN", "inf", "99999999.995", "1e19"]
MIDNIGHT = datetime(2025, 11, 27, 17, tzinfo=UTC)


class EdgeCaseTableGenerator:
    """Generates every table from a single random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, output_dir: Path) -> None:
        for name, schema in TABLE_SCHEMAS.items():
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
            rows = getattr(self, name)()
            self.random.shuffle(rows)
            pq.write_table(
                pa.Table.from_pylist(rows, arrow_schema), output_dir / f"{name}.parquet"
            )

    def log(self, count: int, row_factory, replayed: bool = False) -> list[dict]:
        rows = [
            {"seq": n - 5 if n < 20 else 2**62 + n, **row_factory()}
            for n in range(count)
        ]
        return rows + self.random.sample(rows, count // 10 if replayed else 0)

    def instant(self) -> datetime:
        hours = self.pick([0, 0, 9, 9, 15, 33])
        seconds = self.pick([0, 1, 59, 60, 70, 300, 1800])
        boundary_offset = timedelta(microseconds=self.pick([0, 0, 1]))
        midnight = MIDNIGHT.replace(year=self.pick([2025] * 20 + [1500, 1969, 9000]))
        return midnight + timedelta(hours=hours, seconds=seconds) - boundary_offset

    def maybe(self, value):
        return None if self.random.random() < 0.05 else value

    def stocks(self) -> list[dict]:
        names = ["Mar & Sons", "mar", "đô", "Mar & Sons", "%_", "😀"]
        return [
            {
                "stock_id": -n,
                "stock_symbol": symbol,
                "stock_name": names[n],
                "major": SECTORS[n],
            }
            | {"market_name": ""}
            for n, symbol in enumerate(LISTED_SYMBOLS)
        ]

    def accounts(self) -> list[dict]:
        return [
            {
                "user_id": user_id,
                "user_name": "",
                "user_email": email,
                "balance": balance,
            }
            for user_id, email, balance in zip(
                [1, 10, 2**60], EMAILS, [None, -5, 7], strict=True
            )
        ]

    def api_requests(self) -> list[dict]:
        def make_request():
            return {
                "received_at": self.instant(),
                "route": self.pick(ROUTES),
                "user_email": self.pick(
                    [*EMAILS * 3, " a@B.example ", "Đ@Ô.x", "a@b", "", None]
                ),
                "user_name": self.maybe(""),
                "password_ok": self.pick([True, False, False, None]),
                "order_id": self.pick([*ORDER_IDS, "ORDER-1", " order-1", None]),
                "user_id": self.pick([*USERS, "1", "1", str(2**60)]),
                "stock_symbol": self.pick(SYMBOLS),
                "order_type": self.maybe(self.pick(["BUY", "SELL"])),
                "price": self.pick(
                    ["10", "10.10", "9.900", "10", self.pick(NUMERIC_STRINGS)]
                ),
                "quantity": self.pick(
                    ["0", "5", "12", "-0", "2147483647", "2147483648"]
                ),
            }

        return self.log(900, make_request)

    def trade(self) -> dict:
        return {
            "trade_id": self.maybe(self.pick(["", *map(str, range(300))])),
            "stock_symbol": self.pick(SYMBOLS),
            **{
                f"{side}_order_id": self.maybe(self.pick(ORDER_IDS))
                for side in ("buy", "sell")
            },
            **{f"{side}_user_id": self.pick(USERS) for side in ("buy", "sell")},
            "matched_price": self.pick(
                [price for price in DOUBLES if price != 99999999.995]
            ),
            "matched_quantity": self.pick(QUANTITIES),
            "trade_timestamp": self.maybe(self.instant()),
        }

    def command(self) -> dict:
        created = self.instant().isoformat()
        return {
            "order_id": self.maybe(self.pick(["", *ORDER_IDS[:12]])),
            "user_id": self.pick(USERS),
            "stock_symbol": self.pick(SYMBOLS),
            "order_type": self.maybe(self.pick(["BUY", "sell"])),
            "price": self.pick(DOUBLES),
            "quantity": self.pick(QUANTITIES),
            "created_timestamp": self.pick(
                [created, created[:-6], created[:-6] + "Z", "", None]
            ),
            "action_type": self.pick(
                ["NEW", "new", "", None, "UPDATE", "cancel", "HALT"]
            ),
        }

    def event(self) -> dict:
        return {
            "order_id": self.pick(
                [*ORDER_IDS[:30], *ORDER_IDS[:1] * 20, "", "stranger", None]
            ),
            "status_at_event": self.maybe(self.pick(STATUSES)),
            "filled_quantity_at_event": self.pick(QUANTITIES),
            "filled_price_avg_at_event": self.pick(DOUBLES),
            "event_timestamp": self.maybe(self.instant()),
            "event_details": self.pick([None, "", 'a "line"\n\\', "😀"]),
        }

    def trades(self) -> list[dict]:
        return self.log(1200, self.trade)

    def order_commands(self) -> list[dict]:
        return self.log(600, lambda: {"received_at": self.instant(), **self.command()})

    def order_events(self) -> list[dict]:
        events = [self.event() for _ in range(200)]
        return self.log(300, lambda: self.pick(events), replayed=True)

    def topic_messages(self) -> list[dict]:
        def make_message():
            factories = {
                TRADE_TOPIC: self.trade,
                COMMAND_TOPIC: self.command,
                EVENT_TOPIC: self.event,
            }
            topic = self.pick(list(factories))
            text = json.dumps(factories[topic](), default=datetime.isoformat)
            text = (
                text.replace("NaN", '"NaN"')
                .replace("Infinity", "[1]")
                .replace('"10"', "10")
            )
            payload = self.pick(
                [text] * 20 + [text[:-9], f"{text},", f"[{text}]", "{}", "", None]
            )
            return {"received_at": self.instant(), "topic": topic, "payload": payload}

        return self.log(1500, make_message)

    def stock_orders(self) -> list[dict]:
        return [
            {
                "order_id": order_id,
                "user_id": self.pick([1, 1, 10, 99]),
                "price": Decimal("0.01"),
            }
            | {
                "stock_symbol": self.pick(["QX7", "QX7", ""]),
                "order_type": self.pick(["BUY", "x"]),
            }
            | {
                "quantity": self.pick([0, 500]),
                "filled_quantity": self.pick([None, 0, 7]),
            }
            | {
                "status": self.pick(STATUSES),
                "created_timestamp": self.maybe(self.instant()),
            }
            | {"last_updated_timestamp": self.maybe(self.instant())}
            for order_id in ORDER_IDS
        ]

    def vendor_bars(self) -> list[dict]:
        def make_bar():
            day = self.pick(VENDOR_DAYS)
            return {
                "feed_name": self.pick(["primary", "fallback", "fallback", "Primary"]),
                "ticker": self.pick(SYMBOLS),
                "bar_time": self.maybe(
                    self.pick([f"2025-{day}", f" 2025-{day}T25", f"25-{day}"])
                ),
                **{
                    name: self.maybe(self.pick(NUMERIC_STRINGS))
                    for name in (*PRICE_COLUMNS, "volume")
                },
            }

        return self.log(500, make_bar, replayed=True)

    def daily_prices(self) -> list[dict]:
        rows = []
        closes = [
            Decimal(self.pick([0, *range(700, 1300, 10)])) / 100 for _ in range(400)
        ]
        spacing = {
            "QX7": (1, 3),
            "NAN": (1, 1),
            "ĐÔ1": (31, -9),
            "": (5, 0),
            "007": (1, 40),
        }
        for symbol, (step, lag) in spacing.items():
            for bar_index in self.random.sample(range(100), 90):
                day = date(2025, 11, 28) - timedelta(bar_index * step + lag)
                close = (
                    Decimal(5)
                    if symbol == "007"
                    else closes[day.toordinal() % len(closes)]
                )
                other_prices = {
                    name: self.pick([close, close - 9, close + 1])
                    for name in PRICE_COLUMNS[:3]
                }
                rows.append(
                    {
                        "stock_symbol": symbol,
                        "bar_date": day,
                        "close_price": close,
                        **other_prices,
                    }
                    | {"volumes": self.pick(QUANTITIES[:-1])}
                )
        return rows

    def minute_bars(self) -> list[dict]:
        minutes = iter(range(10_000))

        def make_bar():
            minute = next(minutes) + self.pick([0, 0, 0, -1, -2, -3000])
            return {
                "stock_symbol": self.pick(SYMBOLS),
                "bar_time": self.maybe(MIDNIGHT + timedelta(minutes=minute)),
                **{name: self.pick(DOUBLES) for name in PRICE_COLUMNS},
                "volumes": self.pick(QUANTITIES),
            }

        return self.log(1000, make_bar, replayed=True)

    def bar_files(self) -> list[dict]:
        def make_csv_line(grain: str) -> str:
            time = self.pick(["2024-02-29", "2023-02-28", "2024-04-01", "2023-02-29"])
            time += self.pick([" 00:00:00", " 09:15:00"]) if grain == "minute" else ""
            numbers = [
                self.pick(NUMERIC_STRINGS[:-1])
                for _ in range(self.pick([5] * 9 + [4, 6]))
            ]
            return ",".join([self.pick(SYMBOLS[:-1]), time, *numbers]) + self.pick(
                ["\n", "\r\n"]
            )

        return [
            {"file_path": f"{grain}/{sector}/{name}"}
            | {"modified_at": self.pick([MIDNIGHT, self.instant()])}
            | {
                "file_text": "".join(
                    make_csv_line(grain) for _ in range(self.pick([0, 1, 30]))
                )
            }
            for grain in ("daily", "minute")
            for sector in ("Cafés & Co", "007", "a=b%20", "_x", "all", "All")
            for name in ("qx7_intraday.csv", "_.csv", "ĐÔ1.csv", "QX7.CSV")
        ]
