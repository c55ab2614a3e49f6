"""Test datasets. All rows, including the deliberately malformed lines, are synthetic."""

import random
from collections.abc import Callable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.sources.dataset import TABLE_SCHEMAS, UPLOAD_TABLES
from tallyhouse.sources.delimited import FEEDS, Feed
from tests.helpers import to_arrow_table

NAN, INF = float("nan"), float("inf")

# Small order and transaction samples whose reports are easy to verify by hand.
ORDER_LINES = """\
o01,10,2023-03-01,paid,1000.00
o02,11,2023-03-01,paid,1200.00
o03,12,2023-03-01,pending,849.50
o04,14,2023-03-01,paid,1050.00
o05,10,2023-03-01,cancelled,50.00
o06,13,2023-03-02,paid,2000.00
o07,10,2023-03-02,paid,800.00
o08,15,2023-03-02,pending,700.00
o09,12,2023-03-02,paid,599.00
o10,10,2023-03-02,pending,600.00
o11,11,2023-03-02,cancelled,70.00
o12,13,2023-03-03,paid,2100.00
o13,10,2023-03-03,paid,1000.00
o14,14,2023-03-03,pending,900.00
o15,15,2023-03-03,paid,949.99
o16,16,2023-03-03,paid,500.00""".splitlines()

ITEM_LINES = """\
i01,o01,Smartphone,1,600.00
i02,o01,Cable,2,25.00
i03,o02,Monitor,4,300.00
i04,o03,Printer,1,849.50
i05,o04,Keyboard,5,100.00
i06,o04,Mouse,4,25.00
i07,o05,Mouse,2,25.00
i08,o06,GamingConsole,2,650.00
i09,o07,Headset,2,150.00
i10,o08,Monitor,2,300.00
i11,o09,Tablet,1,399.00
i12,o10,Keyboard,2,100.00
i13,o12,GamingConsole,1,650.00
i14,o12,Smartphone,1,600.00
i15,o14,Tablet,2,450.00
i16,o99,Cable,1,25.00""".splitlines()

TRANSACTION_LINES = """\
transaction_id,user_id,amount,currency,transaction_date,is_fraud
t01,u1,100.00,USD,2023-01-01,0
t02,u2,50.25,USD,2023-01-01,1
t03,u1,200.00,EUR,2023-01-02,0
t03,u1,200.00,EUR,2023-01-02,0
t04,u3,,EUR,2023-01-02,0
t05,u4,5000.00,RUB,2023-01-07,1
t06,u4,-500.00,RUB,2023-01-07,0
t07,u5,75.00,GBP,2023-02-01,0
t08,u5,20.00,usd,2023-02-01,
t09,u6,10.00,,2023-02-01,2
t10,u2,40.00,USD,2024-01-07,0
t11,u7,60.00,EUR,,1""".splitlines()

LOG_LINES = """\
log_id,transaction_id,event_time,category,message
l01,t01,2023-01-01 09:00:00,auth,signed in
l02,t01,2023-01-01 09:00:05,payment,оплата принята
l03,t02,2023-01-01 10:00:00,auth,signed in
l04,t02,2023-01-01 10:00:01,alert,new device
l05,t02,2023-01-01 10:00:02,alert,new country
l06,t03,2023-01-02 11:00:00,payment,duplicated parent
,t05,2023-01-07 12:00:00,alert,no log id
l08,t99,2023-01-08 00:00:00,system,orphan
l09,,,,no parent or category""".replace(",", "\t").splitlines()

SAMPLE_LINES = {
    "transactions": TRANSACTION_LINES,
    "logs": LOG_LINES,
    "orders": ORDER_LINES,
    "items": ITEM_LINES,
}

_AMOUNTS = [
    0.0,
    0.005,
    0.015,
    0.1,
    0.15,
    1.005,
    2.675,
    -0.125,
    -7.5,
    19.99,
    4.437,
    1e9 + 0.25,
]
_NON_FINITE_AMOUNTS = [NAN, INF, -INF]
_DATES = [date(1970, 1, 1), date(2024, 2, 29), date(2035, 3, 14)] + [
    start + timedelta(days=offset)
    for start in (date(2024, 6, 24), date(2025, 6, 24))
    for offset in (0, 1, 6, 7, 8, 28, 29, 30, 31)
]
# Timestamps around New York's DST transitions, with gaps of exactly and just over 30 minutes.
_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 45),
    datetime(1970, 1, 1),
    datetime(2035, 3, 14),
] + [
    start + timedelta(minutes=minutes, microseconds=micros)
    for start in (datetime(2024, 3, 10, 1, 30), datetime(2025, 11, 2, 0, 30))
    for minutes, micros in [
        (0, 0),
        (30, 0),
        (60, 1),
        (61, 999_999),
        (90, 0),
        (150, 0),
        (1400, 7),
    ]
]
_CATEGORIES = ["auth", "payment", "settlement"] * 3 + [
    "retry",
    "alert",
    "AUTH",
    "",
    None,
]
_MESSAGES = [
    None,
    "",
    " padded ",
    "lane 12, code=0a3f x9y",
    'say "hi", \\N and c:\\dir\\',
    "two\nlines\r\nand\ta tab\r",
    "оплата 5 мс ٣ 🙂",
    "device=ABCDEF0123 device=12345",
]
_STATUSES = ["paid"] * 5 + ["pending", "pending", "cancelled", "Paid", "paid ", ""]

# For each type: parseable values, malformed values and the empty string.
_RAW_VALUES_BY_TYPE = {
    "string": [
        "k1",
        "k2",
        "k3",
        "USD",
        "paid",
        '"k1"',
        '"a,b\tc"',
        'x"y',
        " é ",
        "\\N",
        "#",
        "",
    ],
    "double": ["1.005", "0.15", "-3", "20.50", '"7.25"', "n/a", '"12,50"', "1.2.3", ""],
    "int": ["0", "1", "-1", "1", "yes", "1.0", "2147483648", ""],
    "bigint": ["0", "1", "2", "3", "4294967295", "4294967296", "-1", "2.5", ""],
    "date": [
        "2024-02-29",
        "2025-01-01",
        "2024-03-10 02:30:00",
        "2025-02-30",
        "31.12.2024",
        "",
    ],
    "timestamp_ntz": [
        "2024-03-10 02:30:00",
        "2024-01-01T23:59:59.000001",
        "unknown",
        "",
    ],
}


def write_dataset(output_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every table as Parquet, empty if missing from `tables`, and return the directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, missing or non-finite amounts and skewed keys."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_key(prefix: str, cardinality: int, *edge_cases: str | None) -> str | None:
        random_value = rng.random()
        if random_value < 0.06 and edge_cases:
            return choice(edge_cases)
        return (
            f"{prefix}1"
            if random_value < 0.33
            else f"{prefix}{rng.randrange(cardinality)}"
        )

    def make_amount(*edge_cases: None) -> float | None:
        return (
            choice([*_NON_FINITE_AMOUNTS, *edge_cases])
            if rng.random() < 0.15
            else choice(_AMOUNTS)
        )

    def make_transaction() -> tuple:
        currency = choice(["USD", "USD", "EUR", "RUB", "usd", "", None])
        ids = (make_key("t", 150, None, ""), make_key("u", 90, None, ""))
        fraud_flag = choice([0] * 12 + [1, 2, None])
        return (*ids, make_amount(None), currency, choice([*_DATES, None]), fraud_flag)

    def make_log() -> tuple:
        device_message = f"via device=zz device={rng.randrange(120):010x}f"
        message = device_message if rng.random() < 0.4 else choice(_MESSAGES)
        ids = (make_key("l", 400, None, ""), make_key("t", 170, None, ""))
        return (*ids, choice([*_TIMESTAMPS, None]), choice(_CATEGORIES), message)

    def make_order() -> tuple:
        return (
            make_key("o", 110, ""),
            make_key("u", 60, ""),
            choice(_DATES),
            choice(_STATUSES),
            make_amount(),
        )

    def make_item() -> tuple:
        quantity = choice([0, 1, 1, 2, 3, 2**32 - 1])
        price = make_amount()
        ids = (
            make_key("i", 400, ""),
            make_key("o", 120, ""),
            make_key("p", 25, "", "é", "e\u0301"),
        )
        return (*ids, quantity, 0.015 if quantity > 3 and abs(price) > 1 else price)

    def make_exchange_rate() -> tuple:
        currency = choice(["EUR", "EUR", "RUB", "RUB", "USD", "eur", "", None])
        return (
            choice([*_DATES, None]),
            currency,
            choice([1.085, 0.010501, 3.25, 0.0, -1.0, NAN, None]),
        )

    def generate_with_duplicates(
        make_record: Callable[[], tuple], count: int
    ) -> list[tuple]:
        records = [make_record() for _ in range(count)]
        return records + rng.choices(records, k=count // 10)

    def add_delivery_metadata(records: list[tuple]) -> list[tuple]:
        arrival_ids = rng.sample(range(1000), len(records))
        return [
            (arrival_id, rng.randint(1, 4), *row)
            for arrival_id, row in zip(arrival_ids, records)
        ]

    transactions = generate_with_duplicates(make_transaction, 250)
    orders = generate_with_duplicates(make_order, 200)
    return {
        "transactions_v2": transactions,
        "logs_v2": generate_with_duplicates(make_log, 600) + [(None,) * 5],
        "shop_orders": orders,
        "order_items": generate_with_duplicates(make_item, 500),
        "tx_deliveries": add_delivery_metadata(
            generate_with_duplicates(make_transaction, 12) + transactions[:12]
        ),
        "order_updates": add_delivery_metadata(
            generate_with_duplicates(make_order, 80) + orders[:10]
        ),
        **{
            UPLOAD_TABLES[name]: _generate_feed_lines(feed, rng)
            for name, feed in FEEDS.items()
        },
        "exchange_rates": [(rate_id, *make_exchange_rate()) for rate_id in range(60)],
    }


def _generate_feed_lines(feed: Feed, rng: random.Random) -> list[tuple]:
    header = feed.sep.join(feed.schema.names)

    def make_line() -> str:
        fields = [
            rng.choice(_RAW_VALUES_BY_TYPE[field.dataType.simpleString()])
            for field in feed.schema
        ]
        malformed_lines = [
            "",
            " \t ",
            header,
            "a;b;c",
            feed.sep.join(["", "", "unknown", "", ""]),
        ]
        variants = [fields] * 12 + [
            fields[:2],
            fields[:-1],
            [*fields, ""],
            [rng.choice(malformed_lines)],
        ]
        return feed.sep.join(rng.choice(variants))

    line_counts = {"first.txt": 200, "second upload+%20.txt": 150, "short.txt": 0}
    return [
        (file_name, line_no, text)
        for file_name, count in line_counts.items()
        for line_no, text in enumerate(
            [header] * feed.header + [make_line() for _ in range(count)], 1
        )
    ]
