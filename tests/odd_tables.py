"""Small input tables with many edge cases. All data, including the corrupted text, is synthetic test data."""

import json
import random
from datetime import date, datetime, timedelta

from tests.shop import PRODUCT_HEADER, TYPE_HEADER

DAYS = [
    date(2024, 12, 28),
    date(2024, 12, 29),
    date(2024, 12, 30),
    date(2025, 1, 2),
    date(2025, 1, 3),
]
IDS = [-(2**63), -5, 0, *range(1, 40), 2**63 - 1]
TYPE_IDS = [None, -1, 0, 1, 1, 1, 2, 3, 99, 2**63 - 1]
TYPES = [
    (None, None),
    (None, "a"),
    (1, "b"),
    (1, "b"),
    (1, None),
    (2, "c"),
    (2, "C"),
    (3, ""),
    (8, "d"),
]
PRICES = [
    None,
    -(2**31),
    -1,
    0,
    1,
    100,
    100,
    549,
    550,
    551,
    65535,
    65536,
    900000,
    2**31 - 1,
]
PRODUCT_NAMES = [
    *(
        None,
        "",
        " ",
        "null",
        "rice",
        "RICE bin",
        " Ricer\t",
        "Wild rice",
        "Ríce",
        "weiß",
        "WEISS",
        "a a A",
    ),
    *(
        "a,b",
        "two\nlines",
        "cr\rhere",
        '"quoted"',
        "back\\slash",
        "#hash",
        "no\u00a0break",
        "\uffff",
        "🌿",
    ),
    *(f"article {i}" for i in range(150)),
]
NUMERIC_STRINGS = [
    *"1234",
    " 1",
    "\t2 ",
    "+3",
    "-4",
    "007",
    "550",
    "551",
    "2147483647",
] * 4 + [
    *(
        "",
        " ",
        "1.0",
        "1e3",
        "0x1",
        "1 2",
        "+",
        "1\x7f",
        "\u00a01",
        "١",
        "2147483648",
        "9223372036854775808",
    )
]
INVALID_JSON_RECORDS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "{",
    '{"a":1} x',
    '{"a":1}{"a":2}',
    "{'a':1}",
]
WRONG_TYPE_VALUES = [None, 7, 1.5, True, ["1"], {"a": "1"}]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, enforcing only the constraints that the jobs may assume."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_product() -> tuple:
        return (
            choice(IDS),
            choice(PRODUCT_NAMES[: choice([21, len(PRODUCT_NAMES)])]),
            choice(TYPE_IDS),
            choice(PRICES),
        )

    def make_arrival_time(day: date) -> datetime:
        return datetime(day.year, day.month, day.day) + timedelta(
            hours=choice([0, 20, 24, 25, 100])
        )

    def make_csv_line(header: str, fields: list[str]) -> str:
        edge_cases = [
            "",
            " \t",
            header,
            f"\ufeff{header}",
            header.lower(),
            ",,,",
            ",".join(fields[:-1]),
            ";".join(fields),
        ]
        line = (
            choice(edge_cases)
            if rng.random() < 0.15
            else ",".join(fields) + choice(["", "", "", ",", ",,", ",extra"])
        )
        return line.replace("\n", " ").replace("\r", " ")

    def make_product_line() -> str:
        fields = [
            choice(NUMERIC_STRINGS),
            choice(PRODUCT_NAMES[1:21]),
            choice(NUMERIC_STRINGS),
            choice(NUMERIC_STRINGS),
        ]
        return make_csv_line(PRODUCT_HEADER, fields)

    def make_json_record(fields: dict[str, list]) -> str | None:
        values = {
            name: choice(WRONG_TYPE_VALUES if rng.random() < 0.05 else candidates)
            for name, candidates in fields.items()
        }
        values = {
            choice([name] * 30 + [name.upper()]): value
            for name, value in values.items()
        }
        return (
            choice(INVALID_JSON_RECORDS)
            if rng.random() < 0.1
            else json.dumps(values, ensure_ascii=choice([True, False]))
        )

    stable_products = [make_product() for _ in range(25)]
    snapshots = [
        (*row, day, make_arrival_time(day))
        for day in DAYS
        for row in stable_products
        if rng.random() < 0.8
    ]
    snapshots += [
        (*make_product(), day, make_arrival_time(day))
        for day in rng.choices(DAYS, k=100)
    ]
    snapshot_files = [
        (f"s-{i}.csv", day, make_arrival_time(day)) for i, day in enumerate(DAYS * 4)
    ]

    price_fields = {
        "UserID": ["1", "01", " 1", "", "ü", "a\nb"],
        "Price": [0, -1, 20, 0.1, 2e1, 1e-7, 10**15],
    }
    # Daylight saving time starts on this date, so some of these timestamps do not exist in the session time zone.
    spring_forward = datetime(2025, 3, 9, 1)
    prices = [
        (
            i,
            spring_forward + timedelta(minutes=choice([0, 59, 60, 90])),
            make_json_record(price_fields),
        )
        for i in range(150)
    ]
    vote_fields = {
        "id": [*map(str, range(30)), "007", "", " 7", "7\n", "-7", "9" * 18, "9" * 19],
        "creation_date": [
            "2024-12-27 00:00:00 UTC",
            "2024-02-29 23:59:59 UTC",
            "2025-03-09 02:30:00 UTC",
        ]
        * 6
        + [
            "2025-02-29 00:00:00 UTC",
            "2024-12-27 24:00:00 UTC",
            "2024-12-27",
            "2024-1-7 00:00:00 UTC",
        ],
        "post_id": ["1", "01", "2", "3", "x"],
        "vote_type_id": ["1", "2", "3"],
    }
    type_fields = [
        [choice(NUMERIC_STRINGS), choice(["tools", " tools", "Tools", " ", "", "null"])]
        for _ in range(12)
    ]
    products = [make_product() for _ in range(120)]
    return {
        "product_lines": [
            (f"p-{i % 3}.csv", i + 1, make_product_line()) for i in range(150)
        ],
        "product_type_lines": [
            ("t.csv", i + 1, make_csv_line(TYPE_HEADER, row))
            for i, row in enumerate(type_fields)
        ]
        + [("more.csv", 1, "77, unused"), ("more.csv", 2, "2147483648, null")],
        "snapshot_lines": [
            (name, i + 1, make_product_line(), day, arrived_at)
            for name, day, arrived_at in snapshot_files
            for i in range(choice([1, 2, 30]))
        ]
        + [
            (
                "header-only.csv",
                1,
                PRODUCT_HEADER,
                date(2024, 12, 1),
                datetime(2024, 12, 1),
            )
        ],
        "products": products
        + products[:10]
        + [(1000, None, None, None), (1001, "alone", 5, 7), (1002, "x", 6, None)],
        "product_types": TYPES,
        "product_snapshots": snapshots + snapshots[::7],
        "price_records": prices + prices[::5],
        "vote_records": [
            (i, spring_forward, make_json_record(vote_fields)) for i in range(200)
        ],
    }
