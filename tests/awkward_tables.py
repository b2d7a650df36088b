"""Small edge-case input tables with many nulls, duplicates, ties and extreme values.

All data is synthetic, including the deliberately malformed CSV.
"""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tillvoice.schemas import INPUT_TABLES

CUSTOMER_IDS = [None, -(2**63), -5, 0, *range(1, 16), 2**63 - 1]
INVOICE_NUMBERS = [None, "", "C7", "c7", " 7", *map(str, range(40))]
STOCK_CODES = [None, "", "A", "a", "A ", "007", "7", "É", "\uffee", "🎬", "B", "C"]
DETAILS = [
    None,
    "",
    " ",
    "NULL",
    '9" tray',
    "a,b",
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "#1",
]
COUNTRIES = [None, "", "Valdoria", "VALDORIA", "Valdoria ", "Île, Sud"]
QUANTITIES = [None, -(2**31), -3, -1, 0, 1, 1, 1, 2, 2, 5, 12, 2**31 - 1]
PRICES = [
    None,
    *map(Decimal, ["-99999.999", "0", "0.001", "2.5", "2.5", "10", "99999.999"]),
]
TIMESTAMPS = [
    None,
    *map(
        datetime.fromisoformat,
        [
            "1969-12-31 23:59",
            "2021-12-31 23:59",
            "2022-01-31 23:59:59",
            "2022-02-01 00:00",
            "2022-03-13 02:00",
            "2022-03-13 02:30",
            "2022-03-13 03:01",
            "2022-03-19 12:00",
            "2022-03-20 12:00",
            "2022-09-30 23:59",
            "2022-10-01 00:00",
            "2022-11-06 01:30:00.250",
            "2022-12-31 23:59",
            "2023-01-01 00:00",
        ],
    ),
]
WORDS = """good GOOD bad bad, The isn't film É e\u0301 映画 🎬 "hi" \\""".split()
SEPARATORS = [" ", " ", " ", "  ", "\t", "\n", "\r\n", "\f", "\v", "\u00a0"]
BLANK_TEXTS = [None, "", " ", "\t\n", "the", " The the "]

VALID_FIELDS = [
    "7",
    "007",
    '"a, ""b"""',
    "-2",
    "2022-03-13 02:30:00",
    "1.2345",
    "12",
    " Île",
]
EDGE_CASE_FIELDS = [
    *["", '""', " ", "x" * 10, "x" * 11, "🎬" * 20, "y" * 1001, '"open', "1,2"],
    *[
        "+3",
        "3.0",
        "1e3",
        " 3",
        "2147483648",
        "9223372036854775808",
        "-.0005",
        "99999.9995",
    ],
    *["2022-02-30 00:00:00", "2022-02-01", "2022-2-1 0:0:0", "2022-02-01 24:00:00"],
]


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables to ``output_dir``; omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    run_dates = [date(2023, 1, day) for day in (1, 2, 3, 9)]
    author_ids = [*CUSTOMER_IDS[:-5], CUSTOMER_IDS[-1], 90, 91]
    return {
        "user_purchase": [*purchase_rows(rng, 600), (None,) * 8, (None,) * 8],
        "purchase_delivery": [
            (*row, rng.choice(run_dates)) for row in purchase_rows(rng, 40)
        ],
        "retail_csv": [
            (file_id, line_no, _generate_csv_line(rng))
            for file_id in range(80)
            for line_no in range(1, rng.randint(2, 6))
        ],
        "movie_review": [
            (n, rng.choice(author_ids), generate_review_text(rng))
            for n in range(-10, 90)
        ],
        "review_upload": [
            (
                n,
                f"desk/{rng.randrange(12)}.csv",
                rng.choice(TIMESTAMPS[-2:]),
                generate_review_file(rng)[0],
            )
            for n in range(30)
        ],
        "review_label": [
            (rng.randrange(-10, 95), "rater", rng.choice([True, True, False, None]))
            for _ in range(150)
        ],
        "sentiment_term": [
            ("good", 2),
            ("bad", -2),
            ("the", 1),
            ("é", -3),
            ("", 1),
            ("film", 0),
        ],
    }


def purchase_rows(rng: random.Random, count: int) -> list[tuple]:
    value_pools = [
        INVOICE_NUMBERS,
        STOCK_CODES,
        DETAILS,
        QUANTITIES,
        TIMESTAMPS,
        PRICES,
        CUSTOMER_IDS,
        COUNTRIES,
    ]
    rows = [tuple(map(rng.choice, value_pools)) for _ in range(count)]
    return rows + rows[: count // 10]


def generate_review_text(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(BLANK_TEXTS)
    fragments = [
        rng.choice(pool)
        for _ in range(rng.randint(1, 9))
        for pool in (SEPARATORS, WORDS)
    ]
    return "".join(fragments[rng.randint(0, 1) :]) + rng.choice(["", "", " \n"])


def generate_review_file(rng: random.Random) -> tuple[str, list[tuple]]:
    """Return the contents of a random review CSV file and its expected parsed records."""
    parsed_ids = {
        "7": 7,
        '"8"': 8,
        "-9": -9,
        "": None,
        "anon": None,
        "12.0": None,
        "9" * 20: None,
    }
    lines, records = ["cid,review_str"], []
    for _ in range(rng.choice([0, 1, 3, 8])):
        raw_id, text = rng.choice(list(parsed_ids)), generate_review_text(rng) or ""
        needs_quotes = rng.random() < 0.3 or any(char in text for char in ',"\r\n')
        field = '"' + text.replace('"', '""') + '"' if needs_quotes else text
        extra_fields = rng.choice(["", "", ",extra", ',"x\ny",'])
        lines += [f"{raw_id},{field}{extra_fields}", *[""] * rng.choice([0, 0, 1])]
        records.append((parsed_ids[raw_id], text or None))
    if rng.random() < 0.2:
        lines.append("5")
        records.append((5, None))
    terminated_lines = [line + rng.choice(["\n", "\r\n"]) for line in lines[:-1]]
    content = "".join(terminated_lines) + lines[-1] + rng.choice(["", "\n", "\r\n"])
    return ("", []) if rng.random() < 0.1 else (content, records)


def _generate_csv_line(rng: random.Random) -> str:
    fields = list(VALID_FIELDS)
    if rng.random() < 0.6:
        fields[rng.randrange(8)] = rng.choice(EDGE_CASE_FIELDS)
    return ",".join(fields[: rng.choice([0, 7, *[8] * 20])])
