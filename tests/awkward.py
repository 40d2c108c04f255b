"""Generators for a small dataset of the edge cases that the table schemas allow.

All events and files are synthetic, and many are deliberately corrupted. Values are sampled
from short lists so that ties, duplicates and nulls occur in every combination.
"""

import csv
import io
import random
from datetime import timedelta
from pathlib import Path

from tests.support import HEADER, parse_timestamp, make_event, write_data_folder

NAN, INFINITY = float("nan"), float("inf")

# Column name -> (common values, rare edge-case values).
FIELD_VALUES = {
    "InvoiceNo": (
        [str(number) for number in range(100, 124)] + ["C7", "C8", "C9"],
        [None, "", "  ", " 100", "c7", "\t"],
    ),
    "StockCode": (
        ["MUG", "KITE", "VASE", "SHIP"],
        [None, "", "mug", "MUG ", "\U0001f600", "￮"],
    ),
    "Description": (
        ["Mug", " Mug ", 'Kite, 12"', "Vase é"],
        [None, "", " ? ", "??", "\tMug", "\N{NBSP}", 'a,"b' * 3000],
    ),
    "Quantity": ([1, 1, 2, 3, 12], [None, 0, -1, -(2**31), 2**31 - 1]),
    "UnitPrice": ([0.1, 1.005, 2.675, 4.35, 10.0], [None, 0.0, -0.0, -2.5, 0.0049]),
    "CustomerID": ([1, 2, 3, 2**40, None], [0, -5]),
    "Country": (
        ["Avrenia", "Avrenia", "Côte Verdane", None],
        ["", " ", "AVRENIA", "\N{NBSP}"],
    ),
    "order_status": (
        ["normal", "Normal ", "shipped", "updated", "updated", None, " CANCELLED"],
        ["", "canceled", "deleted", "cancelled\t"],
    ),
    "event_source": (["web", "API ", "TÉLÉPHONE", None], ["", " "]),
    "ingest_batch_id": (["batch-9", "batch-10", None], ["", "unknown", "zulu"]),
    "promo_code": ([None, None, "", "SPRING10"], [" spring10 ", " "]),
    "_rescued_data": (
        [None],
        [
            *(
                "",
                "{}",
                "null",
                "[1]",
                '{"a":',
                '{"a":1} x',
                "{'a':1}",
                '{"a":1},{"b":2}',
            ),
            *(
                '{"gift_wrap":"true"}',
                '{"quantity":null,"n":7}',
                '{"Quantity":"3 pcs"}',
            ),
            *('{"_line":"1,2"}', ' {"nested":{"a":[1,true]}} '),
        ],
    ),
}
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2/30/2025 1:00",
        "13/1/2025 1:00",
        "1/1/25 1:00",
        "1/1/2025 24:00",
        "1/1/2025",
    ),
    *(" 1/1/2025 1:00", "1/1/2025 1:00\n", "1/1/2025 1:5", "1/1/2025 1:00:30"),
    *(
        "2025-01-01 01:00:00",
        "2025-01-01 01:00:00.5",
        "2025-02-30 01:00:00",
        "03/09/2025 02:30",
    ),
]
NUMERIC_STRINGS = [
    *(
        "+3",
        " 4 ",
        "\t5",
        "007",
        "3.5",
        "3.0",
        "1e2",
        ".5",
        "5.",
        "2d",
        "3 pcs",
        "3,5",
        "¤2",
    ),
    *(
        "2147483648",
        "9223372036854775808",
        "NaN",
        "nan",
        "-Infinity",
        "0x10",
        "٣",
        " ",
        "-",
    ),
]
# The second timestamp falls in a daylight saving gap of the test session's time zone.
TIMESTAMPS = [
    *("2025-01-06 08:00", "2025-03-09 02:30", "2025-03-10 08:00", "2025-03-17 08:00"),
    *("2025-06-30 23:00", "2025-11-02 00:30", "2025-11-30 23:00", "2025-12-08 08:00"),
]
DELAYS = [0, 0, -0.5, 1800, 3600, 3600.000001, 12 * 3600, 13 * 3600.0001]


def make_edge_case_event(rng: random.Random) -> dict:
    """Generate a raw event in which each field has a small probability of being an edge case."""
    row = {
        name: rng.choice(rare if rng.random() < 0.04 else common)
        for name, (common, rare) in FIELD_VALUES.items()
    }
    if row["StockCode"] == "mug":
        row["UnitPrice"] = rng.choice([NAN, INFINITY, 1.0])
    order_ts = parse_timestamp(rng.choice(TIMESTAMPS))
    row["InvoiceDate"] = (
        f"{order_ts.month}/{order_ts.day}/{order_ts.year} {order_ts.hour}:{order_ts:%M}"
    )
    if rng.random() < 0.05:
        row["InvoiceDate"] = rng.choice(EDGE_CASE_DATES)
    ingest_ts = parse_timestamp(rng.choice(TIMESTAMPS)) + timedelta(
        seconds=rng.choice(DELAYS)
    )
    return row | {"ingest_ts": None if rng.random() < 0.2 else ingest_ts}


def make_edge_case_events(rng: random.Random, count: int) -> list[dict]:
    """Generate events with many duplicates, either exact or with one or two fields changed."""
    rows = []
    for _ in range(count):
        row = make_edge_case_event(rng)
        if rows and rng.random() < 0.4:
            changed_fields = rng.sample(sorted(row), rng.randrange(3))
            row = rng.choice(rows) | {name: row[name] for name in changed_fields}
        rows.append(row)
    return rows


def stringify_numbers(rng: random.Random, row: dict) -> dict:
    """Return the event with its numeric fields as strings, some of them unparseable."""
    string_fields = {
        name: rng.choice(NUMERIC_STRINGS) if rng.random() < 0.2 else str(row[name])
        for name in ("Quantity", "UnitPrice", "CustomerID")
        if row[name] is not None
    }
    return row | string_fields


def make_malformed_csv(rng: random.Random) -> str:
    """Generate CSV content with schema drift, varying line endings and malformed lines."""
    columns = HEADER.split(",") + rng.choice(
        [[], ["gift_wrap"], ["CustomerId", "Country", "a.b"]]
    )
    if rng.random() < 0.3:
        columns = rng.sample(columns, len(columns) - 1)
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])

    def format_line(fields: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [format_line(columns)]
    for row in make_edge_case_events(rng, 30):
        fields = stringify_numbers(rng, row)
        line = format_line(
            [fields.get(name, rng.choice(["", "TRUE", "12"])) for name in columns]
        )
        malformed_lines = [line[: len(line) // 2], line + ",x", "", " ", lines[0]]
        lines.append(rng.choice(malformed_lines) if rng.random() < 0.15 else line)
    newline = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\N{BOM}", newline])
        + newline.join(lines)
        + rng.choice(["", newline])
    )


def write_edge_case_data(data_dir: Path, seed: int = 1) -> str:
    """Write all four input tables and return the data directory."""
    rng = random.Random(seed)
    events = make_edge_case_events(rng, 3000)
    contents = [make_malformed_csv(rng) for _ in range(10)]
    contents += [contents[0], "", "", "\N{BOM}", "\r\n\n", HEADER, "only,these\n,\n"]
    file_names = [
        "a b+c%20.csv",
        "_hidden.csv",
        ".dot",
        "é[1]*.csv",
        "../up:side",
        "plain.csv.gz",
    ]
    file_names += [f"orders_{number}.csv" for number in range(len(contents))]
    files = [
        {
            "file_name": name,
            "landed_at": parse_timestamp(f"2026-02-{rng.choice([14, 15])}"),
            "content": text,
        }
        for name, text in zip(file_names, contents)
    ]
    backfill = [stringify_numbers(rng, row) for row in events[2600:]]
    return write_data_folder(
        data_dir, events[:2000], events[2000:2600], backfill, files
    )


def write_boundary_data(data_dir: Path) -> str:
    """Write a dataset with calendar boundary dates and two order lines whose keys collide."""
    timestamps = {
        "1/1/0001 0:00": "0001-01-03 00:10",
        "10/10/1582 1:00": "1582-10-10 01:00",
        "12/31/1969 23:59": "1969-12-31 23:59:59.5",
        "12/31/9999 23:59": "9999-12-31 23:59:59.999999",
    }
    orders = [
        make_event(InvoiceNo=day, InvoiceDate=day, ingest_ts=parse_timestamp(t))
        for day, t in timestamps.items()
    ]
    kite_orders = [row | {"StockCode": "KITE"} for row in orders]
    deletes = [row | {"order_status": "deleted"} for row in kite_orders]
    key_collisions = [
        make_event(InvoiceNo="a||b", StockCode="c", Quantity=5),
        make_event(InvoiceNo="a", StockCode="b||c"),
    ]
    updates = [row | {"Quantity": 3} for row in orders + kite_orders]
    return write_data_folder(
        data_dir, orders + kite_orders + deletes + key_collisions, updates
    )
