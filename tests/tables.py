"""Small input tables for tests. All users, addresses and corrupt values are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
BYTES = pa.binary()
TIME = pa.timestamp("us", "UTC")
WIDE_CELL = pa.struct(
    {"family": TEXT, "qualifier": BYTES, "value": BYTES, "written_at": TIME}
)

SCHEMAS = {
    "item_master": {"line_id": LONG, "line": TEXT},
    "rating_cells": {
        "user_id": TEXT,
        "family": TEXT,
        "qualifier": TEXT,
        "value": TEXT,
        "written_at": TIME,
    },
    "rating_puts": {
        "put_id": LONG,
        "user_id": TEXT,
        "item_id": TEXT,
        "value": TEXT,
        "written_at": TIME,
        "arrived_at": TIME,
    },
    "rating_rows": {"row_key": BYTES, "cells": pa.list_(WIDE_CELL)},
    "recipient_lines": {"line_id": LONG, "line": TEXT},
    "search_lines": {"line_id": LONG, "line": TEXT, "saved_at": TIME},
    "posting_lines": {"line_id": LONG, "line": TEXT, "posted_at": TIME},
    "orders": {"o_orderkey": LONG, "o_custkey": LONG},
    "lineitem": {"l_orderkey": LONG, "l_partkey": LONG, "l_quantity": pa.float64()},
    "part": {"p_partkey": LONG, "p_brand": TEXT},
}

MAY = datetime(2024, 5, 1, tzinfo=timezone.utc)
JUNE = datetime(2024, 6, 1, tzinfo=timezone.utc)
JULY = datetime(2024, 7, 1, tzinfo=timezone.utc)

# The last two items sort in opposite orders in UTF-8 and UTF-16.
ITEMS = [
    "hot",
    "a",
    "A",
    "a ",
    "b:1",
    "c,d",
    "é",
    "i10",
    "i9",
    "x" * 90,
    "j",
    "k",
    "l",
    "m",
    "ｚ",
    "😀",
]
VALUES = [
    *"1234554",
    "4.5",
    "0.1",
    "3.3",
    " 3",
    "45e-1",
    "-1",
    "-2.5",
    "-0",
    "0",
    ".5",
    "4.",
]
BAD_VALUES = [None, "", "x", "NaN", "1e999", "3,5", "４", "3\n", "1d"]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> str:
    schema = pa.schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
    return str(path)


def write_tables(tables_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            tables_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(tables_dir)


def lines(*texts: str) -> list[tuple]:
    return list(enumerate(texts, start=1))


def cells(
    ratings: dict[str, dict[str, object]], written_at: datetime = MAY
) -> list[tuple]:
    return [
        (user, "evaluation", item, str(value), written_at)
        for user, user_ratings in ratings.items()
        for item, value in user_ratings.items()
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, boundary timestamps and a hot key in each."""
    rng = random.Random(seed)
    return (
        _generate_rating_edge_cases(rng)
        | _generate_mail_edge_cases(rng)
        | _generate_purchase_edge_cases(rng)
    )


def _generate_rating_edge_cases(rng: random.Random) -> dict[str, list[tuple]]:
    def random_value():
        return rng.choice(BAD_VALUES if rng.random() < 0.1 else VALUES)

    users = ["", "U1", "ü", *(f"u{i}" for i in range(45))]
    other_items = [*ITEMS[1:], "unlisted", ""]
    items_by_user = {
        user: ["hot", *rng.sample(other_items, rng.randrange(7))] for user in users
    }
    rating_cells = [
        (
            user,
            "evaluation",
            item,
            random_value(),
            rng.choice([MAY, MAY, MAY, JUNE, JUNE + timedelta(9)]),
        )
        for user, items in (items_by_user | {"crawler": ITEMS}).items()
        for item in items
    ]
    rating_cells += cells(
        {f"fan{i}": {"j": 5, "k": 4, "l": 5, "m": 4} for i in range(4)}
    )
    rating_cells += cells({"zeros": {"a": 0}, "stray": {"unlisted": 5}})
    rating_cells += [
        ("u1", "profile", "plan", "paid", MAY),
        ("lurker", "views", "a", "9", MAY),
    ]

    puts = []
    for put_id in range(240):
        user = rng.choice(["guest"] * 6 + [None, "new", "zeros", *users[:9]])
        offset = timedelta(
            minutes=rng.randrange(100) * 30, microseconds=rng.choice([0, 0, 0, 1])
        )
        written_at = rng.choice([MAY, JUNE, MAY - timedelta(1), *[JULY + offset] * 9])
        arrived_at = written_at + timedelta(hours=rng.choice([0, 0, 0, 24, 25]))
        item = rng.choice(["hot"] * 8 + [*ITEMS, "unlisted", None])
        puts.append(
            (
                put_id,
                user,
                item,
                random_value(),
                written_at if put_id % 40 else None,
                arrived_at,
            )
        )
    puts += [
        (900, "only zeros", "a", "0", JULY, JULY),
        *rng.sample(puts, 20),
        *[puts[5]] * 30,
    ]
    rng.shuffle(puts)

    def random_wide_cell():
        family = rng.choice(["evaluation"] * 6 + ["profile", None])
        qualifier = rng.choice([b"hot", b"a", "é".encode(), b"", b"\xc0\x80", None])
        raw_value = rng.choice([b"1", b"5", b"10", b"", b"\xed\xa0\x80", None])
        written_at = rng.choice([MAY, JUNE, JULY, None])
        return dict(zip(WIDE_CELL.names, (family, qualifier, raw_value, written_at)))

    row_keys = [b"u1", b"u2", b"U1", b"fresh", b"\xff"]
    wide_rows = [
        (rng.choice(row_keys), [random_wide_cell() for _ in range(5)])
        for _ in range(30)
    ]
    return {
        "item_master": lines(*reversed(ITEMS), "", "a", "nobody"),
        "rating_cells": rating_cells,
        "rating_puts": puts,
        "rating_rows": [
            *wide_rows,
            *wide_rows[:3],
            (b"u3", []),
            (b"u3", None),
            (b"u3", [None]),
        ],
    }


def _generate_mail_edge_cases(rng: random.Random) -> dict[str, list[tuple]]:
    def random_timestamp():
        offset = timedelta(
            hours=rng.randrange(10) * 12, microseconds=rng.choice([0, 0, -1])
        )
        return JULY + offset if rng.random() < 0.9 else None

    def random_location(wildcard_weight: int) -> list[str]:
        areas = ["01", "02", "03", "04", "05", "", "NULL", "*"] + [
            "null"
        ] * wildcard_weight
        subareas = ["01", "02"] + ["null"] * wildcard_weight
        region = rng.choice(["13", "13", "1", "27", "null", "", "1\x00"])
        return [region, rng.choice(areas), rng.choice(subareas), rng.choice(subareas)]

    recipients = [
        "usr_mgr_no,mail,mail_management_id",
        "",
        "3,short",
        "4,a@b.test,",
        " 5,a@b.test,1",
    ]
    recipients += [
        "6,management_id@b.test,1",
        "1" * 19 + ",a@b.test,1",
        "-7,minus@b.test,+1,extra",
        "+08,,2",
    ]
    recipients += [
        "9,null,2",
        "10,null,2",
        "31,É@b.test,3",
        "32,é@b.test,3",
        '33,"q,r"@b.test,3',
    ]
    recipients += [
        f"{member},m{member}@b.test,{member}" for member in [*range(1, 30), 1, 1, 2]
    ]
    recipients += [f"{member}, M{member + 1}@B.TEST ,7" for member in range(11, 27)]

    members = ["1"] * 20 + ["02", " 2 ", "-7", "x2", "", "99", *map(str, range(3, 28))]
    searches = [
        ",".join(
            [
                rng.choice(members),
                f"k{i % 50}",
                rng.choice("01"),
                *random_location(wildcard_weight=3),
            ]
        )
        for i in range(170)
    ]
    searches += [f"{member},k0,1,13,null,null,null" for member in range(1, 26)]
    searches += [*searches[:8], "", "1,k1,1,13,01,01,", "2,k1,1,13,01,01,01,extra"]
    searches += ["28,k1,1,47,null,null,null"]
    rng.shuffle(searches)

    def random_posting(location: list[str]) -> str:
        sort_key = rng.choice(["9", "10", "950", "1200", "", "é"])
        name = rng.choice(["cafe", ' "bar", grill ', "☕", "ｚ", "😀", "long " * 400])
        return "\t".join([f"J{rng.randrange(90)}", sort_key, *location, name])

    postings = [random_posting(random_location(wildcard_weight=1)) for _ in range(90)]
    postings += [random_posting(["13", "01", "01", "01"]) for _ in range(45)]
    postings += [
        *postings[:8],
        "",
        "J1\t9\t13\t01\t01\t01\t",
        "\t9\t13\t01\t01\t01\tnameless\textra",
    ]
    return {
        "recipient_lines": lines(*recipients),
        "search_lines": [(*line, random_timestamp()) for line in lines(*searches)],
        "posting_lines": [(*line, random_timestamp()) for line in lines(*postings)],
    }


def _generate_purchase_edge_cases(rng: random.Random) -> dict[str, list[tuple]]:
    orders = [
        (order_key, rng.choice([1] * 20 + [None, -3, *range(2, 42)]))
        for order_key in range(120)
    ]
    quantities = [1.0, 2.0, 3.0, 7.0, 20.0, 50.0] * 3 + [
        0.0,
        -4.0,
        0.5,
        None,
        float("nan"),
        float("inf"),
    ]
    line_items = [
        (
            rng.randrange(125),
            rng.choice([7] * 60 + [None, 999, *range(120)]),
            rng.choice(quantities),
        )
        for _ in range(420)
    ]
    return {
        "orders": [*orders, (500, 77)],
        "lineitem": [*line_items, *line_items[:15]],
        "part": [
            *(
                (part_key, [None, "", *ITEMS][part_key % 15])
                for part_key in range(-2, 149)
            ),
            (149, "unsold"),
        ],
    }
