"""Small synthetic snapshots covering the edge cases most likely to break a report."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    TRUNCATED_PARQUET,
    FEB_18,
    FIRST_EXPORT_SCHEMA,
    JAN_19,
    REISSUED_EXPORT_SCHEMA,
    MAR_19,
)

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_ID = pa.int64()
_FILE_METADATA_FIELDS = [
    ("folder_date", pa.date32()),
    ("file_id", _ID),
    ("uploaded_at", _TIME),
]
SCHEMAS = {
    "tx_records": pa.schema([*FIRST_EXPORT_SCHEMA, *_FILE_METADATA_FIELDS]),
    "tx_reissued": pa.schema([*REISSUED_EXPORT_SCHEMA, *_FILE_METADATA_FIELDS]),
    "csv_lines": pa.schema(
        {"file_name": _TEXT, "line_no": _ID, "line_text": _TEXT, "uploaded_at": _TIME}
    ),
    "loose_files": pa.schema(
        {
            "folder": _TEXT,
            "file_name": _TEXT,
            "raw_bytes": pa.binary(),
            "uploaded_at": _TIME,
        }
    ),
    "job_requests": pa.schema(
        {
            "request_id": _ID,
            "requested_at": _TIME,
            "job_name": _TEXT,
            "bucket_arg": _TEXT,
            "date_arg": _TEXT,
        }
    ),
}

# Maps each CSV line to its expected parsed value, or None if the line is invalid.
CSV_LINES = {
    "1": 1,
    "-8": -8,
    "+007": 7,
    "-0": 0,
    "0" * 30 + "12": 12,
    "2147483647": 2147483647,
    "-2147483648": -2147483648,
    "3,4": 3,
    "10,": 10,
    '"6"': 6,
    '"-6",note': -6,
    '1,"open': 1,
    ",".join(["2"] * 30_000): 2,
    "2147483648": None,
    "99999999999999999999": None,
    "field": None,
    "1.5": None,
    "1e3": None,
    "0x10": None,
    "1_000": None,
    "--1": None,
    "-": None,
    "−1": None,
    " 5": None,
    "5 ": None,
    "5\t": None,
    "5 # note": None,
    " # indented": None,
    ",9": None,
    '""': None,
    '"5': None,
    '5"': None,
    '"5" ': None,
    '""5""': None,
    '"1,2"': None,
    "пусто": None,
    "１２": None,
    "1٢": None,
    "\x005": None,
    "\x005\x00": None,
    "5\x00": None,
    "\u00a0": None,
    "5\u2028": None,
    "5\x85": None,
}
SKIPPED_CSV_LINES = ("", "  ", "\t", " \t ", "#", "#5", "# note, 5")
INCLUDED_CSV_NAMES = ("a.csv", "a (1).csv", "b+c%20[1].v2.csv", "k=v.csv", "{a,b}*.csv")
IGNORED_CSV_NAMES = ("a.CSV", "a.csv.bak", "a.txt", "_a.csv", "_k=v.csv", ".a.csv")

_COLUMN_VALUES = {
    "transaction_id": [None, -3, 2**62, *range(40)],
    "tx_datetime": [
        None,
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2020, 1, 19),
        datetime(2020, 1, 19, 23, 59, 59, 500000),
        datetime(2020, 2, 18, 9, 15),
        datetime(2020, 3, 8, 2, 30),
    ],
    "customer_id": [None, 1, 2, 10, 11, 100, 101, 9],
    "terminal_id": [None, 5, 6, 7, 8],
    "tx_amount": [
        None,
        *map(Decimal, ("0.00", "0.50", "-0.50", "12.30", "9999999999.99")),
    ],
    "tx_channel": [None, "", "pos", "POS", " pos", "online", "atm"],
    "tx_memo": [None, "", " ", "é", "é", "～", "🛒", 'a\t"b"\nc', "я" * 40_000],
}
_LABELS = [None, -1, 0, 0, 0, 1, 1, 2]
_TIMESTAMPS = [
    datetime(2020, 3, 6) + timedelta(hours=hours) for hours in (0, 1, 24, 50.5, 51, 200)
]


def write(folder: Path, **tables: list[dict]) -> str:
    """Write a snapshot as Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=100)
    return str(folder)


def awkward(seed: int = 1) -> dict[str, list[dict]]:
    """Build a snapshot with nulls, ties, skew, files uploaded in parts and malformed names.

    One duplicated row makes up a third of the first delivery.
    """
    rng = random.Random(seed)
    first_delivery = _make_first_delivery(rng)
    return {
        "tx_records": first_delivery,
        "tx_reissued": _make_redelivery(rng, first_delivery),
        "csv_lines": _make_csv_lines(rng),
        "loose_files": _make_loose_files(),
        "job_requests": _make_requests(rng),
    }


def only_requests() -> dict[str, list[dict]]:
    """Build a snapshot with job requests but no uploaded data."""
    return {"job_requests": _make_requests(random.Random(1))}


SNAPSHOT_BUILDERS = {"awkward": awkward, "only_requests": only_requests}


def _make_file_metadata(rng: random.Random, dates: list[date]) -> dict:
    return {
        "folder_date": rng.choice(dates),
        "file_id": rng.choice([-5, 9, 10]),
        "uploaded_at": rng.choice(_TIMESTAMPS),
    }


def _make_transaction(rng: random.Random, dates: list[date]) -> dict:
    values = {name: rng.choice(choices) for name, choices in _COLUMN_VALUES.items()}
    return values | {"tx_fraud": rng.choice(_LABELS)} | _make_file_metadata(rng, dates)


def _make_first_delivery(rng: random.Random) -> list[dict]:
    january = [JAN_19 + timedelta(days) for days in (0, 0, 0, 1, 2, 3, 5, 6, 7, 8, 9)]
    rows = [
        _make_transaction(rng, [*january, FEB_18, date(2020, 3, 1), MAR_19])
        for _ in range(400)
    ]
    rows += [rows[0]] * 200 + [_make_file_metadata(rng, [date(2020, 1, 29)])]
    return rng.sample(rows, len(rows))


def _make_redelivery(rng: random.Random, first_delivery: list[dict]) -> list[dict]:
    retained = [
        row
        for row in first_delivery
        if row["folder_date"] == JAN_19 and rng.random() < 0.8
    ]
    added = [
        _make_transaction(rng, [JAN_19, MAR_19, date(2020, 4, 2)]) for _ in range(30)
    ]
    return [
        row | {"fraud_tx": row["tx_fraud"], "tx_currency": rng.choice([None, "eur"])}
        for row in retained + retained[:5] + added
    ]


def _make_csv_lines(rng: random.Random) -> list[dict]:
    texts = [*CSV_LINES, *SKIPPED_CSV_LINES]
    files = {
        name: rng.sample(texts, len(texts))
        for name in INCLUDED_CSV_NAMES + IGNORED_CSV_NAMES
    }
    files |= {
        "copy.csv": files["a.csv"],
        "notes.csv": ["# none", ""],
        "words.csv": ["x"],
    }
    lines = [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
            "uploaded_at": rng.choice(_TIMESTAMPS),
        }
        for name, content in files.items()
        for line_no, text in enumerate(content, start=1)
    ]
    return rng.sample(lines, len(lines))


def _make_loose_files() -> list[dict]:
    return [
        {
            "folder": folder,
            "file_name": name,
            "raw_bytes": content,
            "uploaded_at": _TIMESTAMPS[ts_index],
        }
        for folder, name, content, ts_index in (
            ("2020-01-19", "_SUCCESS", b"", 5),
            ("2020-01-19", "_k=v.parquet", TRUNCATED_PARQUET, 0),
            ("2020-01-19", ".hidden.parquet", TRUNCATED_PARQUET, 0),
            ("2020-01-19", "upper.PARQUET", TRUNCATED_PARQUET, 0),
            ("2020-01-19", "no rows [1]%41.parquet", None, 0),
            ("2020-01-20", "zero bytes.parquet", b"", 3),
            ("2020-02-18", "cut+off.parquet", TRUNCATED_PARQUET, 2),
            ("2020-01-23", "no rows.parquet", None, 2),
            ("2020-02-01", "notes.txt", b"to follow", 1),
            ("2020-02-02", "a.parquet", None, 1),
            (
                "2020-02-02",
                "b.parquet",
                b"PAR1" + bytes(20) + b"\x08\x00\x00\x00PAR1",
                4,
            ),
            ("2020-02-30", "a.parquet", TRUNCATED_PARQUET, 1),
            ("2020-1-19", "a.parquet", TRUNCATED_PARQUET, 1),
            ("2020-01-19_old", "a.parquet", TRUNCATED_PARQUET, 1),
            ("0000-01-01", "a.parquet", None, 1),
        )
    ]


def _make_requests(rng: random.Random) -> list[dict]:
    valid_dates = [
        "2020-01-19",
        "2020-01-20",
        "2020-01-23",
        "2020-02-01",
        "2020-02-02",
        "2020-02-18",
    ]
    invalid_dates = [
        None,
        "",
        "2020-03-19\n",
        " 2020-03-19",
        "2020-3-19",
        "2020-02-30",
        "20200319",
        "%s",
    ]
    requests = [
        (
            rng.choice(_TIMESTAMPS) + timedelta(microseconds=rng.choice([-1, 0, 1])),
            rng.choice(["row_count"] * 5 + ["csv_sum"] * 2 + ["ROW_COUNT"]),
            rng.choice(["store"] * 6 + ["100%d", " ", "", None]),
            rng.choice(valid_dates * 3 + invalid_dates + ["1999-12-31"]),
        )
        for _ in range(400)
    ]
    requests += [
        (_TIMESTAMPS[n], "row_count", "store", f"2020-01-2{n}") for n in (1, 2, 4, 5)
    ]
    columns = SCHEMAS["job_requests"].names
    return [
        dict(zip(columns, (request_id, *request)))
        for request_id, request in enumerate(requests)
    ]
