"""Tests that reports return hand-computed results on a small synthetic snapshot."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from daytally.plans import catalog, checks
from tests import snapshots
from tests.support import (
    TRUNCATED_PARQUET,
    FEB_18,
    JAN_19,
    MAR_19,
    to_multiset,
    make_transaction,
)

APR_01 = date(2020, 4, 1)
JAN_20_NIGHT = datetime(2020, 1, 20, 2)
JAN_23_NIGHT = datetime(2020, 1, 23, 2)
FEB_19_NIGHT = datetime(2020, 2, 19, 2)
FEB_25_NIGHT = datetime(2020, 2, 25, 2)
MAR_20_NIGHT = datetime(2020, 3, 20, 2)
APR_02_NIGHT = datetime(2020, 4, 2, 2)
HOUR = timedelta(hours=1)

# Columns: folder_date, file_id, uploaded_at, transaction_id, terminal_id, tx_amount, tx_fraud.
RECORDS = [
    (JAN_19, 1, JAN_20_NIGHT, 1, 70, "10.00", 0),
    (JAN_19, 1, JAN_20_NIGHT, 2, 70, "-2.50", 0),
    (JAN_19, 1, JAN_20_NIGHT, 3, 71, None, None),
    (JAN_19, 2, JAN_23_NIGHT, 4, 70, "100.00", 1),
    (FEB_18, 3, FEB_19_NIGHT, 5, 70, "1.00", 0),
    (MAR_19, 4, MAR_20_NIGHT, 6, None, "5.00", 1),
    (MAR_19, 4, MAR_20_NIGHT, 7, None, "6.00", 1),
    (MAR_19, 4, MAR_20_NIGHT, 8, 71, "7.00", 2),
]
CSV_FILES = [
    ("a.csv", JAN_20_NIGHT, ["# note", "3,4", "x", "10"]),
    ("copy.csv", JAN_23_NIGHT, ["# note", "3,4", "x", "10"]),
    ("turned.csv", JAN_23_NIGHT, ["10", "x", "3,4", "# note"]),
    ("blank.csv", JAN_23_NIGHT, [" "]),
    ("a.txt", JAN_20_NIGHT, ["1000"]),
]
LOOSE_FILES = [
    ("2020-01-19", "_SUCCESS", b"", JAN_20_NIGHT),
    ("2020-02-18", "cut.parquet", TRUNCATED_PARQUET, FEB_25_NIGHT),
    ("2020-04-01", "none.parquet", None, APR_02_NIGHT),
    ("tmp", "none.parquet", None, JAN_20_NIGHT),
]
REQUESTS = [
    (1, JAN_20_NIGHT - HOUR, "row_count", "b", "2020-01-19"),
    (2, JAN_20_NIGHT, "row_count", "b", "2020-01-19"),
    (3, FEB_19_NIGHT + HOUR, "row_count", "b", "2020-02-18"),
    (4, FEB_25_NIGHT + HOUR, "row_count", "b", "2020-02-18"),
    (5, APR_02_NIGHT, "row_count", "b", "2020-04-01"),
    (6, APR_02_NIGHT, "row_count", "b", "2020-3-19"),
    (7, APR_02_NIGHT, "row_count", "", "2020-03-19"),
    (8, APR_02_NIGHT, "rowcount", None, None),
    (9, JAN_20_NIGHT, "csv_sum", "b", "no date"),
]


def accepted(request_id, day):
    output_path = f"s3a://b/output_data/{day}_row_count.parquet"
    return request_id, "ok", f"s3a://b/data/input/{day}/", output_path


EXPECTED_RESULTS = {
    "job_argument_check": [
        *map(accepted, range(1, 6), (JAN_19, JAN_19, FEB_18, FEB_18, APR_01)),
        (6, "bad_date", None, None),
        (7, "no_bucket", None, None),
        (8, "unknown_job", None, None),
        (9, "ok", "s3a://b/input_data/*.csv", "s3a://b/output_data/sum_data.parquet"),
    ],
    "hourly_row_count_runs": [
        (1, JAN_19, "missing", None),
        (2, JAN_19, "ok", 3),
        (3, FEB_18, "ok", 1),
        (4, FEB_18, "error", None),
        (5, APR_01, "empty", None),
    ],
    "hourly_csv_sum_runs": [(9, JAN_20_NIGHT, 1, 13)],
    "published_row_counts": [
        (JAN_19, 2, 3, 0),
        (FEB_18, 3, 1, 1),
        (APR_01, 5, None, 0),
    ],
    "stale_date_recount": [(JAN_19, JAN_20_NIGHT, 1, 4)],
    "unrequested_date_backfill": [(MAR_19, 3)],
    "file_inventory": [
        ("2020-01-19", True, 2, 0, 0, 1, JAN_23_NIGHT),
        ("2020-02-18", True, 1, 0, 1, 0, FEB_25_NIGHT),
        ("2020-03-19", True, 1, 0, 0, 0, MAR_20_NIGHT),
        ("2020-04-01", True, 0, 1, 0, 0, APR_02_NIGHT),
        ("tmp", False, 0, 1, 0, 0, JAN_20_NIGHT),
    ],
    "row_count_per_file": [
        (JAN_19, 1, 3, 0.75, JAN_20_NIGHT),
        (JAN_19, 2, 1, 0.25, JAN_23_NIGHT),
        (FEB_18, 3, 1, 1.0, FEB_19_NIGHT),
        (MAR_19, 4, 3, 1.0, MAR_20_NIGHT),
    ],
    "date_control_totals": [
        (JAN_19, 4, 3, Decimal("107.50"), Decimal("100.00")),
        (FEB_18, 1, 1, Decimal("1.00"), None),
        (MAR_19, 3, 3, Decimal("18.00"), Decimal("11.00")),
    ],
    "arrival_delay_check": [
        (JAN_19, 1, 3, 0.75),
        (JAN_19, 4, 1, 1.0),
        (FEB_18, 1, 1, 1.0),
        (MAR_19, 1, 3, 1.0),
    ],
    "csv_file_totals": [
        *((name, 4, 1, 1, 2, 13) for name in ("a.csv", "copy.csv", "turned.csv")),
        ("blank.csv", 1, 1, 0, 0, None),
    ],
    "copied_csv_files": [("copy.csv", "a.csv", 13)],
    "terminal_label_counts": [
        (70, 4, 1, 0, 0.25),
        (71, 2, 0, 2, None),
        (None, 2, 2, 0, 1.0),
    ],
    "amount_summary_per_label": [
        (0, 3, *map(Decimal, "-2.5 -2.5 1 10 10 10".split()), 8.5 / 3),
        (1, 3, *map(Decimal, "5 5 6 100 100 100".split()), 37.0),
        (2, 1, *[Decimal(7)] * 6, 7.0),
        (None, 0, *[None] * 7),
    ],
    "label_counts_either_spelling": [(0, 4, 3, 1), (1, 1, 1, 0), (None, 2, 1, 1)],
    "sample_label_bias": [
        (0, 3, 3, 0.6, 0.375),
        (1, 1, 3, 0.2, 0.375),
        (None, 1, 1, 0.2, 0.125),
        (2, 0, 1, 0.0, 0.125),
    ],
}


def rows_to_dicts(table_name, rows):
    return [dict(zip(snapshots.SCHEMAS[table_name].names, row)) for row in rows]


def make_record(day, file_id, uploaded_at, transaction_id, terminal_id, amount, label):
    file_metadata = {"folder_date": day, "file_id": file_id, "uploaded_at": uploaded_at}
    amount = amount and Decimal(amount)
    return (
        make_transaction(
            transaction_id, terminal_id=terminal_id, tx_amount=amount, tx_fraud=label
        )
        | file_metadata
    )


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    csv_rows = [
        (file_name, line_number, line, uploaded_at)
        for file_name, uploaded_at, lines in CSV_FILES
        for line_number, line in enumerate(lines, start=1)
    ]
    return snapshots.write(
        tmp_path_factory.mktemp("tiny"),
        tx_records=[make_record(*row) for row in RECORDS],
        tx_reissued=[
            make_record(*RECORDS[-1]) | {"fraud_tx": label} for label in (0, None)
        ],
        csv_lines=rows_to_dicts("csv_lines", csv_rows),
        loose_files=rows_to_dicts("loose_files", LOOSE_FILES),
        job_requests=rows_to_dicts("job_requests", REQUESTS),
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_returns_expected_rows(spark, tiny, name):
    report = (catalog.READ_ONLY_PLANS | catalog.WRITE_PLANS)[name]
    assert to_multiset(report(spark, tiny)) == to_multiset(EXPECTED_RESULTS[name])


def test_daily_volume_is_compared_to_trailing_seven_day_median(spark, tmp_path):
    cases = [(4, None, "unknown")] * 7
    cases += [
        (1, 4, "low"),
        (2, 4, "ok"),
        (0, 4, "no_rows"),
        (8, 4, "ok"),
        (9, 4, "high"),
    ]
    expected = [
        (JAN_19 + timedelta(offset), *case) for offset, case in enumerate(cases)
    ]
    rows = [
        make_record(day, *RECORDS[0][1:])
        for day, count, _, _ in expected
        for _ in range(count)
    ]
    report_df = checks.daily_volume_check(
        spark, snapshots.write(tmp_path, tx_records=rows)
    )
    assert to_multiset(report_df) == to_multiset(expected)
