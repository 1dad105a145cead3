"""Test duplicate ID checks and as-of totals against pure Python reference implementations."""

import random
from datetime import datetime, timedelta

from daytally.operators.checks import repeated_ids
from daytally.operators.timeline import totals_as_of
from tests.support import FEB_18, JAN_19, MAR_19, to_multiset


def test_repeated_ids_at_bitmask_and_int64_boundaries(spark):
    rng = random.Random(7)
    boundary_ids = [
        None,
        -(2**63),
        -(2**63) + 63,
        2**63 - 1,
        2**32,
        2**38,
        *range(-66, 131),
    ]
    rows = [
        (rng.choice([JAN_19, FEB_18, MAR_19]), rng.choice(boundary_ids))
        for _ in range(900)
    ]
    rows += [(FEB_18, 63)] * 450 + [(MAR_19 + timedelta(1), None)]

    expected, seen_ids = [], set()
    for day in sorted({day for day, _ in rows}):
        ids = [transaction_id for row_day, transaction_id in rows if row_day == day]
        n_null = ids.count(None)
        distinct_ids = set(ids) - {None}
        n_new = len(distinct_ids - seen_ids)
        n_seen = len(distinct_ids & seen_ids)
        expected.append(
            (
                day,
                len(ids),
                n_null,
                n_new,
                n_seen,
                len(ids) - n_null - len(distinct_ids),
            )
        )
        seen_ids |= distinct_ids

    result_df = repeated_ids(
        spark.createDataFrame(rows, "date DATE, transaction_id LONG")
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_totals_as_of_sums_uploads_per_key_up_to_request_time(spark):
    rng = random.Random(8)
    timestamps = [
        datetime(2020, 3, 6) + timedelta(hours=6 * step) for step in range(40)
    ]
    requests = [
        (request_id, rng.choice("abc"), rng.choice(timestamps))
        for request_id in range(120)
    ]
    uploads = [
        (rng.choice("ab"), rng.choice(timestamps), rng.choice([None, -2, 5]))
        for _ in timestamps
    ]

    totals = totals_as_of(
        spark.createDataFrame(
            requests, "id INT, kind STRING, requested_at TIMESTAMP_NTZ"
        ),
        spark.createDataFrame(
            uploads, "kind STRING, uploaded_at TIMESTAMP_NTZ, amount INT"
        ),
        ["amount"],
        keys=["kind"],
    )

    assert to_multiset(totals.select("id", "amount")) == to_multiset(
        (
            request_id,
            sum(
                amount or 0
                for key, ts, amount in uploads
                if key == kind and ts <= requested_at
            ),
        )
        for request_id, kind, requested_at in requests
    )
