"""Tests for the jobs that sample and preview a date folder."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daytally.jobs.sampling import preview_folder, sample_first_file
from daytally.schemas import TRANSACTION_SCHEMA
from tests.support import (
    TRUNCATED_PARQUET,
    JAN_19,
    REISSUED_EXPORT_SCHEMA,
    to_multiset,
    make_transaction,
    transactions,
)

LONG_MEMO = "a memo of well over twenty characters"


@pytest.fixture
def log(caplog):
    """Provide a callable that returns the log output captured so far."""
    caplog.set_level(logging.INFO, "daytally")
    return lambda: "\n".join(caplog.messages)


def test_sample_reads_only_first_file(spark, bucket, log):
    rows = [
        make_transaction(1000 + n, tx_memo=LONG_MEMO, tx_fraud=None) for n in range(8)
    ]
    bucket.put_rows(JAN_19, "part [1] 5%.parquet", rows)
    bucket.put_bytes(JAN_19, "part [2].parquet", TRUNCATED_PARQUET)
    bucket.put_bytes(JAN_19, "_part.parquet", TRUNCATED_PARQUET)

    sample = sample_first_file(spark, bucket, JAN_19)

    assert sample.source.endswith("/2020-01-19/part [1] 5%.parquet")
    assert sample.file_rows == 8
    assert sample.rows.schema == TRANSACTION_SCHEMA
    stored_rows = pq.read_table(Path(bucket.output("sample_data.parquet"))).to_pylist()
    assert len(stored_rows) == 5 and to_multiset(stored_rows) == to_multiset(
        sample.rows
    ) <= to_multiset(rows)
    logged_ids = {
        row["transaction_id"] for row in rows if f"\n{row['transaction_id']} " in log()
    }
    assert logged_ids == {row["transaction_id"] for row in stored_rows}
    for expected_text in (
        "tx_amount: decimal(12,2)",
        "sample of 5 rows",
        LONG_MEMO,
        "NULL     | 5",
    ):
        assert expected_text in log()


def test_sample_skips_empty_files_unless_all_are_empty(spark, bucket):
    bucket.put_rows(JAN_19, "a.parquet", [])
    assert sample_first_file(spark, bucket, JAN_19).rows.collect() == []
    bucket.put_rows(JAN_19, "b [1].parquet", transactions(2))
    bucket.put_rows(JAN_19, "c.parquet", transactions(3))
    sample = sample_first_file(spark, bucket, JAN_19)
    assert sample.source.endswith("/2020-01-19/b [1].parquet") and sample.file_rows == 2
    assert to_multiset(sample.rows) == to_multiset(transactions(2))


def test_rerun_overwrites_sample_and_respects_max_rows_per_file(
    spark, bucket, tmp_path
):
    output_path = tmp_path / "sample_data.parquet"
    bucket.put_rows(JAN_19, "a.parquet", transactions(7))
    sample_first_file(spark, bucket, JAN_19, 2, str(output_path))

    sample = sample_first_file(
        spark, bucket, JAN_19, 50, str(output_path), max_rows_per_file=3
    )

    assert to_multiset(sample.rows) == to_multiset(transactions(7))
    assert sorted(
        pq.read_metadata(file).num_rows for file in output_path.glob("*.parquet")
    ) == [1, 3, 3]


def test_values_are_truncated_in_log_but_not_in_stored_sample(spark, bucket, log):
    bucket.put_rows(JAN_19, "a.parquet", [make_transaction(tx_memo=LONG_MEMO)])
    sample = sample_first_file(spark, bucket, JAN_19, cell_width=20, label=None)
    assert "a memo of well ov..." in log()
    assert LONG_MEMO not in log() and "Labels" not in log()
    assert sample.rows.first().tx_memo == LONG_MEMO


def test_folder_preview_logs_label_counts_or_available_columns(spark, bucket, log):
    for name in ("a.parquet", "b.parquet"):
        bucket.put_rows(
            JAN_19, name, transactions(2, fraud_tx=1), REISSUED_EXPORT_SCHEMA
        )

    assert preview_folder(spark, bucket, JAN_19, label="fraud_tx").count() == 4
    assert "fraud_tx | count\n1        | 4" in log()

    assert preview_folder(spark, bucket, JAN_19, 3).count() == 3
    assert "no column 'tx_fraud'; available: transaction_id, tx_datetime" in log()
    assert not Path(bucket.output_folder).exists()


@pytest.mark.parametrize("job", [sample_first_file, preview_folder])
def test_rejects_missing_folder_or_invalid_sample_size(spark, bucket, job):
    with pytest.raises(FileNotFoundError, match="no Parquet file"):
        job(spark, bucket, JAN_19)
    bucket.put_rows(JAN_19, "a.parquet", transactions(1))
    with pytest.raises(ValueError, match="at least one row"):
        job(spark, bucket, JAN_19, 0)
