"""Streams process each file exactly once across restarts, failures and late arrivals."""

import os
import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from daytally.sinks.dated_table import DatePartitionedTable
from daytally.sinks.parquet import read_result
from daytally.storage import escape_glob
from daytally.streaming import jobs
from daytally.streaming.runner import StreamSettings, run_stream
from tests.support import (
    TRUNCATED_PARQUET,
    FEB_18,
    JAN_19,
    REISSUED_EXPORT_SCHEMA,
    MAR_19,
    LocalBucket,
    to_multiset,
    get_file_mtimes,
    make_transaction,
    transactions,
)

ONE_FILE_PER_BATCH = StreamSettings(files_per_batch=1, state_partitions=2)


def read_stored_counts(spark, bucket):
    return DatePartitionedTable(spark, bucket.output(jobs.ROW_COUNTS_NAME)).read()


def test_csv_sum_accumulates_across_new_files(spark, bucket):
    def run_and_collect():
        jobs.start_csv_sum(spark, bucket, ONE_FILE_PER_BATCH).awaitTermination()
        return [row.result for row in read_result(spark, bucket.csv_total).collect()]

    bucket.put_csv("notes.csv", "# no number yet", "x")
    assert run_and_collect() == [None]
    for name in ("a.csv", "a (1).csv", "_a.csv", "a.CSV"):
        bucket.put_csv(name, "2147483647", '"3",4', " 5")
    assert run_and_collect() == [4294967300]
    assert run_and_collect() == [4294967300]


def test_glob_characters_in_file_names_do_not_cause_double_counting(spark, bucket):
    for name, line in {
        "a.csv": "1",
        "a[1].csv": "10",
        "{a}*.csv": "100",
        "k=v/a.csv": "7",
    }.items():
        bucket.put_csv(name, line)
    jobs.start_csv_sum(spark, bucket).awaitTermination()
    assert to_multiset(read_result(spark, bucket.csv_total)) == to_multiset([(111,)])


def test_batch_retry_after_post_write_failure_is_idempotent(spark, bucket, monkeypatch):
    original_write_result = jobs.write_result

    def write_and_fail(result, path):
        original_write_result(result, path)
        raise RuntimeError("the cluster is gone")

    bucket.put_csv("a.csv", "1")
    jobs.start_csv_sum(spark, bucket).awaitTermination()
    bucket.put_csv("b.csv", "10")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(jobs, "write_result", write_and_fail)
        jobs.start_csv_sum(spark, bucket).awaitTermination()
    bucket.put_csv("c.csv", "100")

    jobs.start_csv_sum(spark, bucket).awaitTermination()

    assert to_multiset(read_result(spark, bucket.csv_total)) == to_multiset([(111,)])


def test_row_counts_update_only_partitions_with_new_rows(spark, bucket):
    bucket.put_rows(JAN_19, "a.parquet", transactions(2))
    bucket.put_rows(FEB_18, "a.parquet", [{}])
    bucket.put_rows("2020-01-20", "no rows.parquet", [])
    bucket.put_bytes(JAN_19, "a.tmp", TRUNCATED_PARQUET)
    for folder in ("2020-02-30", "tmp", "2020-01-19/shop=1", "2020-01-19/2020-01-18"):
        bucket.put_bytes(folder, "a.parquet", TRUNCATED_PARQUET)
    jobs.start_row_counts(spark, bucket).awaitTermination()
    unchanged_partition = Path(bucket.output(jobs.ROW_COUNTS_NAME), "date=2020-02-18")
    mtimes_before = get_file_mtimes(unchanged_partition)

    late_file = bucket.put_rows(JAN_19, "late.parquet", transactions(2))
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(late_file, (one_year_ago, one_year_ago))
    bucket.put_rows(MAR_19, "a.parquet", transactions(3))
    jobs.start_row_counts(spark, bucket, ONE_FILE_PER_BATCH).awaitTermination()

    counts_df = read_stored_counts(spark, bucket)
    assert to_multiset(counts_df) == to_multiset(
        [(JAN_19, 4), (FEB_18, 1), (MAR_19, 3)]
    )
    assert get_file_mtimes(unchanged_partition) == mtimes_before


def test_late_rows_are_counted_by_event_time_hour(spark, bucket):
    # 02:00 on this date falls in a DST gap in the test session's time zone.
    hour = datetime(2020, 3, 8, 2)
    epoch = datetime(1970, 1, 1)
    rows = [make_transaction(tx_datetime=hour.replace(minute=59)), {}]
    bucket.put_rows(MAR_19, "a.parquet", rows)
    jobs.start_hourly_label_counts(spark, bucket).awaitTermination()
    bucket.put_rows(
        JAN_19, "a.parquet", [*rows, make_transaction(tx_datetime=epoch, tx_fraud=1)]
    )
    jobs.start_hourly_label_counts(spark, bucket).awaitTermination()

    counts_df = spark.read.parquet(escape_glob(bucket.output(jobs.LABEL_COUNTS_NAME)))
    assert to_multiset(counts_df) == to_multiset(
        [(hour, 0, 2), (None, None, 2), (epoch, 1, 1)]
    )


def test_ingest_recovers_from_failed_batch_and_is_noop_without_new_files(spark, bucket):
    rows = [
        make_transaction(),
        make_transaction(),
        make_transaction(None, tx_memo="я\n" * 20_000),
    ]
    bucket.put_rows(JAN_19, "a.parquet", rows)
    jobs.start_ingest(spark, bucket).awaitTermination()

    bucket.put_rows(JAN_19, "b.parquet", rows)
    bucket.put_rows(FEB_18, "a.parquet", rows)
    valid_bytes = bucket.put_rows(FEB_18, "b.parquet", rows).read_bytes()
    bucket.put_bytes(FEB_18, "b.parquet", valid_bytes[:-10])
    with pytest.raises(StreamingQueryException, match="b.parquet"):
        jobs.start_ingest(spark, bucket).awaitTermination()
    assert jobs.read_ingested(spark, bucket).count() == 3

    bucket.put_bytes(FEB_18, "b.parquet", valid_bytes)
    jobs.start_ingest(spark, bucket).awaitTermination()
    expected = [(day, *row.values()) for day in (JAN_19, FEB_18) for row in rows * 2]
    assert to_multiset(jobs.read_ingested(spark, bucket)) == to_multiset(expected)

    mtimes_before = get_file_mtimes(bucket.output(jobs.TRANSACTIONS_NAME))
    jobs.start_ingest(spark, bucket).awaitTermination()
    assert get_file_mtimes(bucket.output(jobs.TRANSACTIONS_NAME)) == mtimes_before


@pytest.mark.parametrize("is_withdrawn", [False, True])
def test_stream_skips_corrupt_file_only_when_skip_broken_is_set(
    spark, bucket, is_withdrawn
):
    bucket.put_rows(JAN_19, "a.parquet", transactions(2))
    corrupt_file = bucket.put_bytes(JAN_19, "b.parquet", TRUNCATED_PARQUET)
    with pytest.raises(StreamingQueryException, match="b.parquet"):
        run_stream(jobs.start_row_counts, spark, bucket)
    if is_withdrawn:
        corrupt_file.unlink()
    settings = StreamSettings(skip_broken=True)
    run_stream(
        jobs.start_row_counts, spark, bucket, settings, [jobs.start_broken_file_log]
    )
    assert to_multiset(jobs.read_row_counts(spark, bucket)) == to_multiset(
        [(JAN_19, 2)]
    )
    log_df = spark.read.parquet(bucket.output(jobs.BROKEN_FILES_NAME)).select(
        "date", "file_name"
    )
    assert log_df.collect() == ([] if is_withdrawn else [(JAN_19, "b.parquet")])


def test_results_are_empty_before_any_file_is_processed(spark, bucket):
    for read_fn in (jobs.read_row_counts, jobs.read_hourly_label_counts):
        assert read_fn(spark, bucket).collect() == []


def test_ingest_accepts_either_label_column_name(spark, bucket):
    bucket.put_rows(JAN_19, "a.parquet", [make_transaction(tx_fraud=0)])
    bucket.put_rows(
        FEB_18, "a.parquet", [make_transaction(fraud_tx=1)], REISSUED_EXPORT_SCHEMA
    )
    jobs.start_ingest(spark, bucket).awaitTermination()
    labels_df = jobs.read_ingested(spark, bucket).select("date", "tx_fraud")
    assert to_multiset(labels_df) == to_multiset([(JAN_19, 0), (FEB_18, 1)])


def test_input_paths_support_unicode_and_special_characters(spark, tmp_path):
    bucket = LocalBucket(str(tmp_path), dates_prefix="выгрузка [2] 5%")
    bucket.put_rows(JAN_19, "часть 1+%.parquet", transactions(2))
    jobs.start_row_counts(spark, bucket).awaitTermination()
    assert to_multiset(read_stored_counts(spark, bucket)) == to_multiset([(JAN_19, 2)])


def test_read_ingested_ignores_uncommitted_files(spark, bucket):
    source_file = bucket.put_rows(JAN_19, "a.parquet", transactions(2))
    jobs.start_ingest(spark, bucket).awaitTermination()
    orphan_file = Path(
        bucket.output(jobs.TRANSACTIONS_NAME), "date=2020-01-19", "part-lost.parquet"
    )
    orphan_file.write_bytes(source_file.read_bytes())
    assert jobs.read_ingested(spark, bucket).count() == 2


def test_running_stream_discovers_new_folders_and_preserves_session_config(
    spark, bucket
):
    query = jobs.start_row_counts(
        spark, bucket, StreamSettings("100 milliseconds", 10, 2)
    )
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        for day in (JAN_19, FEB_18):
            temp_file = bucket.put_rows(day, "a.tmp", transactions(2))
            temp_file.rename(temp_file.with_suffix(".parquet"))
            # The first call may return based on a file listing that started before the upload.
            query.processAllAvailable()
            query.processAllAvailable()
        assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2
    finally:
        query.stop()
    assert to_multiset(read_stored_counts(spark, bucket)) == to_multiset(
        [(JAN_19, 2), (FEB_18, 2)]
    )


def test_starting_stream_does_not_modify_caller_session(spark, bucket, monkeypatch):
    monkeypatch.setattr(spark.conf, "set", lambda key, _: pytest.fail(f"{key} was set"))
    jobs.start_row_counts(spark, bucket).awaitTermination()
    query = jobs.start_row_counts(
        spark, bucket, StreamSettings("1 hour", state_partitions=None)
    )
    try:
        assert [active.id for active in spark.streams.active] == [query.id]
    finally:
        query.stop()
