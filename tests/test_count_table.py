"""Tests for the per-date row count table and for resuming an interrupted count."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from daytally.cli import main
from daytally.jobs.count_table import (
    RESUMABLE_TABLE_NAME,
    count_all_dates,
    count_resumably,
    recount_dates,
)
from daytally.sinks.resumable_counts import ResumableCounts
from tests.support import (
    TRUNCATED_PARQUET,
    FEB_18,
    JAN_19,
    MAR_19,
    to_multiset,
    get_file_mtimes,
    transactions,
)


@pytest.fixture
def filled(bucket):
    for row_count, day in enumerate((JAN_19, FEB_18, MAR_19), start=1):
        bucket.put_rows(day, "a.parquet", transactions(row_count))
    return bucket


def test_table_has_one_partition_per_date_with_rows(spark, filled):
    filled.put_rows("tmp", "a.parquet", transactions(9))
    assert to_multiset(count_all_dates(spark, filled)) == to_multiset(
        [(JAN_19, 1), (FEB_18, 2), (MAR_19, 3)]
    )

    filled.put_rows(JAN_19, "b.parquet", transactions(1))
    filled.put_rows(MAR_19, "a.parquet", [])

    assert to_multiset(count_all_dates(spark, filled)) == to_multiset(
        [(JAN_19, 2), (FEB_18, 2)]
    )
    partitions = {
        path.name for path in Path(filled.output("row_counts")).glob("date=*")
    }
    assert partitions == {"date=2020-01-19", "date=2020-02-18"}


def test_recounts_only_requested_dates(spark, filled):
    count_all_dates(spark, filled)
    mtimes_before = get_file_mtimes(filled.output("row_counts/date=2020-02-18"))
    filled.put_rows(JAN_19, "b.parquet", transactions(5))
    filled.put_bytes(FEB_18, "b.parquet", TRUNCATED_PARQUET)
    filled.put_rows(MAR_19, "a.parquet", [])

    assert main(["count-all", "--date", "2020-01-19", "--bucket", filled.root]) == 0
    assert to_multiset(recount_dates(spark, filled, [MAR_19])) == to_multiset(
        [(JAN_19, 6), (FEB_18, 2)]
    )
    assert get_file_mtimes(filled.output("row_counts/date=2020-02-18")) == mtimes_before
    assert main(["count-all", "--date", "1999-01-01", "--bucket", filled.root]) == 1


@pytest.mark.parametrize(
    "content", [TRUNCATED_PARQUET, b""], ids=["cut off", "zero bytes"]
)
def test_failed_count_preserves_existing_table(spark, filled, content):
    count_all_dates(spark, filled)
    mtimes_before = get_file_mtimes(filled.output_folder)
    filled.put_bytes(FEB_18, "b.parquet", content)
    with pytest.raises(SparkRuntimeException, match="b.parquet"):
        count_all_dates(spark, filled)
    assert get_file_mtimes(filled.output_folder) == mtimes_before


def test_restart_skips_completed_dates_and_overwrites_incomplete_partition(
    spark, filled
):
    table_path = Path(filled.output(RESUMABLE_TABLE_NAME))
    filled.put_bytes(FEB_18, "a.parquet", TRUNCATED_PARQUET)
    with pytest.raises(SparkRuntimeException):
        count_resumably(spark, filled, dates_per_step=1)
    (table_path / "date=2020-02-18").mkdir()
    (table_path / "date=2020-02-18/part-0.parquet").write_bytes(TRUNCATED_PARQUET)
    assert to_multiset(ResumableCounts(spark, str(table_path)).read()) == to_multiset(
        [(JAN_19, 1, 1)]
    )

    filled.put_rows(FEB_18, "a.parquet", transactions(2))
    # Corrupt the completed date's input so that recounting it would fail.
    filled.put_bytes(JAN_19, "a.parquet", TRUNCATED_PARQUET)
    expected = to_multiset([(JAN_19, 1, 1), (FEB_18, 2, 2), (MAR_19, 3, 2)])
    assert to_multiset(count_resumably(spark, filled, dates_per_step=1)) == expected

    mtimes_before = get_file_mtimes(table_path)
    assert to_multiset(count_resumably(spark, filled, dates_per_step=1)) == expected
    assert get_file_mtimes(table_path) == mtimes_before


def test_restart_clears_incomplete_partition_for_empty_date(spark, filled):
    incomplete_partition = Path(filled.output(RESUMABLE_TABLE_NAME), "date=2020-03-19")
    incomplete_partition.mkdir(parents=True)
    (incomplete_partition / "part-0.parquet").write_bytes(TRUNCATED_PARQUET)
    filled.put_rows(MAR_19, "a.parquet", [])
    assert to_multiset(count_resumably(spark, filled)) == to_multiset(
        [(JAN_19, 1, 1), (FEB_18, 2, 1)]
    )
