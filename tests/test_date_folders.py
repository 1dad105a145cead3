"""Tests for listing and reading date folders named YYYY-MM-DD."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from daytally.functions.dates import as_date, parse_date_strict, require_date
from daytally.operators.columns import mark_shared_columns
from daytally.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from daytally.sources import date_folders
from daytally.sources.folder_health import find_files_without_rows
from tests.support import (
    TRUNCATED_PARQUET,
    FEB_18,
    JAN_19,
    REISSUED_EXPORT_SCHEMA,
    MAR_19,
    to_multiset,
    counted_jobs,
    make_transaction,
)

INVALID_DATES = (
    "",
    "tmp",
    "2020-1-7",
    "2020-03",
    "20200218",
    "2020-02-30",
    "2019-02-29",
    "0000-01-01",
    "2020-W03-7",
    " 2020-01-19",
    "2020-01-19\n",
    "2020-01-19_old",
    "2020-01-19T00",
    "2020-03-*",
    "２０２０-01-19",
)


def test_python_and_spark_accept_the_same_dates(spark):
    expected = dict.fromkeys(INVALID_DATES) | {
        "2020-02-29": date(2020, 2, 29),
        "2020-01-19": JAN_19,
    }
    df = spark.createDataFrame(zip(expected), "text STRING")
    assert dict(df.select("text", parse_date_strict(col("text"))).collect()) == expected
    assert {text: as_date(text) for text in expected} == expected


@pytest.mark.parametrize("value", [None, 20200119, datetime(2020, 1, 19), "2020-1-19"])
def test_rejects_invalid_date_argument(spark, bucket, value):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        require_date(value)
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        date_folders.read_dates(spark, bucket.date_folders, [value])


def test_lists_only_folders_with_valid_date_names(spark, bucket):
    assert date_folders.list_dates(spark, bucket.date_folders) == []
    for folder in (FEB_18, JAN_19, "tmp", "2020-1-7", "2020-02-30", "2020-01-19_old"):
        bucket.put_bytes(folder, "_SUCCESS", b"")
    bucket.put_bytes("", str(MAR_19), b"a file, not a folder")
    assert date_folders.list_dates(spark, bucket.date_folders) == [JAN_19, FEB_18]


def test_reads_all_rows_of_requested_dates_only(spark, bucket):
    long_memo_row = make_transaction(2, tx_memo="я\n" * 30_000)
    null_row = dict.fromkeys(TRANSACTION_COLUMNS)
    bucket.put_rows(
        JAN_19, "a.parquet", [make_transaction(), make_transaction(), null_row]
    )
    bucket.put_rows(FEB_18, "a.parquet", [long_memo_row])
    for name in ("notes.txt", "_a.parquet", "_k=v.parquet", ".a.parquet", "a.PARQUET"):
        bucket.put_bytes(JAN_19, name, TRUNCATED_PARQUET)
    bucket.put_bytes(MAR_19, "a.parquet", TRUNCATED_PARQUET)

    dates = ["2020-02-18", JAN_19, "2020-01-19", "2020-04-18"]
    df = date_folders.read_dates(spark, bucket.date_folders, dates)

    assert df.columns == ["date", *TRANSACTION_COLUMNS]
    expected = [(JAN_19, make_transaction())] * 2 + [
        (JAN_19, null_row),
        (FEB_18, long_memo_row),
    ]
    assert to_multiset(df) == to_multiset((day, *row.values()) for day, row in expected)
    assert (
        date_folders.read_date(spark, bucket.date_folders, FEB_18).schema
        == TRANSACTION_SCHEMA
    )


@pytest.mark.parametrize("day", [JAN_19, FEB_18])
def test_date_without_parquet_files_raises_only_for_single_date_reads(
    spark, bucket, day
):
    bucket.put_bytes(JAN_19, "notes.txt", b"to follow")
    assert date_folders.read_dates(spark, bucket.date_folders, [day]).collect() == []
    assert (
        date_folders.count_folder_rows(spark, bucket.date_folders, [day]).collect()
        == []
    )
    for read in (date_folders.read_date, date_folders.first_file):
        with pytest.raises(FileNotFoundError, match="no Parquet file"):
            read(spark, bucket.date_folders, day)


@pytest.mark.parametrize(
    "read", [date_folders.read_dates, date_folders.count_folder_rows]
)
def test_ignores_regular_subfolder_and_rejects_partition_subfolder(spark, bucket, read):
    bucket.put_rows(JAN_19, "a.parquet", [make_transaction()])
    bucket.put_bytes(JAN_19, "0 old/a.parquet", TRUNCATED_PARQUET)
    assert to_multiset(read(spark, bucket.date_folders).select("date")) == to_multiset(
        [(JAN_19,)]
    )
    bucket.put_rows(JAN_19, "shop=1/a.parquet", [make_transaction()])
    with pytest.raises(
        Exception, match="does not lie directly in a date folder|CONFLICTING"
    ):
        read(spark, bucket.date_folders).collect()


def test_file_row_counts_use_decoded_file_names(spark, bucket):
    names = [
        "a.parquet",
        "b c+%20[1].parquet",
        "часть\u00a0🛒.parquet",
        "k=v#?.parquet",
    ]
    for row_count, name in enumerate(names, start=1):
        bucket.put_rows(JAN_19, name, [make_transaction()] * row_count)
    counts_df = date_folders.count_file_rows(spark, bucket.date_folders).drop(
        "uploaded_at"
    )
    assert to_multiset(counts_df) == to_multiset(
        (JAN_19, name, row_count) for row_count, name in enumerate(names, start=1)
    )
    assert find_files_without_rows(spark, bucket.date_folders).collect() == []


def test_rejects_input_with_existing_date_column(spark, bucket):
    bucket.put_rows(
        JAN_19, "a.parquet", [{"Date": "x"}], pa.schema({"Date": pa.string()})
    )
    with pytest.raises(ValueError, match="of their own"):
        date_folders.read_dates(spark, bucket.date_folders)


@pytest.mark.parametrize("first, later", [(JAN_19, FEB_18), (FEB_18, JAN_19)])
def test_merge_schema_preserves_all_columns(spark, bucket, first, later):
    bucket.put_rows(first, "a.parquet", [make_transaction(tx_fraud=0)])
    bucket.put_rows(
        later,
        "a.parquet",
        [make_transaction(fraud_tx=1, tx_currency="eur")],
        REISSUED_EXPORT_SCHEMA,
    )
    df = date_folders.read_dates(spark, bucket.date_folders, merge_schema=True)
    assert to_multiset(
        df.select("date", "tx_fraud", "fraud_tx", "tx_currency")
    ) == to_multiset([(first, 0, None, None), (later, None, 1, "eur")])


def test_schemas_are_read_from_files_and_compared_by_name_and_type(spark, bucket):
    bucket.put_rows(
        JAN_19, "a.parquet", [], pa.schema({"id": pa.int64(), "a.b": pa.int32()})
    )
    bucket.put_rows(FEB_18, "a.parquet", [], pa.schema({"a.b": pa.string()}))
    bucket.put_rows(
        FEB_18, "b.parquet", [], pa.schema({"a.b": pa.string(), "id": pa.int64()})
    )
    bucket.put_bytes(MAR_19, "_SUCCESS", b"")
    report_df = mark_shared_columns(
        date_folders.read_folder_schemas(spark, bucket.date_folders)
    )
    assert to_multiset(report_df) == to_multiset(
        [
            (JAN_19, "id", 1, "bigint", True),
            (JAN_19, "a.b", 2, "int", False),
            (FEB_18, "a.b", 1, "string", False),
            (FEB_18, "id", 2, "bigint", True),
        ]
    )


def test_reported_types_match_spark_inferred_types(spark, bucket):
    arrow_types = [
        *(
            pa.bool_(),
            pa.int8(),
            pa.int16(),
            pa.uint8(),
            pa.uint16(),
            pa.uint32(),
            pa.uint64(),
        ),
        *(
            pa.float32(),
            pa.float64(),
            pa.date32(),
            pa.decimal128(30, 4),
            pa.large_string(),
        ),
        *(pa.binary(), pa.binary(4), pa.timestamp("ms"), pa.timestamp("us", "UTC")),
        *(
            pa.dictionary(pa.int8(), pa.string()),
            pa.map_(pa.string(), pa.list_(pa.int64())),
        ),
        pa.struct({"a": pa.int32(), "b": pa.large_list(pa.string())}),
    ]
    schema = pa.schema(
        (f"column{i}", arrow_type) for i, arrow_type in enumerate(arrow_types)
    )
    bucket.put_rows(JAN_19, "a.parquet", [{}], schema)
    df = date_folders.read_date(spark, bucket.date_folders, JAN_19)
    df.write.parquet(f"{bucket.date_folders}/{FEB_18}")
    assert to_multiset(
        date_folders.read_folder_schemas(spark, bucket.date_folders)
    ) == to_multiset(
        (day, name, position, data_type)
        for day in (JAN_19, FEB_18)
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )


def test_schema_read_job_count_does_not_grow_with_date_count(spark, bucket):
    def count_spark_jobs(num_days):
        for offset in range(num_days):
            bucket.put_rows(JAN_19 + timedelta(offset), "a.parquet", [])
        with counted_jobs(spark) as jobs:
            schema_rows = date_folders.read_folder_schemas(
                spark, bucket.date_folders
            ).collect()
        assert len(schema_rows) == num_days * len(TRANSACTION_COLUMNS)
        return len(jobs)

    assert count_spark_jobs(2) >= count_spark_jobs(30)
