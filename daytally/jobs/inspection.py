"""Read-only reports on the files currently in a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daytally.bucket import Bucket
from daytally.jobs.row_count import audit_published
from daytally.operators import (
    checks,
    counts,
    csv_totals,
    estimates,
    labels,
    profile,
    samples,
)
from daytally.operators.columns import mark_shared_columns
from daytally.operators.redelivery import diff_deliveries, normalize_label_column
from daytally.schemas import LABEL
from daytally.sources import date_folders, folder_health
from daytally.sources.csv_files import read_csv_lines
from daytally.sources.date_folders import Dates

Inspection = Callable[[SparkSession, Bucket, Dates | None], DataFrame]


def read_transactions(
    spark: SparkSession, bucket: Bucket, dates: Dates | None = None
) -> DataFrame:
    """Read the given dates (default: all), merging schemas and normalizing the label column."""
    df = date_folders.read_dates(spark, bucket.date_folders, dates, merge_schema=True)
    if df.columns == ["date"]:
        raise FileNotFoundError(
            f"There is no Parquet file of these dates in {bucket.date_folders}"
        )
    return normalize_label_column(df)


def compare_redelivery(
    spark: SparkSession,
    bucket: Bucket,
    reissued_prefix: str,
    dates: Dates | None = None,
) -> DataFrame:
    """Run `diff_deliveries` on the date folders under `reissued_prefix` and those they replace."""
    reissued_bucket = Bucket(bucket.location, reissued_prefix)
    days = date_folders.list_dates(spark, reissued_bucket.date_folders, dates)
    reissued_df = read_transactions(spark, reissued_bucket, days)
    try:
        original_df = read_transactions(spark, bucket, days)
    except FileNotFoundError:
        original_df = reissued_df.limit(0)
    return diff_deliveries(original_df, reissued_df)


def _files(spark: SparkSession, bucket: Bucket, dates: Dates | None) -> DataFrame:
    """Report each file's row count, share of its date's rows, and upload time."""
    return counts.file_shares(
        date_folders.count_file_rows(spark, bucket.date_folders, dates)
    )


def _inspect_broken_files(
    spark: SparkSession, bucket: Bucket, dates: Dates | None
) -> DataFrame:
    """List unreadable Parquet files and their errors."""
    files_df = folder_health.find_files_without_rows(spark, bucket.date_folders, dates)
    return files_df.filter(files_df["error"].isNotNull())


def _inspect_schemas(
    spark: SparkSession, bucket: Bucket, dates: Dates | None
) -> DataFrame:
    """List the columns in each date's schema and flag those shared by all dates."""
    return mark_shared_columns(
        date_folders.read_folder_schemas(spark, bucket.date_folders, dates)
    )


def _inspect_daily_volume(
    spark: SparkSession, bucket: Bucket, dates: Dates | None
) -> DataFrame:
    """Compare each date's row count with the preceding week."""
    return checks.check_daily_volume(
        date_folders.count_folder_rows(spark, bucket.date_folders, dates)
    )


def _inspect_csv_totals(
    spark: SparkSession, bucket: Bucket, dates: Dates | None
) -> DataFrame:
    """Report each CSV file's sum and its counts of skipped, invalid and summed lines."""
    if dates is not None:
        raise ValueError("CSV files have no dates")
    return csv_totals.file_totals(read_csv_lines(spark, bucket.csv_folder))


def _first_rows(rows: DataFrame) -> DataFrame:
    """Return the first rows, ordered by all columns."""
    return samples.take_ordered_rows(rows, [*rows.drop("date").columns, "date"])


def _first_rows_per_label(rows: DataFrame) -> DataFrame:
    """Return the first rows for each label value, ordered by all columns."""
    return samples.first_rows_per_group(
        rows, LABEL, [*rows.drop("date").columns, "date"]
    )


def _make_transaction_inspection(
    operator: Callable[[DataFrame], DataFrame],
) -> Inspection:
    def inspection(
        spark: SparkSession, bucket: Bucket, dates: Dates | None
    ) -> DataFrame:
        return operator(read_transactions(spark, bucket, dates))

    inspection.__doc__ = operator.__doc__.splitlines()[0]
    return inspection


INSPECTIONS: dict[str, Inspection] = {
    "audit": audit_published,
    "files": _files,
    "broken-files": _inspect_broken_files,
    "schemas": _inspect_schemas,
    "daily-volume": _inspect_daily_volume,
    "csv-totals": _inspect_csv_totals,
    "control-totals": _make_transaction_inspection(counts.control_totals),
    "null-counts": _make_transaction_inspection(profile.null_counts),
    "top-values": _make_transaction_inspection(profile.top_values),
    "repeated-ids": _make_transaction_inspection(checks.repeated_ids),
    "first-rows": _make_transaction_inspection(_first_rows),
    "first-rows-per-label": _make_transaction_inspection(_first_rows_per_label),
    "labels": _make_transaction_inspection(labels.value_counts),
    "labels-per-date": _make_transaction_inspection(labels.value_counts_per_date),
    "labels-per-terminal": _make_transaction_inspection(labels.fraud_counts),
    "label-shares": _make_transaction_inspection(labels.value_shares),
    "frequent-terminals": _make_transaction_inspection(estimates.frequent_values),
    "distinct-ids": _make_transaction_inspection(estimates.distinct_per_date),
}
