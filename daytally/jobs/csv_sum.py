"""Sum the integers in a bucket's CSV files and quarantine malformed lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from daytally.bucket import Bucket
from daytally.functions.files import data_file_glob
from daytally.operators.counts import sum_column
from daytally.operators.csv_totals import find_malformed_lines
from daytally.sinks.parquet import write_extract, write_result
from daytally.sources.csv_files import CSV_SCAN_SETTINGS, read_csv_lines, read_typed_csv
from daytally.storage import Folder
from daytally.tuning import defaults

log = logging.getLogger(__name__)

QUARANTINE_NAME = "csv_quarantine"


def sum_csv(spark: SparkSession, bucket: Bucket) -> DataFrame:
    """Overwrite the bucket's single-row CSV total and return it. Raise if there is no CSV file."""
    if not Folder(spark, bucket.csv_folder).has_file(data_file_glob("csv")):
        raise FileNotFoundError(f"No file matches {bucket.csv_folder}/*.csv")
    values_df = read_typed_csv(spark, bucket.csv_folder)
    with defaults(spark, CSV_SCAN_SETTINGS):
        total_df = write_result(sum_column(values_df, "field"), bucket.csv_total)
    log.info("Stored the sum of %s/*.csv in %s", bucket.csv_folder, bucket.csv_total)
    return total_df


def quarantine_bad_lines(spark: SparkSession, bucket: Bucket) -> DataFrame:
    """Overwrite the quarantine table with lines that are not a single integer, and return it."""
    path = bucket.output(QUARANTINE_NAME)
    with defaults(spark, CSV_SCAN_SETTINGS):
        quarantine_df = write_extract(
            find_malformed_lines(read_csv_lines(spark, bucket.csv_folder)), path
        )
    log.info("Stored the bad lines of %s/*.csv in %s", bucket.csv_folder, path)
    return quarantine_df
