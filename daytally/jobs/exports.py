"""Export transactions, or a subset of them, for downstream use.

Each job takes a DataFrame with a `date` column, as returned by `read_dates` for a bucket or by
`Snapshot` for its tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from daytally.operators.checks import find_misplaced_rows, count_time_classes
from daytally.operators.redelivery import normalize_label_column
from daytally.operators.samples import SAMPLE_SIZE, first_rows_per_group, sample_rows
from daytally.sinks.dated_table import DatePartitionedTable
from daytally.sinks.parquet import write_extract
from daytally.sinks.placement import cluster_by_date, repartition_summary

log = logging.getLogger(__name__)

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def export_with_row_limit(
    df: DataFrame, output_path: str, max_rows_per_file: int
) -> DataFrame:
    """Overwrite a date-partitioned export with a row limit per file, and return its file sizes."""
    table = DatePartitionedTable(df.sparkSession, output_path, max_rows_per_file)
    table.replace_all(cluster_by_date(df))
    log.info(
        "Exported the rows to %s, at most %d to a file", output_path, max_rows_per_file
    )
    return table.file_sizes()


def export_random_sample(
    df: DataFrame, output_path: str, fraction: float, seed: int
) -> DataFrame:
    """Overwrite and return a random sample across all dates, deterministic for a given seed."""
    sample_df = write_extract(sample_rows(df, fraction, seed), output_path)
    log.info("Stored a sample of %g of the rows in %s", fraction, output_path)
    return sample_df


def export_daily_samples(
    df: DataFrame, output_path: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Overwrite and return a table of the first `size` rows per date, ordered by all columns."""
    sample_df = first_rows_per_group(df, "date", df.drop("date").columns, size)
    table = DatePartitionedTable(df.sparkSession, output_path)
    table.replace_all(repartition_summary(sample_df))
    log.info("Stored %d rows of every date in %s", size, output_path)
    return table.read(sample_df.schema)


def upsert_delivery(df: DataFrame, output_path: str) -> DatePartitionedTable:
    """Upsert an initial or subsequent delivery into the transactions table and return the table.

    Each delivered date partition is fully overwritten or added. The label column name is
    normalized, and columns introduced by the delivery are read as null in other partitions.
    """
    table = DatePartitionedTable(df.sparkSession, output_path)
    table.replace_dates(cluster_by_date(normalize_label_column(df)))
    log.info("Loaded a delivery into %s", output_path)
    return table


def quarantine_misplaced_rows(df: DataFrame, output_path: str) -> DataFrame:
    """Copy rows in the wrong date folder to quarantine, and return `count_time_classes(df)`."""
    write_extract(find_misplaced_rows(df), output_path)
    log.info("Stored the rows that are not of their folder's date in %s", output_path)
    return count_time_classes(df)
