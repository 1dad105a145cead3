"""Maintain the row counts of all date folders in one date-partitioned table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from daytally.bucket import Bucket
from daytally.frames import create_literal_df, materialize
from daytally.schemas import DATED_RESULT_SCHEMA
from daytally.sinks.dated_table import DatePartitionedTable
from daytally.sinks.placement import repartition_summary
from daytally.sinks.resumable_counts import ResumableCounts
from daytally.sources.date_folders import Dates, count_folder_rows, list_dates

log = logging.getLogger(__name__)

TABLE_NAME = "row_counts"
RESUMABLE_TABLE_NAME = "row_counts_resumable"
DATES_PER_BATCH = 100


def count_all_dates(spark: SparkSession, bucket: Bucket) -> DataFrame:
    """Count the rows of every date folder in one scan, overwrite the counts table and return it."""
    table = DatePartitionedTable(spark, bucket.output(TABLE_NAME))
    # Materialize before overwriting so that a corrupt file leaves the existing counts intact.
    counts_df = materialize(count_folder_rows(spark, bucket.date_folders))
    table.replace_all(repartition_summary(counts_df))
    log.info("Stored the row counts of %s in %s", bucket.date_folders, table.path)
    return table.read(DATED_RESULT_SCHEMA)


def recount_dates(spark: SparkSession, bucket: Bucket, dates: Dates) -> DataFrame:
    """Upsert the counts for these dates into the `count_all_dates` table and return the table.

    A date with no folder keeps its existing count. A date whose folder now has no rows gets a null
    count and is excluded from the returned DataFrame.
    """
    table = DatePartitionedTable(spark, bucket.output(TABLE_NAME))
    days = list_dates(spark, bucket.date_folders, dates)
    if not days:
        raise FileNotFoundError(
            f"None of these dates has a folder in {bucket.date_folders}"
        )
    counts_by_date = dict(count_folder_rows(spark, bucket.date_folders, days).collect())
    counts_df = create_literal_df(
        spark, ((day, counts_by_date.get(day)) for day in days), DATED_RESULT_SCHEMA
    )
    table.replace_dates(counts_df)
    log.info("Stored the row counts of %d dates in %s", len(days), table.path)
    return table.read(DATED_RESULT_SCHEMA).dropna()


def count_resumably(
    spark: SparkSession,
    bucket: Bucket,
    dates_per_step: int = DATES_PER_BATCH,
    results: ResumableCounts | None = None,
) -> DataFrame:
    """Count rows for dates not completed by an earlier attempt, and return all committed counts.

    Progress is committed every `dates_per_step` dates, so an interruption loses at most one batch.
    """
    if dates_per_step < 1:
        raise ValueError(f"A step must have at least one date, not {dates_per_step}")
    results = results or ResumableCounts(spark, bucket.output(RESUMABLE_TABLE_NAME))
    finished = set(results.finished_dates())
    remaining = [
        day for day in list_dates(spark, bucket.date_folders) if day not in finished
    ]
    log.info("%d dates are finished and %d remain", len(finished), len(remaining))
    if remaining:
        attempt = results.begin_attempt()
        for start in range(0, len(remaining), dates_per_step):
            batch = remaining[start : start + dates_per_step]
            results.commit(
                batch, count_folder_rows(spark, bucket.date_folders, batch), attempt
            )
            log.info("Attempt %d stored the dates up to %s", attempt, batch[-1])
    return results.read()
