"""Count the rows in date folders and publish one result per date."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from daytally.bucket import Bucket
from daytally.frames import create_literal_df, materialize
from daytally.functions.dates import require_date
from daytally.functions.status import EMPTY, ERROR, MISSING, OK, SUCCESSFUL
from daytally.operators.checks import audit_results
from daytally.operators.runs import row_count_requests
from daytally.sinks.daily_results import DailyResults
from daytally.sinks.parquet import read_result
from daytally.sources.date_folders import Dates, list_dates
from daytally.sources.folder_health import folder_status

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = "date DATE, status STRING, result BIGINT, error STRING"


class RowCountError(RuntimeError):
    """A date's folder has no Parquet file, or one that cannot be read."""


def count_date(spark: SparkSession, bucket: Bucket, day: str | date) -> DataFrame:
    """Publish the row count for one date and return the stored result.

    If the files have no rows, the result is empty. Nothing is written on `RowCountError`.
    """
    require_success(count_dates(spark, bucket, [day]))
    return read_result(
        spark, DailyResults(spark, bucket.output_folder).path(require_date(day))
    )


def count_dates(
    spark: SparkSession, bucket: Bucket, dates: Dates, *, replace: bool = True
) -> DataFrame:
    """Publish row counts for multiple dates in one run. Failed dates keep their existing results.

    If `replace` is False, no existing result is overwritten and each skipped write is logged.
    Returns one row per date: `date`, `status` (ok, empty, missing or error), `result`, `error`.
    """
    outcomes_df = _count_and_log_folders(spark, bucket, dates)
    sink = DailyResults(spark, bucket.output_folder)
    publish = sink.publish if replace else sink.publish_once
    publish(_filter_by_status(outcomes_df, *SUCCESSFUL))
    return outcomes_df


def count_requested_dates(
    spark: SparkSession, bucket: Bucket, requests_df: DataFrame
) -> DataFrame:
    """Run `count_dates` for every date with a valid request in the job request log."""
    date_rows = row_count_requests(requests_df).select("date").distinct().collect()
    return count_dates(spark, bucket, [row.date for row in date_rows])


def count_unpublished_dates(spark: SparkSession, bucket: Bucket) -> DataFrame:
    """Run `count_dates` for every date that has a folder but no published result."""
    published = DailyResults(spark, bucket.output_folder).dates()
    return count_dates(
        spark, bucket, set(list_dates(spark, bucket.date_folders)) - set(published)
    )


def audit_published(
    spark: SparkSession, bucket: Bucket, dates: Dates | None = None
) -> DataFrame:
    """Reconcile the published count for each date (default: all) against its source folder."""
    sink = DailyResults(spark, bucket.output_folder)
    if dates is None:
        dates = [*sink.dates(), *list_dates(spark, bucket.date_folders)]
    days = {require_date(day) for day in dates}
    return audit_results(sink.read(days), _count_and_log_folders(spark, bucket, days))


def refresh_published(
    spark: SparkSession, bucket: Bucket, dates: Dates | None = None
) -> DataFrame:
    """Publish the counts that `audit_published` reports as stale or missing.

    Up-to-date results are not rewritten, to avoid disrupting downstream readers.
    Returns the audit rows for all other dates.
    """
    audit_df = materialize(
        audit_published(spark, bucket, dates).filter(col("verdict") != "current")
    )
    DailyResults(spark, bucket.output_folder).publish(
        _filter_by_status(audit_df, *SUCCESSFUL)
    )
    return audit_df


def check_empty_folders(spark: SparkSession, bucket: Bucket) -> DataFrame:
    """Return `date` and `is_empty` per readable folder, publishing empty results for empty ones."""
    outcomes_df = _count_and_log_folders(
        spark, bucket, list_dates(spark, bucket.date_folders)
    )
    DailyResults(spark, bucket.output_folder).publish(
        _filter_by_status(outcomes_df, EMPTY)
    )
    is_empty = col("status") == EMPTY
    return _filter_by_status(outcomes_df, *SUCCESSFUL).select(
        "date", is_empty.alias("is_empty")
    )


def get_readable_dates(
    spark: SparkSession, bucket: Bucket, dates: Dates | None = None
) -> list[date]:
    """Return the dates in `dates` (default: all) whose files are all readable, and log the rest."""
    outcomes_df = _count_and_log_folders(
        spark, bucket, list_dates(spark, bucket.date_folders, dates)
    )
    return [
        outcome.date
        for outcome in _filter_by_status(outcomes_df, *SUCCESSFUL).collect()
    ]


def require_success(outcomes_df: DataFrame) -> DataFrame:
    """Return the `count_dates` outcomes unchanged, or raise `RowCountError` if any date failed."""
    failed = _filter_by_status(outcomes_df, MISSING, ERROR).collect()
    if failed:
        raise RowCountError(
            "; ".join(
                f"{outcome.date}: {_get_failure_reason(outcome)}" for outcome in failed
            )
        )
    return outcomes_df


def require_readable(outcomes_df: DataFrame) -> DataFrame:
    """Like `require_success`, but allow missing files, as unrequested dates may have none yet."""
    unreadable_dates = sorted(
        str(outcome.date) for outcome in _filter_by_status(outcomes_df, ERROR).collect()
    )
    if unreadable_dates:
        raise RowCountError(
            f"There are unreadable files in the folders {', '.join(unreadable_dates)}"
        )
    return outcomes_df


def _count_and_log_folders(
    spark: SparkSession, bucket: Bucket, dates: Dates
) -> DataFrame:
    """Eagerly count each folder's rows and log the outcome. Errors unrelated to files propagate."""
    outcomes = sorted(folder_status(spark, bucket.date_folders, dates).collect())
    for outcome in outcomes:
        source_path = f"{bucket.date_folders}/{outcome.date}"
        if outcome.status == OK:
            log.info("Counted %d rows in %s", outcome.result, source_path)
        elif outcome.status == EMPTY:
            log.warning("The files in %s hold no rows", source_path)
        else:
            level = logging.ERROR if outcome.status == ERROR else logging.WARNING
            log.log(
                level, "Cannot count %s: %s", source_path, _get_failure_reason(outcome)
            )
    return create_literal_df(spark, outcomes, _OUTCOME_SCHEMA)


def _filter_by_status(outcomes_df: DataFrame, *statuses: str) -> DataFrame:
    return outcomes_df.filter(col("status").isin(*statuses))


def _get_failure_reason(outcome: Row) -> str:
    return outcome.error or "there is no Parquet file"
