"""Reports on logged job requests: run history, published results, recounts and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.frames import materialize, materialize_to_storage
from daytally.operators import runs
from daytally.operators.checks import audit_results
from daytally.operators.counts import count_per_date
from daytally.plans.counts import CLASSIFIED_LOOSE_FILES_SQL
from daytally.plans.csv_totals import PARSED_CSV_LINES_SQL
from daytally.sinks.daily_results import DailyResults
from daytally.sources.snapshot import Snapshot
from daytally.storage import new_work_folder

JUDGED_REQUESTS_SQL = r"""
SELECT *,
       CASE WHEN regexp_full_match(date_arg, '\d{4}-\d\d-\d\d') AND date_arg >= '0001'
            THEN TRY_CAST(date_arg AS DATE) END AS date,
       CASE WHEN job_name NOT IN ('csv_sum', 'row_count') THEN 'unknown_job'
            WHEN bucket_arg IS NULL OR bucket_arg = '' THEN 'no_bucket'
            WHEN job_name = 'row_count' AND date IS NULL THEN 'bad_date'
            ELSE 'ok' END AS verdict
FROM job_requests
"""

ROW_COUNT_REQUESTS_SQL = f"""
SELECT request_id, requested_at, date
FROM ({JUDGED_REQUESTS_SQL})
WHERE job_name = 'row_count' AND verdict = 'ok'
"""

ARRIVALS_SQL = f"""
SELECT folder_date AS date, uploaded_at, 'row' AS kind, count(*) AS row_count
FROM tx_records
GROUP BY folder_date, uploaded_at
UNION ALL
SELECT date, uploaded_at, kind, 0
FROM ({CLASSIFIED_LOOSE_FILES_SQL})
WHERE date IS NOT NULL AND kind <> 'ignored'
"""

# Aggregate the arrivals visible to a run into its status and result.
STATUS_AND_RESULT_SQL = """
CASE WHEN bool_or(kind = 'unreadable') THEN 'error'
     WHEN bool_or(kind = 'row') THEN 'ok'
     WHEN bool_or(kind = 'rowless') THEN 'empty'
     ELSE 'missing' END AS status,
CASE WHEN status = 'ok' THEN sum(row_count)::BIGINT END AS result
"""

ROW_COUNT_RUNS_SQL = f"""
SELECT request_id, requested_at, r.date, {STATUS_AND_RESULT_SQL}
FROM ({ROW_COUNT_REQUESTS_SQL}) r
LEFT JOIN ({ARRIVALS_SQL}) a ON a.date = r.date AND a.uploaded_at <= r.requested_at
GROUP BY request_id, requested_at, r.date
"""


def job_argument_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Validate the arguments of every job request and resolve the paths of valid requests.

    Returns one row per `request_id` with the `verdict` (unknown_job, no_bucket, bad_date or ok),
    `input_path` and `output_path`. Arguments are not trimmed, so a date with surrounding
    whitespace is invalid.
    """
    return runs.check_arguments(Snapshot(spark, snapshot_dir).requests())


JOB_ARGUMENT_CHECK_SQL = f"""
SELECT request_id,
       verdict,
       root || if(job_name = 'csv_sum', '/input_data/*.csv',
                  '/data/input/' || date_arg || '/') AS input_path,
       root || if(job_name = 'csv_sum', '/output_data/sum_data.parquet',
                  '/output_data/' || date_arg || '_row_count.parquet') AS output_path
FROM (SELECT *, if(verdict = 'ok', 's3a://' || bucket_arg, NULL) AS root
      FROM ({JUDGED_REQUESTS_SQL}))
"""


def hourly_csv_sum_runs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the total of each CSV sum run from the files available at its start time.

    Returns one row per valid request with `request_id`, `requested_at`, the number of input
    `files`, and the sum as `result`.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    return runs.csv_sum_runs(snapshot.requests(), snapshot.csv_lines())


HOURLY_CSV_SUM_RUNS_SQL = f"""
WITH parts AS (
    SELECT file_name, uploaded_at, sum(field) AS total
    FROM ({PARSED_CSV_LINES_SQL})
    GROUP BY file_name, uploaded_at
)
SELECT request_id, requested_at, count(DISTINCT file_name) AS files, sum(total)::BIGINT AS result
FROM ({JUDGED_REQUESTS_SQL})
LEFT JOIN parts ON uploaded_at <= requested_at
WHERE job_name = 'csv_sum' AND verdict = 'ok'
GROUP BY request_id, requested_at
"""


def hourly_row_count_runs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the outcome of each row count run from the files available at its start time.

    Returns one row per valid request with `request_id`, `date`, the folder's `status` at that time
    (ok, empty, missing or error) and, if the status is ok, the count as `result`.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    return runs.row_count_runs(snapshot.requests(), snapshot.arrivals()).drop(
        "requested_at"
    )


HOURLY_ROW_COUNT_RUNS_SQL = (
    f"SELECT request_id, date, status, result FROM ({ROW_COUNT_RUNS_SQL})"
)


def published_row_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report each date's published row count and the number of runs that have failed since.

    A failed run leaves the previous result in place. Returns one row per `date` with a successful
    run: the `request_id` and `result` of the latest success, and `failed_since`.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    return runs.latest_successful_runs(
        runs.row_count_runs(snapshot.requests(), snapshot.arrivals())
    )


PUBLISHED_ROW_COUNTS_SQL = f"""
SELECT date, request_id, result, failed_since
FROM (SELECT *,
             row_number() OVER (PARTITION BY date ORDER BY requested_at DESC, request_id DESC) - 1
                 AS failed_since
      FROM ({ROW_COUNT_RUNS_SQL}))
WHERE status IN ('ok', 'empty')
QUALIFY failed_since = min(failed_since) OVER (PARTITION BY date)
"""


def published_count_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconcile each date's published count with the current contents of its folder.

    Returns one row per `date` with the `published` count, the folder's final `status` and `result`,
    and a `verdict` (current, outdated, unpublished or unverifiable).
    """
    snapshot = Snapshot(spark, snapshot_dir)
    arrivals = materialize_to_storage(snapshot.arrivals(), "arrivals")
    published_df = runs.latest_successful_runs(
        runs.row_count_runs(snapshot.requests(), arrivals)
    )
    return audit_results(published_df, runs.final_status(arrivals))


PUBLISHED_COUNT_AUDIT_SQL = f"""
SELECT date, p.result AS published, status, f.result,
       CASE WHEN request_id IS NULL THEN 'unpublished'
            WHEN status = 'error' THEN 'unverifiable'
            WHEN p.result IS NOT DISTINCT FROM f.result THEN 'current'
            ELSE 'outdated' END AS verdict
FROM (SELECT date, {STATUS_AND_RESULT_SQL} FROM ({ARRIVALS_SQL}) GROUP BY date) f
LEFT JOIN ({PUBLISHED_ROW_COUNTS_SQL}) p USING (date)
"""


def stale_date_recount(
    spark: SparkSession, snapshot_dir: str, output: str | None = None
) -> DataFrame:
    """Recount and republish the dates with late-arriving rows since their last run.

    Returns one row per stale `date` with `last_run`, the number of `late_rows`, and the full count
    as `result`. Results for other dates in `output` are left unchanged.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    stale_df = materialize(
        runs.find_stale_dates(snapshot.requests(), snapshot.row_arrivals())
    )
    DailyResults(spark, output or new_work_folder(spark, "recount")).publish(stale_df)
    return stale_df


STALE_DATE_RECOUNT_SQL = f"""
SELECT date, last_run, count(*) FILTER (uploaded_at > last_run) AS late_rows, count(*) AS result
FROM (SELECT date, max(requested_at) AS last_run FROM ({ROW_COUNT_REQUESTS_SQL}) GROUP BY date)
JOIN tx_records ON folder_date = date
GROUP BY date, last_run
HAVING late_rows > 0
"""


def unrequested_date_backfill(
    spark: SparkSession, snapshot_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill row counts for uploaded dates that have no valid job request.

    Returns each backfilled `date` and its `result`. Results for other dates in `output` are left
    unchanged.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    counts = count_per_date(snapshot.transactions())
    unrequested_df = materialize(
        runs.find_unrequested_dates(snapshot.requests(), counts)
    )
    DailyResults(spark, output or new_work_folder(spark, "backfill")).publish(
        unrequested_df
    )
    return unrequested_df


UNREQUESTED_DATE_BACKFILL_SQL = f"""
SELECT folder_date AS date, count(*) AS result
FROM tx_records
WHERE folder_date NOT IN (SELECT r.date FROM ({ROW_COUNT_REQUESTS_SQL}) r)
GROUP BY folder_date
"""
