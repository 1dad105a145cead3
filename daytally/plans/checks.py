"""Data quality reports for the delivered transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.jobs.exports import quarantine_misplaced_rows
from daytally.operators.checks import arrival_delays, check_daily_volume, repeated_ids
from daytally.operators.counts import count_per_date
from daytally.operators.profile import PROFILED_COLUMNS, null_counts, top_values
from daytally.schemas import TRANSACTION_COLUMNS
from daytally.sources.snapshot import Snapshot
from daytally.storage import new_work_folder

TRANSACTION_CELLS_SQL = " UNION ALL ".join(
    f"SELECT folder_date, '{name}' AS col_name, {name}::VARCHAR AS value FROM tx_records"
    for name in TRANSACTION_COLUMNS
)


def column_null_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the missing values of every column in every date folder.

    Returns `row_count` and `null_count` per `date` and `col_name`. Empty strings are not null.
    """
    return null_counts(Snapshot(spark, snapshot_dir).transactions())


COLUMN_NULL_COUNTS_SQL = f"""
SELECT folder_date AS date, col_name, count(*) AS row_count, count(*) - count(value) AS null_count
FROM ({TRANSACTION_CELLS_SQL})
GROUP BY folder_date, col_name
"""


def column_top_values(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """List the five most frequent values of each column that is expected to have repeats.

    Useful for detecting placeholder values and hot keys. Returns the `value` as a string and its
    `count` per `col_name` and `rank`.
    """
    return top_values(Snapshot(spark, snapshot_dir).transactions())


COLUMN_TOP_VALUES_SQL = f"""
SELECT col_name,
       (row_number() OVER (PARTITION BY col_name ORDER BY count(*) DESC, value NULLS LAST))::INT
           AS rank,
       value,
       count(*) AS count
FROM ({TRANSACTION_CELLS_SQL})
WHERE col_name IN {PROFILED_COLUMNS}
GROUP BY col_name, value
QUALIFY rank <= 5
"""


def folder_date_check(
    spark: SparkSession, snapshot_dir: str, output: str | None = None
) -> DataFrame:
    """Check that transaction dates match their folder date, and quarantine mismatched rows.

    Returns row counts per `date` for each class: `on_date`, `earlier`, `later` and `no_time`.
    Quarantined rows are copied to `output` with their folder's `date` and their `class`.
    """
    transactions = Snapshot(spark, snapshot_dir).transactions()
    return quarantine_misplaced_rows(
        transactions, output or new_work_folder(spark, "misplaced")
    )


FOLDER_DATE_CHECK_SQL = """
SELECT folder_date AS date,
       count(*) FILTER (tx_datetime::DATE = folder_date) AS on_date,
       count(*) FILTER (tx_datetime::DATE < folder_date) AS earlier,
       count(*) FILTER (tx_datetime::DATE > folder_date) AS later,
       count(*) FILTER (tx_datetime IS NULL) AS no_time
FROM tx_records
GROUP BY folder_date
"""


def repeated_transaction_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Measure how much duplicate IDs, from the same or earlier dates, inflate each date's count.

    Returns `row_count` per `date`, split into null IDs (`no_id`), first occurrences (`new_ids`),
    IDs from earlier dates (`seen_earlier`) and duplicates within the date (`repeats_within`).
    """
    return repeated_ids(Snapshot(spark, snapshot_dir).transactions())


REPEATED_TRANSACTION_CHECK_SQL = """
SELECT folder_date AS date,
       count(*) AS row_count,
       count(*) - count(transaction_id) AS no_id,
       count(DISTINCT transaction_id) FILTER (first_date = folder_date) AS new_ids,
       count(DISTINCT transaction_id) FILTER (first_date < folder_date) AS seen_earlier,
       count(transaction_id) - count(DISTINCT transaction_id) AS repeats_within
FROM (SELECT *, min(folder_date) OVER (PARTITION BY transaction_id) AS first_date FROM tx_records)
GROUP BY folder_date
"""


def daily_volume_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flag dates with no rows, or with under half or over twice the trailing 7-day median.

    Returns one row per calendar `date` with `row_count`, the median of the previous seven days
    (`usual`) and a `verdict` (no_rows, unknown, low, high or ok).
    """
    return check_daily_volume(
        count_per_date(Snapshot(spark, snapshot_dir).transactions())
    )


DAILY_VOLUME_CHECK_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(min(folder_date), max(folder_date), INTERVAL 1 DAY))::DATE AS date
    FROM tx_records
), volumes AS (
    SELECT date,
           count(folder_date) AS row_count,
           CASE WHEN count(*) OVER week = 7
                THEN (median(count(folder_date)) OVER week)::BIGINT END AS usual
    FROM calendar LEFT JOIN tx_records ON folder_date = date
    GROUP BY date
    WINDOW week AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *,
       CASE WHEN row_count = 0 THEN 'no_rows'
            WHEN usual IS NULL THEN 'unknown'
            WHEN 2 * row_count < usual THEN 'low'
            WHEN row_count > 2 * usual THEN 'high'
            ELSE 'ok' END AS verdict
FROM volumes
"""


def arrival_delay_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Measure late-arriving data per date, to show how long a row count stays provisional.

    Returns one row per `date` and delay (`days_after`) with the `rows` uploaded that day and the
    cumulative `share_arrived`.
    """
    return arrival_delays(Snapshot(spark, snapshot_dir).row_arrivals())


ARRIVAL_DELAY_CHECK_SQL = """
WITH delays AS (
    SELECT folder_date AS date, (uploaded_at::DATE - folder_date)::INT AS days_after FROM tx_records
)
SELECT *,
       (SELECT avg((d.days_after <= t.days_after)::INT) FROM delays d WHERE d.date = t.date)
           AS share_arrived
FROM (SELECT date, days_after, count(*) AS rows FROM delays GROUP BY date, days_after) t
"""
