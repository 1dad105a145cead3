"""Reports on redelivered dates and their effect on stored results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daytally.frames import create_literal_df
from daytally.functions.dates import require_date
from daytally.jobs.exports import upsert_delivery
from daytally.operators.counts import count_per_date
from daytally.operators.redelivery import diff_deliveries, normalize_label_column
from daytally.schemas import TRANSACTION_COLUMNS
from daytally.sinks.daily_results import DailyResults
from daytally.sinks.dated_table import DatePartitionedTable
from daytally.sinks.latest_transactions import LatestTransactions
from daytally.sinks.placement import repartition_summary
from daytally.sources.snapshot import Snapshot
from daytally.storage import new_work_folder

SECOND_LOAD_FROM = date(2020, 1, 21)

LATEST_DELIVERIES_SQL = """
SELECT folder_date AS date, * EXCLUDE (folder_date, file_id, uploaded_at)
FROM (SELECT * FROM tx_records ANTI JOIN tx_reissued USING (folder_date)
      UNION ALL BY NAME
      SELECT * FROM tx_reissued)
"""

ROWS_PER_DELIVERY_SQL = """
SELECT folder_date AS date, old_rows, new_rows
FROM (SELECT folder_date, count(*) AS old_rows FROM tx_records GROUP BY folder_date)
FULL JOIN (SELECT folder_date, count(*) AS new_rows FROM tx_reissued GROUP BY folder_date)
     USING (folder_date)
"""


def reissue_diff(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compare each redelivered date with its original delivery.

    Returns one row per redelivered `date` with the counts `old_rows`, `new_rows`, `kept`, `removed`
    and `added`, and `fraud_change`, the net change in rows labelled 1. A modified row counts as
    both removed and added.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    return diff_deliveries(snapshot.transactions(), snapshot.reissued())


REISSUE_DIFF_SQL = """
WITH earlier AS (SELECT * EXCLUDE (file_id, uploaded_at) FROM tx_records),
     later AS (SELECT * EXCLUDE (tx_currency, file_id, uploaded_at) FROM tx_reissued),
     common AS (SELECT * FROM earlier INTERSECT ALL SELECT * FROM later)
SELECT date, old_rows, new_rows, kept, old_rows - kept AS removed, new_rows - kept AS added,
       new_frauds - old_frauds AS fraud_change
FROM (SELECT *,
             (SELECT count(*) FROM earlier WHERE folder_date = date) AS old_rows,
             (SELECT count(*) FROM earlier WHERE folder_date = date AND tx_fraud = 1) AS old_frauds,
             (SELECT count(*) FROM common WHERE folder_date = date) AS kept
      FROM (SELECT folder_date AS date, count(*) AS new_rows,
                   count(*) FILTER (fraud_tx = 1) AS new_frauds
            FROM later
            GROUP BY folder_date))
"""


def reissue_table_replace(
    spark: SparkSession, snapshot_dir: str, output: str | None = None
) -> DataFrame:
    """Load the original, then the reissued export into a date-partitioned table and return it.

    A redelivery overwrites its entire date partition. Its label column is normalized to
    `tx_fraud`, and any columns it adds are null in the other partitions.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    original_df = snapshot.transactions()
    reissued_df = snapshot.reissued()
    output = output or new_work_folder(spark, "transactions")
    upsert_delivery(original_df, output)
    table = upsert_delivery(reissued_df, output)
    # Pass the merged schema explicitly to avoid inferring it from every Parquet footer.
    merged_schema = original_df.unionByName(
        normalize_label_column(reissued_df), allowMissingColumns=True
    ).schema
    return table.read(merged_schema)


REISSUE_TABLE_REPLACE_SQL = f"""
SELECT * EXCLUDE (fraud_tx) REPLACE (coalesce(tx_fraud, fraud_tx) AS tx_fraud)
FROM ({LATEST_DELIVERIES_SQL})
"""


def latest_transaction_merge(
    spark: SparkSession,
    snapshot_dir: str,
    output: str | None = None,
    second_load_from: str | date = SECOND_LOAD_FROM,
) -> DataFrame:
    """Upsert the uploads in two batches, keeping the latest version of each transaction.

    This deduplicates resent and amended transactions. Returns the stored table: `date`, the
    transaction columns and `uploaded_at`. Rows with a null ID are quarantined.
    """
    uploads = Snapshot(spark, snapshot_dir).uploads()
    cutoff_date = require_date(second_load_from)
    is_before_cutoff = col("uploaded_at").cast("date") < cutoff_date
    table = LatestTransactions(spark, output or new_work_folder(spark, "latest"))
    table.merge(uploads.filter(is_before_cutoff), f"before-{cutoff_date}")
    table.merge(uploads.filter(~is_before_cutoff), f"from-{cutoff_date}")
    return table.read()


LATEST_TRANSACTION_MERGE_SQL = f"""
SELECT DISTINCT ON (transaction_id) folder_date AS date, * EXCLUDE (folder_date, file_id)
FROM tx_records
WHERE transaction_id IS NOT NULL
ORDER BY uploaded_at DESC, folder_date, {", ".join(TRANSACTION_COLUMNS)}
"""


def row_count_rerun_upsert(
    spark: SparkSession, snapshot_dir: str, output: str | None = None
) -> DataFrame:
    """Write row counts for all dates, then upsert the counts of redelivered dates in a second run.

    Returns the stored table: `date`, `result` and `run`, which is 2 for the redelivered dates.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    table = DatePartitionedTable(spark, output or new_work_folder(spark, "row-counts"))
    for run, delivery_df in enumerate(
        (snapshot.transactions(), snapshot.reissued()), start=1
    ):
        table.replace_dates(
            repartition_summary(count_per_date(delivery_df).withColumn("run", lit(run)))
        )
    return table.read("date DATE, result BIGINT, run INT")


ROW_COUNT_RERUN_UPSERT_SQL = f"""
SELECT date, coalesce(new_rows, old_rows) AS result, if(new_rows IS NULL, 1, 2) AS run
FROM ({ROWS_PER_DELIVERY_SQL})
"""


def write_once_row_counts(
    spark: SparkSession, snapshot_dir: str, output: str | None = None
) -> DataFrame:
    """Publish both exports' row counts without overwriting, and report each redelivery's outcome.

    Intended for consumers that require immutable results. Returns one row per redelivered `date`
    with the `outcome` (written or refused) and the final stored `result`.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    results = DailyResults(spark, output or new_work_folder(spark, "write-once"))
    results.publish_once(count_per_date(snapshot.transactions()))
    written_by_date = results.publish_once(count_per_date(snapshot.reissued()))
    outcomes = (
        (day, "written" if written else "refused")
        for day, written in written_by_date.items()
    )
    outcomes_df = create_literal_df(spark, outcomes, "date DATE, outcome STRING")
    return outcomes_df.join(results.read(written_by_date), "date", "left")


WRITE_ONCE_ROW_COUNTS_SQL = f"""
SELECT date,
       if(old_rows IS NULL, 'written', 'refused') AS outcome,
       coalesce(old_rows, new_rows) AS result
FROM ({ROWS_PER_DELIVERY_SQL})
WHERE new_rows IS NOT NULL
"""
