"""Row count and file count reports for the delivered data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.operators.counts import (
    control_totals,
    count_rows,
    file_shares,
    folder_inventory,
)
from daytally.sources.snapshot import Snapshot

CLASSIFIED_LOOSE_FILES_SQL = r"""
SELECT folder,
       uploaded_at,
       CASE WHEN regexp_full_match(folder, '\d{4}-\d\d-\d\d') AND folder >= '0001'
            THEN TRY_CAST(folder AS DATE) END AS date,
       CASE WHEN NOT ends_with(file_name, '.parquet') OR file_name[1] IN ('_', '.') THEN 'ignored'
            WHEN raw_bytes IS NULL THEN 'rowless'
            ELSE 'unreadable' END AS kind
FROM loose_files
"""


def row_count(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count all first-delivered transactions. The daily counts must add up to this total.

    Returns one row with `result`, or no rows if nothing was delivered.
    """
    return count_rows(Snapshot(spark, snapshot_dir).transactions())


ROW_COUNT_SQL = "SELECT count(*) AS result FROM tx_records HAVING count(*) > 0"


def row_count_per_file(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Break down each date's row count by file to detect undersized, oversized and late files.

    Returns the row count (`result`), its `share` of the date's total and `uploaded_at` per `date`
    and `file_id`.
    """
    return file_shares(Snapshot(spark, snapshot_dir).transaction_files())


ROW_COUNT_PER_FILE_SQL = """
SELECT folder_date AS date,
       file_id,
       count(*) AS result,
       count(*) / sum(count(*)) OVER (PARTITION BY folder_date) AS share,
       max(uploaded_at) AS uploaded_at
FROM tx_records
GROUP BY folder_date, file_id
"""


def date_control_totals(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute each date's row count and exact amount totals for reconciliation with the source.

    Returns one row per `date` with `row_count`, the count of non-null `amounts`, `amount_sum`
    including refunds, and `fraud_amount_sum` for rows labelled 1. Sums over no amounts are null.
    """
    return control_totals(Snapshot(spark, snapshot_dir).transactions())


DATE_CONTROL_TOTALS_SQL = """
SELECT folder_date AS date,
       count(*) AS row_count,
       count(tx_amount) AS amounts,
       sum(tx_amount)::DECIMAL(22, 2) AS amount_sum,
       (sum(tx_amount) FILTER (tx_fraud = 1))::DECIMAL(22, 2) AS fraud_amount_sum
FROM tx_records
GROUP BY folder_date
"""


def file_inventory(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the non-empty, empty, unreadable and ignored files in each input folder.

    Returns `is_date`, `row_files`, `rowless_files`, `unreadable_files`, `ignored_files` and
    `last_upload` per `folder`, including folders that no job reads.
    """
    return folder_inventory(Snapshot(spark, snapshot_dir).files())


FILE_INVENTORY_SQL = f"""
SELECT folder,
       max(date) IS NOT NULL AS is_date,
       count(DISTINCT file_id) AS row_files,
       count(*) FILTER (kind = 'rowless') AS rowless_files,
       count(*) FILTER (kind = 'unreadable') AS unreadable_files,
       count(*) FILTER (kind = 'ignored') AS ignored_files,
       max(uploaded_at) AS last_upload
FROM (SELECT folder_date::VARCHAR AS folder, folder_date AS date, file_id, uploaded_at
      FROM tx_records
      UNION ALL BY NAME {CLASSIFIED_LOOSE_FILES_SQL})
GROUP BY folder
"""
