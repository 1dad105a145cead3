"""Reports on the fraud label."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daytally.operators import labels
from daytally.operators.amounts import amount_summary
from daytally.operators.redelivery import drop_reissued_dates
from daytally.schemas import LABEL, REISSUED_LABEL
from daytally.sources.snapshot import Snapshot


def label_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count all transactions by label value.

    Returns `count` per `tx_fraud`. Nulls and unknown codes get their own groups, so no rows are
    dropped.
    """
    return labels.value_counts(Snapshot(spark, snapshot_dir).transactions())


LABEL_COUNTS_SQL = (
    "SELECT tx_fraud, count(*) AS count FROM tx_records GROUP BY tx_fraud"
)


def label_counts_per_date(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the label distribution of each date folder.

    Returns `count` and `share` per `date` and `tx_fraud`. A sudden change in a share suggests a
    mislabelled delivery.
    """
    return labels.value_counts_per_date(Snapshot(spark, snapshot_dir).transactions())


LABEL_COUNTS_PER_DATE_SQL = """
SELECT folder_date AS date,
       tx_fraud,
       count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY folder_date) AS share
FROM tx_records
GROUP BY folder_date, tx_fraud
"""


def label_counts_either_spelling(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the labels in each date's latest delivery, accepting either label column name.

    Returns `count` per `label`, broken down by source column into `as_tx_fraud` and `as_fraud_tx`.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    reissued_df = snapshot.reissued()
    original_df = drop_reissued_dates(snapshot.transactions(), reissued_df)
    return labels.value_counts_by_alias(
        {LABEL: original_df, REISSUED_LABEL: reissued_df}
    )


LABEL_COUNTS_EITHER_SPELLING_SQL = """
SELECT label,
       count(*) AS count,
       count(*) FILTER (NOT reissued) AS as_tx_fraud,
       count(*) FILTER (reissued) AS as_fraud_tx
FROM (SELECT fraud_tx AS label, true AS reissued FROM tx_reissued
      UNION ALL
      SELECT tx_fraud, false FROM tx_records ANTI JOIN tx_reissued USING (folder_date))
GROUP BY label
"""


def terminal_label_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the total, fraudulent and unlabelled rows of each terminal.

    Returns one row per `terminal_id` with `count`, `frauds`, `unlabelled` (neither 0 nor 1), and
    the `fraud_share` among labelled rows.
    """
    return labels.fraud_counts(
        Snapshot(spark, snapshot_dir).transactions(), "terminal_id"
    )


TERMINAL_LABEL_COUNTS_SQL = """
SELECT terminal_id,
       count(*) AS count,
       count(*) FILTER (tx_fraud = 1) AS frauds,
       count(*) FILTER (tx_fraud IS NULL OR tx_fraud NOT IN (0, 1)) AS unlabelled,
       frauds / nullif(count(*) - unlabelled, 0) AS fraud_share
FROM tx_records
GROUP BY terminal_id
"""


def amount_summary_per_label(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute exact summary statistics of transaction amounts for each label value.

    Returns one row per `tx_fraud` with the non-null count `amounts`, `lowest`, the percentiles
    `p25`, `p50`, `p75` and `p99`, `highest` and `mean`. Percentiles are not interpolated.
    """
    return amount_summary(Snapshot(spark, snapshot_dir).transactions())


AMOUNT_SUMMARY_PER_LABEL_SQL = """
SELECT tx_fraud, n AS amounts, sorted[1] AS lowest,
       sorted[(25 * n + 99) // 100] AS p25, sorted[(50 * n + 99) // 100] AS p50,
       sorted[(75 * n + 99) // 100] AS p75, sorted[(99 * n + 99) // 100] AS p99,
       sorted[n] AS highest, total::DOUBLE / n AS mean
FROM (SELECT tx_fraud, count(tx_amount) AS n, sum(tx_amount) AS total,
             list(tx_amount ORDER BY tx_amount NULLS LAST) AS sorted
      FROM tx_records
      GROUP BY tx_fraud)
"""


def label_column_guard(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Check both exports for both label column names, and count the values where present.

    For each `dataset` and `label_name`, returns the `count` per `label_value` if the column is
    `found`, or otherwise one row listing the `available` columns.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    exports = {
        "tx_records": snapshot.transactions(),
        "tx_reissued": snapshot.reissued(),
    }
    count_dfs = (
        labels.guarded_value_counts(df.drop("date"), label_col).select(
            lit(dataset).alias("dataset"), lit(label_col).alias("label_name"), "*"
        )
        for dataset, df in exports.items()
        for label_col in (LABEL, REISSUED_LABEL)
    )
    return reduce(DataFrame.unionByName, count_dfs)


LABEL_COLUMN_GUARD_SQL = """
SELECT 'tx_records' AS dataset, 'tx_fraud' AS label_name, true AS found,
       tx_fraud AS label_value, count(*) AS count, NULL::VARCHAR AS available
FROM tx_records
GROUP BY tx_fraud
UNION ALL
SELECT 'tx_reissued', 'fraud_tx', true, fraud_tx, count(*), NULL FROM tx_reissued GROUP BY fraud_tx
UNION ALL
SELECT table_name, label_name, false, NULL, NULL,
       string_agg(column_name, ',' ORDER BY ordinal_position)
FROM information_schema.columns
JOIN (VALUES ('tx_records', 'fraud_tx'), ('tx_reissued', 'tx_fraud')) v(table_name, label_name)
     USING (table_name)
WHERE column_name NOT IN ('folder_date', 'file_id', 'uploaded_at')
GROUP BY table_name, label_name
"""
