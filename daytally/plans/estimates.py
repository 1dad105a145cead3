"""Reports with approximate results, which have no SQL equivalent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.operators.estimates import distinct_per_date, frequent_values
from daytally.operators.fraud_model import score_later_dates, evaluate_scores
from daytally.operators.labels import value_shares
from daytally.schemas import LABEL
from daytally.sources.snapshot import Snapshot

FIRST_SCORED_DATE = date(2020, 3, 1)


def approx_label_shares(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the share of each label value without sampling.

    Returns `share` per `tx_fraud`, exact at any data size. Sampling would also scan the whole
    column, and a single-pass count shuffles only one row per task and value.
    """
    return value_shares(Snapshot(spark, snapshot_dir).transactions(), LABEL)


def approx_frequent_terminals(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find the terminals with at least 0.5% of all rows, without counting every terminal.

    Returns a `count` per matching `terminal_id`, with an error below 0.1% of the total row count.
    """
    transactions = Snapshot(spark, snapshot_dir).transactions()
    return frequent_values(transactions, "terminal_id", min_share=0.005, error=0.001)


def approx_distinct_per_date(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate distinct transaction, customer and terminal counts per date to within 5%.

    Returns one row per `date` with the exact `row_count` and the approximate counts
    `transaction_ids`, `customers` and `terminals`.
    """
    return distinct_per_date(Snapshot(spark, snapshot_dir).transactions())


def fraud_label_model(
    spark: SparkSession, snapshot_dir: str, first_scored: str | date = FIRST_SCORED_DATE
) -> DataFrame:
    """Train a fraud model on dates before `first_scored` and score all rows from that date on.

    Returns `date`, `transaction_id`, `tx_amount`, `tx_fraud` and the predicted fraud probability
    `score` for each scored row. A row's own label does not affect its score.
    """
    scored_df = score_later_dates(
        Snapshot(spark, snapshot_dir).transactions(), first_scored
    )
    return scored_df.select("date", "transaction_id", "tx_amount", LABEL, "score")


def fraud_model_quality(
    spark: SparkSession, snapshot_dir: str, first_scored: str | date = FIRST_SCORED_DATE
) -> DataFrame:
    """Evaluate the baseline fraud model on held-out dates against ranking by amount alone.

    Returns one row with `labelled_rows`, `frauds`, `expected_frauds`, and the ROC AUC metrics
    `model_auc` and `amount_auc`.
    """
    return evaluate_scores(fraud_label_model(spark, snapshot_dir, first_scored))
