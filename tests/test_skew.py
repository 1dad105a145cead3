"""Tests that data skewed by row, date, terminal or file is reduced map-side before a shuffle."""

from functools import partial

import pytest
from pyspark.sql.functions import greatest, lit

from daytally.operators import (
    checks,
    counts,
    csv_totals,
    estimates,
    labels,
    profile,
    runs,
)
from daytally.operators.amounts import amount_summary
from daytally.operators.redelivery import diff_deliveries
from daytally.operators.samples import first_rows_per_group
from daytally.schemas import TRANSACTION_COLUMNS

COPIES, OTHERS = 300_000, 300

TRANSACTION_OPERATORS = {
    "control totals": counts.control_totals,
    "labels per date": labels.value_counts_per_date,
    "labels per terminal": labels.fraud_counts,
    "amount summary": amount_summary,
    "top values": profile.top_values,
    "repeated ids": checks.repeated_ids,
    "redelivery": lambda df: diff_deliveries(df, df),
    "sample per date": partial(
        first_rows_per_group, group="date", key=TRANSACTION_COLUMNS
    ),
    "sample per label": partial(
        first_rows_per_group, group="tx_fraud", key=TRANSACTION_COLUMNS
    ),
    "frequent terminals": estimates.frequent_values,
    "distinct ids": estimates.distinct_per_date,
}


def skewed_numbers(spark):
    """Return a DataFrame whose column `n` has the hot key 0 and a few unique values."""
    return spark.range(-COPIES, OTHERS, 1, 8).select(greatest("id", lit(0)).alias("n"))


def shuffled_rows(df):
    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    assert df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_shuffle_metric_detects_full_shuffle(spark):
    assert (
        shuffled_rows(skewed_numbers(spark).repartition("n").groupBy("n").count())
        == COPIES + OTHERS
    )


@pytest.mark.parametrize(
    "operator", TRANSACTION_OPERATORS.values(), ids=TRANSACTION_OPERATORS
)
def test_duplicate_transactions_are_reduced_before_shuffle(spark, operator):
    df = skewed_numbers(spark).selectExpr(
        "date_add(date'2020-01-19', int(n % 5)) AS date",
        "n AS transaction_id",
        "timestamp_ntz'2020-01-19 12:00:00' AS tx_datetime",
        "n AS customer_id",
        "n AS terminal_id",
        "CAST(n AS DECIMAL(12, 2)) AS tx_amount",
        "'pos' AS tx_channel",
        "string(n) AS tx_memo",
        "int(n % 2) AS tx_fraud",
    )
    assert shuffled_rows(operator(df)) < 10 * OTHERS


def test_large_csv_file_is_aggregated_before_shuffle(spark):
    lines_df = skewed_numbers(spark).selectExpr(
        "n || '.csv' AS file_name",
        "'7' AS line_text",
        "timestamp_ntz'2020-01-19 12:00:00' + make_dt_interval(0, int(n)) AS uploaded_at",
    )
    requests_df = spark.sql("""
        SELECT 1 AS request_id, timestamp_ntz'2020-01-20 00:00:00' AS requested_at,
               'csv_sum' AS job_name, 'store' AS bucket_arg, '' AS date_arg
    """)
    assert shuffled_rows(csv_totals.file_totals(lines_df)) < 10 * OTHERS
    assert shuffled_rows(runs.csv_sum_runs(requests_df, lines_df)) < 10 * OTHERS
