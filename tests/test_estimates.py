"""Tests that approximate aggregations stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from daytally.operators.estimates import distinct_per_date, frequent_values
from daytally.operators.labels import value_shares
from daytally.plans import estimates
from daytally.sources.snapshot import Snapshot
from tests.support import JAN_19


def exact_counts(df, column):
    counts = dict(df.groupBy(column).count().collect())
    return counts, sum(counts.values())


def assert_shares_are_close(estimate_df, source_df, tolerance):
    counts, total = exact_counts(source_df, "tx_fraud")
    shares = dict(estimate_df.collect())
    assert shares.keys() <= counts.keys()
    assert min(shares.values()) > 0 and sum(shares.values()) == pytest.approx(
        1, abs=1e-9
    )
    for value, count in counts.items():
        assert shares.get(value, 0) == pytest.approx(count / total, abs=tolerance)


def assert_frequent_terminals_are_found(estimate_df, source_df):
    counts, total = exact_counts(source_df, "terminal_id")
    approx_counts = dict(estimate_df.collect())
    assert None not in approx_counts
    assert {t for t, n in counts.items() if n >= 0.005 * total} - {
        None
    } <= approx_counts.keys()
    for terminal_id, approx_count in approx_counts.items():
        assert counts[terminal_id] >= 0.004 * total
        assert abs(approx_count - counts[terminal_id]) <= 0.001 * total


def assert_distinct_counts_are_close(estimate_df, source_df):
    distinct_aggs = map(
        count_distinct, ("transaction_id", "customer_id", "terminal_id")
    )
    exact_rows = sorted(
        source_df.groupBy("date").agg(F.count("*"), *distinct_aggs).collect()
    )
    for approx_row, exact_row in zip(
        sorted(estimate_df.collect()), exact_rows, strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        for approx_count, exact_count in zip(
            approx_row[2:], exact_row[2:], strict=True
        ):
            assert abs(approx_count - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


@pytest.mark.parametrize("snapshot", ["sf0.001", "sf0.1", "awkward"])
def test_approximate_reports_are_within_error_bounds(spark, snapshot_dir, snapshot):
    snapshot_path = snapshot_dir(snapshot)
    df = Snapshot(spark, snapshot_path).transactions()
    assert_shares_are_close(
        estimates.approx_label_shares(spark, snapshot_path), df, 0.005
    )
    assert_frequent_terminals_are_found(
        estimates.approx_frequent_terminals(spark, snapshot_path), df
    )
    assert_distinct_counts_are_close(
        estimates.approx_distinct_per_date(spark, snapshot_path), df
    )


@pytest.mark.parametrize("size", [500, 5_000_000])
def test_shares_are_exact_for_clustered_labels_at_any_size(spark, size):
    position = col("id") / size
    label = when(position < 0.02, 1).when(position < 0.03, None).otherwise(0)
    shares_df = value_shares(spark.range(size).select(label.alias("tx_fraud")))
    assert dict(shares_df.collect()) == {1: 0.02, None: 0.01, 0: 0.97}


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    slot = col("id") % 10_000
    terminal_id = (
        when(slot < 50, -1)
        .when(slot < 89, -2)
        .when(slot < 150, None)
        .when(slot < 1150, -3)
        .otherwise(col("id"))
    )
    df = spark.range(0, 600_000, 1, 20).select(terminal_id.alias("terminal_id"))
    estimate_df = frequent_values(df)
    assert_frequent_terminals_are_found(estimate_df, df)
    assert dict(estimate_df.collect()).keys() == {-1, -3}


def test_distinct_counts_are_merged_across_many_partitions(spark):
    df = spark.range(0, 1_000_000, 1, 300).select(
        lit(JAN_19).alias("date"),
        col("id").alias("transaction_id"),
        (col("id") % 30_000).alias("customer_id"),
        lit(None).cast("long").alias("terminal_id"),
    )
    assert_distinct_counts_are_close(distinct_per_date(df), df)
