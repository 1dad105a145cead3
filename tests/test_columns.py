"""Test label column resolution and operators on columns with unusual names."""

import pytest

from daytally.operators.columns import find_column, require_column
from daytally.operators.labels import guarded_value_counts, value_counts
from daytally.operators.profile import null_counts, top_values
from daytally.operators.redelivery import normalize_label_column
from tests.support import JAN_19, to_multiset, counted_jobs, setting


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        [(1, 1), (2, None), (3, None)], "id LONG, tx_fraud INT"
    )


def test_column_lookup_respects_session_case_sensitivity(spark, rows):
    assert find_column(rows, "TX_FRAUD") == "tx_fraud"
    assert to_multiset(value_counts(rows, "TX_FRAUD")) == to_multiset(
        [(1, 1), (None, 2)]
    )
    with setting(spark, "spark.sql.caseSensitive", True):
        assert find_column(rows, "TX_FRAUD") is None


def test_missing_column_is_reported_without_running_spark_jobs(spark, rows):
    with counted_jobs(spark) as job_ids:
        with pytest.raises(ValueError, match="available: id, tx_fraud"):
            require_column(rows, "fraud_tx")
        actual = guarded_value_counts(rows, "fraud_tx").collect()
    assert actual == [(False, None, None, "id,tx_fraud")]
    assert job_ids == []


def test_coalesces_label_column_variants(spark):
    labels = [(0, None), (None, 1), (None, None)]
    df = spark.createDataFrame(labels, "tx_fraud INT, fraud_tx INT")
    assert normalize_label_column(df).columns == ["tx_fraud"]
    assert to_multiset(normalize_label_column(df)) == to_multiset([(0,), (1,), (None,)])


def test_profiling_treats_column_names_literally(spark):
    df = spark.createDataFrame(
        [(JAN_19, None, 4)] * 2, "date DATE, `a.b` STRING, count INT"
    )
    assert to_multiset(null_counts(df)) == to_multiset(
        [(JAN_19, "a.b", 2, 2), (JAN_19, "count", 2, 0)]
    )
    top_df = top_values(df, ["a.b", "count"])
    assert to_multiset(top_df) == to_multiset(
        [("a.b", 1, None, 2), ("count", 1, "4", 2)]
    )
