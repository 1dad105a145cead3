"""Tests that physical plans stay scalable: pruned columns, few scans and no Cartesian joins."""

import re

import pytest

from daytally.plans import catalog
from daytally.sources.date_folders import count_folder_rows, read_dates
from tests.support import TRUNCATED_PARQUET, FEB_18, JAN_19, setting, transactions

# Columns read by each large-table scan in a report's final physical plan.
EXPECTED_SCAN_COLUMNS = {
    "row_count": [""],
    "label_counts": ["tx_fraud"],
    "label_counts_per_date": ["tx_fraud folder_date"],
    "amount_summary_per_label": ["tx_amount tx_fraud"],
    "terminal_label_counts": ["terminal_id tx_fraud"],
    "date_control_totals": ["tx_amount tx_fraud folder_date"],
    "daily_volume_check": ["folder_date"],
    "row_count_per_file": ["folder_date file_id uploaded_at"],
    "file_inventory": ["folder_date file_id uploaded_at"],
    "hourly_row_count_runs": ["folder_date uploaded_at"],
    "published_row_counts": ["folder_date uploaded_at"],
    "hourly_csv_sum_runs": ["file_name line_text uploaded_at", "file_name uploaded_at"],
    "csv_file_totals": ["file_name line_text"],
    "approx_frequent_terminals": ["terminal_id"],
    "column_top_values": "customer_id terminal_id tx_amount tx_channel tx_memo tx_fraud".split(),
    "repeated_transaction_check": ["transaction_id folder_date"],
    "arrival_delay_check": ["folder_date uploaded_at"],
}


def final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def scanned_columns(plan, table_pattern):
    schemas = re.findall(
        rf"FileScan .*(?:{table_pattern}).*ReadSchema: struct<(.*)>", plan
    )
    return [" ".join(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.fixture
def plan_of(spark, snapshot_dir):
    with setting(spark, "spark.sql.maxMetadataStringLength", 10_000):
        yield lambda name: final_plan(
            catalog.READ_ONLY_PLANS[name](spark, snapshot_dir("sf0.001"))
        )


@pytest.mark.parametrize("name", catalog.READ_ONLY_PLANS)
def test_report_prunes_columns_and_avoids_python_udfs_and_cartesian_joins(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Arrow|Pandas", plan)
    if name in EXPECTED_SCAN_COLUMNS:
        assert (
            scanned_columns(plan, "tx_records|csv_lines") == EXPECTED_SCAN_COLUMNS[name]
        )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan_of("sample_per_label"))
    assert plan_of("column_top_values").count("TakeOrderedAndProject(limit=5") == 6


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("ordered_sample", "LessThanOrEqual(transaction_id"),
        ("reissue_diff", "In(folder_date"),
    ],
)
def test_predicates_are_pushed_down_to_parquet_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


def test_folder_row_count_avoids_file_scan(spark, bucket):
    bucket.put_rows(JAN_19, "a.parquet", transactions(3))
    assert "FileScan" not in final_plan(count_folder_rows(spark, bucket.date_folders))


def test_date_filter_prunes_other_folders(spark, bucket):
    bucket.put_rows(JAN_19, "a.parquet", transactions(3))
    bucket.put_bytes(FEB_18, "a.parquet", TRUNCATED_PARQUET)
    assert (
        len(
            read_dates(spark, bucket.date_folders)
            .where("date < '2020-02-01'")
            .collect()
        )
        == 3
    )
