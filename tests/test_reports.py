"""Tests that each snapshot report expressible in SQL exactly matches its reference query."""

import inspect

import pytest

from daytally.plans import catalog, checks, redelivery, runs, samples
from daytally.sinks.daily_results import DailyResults
from tests.support import JAN_19, assert_matches_sql, to_multiset, connect_duckdb

REPORTS = catalog.READ_ONLY_PLANS | catalog.WRITE_PLANS
REFERENCE_SQL = {
    name: sql
    for name, report in REPORTS.items()
    if (sql := getattr(inspect.getmodule(report), f"{name.upper()}_SQL", None))
}


def test_only_reports_without_exact_results_lack_reference_sql():
    assert REPORTS.keys() - REFERENCE_SQL.keys() == {
        "approx_label_shares",
        "approx_frequent_terminals",
        "approx_distinct_per_date",
        "fraud_label_model",
        "fraud_model_quality",
        "random_sample_export",
        "capped_file_write",
    }


@pytest.mark.parametrize("snapshot", ["sf0.01", "awkward", "only_requests"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_report_matches_reference_sql(spark, snapshot_dir, name, snapshot):
    snapshot_path = snapshot_dir(snapshot)
    assert_matches_sql(
        REPORTS[name](spark, snapshot_path), REFERENCE_SQL[name], snapshot_path
    )


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - REFERENCE_SQL.keys()))
def test_report_lacking_reference_sql_is_empty_without_transactions(
    spark, snapshot_dir, name
):
    assert REPORTS[name](spark, snapshot_dir("only_requests")).collect() == []


@pytest.mark.parametrize(
    "report",
    [
        redelivery.row_count_rerun_upsert,
        redelivery.reissue_table_replace,
        samples.sample_per_date,
    ],
)
def test_report_write_is_idempotent(spark, snapshot_dir, tmp_path, report):
    snapshot_path = snapshot_dir("awkward")
    report(spark, snapshot_path, str(tmp_path))
    assert_matches_sql(
        report(spark, snapshot_path, str(tmp_path)),
        REFERENCE_SQL[report.__name__],
        snapshot_path,
    )


@pytest.mark.parametrize(
    "report", [runs.stale_date_recount, runs.unrequested_date_backfill]
)
def test_recount_publishes_only_affected_dates(spark, snapshot_dir, tmp_path, report):
    results = DailyResults(spark, str(tmp_path))
    recounted_rows = (
        report(spark, snapshot_dir("awkward")).select("date", "result").collect()
    )
    assert recounted_rows and JAN_19 not in dict(recounted_rows)
    existing_rows = [(JAN_19, 1), (recounted_rows[0].date, 1)]
    results.publish(spark.createDataFrame(existing_rows, "date DATE, result LONG"))

    report(spark, snapshot_dir("awkward"), str(tmp_path))

    assert to_multiset(results.read()) == to_multiset([(JAN_19, 1), *recounted_rows])


def test_folder_date_check_writes_rows_with_mismatched_dates(
    spark, snapshot_dir, tmp_path
):
    snapshot_path = snapshot_dir("awkward")
    checks.folder_date_check(spark, snapshot_path, str(tmp_path))
    mismatched_rows_sql = """
        SELECT folder_date AS date, * EXCLUDE (folder_date, file_id, uploaded_at),
               CASE WHEN tx_datetime IS NULL THEN 'no_time'
                    WHEN tx_datetime < folder_date THEN 'earlier' ELSE 'later' END AS class
        FROM tx_records WHERE tx_datetime::DATE IS DISTINCT FROM folder_date
    """
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), mismatched_rows_sql, snapshot_path
    )


@pytest.mark.parametrize("snapshot, cap", [("awkward", 7), ("sf0.01", 1000)])
def test_capped_export_writes_all_rows_and_reports_accurate_file_stats(
    spark, snapshot_dir, tmp_path, snapshot, cap
):
    snapshot_path = snapshot_dir(snapshot)
    samples.capped_file_write(spark, snapshot_dir("sf0.001"), str(tmp_path))

    file_stats_df = samples.capped_file_write(spark, snapshot_path, str(tmp_path), cap)

    all_rows_sql = "SELECT * EXCLUDE (file_id, uploaded_at) RENAME (folder_date AS date) FROM tx_records"
    assert_matches_sql(spark.read.parquet(str(tmp_path)), all_rows_sql, snapshot_path)
    file_stats_sql = f"""
        SELECT date, sum(n), count(*), max(n)
        FROM (SELECT date, count(*) AS n
              FROM read_parquet('{tmp_path}/*/*.parquet', filename = true)
              GROUP BY date, filename)
        GROUP BY date
    """
    assert to_multiset(file_stats_df) == to_multiset(
        connect_duckdb(snapshot_path).execute(file_stats_sql).fetchall()
    )
    assert max(row.max_rows for row in file_stats_df.collect()) == cap
