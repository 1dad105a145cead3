"""Tests that upserts keep each transaction's latest version and skip unaffected partitions."""

from datetime import datetime

from pyspark.sql.functions import lit

from daytally.sinks.latest_transactions import (
    QUARANTINE_NAME,
    TABLE_NAME,
    LatestTransactions,
)
from tests.support import (
    FEB_18,
    JAN_19,
    MAR_19,
    to_multiset,
    make_transactions_df,
    get_file_mtimes,
    make_transaction,
)

FIRST_LOAD = [
    make_transaction(1),
    make_transaction(1, tx_memo="a"),
    make_transaction(2, date=FEB_18),
    {},
]
SECOND_LOAD = [make_transaction(1, date=MAR_19, tx_memo=None)] * 2 + [
    make_transaction(None)
] * 2


def merge(table, spark, rows, hour):
    uploaded_at = lit(str(datetime(2020, 4, 1, hour))).cast("timestamp_ntz")
    table.merge(
        make_transactions_df(spark, rows).withColumn("uploaded_at", uploaded_at),
        f"hour{hour}",
    )
    return to_multiset(table.read().select("date", "transaction_id", "tx_memo"))


def test_upsert_moves_updated_transaction_to_new_date_partition(spark, tmp_path):
    table = LatestTransactions(spark, str(tmp_path))
    assert merge(table, spark, FIRST_LOAD, 1) == to_multiset(
        [(JAN_19, 1, "a"), (FEB_18, 2, "bakery")]
    )
    unaffected_mtimes = get_file_mtimes(tmp_path / TABLE_NAME / "date=2020-02-18")

    expected = to_multiset([(MAR_19, 1, None), (FEB_18, 2, "bakery")])
    assert merge(table, spark, SECOND_LOAD, 2) == expected
    assert (
        get_file_mtimes(tmp_path / TABLE_NAME / "date=2020-02-18") == unaffected_mtimes
    )

    mtimes_before_replay = get_file_mtimes(tmp_path)
    assert (
        merge(table, spark, FIRST_LOAD, 1)
        == merge(table, spark, SECOND_LOAD, 2)
        == expected
    )
    assert get_file_mtimes(tmp_path) == mtimes_before_replay
    quarantine_counts_df = (
        spark.read.parquet(str(tmp_path / QUARANTINE_NAME)).groupBy("load").count()
    )
    assert to_multiset(quarantine_counts_df) == to_multiset(
        [("hour1", 1), ("hour2", 2)]
    )
