"""A date-partitioned table deduplicated to the latest delivered version of each transaction."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, isnotnull, lit, row_number
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType

from daytally.frames import create_literal_df, materialize_to_storage
from daytally.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from daytally.sinks.dated_table import DatePartitionedTable
from daytally.sinks.parquet import write_extract, write_table
from daytally.storage import SUCCESS_MARKER, Folder

log = logging.getLogger(__name__)

TABLE_NAME = "latest"
QUARANTINE_NAME = "without_id"

_ID_COLUMN = "transaction_id"
_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        *TRANSACTION_SCHEMA,
        StructField("uploaded_at", TimestampNTZType()),
    ]
)


class LatestTransactions:
    """Manages the deduplicated table and its quarantine in a dedicated folder.

    For each ID, the version with the latest `uploaded_at` is kept. Ties are broken by `date` and
    the transaction columns, ascending. Merges are therefore order-independent and idempotent, so
    replaying a batch after a failure or by mistake is safe.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Folder(spark, folder)
        self._table = DatePartitionedTable(spark, self._folder / TABLE_NAME)

    def read(self) -> DataFrame:
        """Read the stored table: `date`, the transaction columns and `uploaded_at`."""
        if not self._folder.exists(TABLE_NAME):
            return create_literal_df(self._table.spark, [], _SCHEMA)
        return self._table.read(_SCHEMA)

    def merge(self, batch_df: DataFrame, batch_name: str) -> None:
        """Upsert a batch with the same columns as `read`, rewriting only the changed partitions.

        Rows with a null ID are quarantined under `batch_name`, unless that output is already
        committed.
        """
        source_df = batch_df.select(*_SCHEMA.names)
        has_id = isnotnull(_ID_COLUMN)
        quarantine_dir = f"{QUARANTINE_NAME}/load={batch_name}"
        if not self._folder.exists(f"{quarantine_dir}/{SUCCESS_MARKER}"):
            write_extract(source_df.filter(~has_id), self._folder / quarantine_dir)

        target_df = self.read()
        changes_df = materialize_to_storage(
            _compute_changes(target_df, source_df.filter(has_id)), "changes"
        )
        changed_dates = _collect_dates(changes_df)
        if changed_dates:
            deletes_df = changes_df.filter("NOT is_new")
            inserts_df = changes_df.filter("is_new").drop("is_new")
            unchanged_df = target_df.filter(col("date").isin(changed_dates)).join(
                deletes_df, ["date", _ID_COLUMN], "anti"
            )
            self._replace(changed_dates, unchanged_df.unionByName(inserts_df))
        log.info(
            "The load %s changed %d dates in %s",
            batch_name,
            len(changed_dates),
            self._table.path,
        )

    def _replace(self, dates: set, df: DataFrame) -> None:
        empty_dates = dates - _collect_dates(df)
        self._table.replace_dates(df.hint("rebalance", "date"))
        # Dynamic partition overwrite skips dates with no remaining rows, so clear them explicitly.
        for day in sorted(empty_dates):
            write_table(df.drop("date").limit(0), f"{self._table.path}/date={day}")


def _compute_changes(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the source rows to insert (`is_new`) and the target rows they supersede."""
    deduplicated_df = (
        source_df.withColumn("is_new", lit(True))
        .withColumn("rank", _version_rank())
        .filter("rank = 1")
    )
    matched_df = target_df.join(
        source_df.select(_ID_COLUMN).distinct(), _ID_COLUMN, "semi"
    )
    versions_df = deduplicated_df.drop("rank").unionByName(
        matched_df.withColumn("is_new", lit(False))
    )
    return (
        versions_df.withColumn("rank", _version_rank())
        .filter("is_new = (rank = 1)")
        .drop("rank")
    )


def _version_rank() -> Column:
    tiebreakers = (
        asc_nulls_last(name) for name in ("date", *TRANSACTION_COLUMNS, "is_new")
    )
    return row_number().over(
        Window.partitionBy(_ID_COLUMN).orderBy(desc("uploaded_at"), *tiebreakers)
    )


def _collect_dates(df: DataFrame) -> set:
    return {row.date for row in df.select("date").distinct().collect()}
