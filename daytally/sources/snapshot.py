"""Read a snapshot: five Parquet tables that record a bucket's uploads and job runs.

Unlike the bucket itself, a snapshot retains history (arrival times, original deliveries that were
later replaced, the job request log), so it can be used to replay and debug past runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from daytally.functions.dates import parse_date_strict
from daytally.functions.files import is_data_file
from daytally.storage import escape_glob

_FILE_COLUMNS = ("file_id", "uploaded_at")
# The two transaction tables have upstream-defined columns, so their schemas are inferred.
_FIXED_SCHEMAS = {
    "csv_lines": "file_name STRING, line_no BIGINT, line_text STRING, uploaded_at TIMESTAMP_NTZ",
    "loose_files": "folder STRING, file_name STRING, raw_bytes BINARY, uploaded_at TIMESTAMP_NTZ",
    "job_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, job_name STRING, "
        "bucket_arg STRING, date_arg STRING"
    ),
}


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    folder: str

    def transactions(self) -> DataFrame:
        """Return the original transactions, with the folder's `date` as the first column."""
        return self._dated("tx_records").drop(*_FILE_COLUMNS)

    def uploads(self) -> DataFrame:
        """Return `transactions` with each row's arrival time as `uploaded_at`."""
        return self._dated("tx_records").drop("file_id")

    def reissued(self) -> DataFrame:
        """Return the transactions for redelivered dates, with `date` as the first column."""
        return self._dated("tx_reissued").drop(*_FILE_COLUMNS)

    def csv_lines(self) -> DataFrame:
        """Return `file_name`, `line_no`, `line_text` and `uploaded_at` for CSV data files only."""
        return self.table("csv_lines").filter(is_data_file(col("file_name"), "csv"))

    def requests(self) -> DataFrame:
        """Read job requests: `request_id`, `requested_at`, `job_name`, `bucket_arg`, `date_arg`."""
        return self.table("job_requests")

    def transaction_files(self) -> DataFrame:
        """Return `date`, `file_id`, `rows` and `uploaded_at` for each non-empty original file."""
        # No grouping key can be pruned from this aggregation, so a plan using it twice scans once.
        counts_df = self._dated("tx_records").groupBy("date", *_FILE_COLUMNS).count()
        return counts_df.groupBy("date", "file_id").agg(
            F.sum("count").alias("rows"), F.max("uploaded_at").alias("uploaded_at")
        )

    def loose_files(self) -> DataFrame:
        """Return `folder`, `kind` and `uploaded_at` for each file that contributes no rows.

        `kind` is `ignored` for file names that no job reads, otherwise `rowless` or `unreadable`.
        """
        kind = (
            when(~is_data_file(col("file_name"), "parquet"), "ignored")
            .when(col("raw_bytes").isNull(), "rowless")
            .otherwise("unreadable")
        )
        return self.table("loose_files").select(
            "folder", kind.alias("kind"), "uploaded_at"
        )

    def files(self) -> DataFrame:
        """Return `folder`, `kind` and `uploaded_at` per file. Files with rows have kind `row`."""
        non_empty_df = self.transaction_files().select(
            col("date").cast("string").alias("folder"),
            lit("row").alias("kind"),
            "uploaded_at",
        )
        return non_empty_df.unionByName(self.loose_files())

    def row_arrivals(self) -> DataFrame:
        """Count the uploaded `rows` by folder `date` and `uploaded_at`."""
        grouped = self._dated("tx_records").groupBy("date", "uploaded_at")
        return grouped.agg(count("*").alias("rows"))

    def arrivals(self) -> DataFrame:
        """Return `row_arrivals` plus the `rowless` and `unreadable` files in date folders."""
        loose_files_df = self.loose_files().select(
            parse_date_strict(col("folder")).alias("date"),
            "uploaded_at",
            (col("kind") == "rowless").cast("long").alias("rowless"),
            (col("kind") == "unreadable").cast("long").alias("unreadable"),
        )
        dated_files_df = loose_files_df.filter(col("date").isNotNull())
        return self.row_arrivals().unionByName(dated_files_df, allowMissingColumns=True)

    def table(self, name: str) -> DataFrame:
        """Read a snapshot table as stored."""
        path = escape_glob(f"{self.folder}/{name}.parquet")
        return self.spark.read.load(path, "parquet", _FIXED_SCHEMAS.get(name))

    def _dated(self, name: str) -> DataFrame:
        return (
            self.table(name)
            .select(col("folder_date").alias("date"), "*")
            .drop("folder_date")
        )
