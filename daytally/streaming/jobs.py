"""Update a bucket's results incrementally by reading only new files.

Each stream's checkpoint is stored in the bucket next to its output, so any cluster can resume it.
Totals are kept in Spark's state store and the sinks overwrite rather than increment them, so
retrying a failed batch is idempotent. There is no watermark: late rows are never dropped, and
state still grows only with the time range covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from daytally.bucket import Bucket
from daytally.functions.cells import named
from daytally.functions.dates import truncate_to_hour
from daytally.operators.counts import sum_column
from daytally.operators.redelivery import normalize_label_column
from daytally.schemas import (
    DATED_RESULT_SCHEMA,
    LABEL,
    REISSUED_LABEL,
    TRANSACTION_SCHEMA,
)
from daytally.sinks.dated_table import DatePartitionedTable
from daytally.sinks.parquet import write_result, write_table
from daytally.sinks.placement import repartition_summary
from daytally.sources.csv_files import load_typed_csv
from daytally.sources.date_folders import sum_file_rows
from daytally.sources.footers import require_readable
from daytally.storage import Folder, escape_glob
from daytally.streaming.arrivals import stream_date_folders, stream_footers
from daytally.streaming.runner import CATCH_UP, StreamStarter, StreamSettings
from daytally.tuning import limit_listing_parallelism

ROW_COUNTS_NAME = "live_row_counts"
LABEL_COUNTS_NAME = "hourly_label_counts"
TRANSACTIONS_NAME = "transactions"
BROKEN_FILES_NAME = "broken_files"


def start_csv_sum(
    spark: SparkSession, bucket: Bucket, settings: StreamSettings = CATCH_UP
) -> StreamingQuery:
    """Overwrite the bucket's single-row CSV total whenever new files arrive."""
    values_df = load_typed_csv(settings.reader(spark), bucket.csv_folder)
    total_df = sum_column(values_df, "field")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        write_result(batch_df, bucket.csv_total)

    writer = total_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return settings.start(writer, _checkpoint_path(bucket, "csv_sum"))


def start_row_counts(
    spark: SparkSession, bucket: Bucket, settings: StreamSettings = CATCH_UP
) -> StreamingQuery:
    """Maintain row counts by date. Each batch overwrites only the partitions with new rows."""
    files_df = stream_footers(settings.reader(spark), bucket.date_folders)
    counts_df = sum_file_rows(
        files_df if settings.skip_broken else require_readable(files_df)
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        DatePartitionedTable(spark, bucket.output(ROW_COUNTS_NAME)).replace_dates(
            repartition_summary(batch_df)
        )

    writer = counts_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return settings.start(writer, _checkpoint_path(bucket, ROW_COUNTS_NAME))


def read_row_counts(spark: SparkSession, bucket: Bucket) -> DataFrame:
    """Read the output of `start_row_counts`, which is empty until a file is ingested."""
    return _read_stored(spark, bucket.output(ROW_COUNTS_NAME), DATED_RESULT_SCHEMA)


def start_hourly_label_counts(
    spark: SparkSession, bucket: Bucket, settings: StreamSettings = CATCH_UP
) -> StreamingQuery:
    """Maintain a table with the `count` per label and hour of transaction time."""
    hour = truncate_to_hour(col("tx_datetime")).alias("hour_start")
    counts_df = (
        _stream_transactions(spark, bucket, settings).groupBy(hour, LABEL).count()
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize first so that the previous counts stay readable while new files are read.
        try:
            batch_df.persist().count()
            write_table(batch_df, bucket.output(LABEL_COUNTS_NAME))
        finally:
            batch_df.unpersist()

    writer = counts_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return settings.start(writer, _checkpoint_path(bucket, LABEL_COUNTS_NAME))


def read_hourly_label_counts(spark: SparkSession, bucket: Bucket) -> DataFrame:
    """Read the output of `start_hourly_label_counts`, which is empty until a file is ingested."""
    schema = f"hour_start TIMESTAMP_NTZ, {LABEL} INT, count BIGINT"
    return _read_stored(spark, bucket.output(LABEL_COUNTS_NAME), schema)


def start_ingest(
    spark: SparkSession,
    bucket: Bucket,
    settings: StreamSettings = CATCH_UP,
    schema: StructType = TRANSACTION_SCHEMA,
) -> StreamingQuery:
    """Append each incoming file to a date-partitioned table exactly once.

    All rows in a file have the same date, so they are written without a shuffle.
    """
    transactions_df = _stream_transactions(spark, bucket, settings, schema)
    writer = transactions_df.writeStream.format("parquet").partitionBy("date")
    writer = writer.option("path", bucket.output(TRANSACTIONS_NAME))
    return settings.start(writer, _checkpoint_path(bucket, TRANSACTIONS_NAME))


def read_ingested(
    spark: SparkSession, bucket: Bucket, schema: StructType = TRANSACTION_SCHEMA
) -> DataFrame:
    """Read `start_ingest` output, ignoring uncommitted files from failed batches or lost tasks."""
    # Do not escape the path: Spark looks for the file sink's commit log under this exact path.
    path = bucket.output(TRANSACTIONS_NAME)
    df = spark.read.schema(f"date DATE, {schema.toDDL()}").parquet(path)
    return df.select("date", *map(named, schema.names))


def start_broken_file_log(
    spark: SparkSession, bucket: Bucket, settings: StreamSettings = CATCH_UP
) -> StreamingQuery:
    """Append `date`, `file_name`, `uploaded_at` and `error` for each unreadable incoming file."""
    files_df = stream_footers(settings.reader(spark), bucket.date_folders)
    errors_df = files_df.filter("error IS NOT NULL").select(
        "date", "file_name", "uploaded_at", "error"
    )
    writer = errors_df.writeStream.format("parquet").option(
        "path", bucket.output(BROKEN_FILES_NAME)
    )
    return settings.start(writer, _checkpoint_path(bucket, BROKEN_FILES_NAME))


STREAMS: dict[str, StreamStarter] = {
    "csv-sum": start_csv_sum,
    "row-counts": start_row_counts,
    "hourly-labels": start_hourly_label_counts,
    "ingest": start_ingest,
}


def _stream_transactions(
    spark: SparkSession,
    bucket: Bucket,
    settings: StreamSettings,
    schema: StructType = TRANSACTION_SCHEMA,
) -> DataFrame:
    """Stream transactions with `schema`, accepting either name for the label column."""
    reader = settings.reader(spark)
    if LABEL not in schema.names or REISSUED_LABEL in schema.names:
        return stream_date_folders(reader, bucket.date_folders, schema)
    read_schema = StructType(
        [*schema, StructField(REISSUED_LABEL, schema[LABEL].dataType)]
    )
    return normalize_label_column(
        stream_date_folders(reader, bucket.date_folders, read_schema)
    )


def _read_stored(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    paths = [escape_glob(path)] if Folder(spark, path).exists() else []
    with limit_listing_parallelism(spark):
        return spark.read.schema(ddl).parquet(*paths).to(StructType.fromDDL(ddl))


def _checkpoint_path(bucket: Bucket, stream_name: str) -> str:
    return bucket.output(f"_checkpoints/{stream_name}")
