"""A date-partitioned Parquet table that supports overwriting individual partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, right
from pyspark.sql.types import StructType

from daytally.functions.cells import named
from daytally.functions.files import DATE_WIDTH
from daytally.sinks.parquet import capped_writer
from daytally.sources.footers import FileIndex, require_readable
from daytally.storage import Folder, escape_glob
from daytally.tuning import limit_listing_parallelism


@dataclass(frozen=True)
class DatePartitionedTable:
    spark: SparkSession
    path: str
    max_rows_per_file: int | None = None

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._overwrite(df, "static")

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite or add the date partitions in `df`, leaving other partitions untouched."""
        self._overwrite(df, "dynamic")

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table with `date` as the first column. Without `schema`, merge file schemas."""
        reader = self.spark.read
        reader = (
            reader.option("mergeSchema", True)
            if schema is None
            else reader.schema(schema)
        )
        with limit_listing_parallelism(self.spark):
            df = reader.parquet(escape_glob(self.path))
        return df.select(
            "date", *(named(name) for name in df.columns if name != "date")
        )

    def file_sizes(self) -> DataFrame:
        """Return footer statistics per `date`: `rows_written`, `files` and `max_rows` per file."""
        partition_dirs = (
            name
            for name in Folder(self.spark, self.path).subfolders()
            if "date=" in name
        )
        footers = require_readable(
            FileIndex(self.spark, self.path).footers(partition_dirs)
        ).filter("rows > 0")
        date_col = right("folder", lit(DATE_WIDTH)).try_cast("date").alias("date")
        return footers.groupBy(date_col).agg(
            F.sum("rows").alias("rows_written"),
            count("*").alias("files"),
            F.max("rows").alias("max_rows"),
        )

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        writer = capped_writer(df, self.max_rows_per_file).option(
            "partitionOverwriteMode", mode
        )
        writer.mode("overwrite").partitionBy("date").parquet(self.path)
