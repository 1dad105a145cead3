"""A row count table that tracks completed dates so that a job can resume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daytally.concurrency import filter_dates, for_each_date
from daytally.frames import create_literal_df
from daytally.functions.dates import as_date
from daytally.sinks.dated_table import DatePartitionedTable
from daytally.sinks.placement import repartition_summary
from daytally.storage import SUCCESS_MARKER, Folder, escape_glob
from daytally.tuning import limit_listing_parallelism

_SCHEMA = "date DATE, result BIGINT, attempt INT"
_ATTEMPTS_DIR = "_attempts"


class ResumableCounts:
    """Row counts partitioned by date. A date is complete once its partition has a success marker.

    The marker is created after the write commits, so partial output from an interrupted attempt
    has no marker. It is never read, and the next attempt overwrites it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def finished_dates(self) -> list[date]:
        dates = filter(
            None, (as_date(n.removeprefix("date=")) for n in self.folder.subfolders())
        )
        return filter_dates(
            self.spark, lambda day: self.folder.exists(_marker(day)), dates
        )

    def begin_attempt(self) -> int:
        """Record the start of an attempt and return its 1-based number."""
        attempt = len(Folder(self.spark, self.folder / _ATTEMPTS_DIR).subfolders()) + 1
        self.folder.make(f"{_ATTEMPTS_DIR}/{attempt}")
        return attempt

    def commit(self, dates: Sequence[date], counts_df: DataFrame, attempt: int) -> None:
        """Write the counts (`date`, `result`) for the given dates and mark them complete."""
        # Write dates with no rows too, to overwrite stale output from an earlier attempt.
        df = create_literal_df(self.spark, zip(dates), "date DATE").join(
            counts_df, "date", "left"
        )
        table = DatePartitionedTable(self.spark, self.folder.path)
        table.replace_dates(repartition_summary(df.withColumn("attempt", lit(attempt))))
        for_each_date(self.spark, lambda day: self.folder.touch(_marker(day)), dates)

    def read(self) -> DataFrame:
        """Return `date`, `result` and the writing `attempt` for each completed, non-empty date."""
        paths = [
            escape_glob(self.folder / f"date={day}") for day in self.finished_dates()
        ]
        if not paths:
            return create_literal_df(self.spark, [], _SCHEMA)
        with limit_listing_parallelism(self.spark):
            df = self.spark.read.load(
                paths, "parquet", _SCHEMA, basePath=self.folder.path
            )
        return df.filter(col("result").isNotNull()).select("date", "result", "attempt")


def _marker(day: date) -> str:
    return f"date={day}/{SUCCESS_MARKER}"
