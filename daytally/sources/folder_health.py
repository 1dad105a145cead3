"""Classify date folders as readable, empty, missing or corrupt, for all dates at once.

One corrupt upload fails any scan that includes it, and skipping corrupt files silently
undercounts. Each file is therefore validated individually from its footer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, lit

from daytally.frames import create_literal_df
from daytally.functions.dates import require_date
from daytally.functions.status import status_and_result
from daytally.sources.date_folders import Dates, read_file_footers


def find_files_without_rows(
    spark: SparkSession, base: str, dates: Dates | None = None
) -> DataFrame:
    """Return `date`, `file_name` and `error` for each empty or unreadable Parquet file.

    `error` explains why the file cannot be read, and is null for a valid but empty file.
    """
    files_df = read_file_footers(spark, base, dates).filter(
        "error IS NOT NULL OR rows = 0"
    )
    return files_df.select("date", "file_name", "error")


def folder_status(spark: SparkSession, base: str, dates: Dates) -> DataFrame:
    """Return `date`, `status`, `result` and `error` for each given date.

    `result` is the row count of a folder whose status is ok; `error` names an unreadable file.
    """
    dates = {require_date(day) for day in dates}
    dates_df = create_literal_df(spark, zip(dates), "date DATE").coalesce(1)
    files_df = read_file_footers(spark, base, dates).unionByName(
        dates_df, allowMissingColumns=True
    )
    folders_df = files_df.groupBy("date").agg(
        F.sum("rows").alias("rows"),
        F.min(concat("file_name", lit(": "), "error")).alias("error"),
    )
    status_cols = status_and_result(col("rows"), isnotnull("rows"), isnotnull("error"))
    return folders_df.select("date", *status_cols, "error")
