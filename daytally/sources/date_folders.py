"""Read Parquet files from plain `YYYY-MM-DD` folders.

The folders are not named `key=value`, so Spark does not discover them as partitions. Only the
requested folders are passed to the reader, and the date is derived from each file's path.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, row_number, struct
from pyspark.sql.types import StructType

from daytally.frames import create_literal_df
from daytally.functions.dates import as_date, require_date
from daytally.functions.files import folder_date
from daytally.sources.footers import PARQUET_GLOB, FileIndex, require_readable
from daytally.storage import Folder, escape_glob
from daytally.tuning import limit_listing_parallelism

Dates = Iterable[str | date]


class PartitionedFolderError(ValueError):
    """A date folder has `key=value` subfolders, which would make Spark ignore all other files."""


def list_dates(
    spark: SparkSession, base: str, dates: Dates | None = None
) -> list[date]:
    """Return the sorted dates that have a folder under `base`, optionally limited to `dates`."""
    requested = None if dates is None else {str(require_date(day)) for day in dates}
    return list(filter(None, map(as_date, Folder(spark, base).subfolders(requested))))


def read_date(spark: SparkSession, base: str, day: str | date) -> DataFrame:
    """The rows of one date folder with their stored schema. Fails if it has no Parquet file."""
    df = _read_parquet_folders(
        spark, _list_folder_paths(spark, base, [day]), merge_schema=False
    )
    if df is None:
        raise FileNotFoundError(f"There is no Parquet file in {base}/{day}")
    return df


def read_dates(
    spark: SparkSession,
    base: str,
    dates: Dates | None = None,
    *,
    merge_schema: bool = False,
) -> DataFrame:
    """Read the given date folders (default: all), with the folder's `date` as the first column.

    Dates without files are skipped; if none remain, `date` is the only column. `merge_schema`
    merges the schemas of all files, which costs one pass over the footers.
    """
    with limit_listing_parallelism(spark):
        df = _read_parquet_folders(
            spark, _list_folder_paths(spark, base, dates), merge_schema
        )
    if df is None:
        return create_literal_df(spark, [], "date DATE")
    if "date" in map(str.lower, df.columns):
        raise ValueError(f"The files below {base} have a column 'date' of their own")
    return df.select(folder_date().alias("date"), "*")


def read_file_footers(
    spark: SparkSession,
    base: str,
    dates: Dates | None = None,
    *,
    with_columns: bool = False,
) -> DataFrame:
    """Return `FileIndex.footers` plus a `date` column for the given dates (default: all)."""
    folders = map(str, list_dates(spark, base, dates))
    files_df = FileIndex(spark, base).footers(folders, with_columns=with_columns)
    return files_df.withColumn("date", col("folder").cast("date"))


def sum_file_rows(files_df: DataFrame) -> DataFrame:
    """Sum the per-file `rows` by `date` as `result`, omitting dates with no rows."""
    return (
        files_df.filter("rows > 0").groupBy("date").agg(F.sum("rows").alias("result"))
    )


def count_folder_rows(
    spark: SparkSession, base: str, dates: Dates | None = None
) -> DataFrame:
    """Count rows per non-empty folder (`date`, `result`). An unreadable file fails the query."""
    return sum_file_rows(require_readable(read_file_footers(spark, base, dates)))


def count_file_rows(
    spark: SparkSession, base: str, dates: Dates | None = None
) -> DataFrame:
    """Return `date`, `file_id` (file name), `rows` and `uploaded_at` for each non-empty file."""
    files_df = require_readable(read_file_footers(spark, base, dates)).filter(
        "rows > 0"
    )
    return files_df.select(
        "date", col("file_name").alias("file_id"), "rows", "uploaded_at"
    )


def first_file(spark: SparkSession, base: str, day: str | date) -> str:
    """Return the path of the folder's first Parquet file by name, without opening any files."""
    files_df = FileIndex(spark, base).listing(map(str, list_dates(spark, base, [day])))
    first_row = (
        files_df.filter("error IS NULL")
        .select("file_name")
        .orderBy("file_name")
        .first()
    )
    if first_row is None:
        raise FileNotFoundError(f"There is no Parquet file in {base}/{day}")
    return f"{base}/{day}/{first_row.file_name}"


def read_folder_schemas(
    spark: SparkSession, base: str, dates: Dates | None = None
) -> DataFrame:
    """Return one row (`date`, `col_name`, `position`, `data_type`) per column in each folder.

    Columns are numbered in order of first appearance in the folder's files. A column stored with
    multiple data types has one row per type.
    """
    files_df = require_readable(
        read_file_footers(spark, base, dates, with_columns=True)
    )
    fields_df = files_df.select(
        "date", "file_name", posexplode("columns").alias("place", "stored")
    )
    first_occurrence = F.min(struct("file_name", "place")).alias("at")
    columns_df = fields_df.groupBy("date", "stored").agg(first_occurrence)
    position = (
        row_number().over(Window.partitionBy("date").orderBy("at")).alias("position")
    )
    return columns_df.select("date", "stored.col_name", position, "stored.data_type")


def _list_folder_paths(
    spark: SparkSession, base: str, dates: Dates | None
) -> list[str]:
    return [escape_glob(f"{base}/{day}") for day in list_dates(spark, base, dates)]


def _read_parquet_folders(
    spark: SparkSession, folders: list[str], merge_schema: bool
) -> DataFrame | None:
    """Read the folders, or return None if there are no files to infer a schema from."""
    # With an empty schema, the only columns are those added by partition discovery.
    probe_df = spark.read.schema(StructType()).parquet(
        *folders, pathGlobFilter=PARQUET_GLOB
    )
    if partition_cols := probe_df.columns:
        raise PartitionedFolderError(
            f"A file below {partition_cols[0]}= does not lie directly in a date folder"
        )
    try:
        return spark.read.parquet(
            *folders, pathGlobFilter=PARQUET_GLOB, mergeSchema=merge_schema
        )
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
