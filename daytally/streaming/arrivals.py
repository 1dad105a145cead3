"""Stream rows or file metadata from a bucket's date folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from daytally.functions.files import folder_date, is_in_date_folder
from daytally.sources.footers import (
    BINARY_FILE_SCHEMA,
    PARQUET_GLOB,
    FileIndex,
    as_listing,
)
from daytally.storage import Folder, escape_glob

_DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


def stream_date_folders(
    reader: DataStreamReader, base: str, schema: StructType
) -> DataFrame:
    """Stream rows from new and existing date folders, prepending the folder's `date` column."""
    df = _load_date_folders(reader.format("parquet").schema(schema), base)
    return df.select(folder_date().alias("date"), "*")


def stream_footers(reader: DataStreamReader, base: str) -> DataFrame:
    """Stream one row per incoming file, with the same schema as `read_file_footers`."""
    files_df = as_listing(
        _load_date_folders(reader.format("binaryFile").schema(BINARY_FILE_SCHEMA), base)
    )
    footers_df = FileIndex(files_df.sparkSession, base).with_footers(files_df)
    return footers_df.withColumn("date", col("folder").cast("date"))


def _load_date_folders(reader: DataStreamReader, base: str) -> DataFrame:
    df = reader.load(f"{escape_glob(base)}/{_DATE_GLOB}", pathGlobFilter=PARQUET_GLOB)
    # Spark pushes this filter down to the file listing, so files in subfolders or under invalid
    # dates such as 2020-02-30 are never opened.
    return df.filter(is_in_date_folder(Folder(df.sparkSession, base).uri))
