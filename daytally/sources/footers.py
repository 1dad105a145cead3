"""Read Parquet footer metadata, one row per file, for row counts, status checks and schemas.

Tasks list the folders and fetch the last few kilobytes of each file, so the cost scales with file
count rather than row count and no process holds the full listing. A corrupt file produces a row
with an `error`; a storage or cluster failure fails the job.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    format_string,
    isnotnull,
    lit,
    raise_error,
    split_part,
    substring_index,
    when,
)

from daytally.frames import create_literal_df
from daytally.functions.files import data_file_glob
from daytally.sources.arrow_stores import get_arrow_filesystem
from daytally.sources.task_files import list_folder, parse_footer, read_footer
from daytally.storage import escape_glob

log = logging.getLogger(__name__)

PARQUET_GLOB = data_file_glob("parquet")
BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

# Tasks are I/O-bound, so each keeps this many requests in flight.
_MAX_CONCURRENT_REQUESTS = 16

_STRING_TYPE = pa.string()
_LISTING_SCHEMA = pa.schema(
    {
        "folder": _STRING_TYPE,
        "file_name": _STRING_TYPE,
        "uploaded_at": pa.timestamp("us", "UTC"),
        "error": _STRING_TYPE,
    }
)
_LISTING_DDL = "folder STRING, file_name STRING, uploaded_at TIMESTAMP, error STRING"
_COLUMNS_TYPE = pa.list_(
    pa.struct({"col_name": _STRING_TYPE, "data_type": _STRING_TYPE})
)
_FOOTER_TYPE = pa.struct(
    {"rows": pa.int64(), "columns": _COLUMNS_TYPE, "error": _STRING_TYPE}
)
_FOOTER_DDL = "rows BIGINT, columns ARRAY<STRUCT<col_name STRING, data_type STRING>>, error STRING"


class FileIndex:
    """An index of the Parquet files in the subfolders of `base`.

    If Arrow cannot access the store, logs a warning and falls back to reading whole files with
    Spark. The fallback is much slower, rejects files over 2 GB and skips zero-byte files.
    """

    def __init__(self, spark: SparkSession, base: str) -> None:
        self._spark, self._base = spark, base
        try:
            self._files: FileSystem | None = get_arrow_filesystem(spark, base)
        except (OSError, pa.ArrowException) as error:
            log.warning(
                "Files below %s are read whole, not just their footers: %s", base, error
            )
            self._files = None

    def listing(self, folders: Iterable[str]) -> DataFrame:
        """List files (`folder`, `file_name`, `uploaded_at`, `error`) without opening them."""
        filesystem = self._files
        if filesystem is None:
            paths = [escape_glob(f"{self._base}/{folder}") for folder in folders]
            reader = self._spark.read.option("pathGlobFilter", PARQUET_GLOB)
            return as_listing(reader.load(paths, "binaryFile", BINARY_FILE_SCHEMA))

        def list_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for folder in batch["folder"].to_pylist():
                    records = list(list_folder(filesystem, folder, PARQUET_GLOB))
                    yield pa.RecordBatch.from_pylist(records, _LISTING_SCHEMA)

        folders_df = create_literal_df(self._spark, zip(folders), "folder STRING")
        return folders_df.mapInArrow(list_files, _LISTING_DDL)

    def footers(
        self, folders: Iterable[str], *, with_columns: bool = False
    ) -> DataFrame:
        """Return the `listing` with footer metadata, spreading large folders across all cores."""
        num_partitions = self._spark.sparkContext.defaultParallelism
        listing_df = self.listing(folders)
        if self._files is not None:
            listing_df = listing_df.repartition(num_partitions, "folder", "file_name")
        return self.with_footers(listing_df, with_columns=with_columns)

    def with_footers(
        self, listing_df: DataFrame, *, with_columns: bool = False
    ) -> DataFrame:
        """Add `rows` and `columns` to a batch or streaming listing, or `error` if a read fails."""
        df = listing_df.withColumn("footer", explode(array(self._footer(with_columns))))
        error = coalesce("error", "footer.error").alias("error")
        return df.select(
            *_LISTING_SCHEMA.names[:-1], "footer.rows", "footer.columns", error
        )

    def _footer(self, with_columns: bool) -> Column:
        filesystem = self._files

        def fetch_footer(path: str | None) -> dict:
            return read_footer(filesystem, path, with_columns) if path else {}

        @arrow_udf(_FOOTER_DDL)
        def read_from_paths(paths: pa.Array) -> pa.Array:
            with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
                return pa.array(
                    list(pool.map(fetch_footer, paths.to_pylist())), _FOOTER_TYPE
                )

        @arrow_udf(_FOOTER_DDL)
        def parse_from_contents(contents: pa.Array) -> pa.Array:
            return pa.array(
                [parse_footer(c.as_buffer(), with_columns) for c in contents],
                _FOOTER_TYPE,
            )

        if filesystem is None:
            return parse_from_contents("content")
        return read_from_paths(
            expr("if(error IS NULL, folder || '/' || file_name, NULL)")
        )


def as_listing(binary_files_df: DataFrame) -> DataFrame:
    """Convert Spark `binaryFile` rows to a file listing. `content` is read only if used."""
    return binary_files_df.select(
        split_part("path", lit("/"), lit(-2)).alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("uploaded_at"),
        lit(None).cast("string").alias("error"),
        "content",
    )


def require_readable(files_df: DataFrame) -> DataFrame:
    """Make evaluating an unreadable file's `rows` or `columns` raise an error naming the file."""
    message = format_string("Cannot read %s/%s: %s", "folder", "file_name", "error")
    guard = when(isnotnull("error"), raise_error(message))
    return files_df.withColumns(
        {name: guard.otherwise(col(name)) for name in ("rows", "columns")}
    )
