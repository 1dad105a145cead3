"""Write unpartitioned Parquet tables and scalar results."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from daytally.frames import materialize
from daytally.schemas import RESULT_SCHEMA
from daytally.storage import escape_glob


def capped_writer(df: DataFrame, max_rows_per_file: int | None) -> DataFrameWriter:
    """Return a writer that limits each file to `max_rows_per_file` rows, if set."""
    if max_rows_per_file is None:
        return df.write
    if max_rows_per_file < 1:
        raise ValueError(f"A file must hold at least one row, not {max_rows_per_file}")
    return df.write.option("maxRecordsPerFile", max_rows_per_file)


def write_table(
    df: DataFrame,
    path: str,
    *,
    replace: bool = True,
    max_rows_per_file: int | None = None,
) -> DataFrame:
    """Write `df` as Parquet and read it back. Fail if `path` exists and `replace` is false."""
    mode = "overwrite" if replace else "errorifexists"
    capped_writer(df, max_rows_per_file).mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def write_extract(df: DataFrame, path: str) -> DataFrame:
    """Write a small subset of a large input, rebalancing first to avoid a small file per task."""
    return write_table(df.hint("rebalance"), path)


def write_result(result: DataFrame, path: str) -> DataFrame:
    """Overwrite a result of at most one row and read it back.

    The result is materialized before writing, so a failed computation keeps the previous result.
    """
    return write_table(materialize(result), path)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored scalar result."""
    return spark.read.schema(RESULT_SCHEMA).parquet(escape_glob(path))
