"""Sample incoming data to inspect its rows, schema and label distribution."""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.bucket import SAMPLE_NAME, Bucket
from daytally.operators.columns import find_column
from daytally.operators.labels import value_counts
from daytally.operators.samples import (
    SAMPLE_SIZE,
    take_rows,
    preview_text,
    validate_sample_size,
)
from daytally.schemas import LABEL
from daytally.sinks.parquet import write_table
from daytally.sources.date_folders import count_file_rows, first_file, read_date
from daytally.storage import escape_glob

log = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 1000


@dataclass(frozen=True)
class FileSample:
    """The source file's path and row count, and the stored sample."""

    source: str
    file_rows: int
    rows: DataFrame


def sample_first_file(
    spark: SparkSession,
    bucket: Bucket,
    day: str | date,
    size: int = SAMPLE_SIZE,
    output: str | None = None,
    *,
    label: str | None = LABEL,
    cell_width: int | None = None,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> FileSample:
    """Write and log `size` rows from a date's first file, overwriting any existing sample.

    `limit` is non-deterministic, so the logged rows are read back from the stored sample.
    Preview cells are truncated to `cell_width`, and labels are counted unless `label` is None.
    """
    validate_sample_size(size)
    source_path, source_df, row_count = _read_first_file(
        spark, bucket.date_folders, day
    )
    log.info(
        "%s has %d rows and this schema:\n%s",
        source_path,
        row_count,
        source_df.schema.treeString(),
    )

    output = output or bucket.output(SAMPLE_NAME)
    sample_df = write_table(
        source_df.limit(size), output, max_rows_per_file=max_rows_per_file
    )
    log.info("Stored a sample of %d rows in %s", sample_df.count(), output)
    _log_sample(sample_df, size, label, cell_width)
    return FileSample(source_path, row_count, sample_df)


def preview_folder(
    spark: SparkSession,
    bucket: Bucket,
    day: str | date,
    size: int = SAMPLE_SIZE,
    *,
    label: str | None = LABEL,
    cell_width: int | None = None,
) -> DataFrame:
    """Log and return `size` rows read directly from a date folder, without writing any output."""
    sample_df = take_rows(read_date(spark, bucket.date_folders, day), size)
    _log_sample(sample_df, size, label, cell_width)
    return sample_df


def _read_first_file(
    spark: SparkSession, base_path: str, day: str | date
) -> tuple[str, DataFrame, int]:
    """Return the path, DataFrame and row count of a date's first file, skipping empty exports."""
    source_path = first_file(spark, base_path, day)
    source_df = spark.read.parquet(escape_glob(source_path))
    if row_count := source_df.count():
        return source_path, source_df, row_count
    first_non_empty = (
        count_file_rows(spark, base_path, [day]).orderBy("file_id").first()
    )
    if first_non_empty is None:
        return source_path, source_df, 0
    source_path = posixpath.join(
        posixpath.dirname(source_path), first_non_empty.file_id
    )
    return (
        source_path,
        spark.read.parquet(escape_glob(source_path)),
        first_non_empty.rows,
    )


def _log_sample(
    sample_df: DataFrame, size: int, label: str | None, cell_width: int | None
) -> None:
    log.info("Sample:\n%s", preview_text(sample_df, size, cell_width))
    if label is None:
        return
    if find_column(sample_df, label):
        log.info(
            "Labels in the sample:\n%s",
            preview_text(value_counts(sample_df, label), size),
        )
    else:
        log.warning(
            "There is no column %r; available: %s", label, ", ".join(sample_df.columns)
        )
