"""Repartition DataFrames for writing to a date-partitioned table.

Each task writes one file per date it holds. Rows should be clustered by date to avoid many small
files, but large dates must be split across tasks to avoid skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    expr,
    isnotnull,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from daytally.frames import create_literal_df
from daytally.functions.cells import named

_MAX_SUMMARY_WRITERS = 64
_MIN_WRITER_ROWS = 100_000
_MAX_WRITER_BYTES = 64 * 2**20
_CELL_BYTES = 8
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class _PartitionStats:
    """Row counts per date, plus task and file statistics for a write without repartitioning."""

    date_rows: dict[date, int]
    tasks: int
    files: int
    fullest_task: int


def repartition_summary(df: DataFrame) -> DataFrame:
    """Repartition a small per-date summary to write one file per date in parallel.

    By default, Spark would assign so few rows to a single task that writes the files sequentially.
    """
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, _MAX_SUMMARY_WRITERS
    )
    return df.repartitionById(num_partitions, unix_date("date"))


def cluster_by_date(df: DataFrame) -> DataFrame:
    """Cluster a large DataFrame by date for writing, shuffling only when needed.

    Scans only the `date` column to check whether the rows are already clustered, as when read from
    date folders, and balanced enough to keep the cluster busy. If not, repartitions so each task
    fetches and sorts up to about 64 MiB. More data then means more tasks rather than larger ones.
    """
    stats = _collect_partition_stats(df)
    if stats is None:
        return df
    total_rows = sum(stats.date_rows.values())
    num_dates = len(stats.date_rows)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    parallelism = min(num_cores, num_dates + total_rows // _MIN_WRITER_ROWS)
    is_clustered = stats.files <= 2 * (stats.tasks + num_dates)
    is_balanced = stats.fullest_task <= 2 * total_rows / parallelism
    if is_clustered and is_balanced:
        return df
    return _repartition_evenly(df, stats.date_rows, parallelism)


def _collect_partition_stats(df: DataFrame) -> _PartitionStats | None:
    rows_per_file_df = df.groupBy(spark_partition_id().alias("task"), "date").count()
    totals_df = rows_per_file_df.groupingSets([["date"], ["task"]], "date", "task").agg(
        F.sum("count").alias("rows"), F.count("*").alias("files")
    )
    # Keep one row per date, but aggregate the per-task rows into one since there may be very many.
    summary_df = totals_df.groupBy(isnotnull("task").alias("of_tasks"), "date").agg(
        F.count("*").alias("groups"),
        F.sum("files").alias("files"),
        F.max("rows").alias("rows"),
    )
    summary_rows = sorted(summary_df.collect(), key=lambda row: row.date or date.min)
    rows_per_date = {row.date: row.rows for row in summary_rows if not row.of_tasks}
    task_stats = next((row for row in summary_rows if row.of_tasks), None)
    return (
        None
        if task_stats is None
        else _PartitionStats(
            rows_per_date, task_stats.groups, task_stats.files, task_stats.rows
        )
    )


def _estimate_bytes_per_date(df: DataFrame) -> dict[date, int]:
    """Estimate the uncompressed bytes per date, measuring variable-width columns as strings."""
    variable_width_cols = (
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    )
    text = concat_ws("", *(named(name).cast("string") for name in variable_width_cols))
    sizes_df = df.groupBy("date").agg(
        F.sum(octet_length(text) + _CELL_BYTES * len(df.columns))
    )
    return dict(sizes_df.collect())


def _repartition_evenly(
    df: DataFrame, rows_per_date: Mapping[date, int], parallelism: int
) -> DataFrame:
    """Map dates to consecutive offset ranges and split the offsets into equal-sized partitions.

    A date's range is enlarged if its rows are wide enough to exceed the partition size limit.
    Spark's own rebalancing uses compressed sizes, so it leaves many duplicates in one partition.
    """
    bytes_per_date = _estimate_bytes_per_date(df)
    num_waves = math.ceil(
        sum(bytes_per_date.values()) / (parallelism * _MAX_WRITER_BYTES)
    )
    rows_per_partition = math.ceil(
        sum(rows_per_date.values()) / (parallelism * num_waves)
    )
    range_lengths = []
    for day, count in rows_per_date.items():
        min_length = math.ceil(
            rows_per_partition * bytes_per_date.get(day, 0) / _MAX_WRITER_BYTES
        )
        # Salting distributes a small number of wide rows unevenly, so target half-full partitions.
        range_lengths.append(count if min_length <= count else 2 * min_length)
    ranges_df = create_literal_df(
        df.sparkSession,
        zip(rows_per_date, accumulate(range_lengths, initial=0), range_lengths),
        "_date DATE, _start BIGINT, _length BIGINT",
    )
    salted_df = _with_salt(df).join(
        broadcast(ranges_df), expr("date <=> _date"), "left"
    )
    num_partitions = math.ceil(sum(range_lengths) / rows_per_partition)
    partition_id = expr(f"int((_start + pmod(_lot, _length)) div {rows_per_partition})")
    return salted_df.repartitionById(num_partitions, partition_id).select(
        *map(named, df.columns)
    )


def _with_salt(df: DataFrame) -> DataFrame:
    """Add a salt column, `_lot`, that differs between duplicates and is stable across task retries.

    The salt is a hash of the file path and row index. If file metadata is unavailable, rows are
    sorted within partitions and a generated ID is hashed instead.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            "_lot", xxhash64(metadata["file_path"], metadata["row_index"])
        )
    except AnalysisException:
        columns = [named(name) for name in df.columns]
        sorted_df = df.sortWithinPartitions(xxhash64(*columns), *columns)
        return sorted_df.withColumn("_lot", xxhash64(monotonically_increasing_id()))
