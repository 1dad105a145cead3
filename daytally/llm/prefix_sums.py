"""Distributed prefix sums over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from daytally.frames import materialize_to_storage


def with_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` per group, ordered by `order_col`.

    Rows are range-partitioned evenly, regardless of group skew. Each partition is summed
    independently, and only a group's per-partition totals go to a single task. Rows that tie on
    `order_col` get the same sum. Group columns must not be null. The input is read twice.
    """
    partitioned_df = df.repartitionByRange(*group_cols, order_col)
    materialized_df = materialize_to_storage(
        partitioned_df.withColumn("slice", spark_partition_id()), "slices"
    )
    partition_keys = [*group_cols, "slice"]
    totals_df = materialized_df.groupBy(*partition_keys).agg(
        F.sum(value_col).alias(value_col)
    )
    offsets_df = totals_df.select(
        *partition_keys,
        _exclusive_prefix_sum(group_cols, "slice", value_col).alias("offset"),
    )
    local_sums_df = materialized_df.withColumn(
        "before", _exclusive_prefix_sum(partition_keys, order_col, value_col)
    )
    prefix_sum = (col("offset") + col("before")).alias("before")
    return local_sums_df.join(offsets_df, partition_keys).select(
        *df.columns, prefix_sum
    )


def _exclusive_prefix_sum(
    group_cols: Sequence[str], order_col: str, value_col: str
) -> Column:
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    return F.sum(value_col).over(window) - F.sum(value_col).over(ties_window)
