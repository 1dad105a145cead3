"""Exact column profiling that scans each column once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from daytally.functions.cells import named

# Transaction IDs and timestamps are nearly unique, so their top values are not informative.
PROFILED_COLUMNS = (
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_channel",
    "tx_memo",
    "tx_fraud",
)


def null_counts(rows: DataFrame) -> DataFrame:
    """Return `row_count` and `null_count` per date for each non-date column (`col_name`)."""
    column_stats = [
        struct(
            lit(name).alias("col_name"),
            count("*").alias("row_count"),
            count_if(named(name).isNull()).alias("null_count"),
        )
        for name in rows.columns
        if name != "date"
    ]
    per_date = rows.groupBy("date").agg(array(*column_stats).alias("columns"))
    return per_date.select("date", inline("columns"))


def top_values(
    rows: DataFrame, names: Sequence[str] = PROFILED_COLUMNS, top: int = 5
) -> DataFrame:
    """Return each column's `top` most frequent values as `col_name`, `rank`, `value`, `count`.

    Values are cast to strings, and ties are broken in ascending string order, nulls last. Each
    column is scanned separately and counted in its native type, and each task emits only its local
    `top` values.
    """
    most_frequent_first = desc("count"), asc_nulls_last("value")

    def get_top_counts(name: str) -> DataFrame:
        counts = rows.groupBy(named(name).alias("value")).count()
        as_text = counts.withColumns(
            {"col_name": lit(name), "value": expr("string(value)")}
        )
        return as_text.orderBy(*most_frequent_first).limit(top)

    rank = row_number().over(
        Window.partitionBy("col_name").orderBy(*most_frequent_first)
    )
    top_counts = reduce(DataFrame.unionByName, map(get_top_counts, names))
    return top_counts.select("col_name", rank.alias("rank"), "value", "count")
