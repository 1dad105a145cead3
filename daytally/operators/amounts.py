"""Exact order statistics for transaction amounts, without a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    try_divide,
    when,
)

from daytally.functions.cells import named
from daytally.schemas import LABEL

PERCENTILES = (25, 50, 75, 99)

# With scale 2, a bucket holds at most a million distinct amounts; with precision 12, there are at
# most two million buckets. This bounds the rows per task regardless of the number of transactions.
_BUCKET_WIDTH = 10_000


def amount_summary(
    transactions: DataFrame, label: str = LABEL, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute the non-null count (`amounts`), `lowest`, percentiles, `highest` and `mean` per label.

    `p25` is the lowest amount with at least 25% of amounts at or below it. Amounts are pre-aggregated
    into counts map-side, and cumulative sums run only on those: across buckets, then within each.
    """
    amount, n = col("tx_amount"), col("n")
    grouped = transactions.groupBy(named(label).alias("value"), amount)
    counts = grouped.agg(count(amount).alias("n"))
    bucketed = counts.withColumn(
        "band", coalesce(floor(amount / _BUCKET_WIDTH), lit(0))
    )
    label_window = Window.partitionBy("of_value")
    bucket_counts = bucketed.groupBy(
        col("value").alias("of_value"), col("band").alias("of_band")
    ).agg(F.sum(n).alias("in_band"))
    offsets = bucket_counts.withColumns(
        {
            "below": F.sum("in_band").over(label_window.orderBy("of_band"))
            - col("in_band"),
            "total": F.sum("in_band").over(label_window),
        }
    )
    running_count = F.sum(n).over(Window.partitionBy("value", "band").orderBy(amount))
    ranked = bucketed.withColumn("so_far", running_count).join(
        offsets, expr("value <=> of_value AND band = of_band")
    )

    def compute_percentile(percent: int) -> Column:
        reaches_rank = 100 * (col("below") + col("so_far")) >= percent * col("total")
        return F.min(when(reaches_rank, amount)).alias(f"p{percent}")

    return ranked.groupBy(col("value").alias(label)).agg(
        F.sum(n).alias("amounts"),
        F.min(amount).alias("lowest"),
        *map(compute_percentile, percents),
        F.max(amount).alias("highest"),
        try_divide(F.sum(amount * n).cast("double"), F.sum(n)).alias("mean"),
    )
