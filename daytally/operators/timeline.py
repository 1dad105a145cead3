"""Point-in-time cumulative totals for many timestamps, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit


def totals_as_of(
    requests: DataFrame,
    arrivals: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sums of `measures` as of each request, defaulting to 0.

    The sums cover arrivals with matching `keys` and `uploaded_at` <= `requested_at`. Both inputs
    are merged into one timeline of distinct timestamps. Each total is the running sum within the
    day plus the sum of all prior days, so a window partition holds at most one day's timestamps
    or one row per day.
    """
    uploads = arrivals.select(*keys, col("uploaded_at").alias("moment"), *measures)
    request_times = requests.select(*keys, col("requested_at").alias("moment"))
    sums = [F.sum(name).alias(name) for name in measures]
    timeline = (
        uploads.unionByName(request_times, allowMissingColumns=True)
        .dropna(subset=[*keys, "moment"])
        .groupBy(*keys, "moment")
        .agg(*sums)
        .withColumn("day", col("moment").cast("date"))
    )

    prior_days = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_totals = (
        timeline.groupBy(*keys, "day")
        .agg(*sums)
        .select(
            *keys,
            "day",
            *(F.sum(name).over(prior_days).alias(name) for name in measures),
        )
    )

    # Opening totals have a null `moment`, so they sort first within each day.
    day_window = (
        Window.partitionBy(*keys, "day")
        .orderBy(asc_nulls_first("moment"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = timeline.unionByName(opening_totals, allowMissingColumns=True).select(
        *keys,
        col("moment").alias("requested_at"),
        *(
            coalesce(F.sum(name).over(day_window), lit(0)).alias(name)
            for name in measures
        ),
    )
    return requests.join(totals, [*keys, "requested_at"], "left")
