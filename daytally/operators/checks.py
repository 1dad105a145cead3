"""Data quality checks for daily row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    when,
)

from daytally.functions.status import MISSING, SUCCESSFUL

TIME_CLASSES = ("on_date", "earlier", "later", "no_time")

_LOOKBACK_DAYS = 7
_ANOMALY_FACTOR = 2


def count_time_classes(transactions: DataFrame) -> DataFrame:
    """Count each date's transactions by event time: on that date, earlier, later or missing."""
    classified = transactions.select("date", _time_class())
    counts = [count_if(col("class") == name).alias(name) for name in TIME_CLASSES]
    return classified.groupBy("date").agg(*counts)


def find_misplaced_rows(transactions: DataFrame) -> DataFrame:
    """Return rows whose event date is null or differs from the partition date, with their `class`."""
    return transactions.select("*", _time_class()).filter(col("class") != "on_date")


def repeated_ids(transactions: DataFrame) -> DataFrame:
    """Split each date's `row_count` into `no_id`, `new_ids`, `seen_earlier` and `repeats_within`.

    Before the shuffle, each block of 64 consecutive ids is packed into a bitmask, which compresses
    sequential ids. A window partition holds one mask per date, however often an id is duplicated.
    """
    tx_id = col("transaction_id")
    bit = call_function(
        "shiftleft", lit(1).cast("long"), tx_id.bitwiseAND(63).cast("int")
    )
    masks = transactions.groupBy("date", shiftright(tx_id, 6).alias("block")).agg(
        count("*").alias("rows"),
        count(tx_id).alias("with_id"),
        bit_or(bit).alias("ids"),
    )
    history_window = (
        Window.partitionBy("block")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    masks = masks.withColumn("earlier", bit_or("ids").over(history_window)).fillna(
        0, ["ids", "earlier"]
    )
    row_count = F.sum("rows")
    non_null_count = F.sum("with_id")
    distinct_count = F.sum(bit_count("ids"))
    seen_earlier = F.sum(bit_count(col("ids").bitwiseAND(col("earlier"))))
    return masks.groupBy("date").agg(
        row_count.alias("row_count"),
        (row_count - non_null_count).alias("no_id"),
        (distinct_count - seen_earlier).alias("new_ids"),
        seen_earlier.alias("seen_earlier"),
        (non_null_count - distinct_count).alias("repeats_within"),
    )


def check_daily_volume(counts: DataFrame) -> DataFrame:
    """Check for volume anomalies on every date from the first to the last non-empty date.

    `counts` has one row (`date`, `result`) per date. The baseline, `usual`, is the median of the
    previous seven days, including empty ones; `verdict` is no_rows, unknown, low, high or ok.
    """
    non_empty = counts.filter(col("result") > 0)
    date_spine = non_empty.agg(
        sequence(F.min("date"), F.max("date")).alias("dates")
    ).select(posexplode("dates").alias("dates_before", "date"))
    # Explode each count to its own date and the next seven to avoid an unpartitioned window.
    lag_days = col("age")
    trailing_counts = (
        non_empty.withColumn("age", explode(sequence(lit(0), lit(_LOOKBACK_DAYS))))
        .groupBy(date_add("date", lag_days).alias("date"))
        .agg(
            F.sum(when(lag_days == 0, col("result"))).alias("own"),
            sort_array(
                collect_list(when(lag_days > 0, col("result"))), asc=False
            ).alias("week"),
        )
    )
    row_count = coalesce("own", lit(0))
    # Empty dates are absent from `week`. Their zeros would sort last, so a missing element means 0.
    median = coalesce(get("week", _LOOKBACK_DAYS // 2), lit(0))
    baseline = when(col("dates_before") >= _LOOKBACK_DAYS, median)
    verdict = (
        when(row_count == 0, "no_rows")
        .when(baseline.isNull(), "unknown")
        .when(row_count * _ANOMALY_FACTOR < baseline, "low")
        .when(row_count > baseline * _ANOMALY_FACTOR, "high")
        .otherwise("ok")
    )
    return date_spine.join(trailing_counts, "date", "left").select(
        "date",
        row_count.alias("row_count"),
        baseline.alias("usual"),
        verdict.alias("verdict"),
    )


def arrival_delays(row_arrivals: DataFrame) -> DataFrame:
    """Sum `rows` by date and arrival delay (`days_after`), with the cumulative `share_arrived`.

    `row_arrivals` holds the number of `rows` added to each `date` partition at `uploaded_at`.
    """
    delay = datediff(col("uploaded_at").cast("date"), "date").alias("days_after")
    daily_arrivals = row_arrivals.groupBy("date", delay).agg(
        F.sum("rows").alias("rows")
    )
    date_window = Window.partitionBy("date")
    share = F.sum("rows").over(date_window.orderBy("days_after")) / F.sum("rows").over(
        date_window
    )
    return daily_arrivals.withColumn("share_arrived", share)


def audit_results(published: DataFrame, folders: DataFrame) -> DataFrame:
    """Reconcile each date's `published` count with its folder's current `status` and `result`.

    `published` has one row (`date`, `result`) per stored result; `result` is null for empty dates.
    `verdict` is current, outdated, unpublished, or unverifiable if the folder cannot be counted.
    """
    stored = published.select(
        "date", col("result").alias("published"), lit(1).alias("stored")
    )
    status = coalesce("status", lit(MISSING))
    verdict = (
        when(col("stored").isNull(), "unpublished")
        .when(~status.isin(*SUCCESSFUL), "unverifiable")
        .when(col("published").eqNullSafe(col("result")), "current")
        .otherwise("outdated")
    )
    joined = stored.join(folders.filter(col("status") != MISSING), "date", "full")
    return joined.select(
        "date", "published", status.alias("status"), "result", verdict.alias("verdict")
    )


def _time_class() -> Column:
    event_date = col("tx_datetime").cast("date")
    partition_date = col("date")
    return (
        when(event_date == partition_date, "on_date")
        .when(event_date < partition_date, "earlier")
        .when(event_date > partition_date, "later")
        .otherwise("no_time")
        .alias("class")
    )
