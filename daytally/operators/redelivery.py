"""Handle exports that redeliver whole dates with a renamed label and possibly extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, when

from daytally.schemas import LABEL, REISSUED_LABEL, TRANSACTION_COLUMNS


def normalize_label_column(rows: DataFrame) -> DataFrame:
    """Rename the reissued label column to the original name, coalescing them if both exist."""
    if LABEL in rows.columns and REISSUED_LABEL in rows.columns:
        return rows.withColumn(LABEL, coalesce(LABEL, REISSUED_LABEL)).drop(
            REISSUED_LABEL
        )
    return rows.withColumnRenamed(REISSUED_LABEL, LABEL)


def drop_reissued_dates(original: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the original rows for dates that were not reissued."""
    return original.filter(~_date_filter(reissued))


def diff_deliveries(original: DataFrame, reissued: DataFrame) -> DataFrame:
    """Count the rows kept, removed and added by the new delivery for each reissued date.

    Rows are compared as multisets on all transaction columns, so a changed row counts as both
    removed and added. Duplicates are aggregated before the shuffle and never joined to each other.
    """

    def tag_delivery(rows: DataFrame, is_new: bool) -> DataFrame:
        return rows.select("date", *TRANSACTION_COLUMNS, lit(is_new).alias("is_new"))

    replaced = tag_delivery(original.filter(_date_filter(reissued)), False)
    row_counts = (
        replaced.unionByName(tag_delivery(normalize_label_column(reissued), True))
        .groupBy("date", *TRANSACTION_COLUMNS)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )
    old_count, new_count = col("old"), col("new")
    unchanged_count = least(old_count, new_count)
    return row_counts.groupBy("date").agg(
        F.sum(old_count).alias("old_rows"),
        F.sum(new_count).alias("new_rows"),
        F.sum(unchanged_count).alias("kept"),
        F.sum(old_count - unchanged_count).alias("removed"),
        F.sum(new_count - unchanged_count).alias("added"),
        F.sum(when(col(LABEL) == 1, new_count - old_count).otherwise(0)).alias(
            "fraud_change"
        ),
    )


def _date_filter(rows: DataFrame) -> Column:
    # Dates are few enough to collect. Unlike a join, literals are pushed down to the Parquet scan.
    return col("date").isin(
        sorted(day for (day,) in rows.select("date").distinct().collect())
    )
