"""Row counts and totals: overall, per date and per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from daytally.functions.cells import named
from daytally.functions.dates import parse_date_strict
from daytally.schemas import LABEL

FILE_KINDS = ("row", "rowless", "unreadable", "ignored")


def sum_column(df: DataFrame, col_name: str) -> DataFrame:
    """Return one row with the column's sum as `result`, which is null if there are no values."""
    return df.agg(F.sum(named(col_name)).alias("result"))


def count_rows(df: DataFrame) -> DataFrame:
    """Return the row count as `result`. Empty input produces an empty DataFrame rather than 0."""
    return df.agg(count("*").alias("result")).filter(col("result") > 0)


def count_per_date(df: DataFrame) -> DataFrame:
    """Return the row count as `result` for each non-empty `date`."""
    return df.groupBy("date").agg(count("*").alias("result"))


def control_totals(transactions: DataFrame) -> DataFrame:
    """Compute per-date counts and exact sums for reconciliation with the source system."""
    amount = col("tx_amount")
    return transactions.groupBy("date").agg(
        count("*").alias("row_count"),
        count(amount).alias("amounts"),
        F.sum(amount).alias("amount_sum"),
        F.sum(when(col(LABEL) == 1, amount)).alias("fraud_amount_sum"),
    )


def file_shares(files: DataFrame) -> DataFrame:
    """Return each file's row count as `result` and its `share` of that date's total.

    `files` has one row (`date`, `file_id`, `rows`, `uploaded_at`) per file.
    """
    # Aggregate and join, because a window would shuffle all files of a large date to one task.
    totals = files.groupBy("date").agg(F.sum("rows").alias("date_rows"))
    share = col("rows") / col("date_rows")
    return files.join(totals, "date").select(
        "date",
        "file_id",
        col("rows").alias("result"),
        share.alias("share"),
        "uploaded_at",
    )


def folder_inventory(files: DataFrame) -> DataFrame:
    """Summarize each folder: whether its name is a date, file counts by kind and last upload time.

    `files` has one row (`folder`, `kind`, `uploaded_at`) per file.
    """
    kind_counts = [
        count_if(col("kind") == kind).alias(f"{kind}_files") for kind in FILE_KINDS
    ]
    return files.groupBy("folder").agg(
        parse_date_strict(col("folder")).isNotNull().alias("is_date"),
        *kind_counts,
        F.max("uploaded_at").alias("last_upload"),
    )
