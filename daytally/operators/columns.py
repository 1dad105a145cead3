"""Resolve column names and compare schemas across date partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, count_distinct


def find_column(df: DataFrame, name: str) -> str | None:
    """Return the column name as it appears in the schema, or None. Respects session case sensitivity."""
    if name in df.columns:
        return name
    if df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true":
        return None
    return next(
        (column for column in df.columns if column.lower() == name.lower()), None
    )


def require_column(df: DataFrame, name: str) -> str:
    """Like `find_column`, but raise a ValueError listing the available columns if none matches."""
    resolved_name = find_column(df, name)
    if resolved_name is None:
        raise ValueError(
            f"There is no column {name!r}; available: {', '.join(df.columns)}"
        )
    return resolved_name


def mark_shared_columns(schemas: DataFrame) -> DataFrame:
    """Add an `in_all_dates` flag, given one row (`date`, `col_name`, `data_type`) per date and column."""
    total_dates = schemas.agg(count_distinct("date")).scalar()
    dates_with_column = count("*").over(Window.partitionBy("col_name", "data_type"))
    return schemas.withColumn("in_all_dates", dates_with_column == total_dates)
