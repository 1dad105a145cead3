"""Helpers that materialize a DataFrame for reuse. All of them tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daytally.storage import escape_glob, new_work_folder


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literals, such as dates, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), schema.names), schema
    )


def materialize(df: DataFrame) -> DataFrame:
    """Collect a DataFrame to the driver and embed the result in the query plan.

    Use only for small results, such as one row per date.
    """
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def materialize_if_small(df: DataFrame, max_rows: int) -> DataFrame | None:
    """Like `materialize`, but return None if `df` has more than `max_rows` rows."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return None
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def materialize_to_storage(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame of any size to the cluster's shared storage and read it back."""
    spark = df.sparkSession
    path = f"{new_work_folder(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
