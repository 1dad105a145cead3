"""Read a corpus directory with the Parquet tables `documents`, `labels` and `conversations`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from daytally.llm.batches import use_small_batches
from daytally.storage import escape_glob

NUM_FOLDS = 5


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table without transforming it."""
    return spark.read.parquet(escape_glob(f"{corpus_dir}/{table_name}.parquet"))


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`.

    Also configures the session to send small batches to Python, unless a batch size is already set.
    """
    use_small_batches(spark)
    return read_table(spark, corpus_dir, "documents")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% held out from training, or null if it is null."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
