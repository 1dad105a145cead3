"""Transaction samples and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.jobs import exports
from daytally.jobs.sampling import MAX_ROWS_PER_FILE
from daytally.operators.labels import compare_with_sample
from daytally.operators.samples import (
    SAMPLE_SIZE,
    take_ordered_rows,
    first_rows_per_group,
)
from daytally.schemas import LABEL, TRANSACTION_COLUMNS
from daytally.sources.snapshot import Snapshot
from daytally.storage import new_work_folder

_COLUMNS = ", ".join(TRANSACTION_COLUMNS)
_KEY_ORDER = ", ".join(f"{name} NULLS LAST" for name in TRANSACTION_COLUMNS)


def ordered_sample(
    spark: SparkSession, snapshot_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a deterministic sample: the first `size` transactions sorted by all columns.

    A plain limit depends on read order. Sorting ascending with nulls last makes the result
    independent of the file layout.
    """
    transactions = Snapshot(spark, snapshot_dir).transactions().drop("date")
    return take_ordered_rows(transactions, TRANSACTION_COLUMNS, size)


ORDERED_SAMPLE_SQL = f"SELECT {_COLUMNS} FROM tx_records ORDER BY {_KEY_ORDER} LIMIT 5"


def sample_label_bias(
    spark: SparkSession, snapshot_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Compare the label distributions of the ordered sample and the full dataset to show bias.

    Returns `sample_count`, `count`, `sample_share` and `share` per `tx_fraud`.
    """
    transactions = Snapshot(spark, snapshot_dir).transactions()
    return compare_with_sample(
        transactions, take_ordered_rows(transactions, TRANSACTION_COLUMNS, size)
    )


SAMPLE_LABEL_BIAS_SQL = f"""
WITH drawn AS ({ORDERED_SAMPLE_SQL})
SELECT tx_fraud,
       (SELECT count(*) FROM drawn WHERE tx_fraud IS NOT DISTINCT FROM t.tx_fraud) AS sample_count,
       count,
       (SELECT avg((tx_fraud IS NOT DISTINCT FROM t.tx_fraud)::INT) FROM drawn) AS sample_share,
       count / sum(count) OVER () AS share
FROM (SELECT tx_fraud, count(*) AS count FROM tx_records GROUP BY tx_fraud) t
"""


def sample_per_label(
    spark: SparkSession, snapshot_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first `size` transactions per label value, so rare fraud cases are represented.

    Rows are ranked as in `ordered_sample`, and `position` is the rank within the label.
    """
    transactions = Snapshot(spark, snapshot_dir).transactions().drop("date")
    return first_rows_per_group(transactions, LABEL, TRANSACTION_COLUMNS, size)


SAMPLE_PER_LABEL_SQL = f"""
SELECT (row_number() OVER (PARTITION BY tx_fraud ORDER BY {_KEY_ORDER}))::INT AS position,
       {_COLUMNS}
FROM tx_records
QUALIFY position <= 5
"""


def sample_per_date(
    spark: SparkSession,
    snapshot_dir: str,
    output: str | None = None,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Export the first `size` transactions per date, sorted by all columns.

    Returns the exported rows, each with its `date` and its `position` within that date.
    """
    transactions = Snapshot(spark, snapshot_dir).transactions()
    return exports.export_daily_samples(
        transactions, output or new_work_folder(spark, "samples"), size
    )


SAMPLE_PER_DATE_SQL = f"""
SELECT folder_date AS date,
       (row_number() OVER (PARTITION BY folder_date ORDER BY {_KEY_ORDER}))::INT AS position,
       {_COLUMNS}
FROM tx_records
QUALIFY position <= 5
"""


def random_sample_export(
    spark: SparkSession,
    snapshot_dir: str,
    output: str | None = None,
    fraction: float = exports.SAMPLE_FRACTION,
    seed: int = exports.SAMPLE_SEED,
) -> DataFrame:
    """Export a random sample across all dates for testing jobs at a small scale.

    Each row is sampled with probability `fraction`. The sample is reproducible given the same
    files and `seed`. Returns the exported rows with their `date`.
    """
    transactions = Snapshot(spark, snapshot_dir).transactions()
    output = output or new_work_folder(spark, "random-sample")
    return exports.export_random_sample(transactions, output, fraction, seed)


def capped_file_write(
    spark: SparkSession,
    snapshot_dir: str,
    output: str | None = None,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Export all transactions partitioned by date, with a row limit per file.

    Returns file statistics per `date`, read back from the export: `rows_written`, `files`, and
    `max_rows` in a single file.
    """
    transactions = Snapshot(spark, snapshot_dir).transactions()
    output = output or new_work_folder(spark, "export")
    return exports.export_with_row_limit(transactions, output, max_rows_per_file)
