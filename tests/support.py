"""Test data builders and result comparison helpers."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from daytally import Bucket
from daytally.schemas import TRANSACTION_SCHEMA

JAN_19 = date(2020, 1, 19)
FEB_18 = date(2020, 2, 18)
MAR_19 = date(2020, 3, 19)

FIRST_EXPORT_SCHEMA = to_arrow_schema(TRANSACTION_SCHEMA)
REISSUED_EXPORT_SCHEMA = pa.schema(
    [
        *list(FIRST_EXPORT_SCHEMA)[:-1],
        ("fraud_tx", pa.int32()),
        ("tx_currency", pa.string()),
    ]
)

# Synthetic bytes simulating a Parquet file truncated by an interrupted upload.
TRUNCATED_PARQUET = b"PAR1" + bytes(range(200))


def make_transaction(transaction_id: int | None = 1, **overrides: object) -> dict:
    defaults = {
        "transaction_id": transaction_id,
        "tx_datetime": datetime(2020, 1, 19, 12, 30),
        "customer_id": 7,
        "terminal_id": 70,
        "tx_amount": Decimal("9.50"),
        "tx_channel": "pos",
        "tx_memo": "bakery",
        "tx_fraud": 0,
    }
    return defaults | overrides


def transactions(count: int, **overrides: object) -> list[dict]:
    return [
        make_transaction(transaction_id, **overrides) for transaction_id in range(count)
    ]


def make_transactions_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a transactions DataFrame with a `date` column that defaults to `JAN_19`."""
    table = pa.Table.from_pylist(
        [{"date": JAN_19} | row for row in rows],
        pa.schema([("date", pa.date32()), *FIRST_EXPORT_SCHEMA]),
    )
    return spark.createDataFrame(table, f"date DATE, {TRANSACTION_SCHEMA.toDDL()}")


class LocalBucket(Bucket):
    """A bucket backed by a local directory, with helpers for writing test files."""

    def put_bytes(self, folder: object, name: str, content: bytes) -> Path:
        return _write(Path(self.date_folders, str(folder), name), content)

    def put_rows(
        self,
        folder: object,
        name: str,
        rows: list[dict],
        schema: pa.Schema = FIRST_EXPORT_SCHEMA,
    ) -> Path:
        sink = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist(rows, schema), sink, row_group_size=100)
        return self.put_bytes(folder, name, sink.getvalue().to_pybytes())

    def put_csv(self, name: str, *lines: str) -> Path:
        return _write(
            Path(self.csv_folder, name), "".join(f"{ln}\n" for ln in lines).encode()
        )

    def published(self, day: date) -> list[int] | None:
        """Read a date's published row count values without Spark, or return None if absent."""
        path = Path(self.output(f"{day}_row_count.parquet"))
        if not path.exists():
            return None
        assert (path / "_SUCCESS").exists()
        table = pq.read_table(path)
        assert [(field.name, field.type) for field in table.schema] == [
            ("result", pa.int64())
        ]
        return table["result"].to_pylist()


def _write(path: Path, content: bytes) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to 12 decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in values
    )


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of every file under a folder, for detecting changes."""
    return {
        str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*") if p.is_file()
    }


def connect_duckdb(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for table_path in Path(snapshot_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, snapshot_dir: str) -> None:
    with connect_duckdb(snapshot_dir) as connection:
        expected_table = connection.sql(sql).to_arrow_table()
    actual_table = result_df.toArrow()
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual_table, expected_table)
    ]
    assert schemas[0] == schemas[1], schemas
    actual = to_multiset(actual_table.to_pylist())
    expected = to_multiset(expected_table.to_pylist())
    assert (
        actual == expected
    ), f"surplus: {actual - expected!s:.500}, missing: {expected - actual!s:.500}"


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setJobGroup(group_id, "counted")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))
