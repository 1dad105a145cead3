"""Schemas and column names for transactions and stored results."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LABEL = "tx_fraud"
# Name of the same label column in redelivered exports.
REISSUED_LABEL = "fraud_tx"

TRANSACTION_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("tx_datetime", TimestampNTZType()),
        StructField("customer_id", LongType()),
        StructField("terminal_id", LongType()),
        StructField("tx_amount", DecimalType(12, 2)),
        StructField("tx_channel", StringType()),
        StructField("tx_memo", StringType()),
        StructField(LABEL, IntegerType()),
    ]
)
TRANSACTION_COLUMNS = tuple(TRANSACTION_SCHEMA.names)

RESULT_SCHEMA = "result BIGINT"
DATED_RESULT_SCHEMA = "date DATE, result BIGINT"
