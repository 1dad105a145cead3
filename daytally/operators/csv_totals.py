"""Audit a CSV total using the raw input lines (`file_name`, `line_text`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from daytally.frames import materialize_to_storage
from daytally.functions.csv_lines import is_skipped, line_value


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return non-skipped lines that are not a single integer, with a `reason` and parsed `field`.

    The first field of an `extra_fields` line is still summed; `not_integer` lines have a null `field`.
    """
    line, field = col("line_text"), col("field")
    reason = when(field.isNull(), "not_integer").otherwise("extra_fields")
    return (
        lines.withColumn("field", line_value(line))
        .filter(~is_skipped(line) & (field.isNull() | line.contains(",")))
        .select("file_name", "line_text", reason.alias("reason"), "field")
    )


def file_totals(lines: DataFrame) -> DataFrame:
    """Return each file's sum and its counts of skipped, unparseable and summed lines."""
    line = col("line_text")
    parsed = lines.withColumns(
        {"is_skipped": is_skipped(line), "field": line_value(line)}
    )
    line_count = count("*")
    skipped_count = count_if("is_skipped")
    summed_count = count("field")
    return parsed.groupBy("file_name").agg(
        line_count.alias("line_count"),
        skipped_count.alias("skipped"),
        (line_count - skipped_count - summed_count).alias("null_values"),
        summed_count.alias("summed"),
        F.sum("field").alias("result"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier upload (`copy_of`) and the `result` they add to the total.

    `lines` must also have `line_no` and `uploaded_at`. Files are compared by a 128-bit fingerprint,
    the XOR of the hashes of their numbered lines, so no file has to be collected into one task.
    """
    hash_parts = [
        bit_xor(xxhash64(lit(seed), "line_no", "line_text")) for seed in (0, 1)
    ]
    files = lines.groupBy("file_name").agg(
        array(*hash_parts).alias("fingerprint"),
        F.max("uploaded_at").alias("uploaded_at"),
        F.sum(line_value(col("line_text"))).alias("result"),
    )
    files = materialize_to_storage(files, "csv-fingerprints")
    earliest_file = F.min(struct("uploaded_at", "file_name"))["file_name"]
    originals = files.groupBy("fingerprint").agg(earliest_file.alias("copy_of"))
    duplicates = files.join(originals, "fingerprint").filter(
        col("file_name") != col("copy_of")
    )
    return duplicates.select("file_name", "copy_of", "result")
