"""The four possible statuses of a date folder's row count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

OK = "ok"
EMPTY = "empty"
MISSING = "missing"
ERROR = "error"

# Statuses for which a date's stored result is overwritten.
SUCCESSFUL = (OK, EMPTY)


def status_and_result(
    row_count: Column, has_empty_file: Column, has_unreadable_file: Column
) -> list[Column]:
    """Build a folder's `status` and `result` columns. The count is null unless the status is ok."""
    status = (
        when(has_unreadable_file, ERROR)
        .when(row_count > 0, OK)
        .when(has_empty_file, EMPTY)
        .otherwise(MISSING)
    )
    return [status.alias("status"), when(status == OK, row_count).alias("result")]
