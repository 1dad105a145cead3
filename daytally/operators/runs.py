"""Replay the job request log against the data uploaded as of each request.

`requests` has one row (`request_id`, `requested_at`, `job_name`, `bucket_arg`, `date_arg`) per
request. The data is aggregated by upload time once, regardless of the number of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    struct,
    when,
)

from daytally import bucket
from daytally.functions.csv_lines import line_value
from daytally.functions.dates import parse_date_strict
from daytally.functions.status import ERROR, SUCCESSFUL, status_and_result
from daytally.operators.timeline import totals_as_of

CSV_SUM = "csv_sum"
ROW_COUNT = "row_count"

_ARRIVAL_COUNT_COLUMNS = ("rows", "rowless", "unreadable")


def check_arguments(requests: DataFrame) -> DataFrame:
    """Return each request's validation `verdict` and, if ok, its `input_path` and `output_path`."""

    def build_path(csv_sum_path: str, row_count_template: str) -> Column:
        relative_path = when(col("job_name") == CSV_SUM, csv_sum_path).otherwise(
            format_string(row_count_template, "date_arg")
        )
        uri = format_string(f"{bucket.SCHEME}%s/%s", "bucket_arg", relative_path)
        return when(col("verdict") == "ok", uri)

    output_dir = bucket.OUTPUT_FOLDER
    source = build_path(
        f"{bucket.CSV_FOLDER}/*.csv", f"{bucket.DATE_FOLDERS_PREFIX}/%s/"
    )
    target = build_path(
        f"{output_dir}/{bucket.CSV_TOTAL_NAME}",
        f"{output_dir}/%s{bucket.ROW_COUNT_SUFFIX}",
    )
    return requests.withColumn("verdict", _verdict()).select(
        "request_id", "verdict", source.alias("input_path"), target.alias("output_path")
    )


def row_count_requests(requests: DataFrame) -> DataFrame:
    """Return `request_id`, `requested_at` and `date` for each valid row count request."""
    day = parse_date_strict(col("date_arg")).alias("date")
    return _filter_valid_requests(requests, ROW_COUNT).select(
        "request_id", "requested_at", day
    )


def csv_sum_runs(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the number of `files` and their sum (`result`) as of each valid CSV sum request.

    `lines` has one row (`file_name`, `line_text`, `uploaded_at`) per line.
    """
    sums = (
        lines.withColumn("field", line_value(col("line_text")))
        .groupBy("uploaded_at")
        .agg(F.sum("field").alias("total"), count("field").alias("values"))
    )
    # A file may be uploaded in several parts. Count it from its earliest upload time.
    files = lines.groupBy("file_name").agg(
        F.min("uploaded_at").alias("uploaded_at"), lit(1).alias("files")
    )
    arrivals = sums.unionByName(files, allowMissingColumns=True)
    totals = totals_as_of(
        _filter_valid_requests(requests, CSV_SUM),
        arrivals,
        ["files", "total", "values"],
    )
    result = when(col("values") > 0, col("total"))
    return totals.select("request_id", "requested_at", "files", result.alias("result"))


def row_count_runs(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Replay each valid row count request against the data uploaded by its request time.

    Returns `request_id`, `requested_at`, `date`, `status` and `result`. `arrivals` holds the counts
    of `rows`, `rowless` files and `unreadable` files per folder `date` and `uploaded_at`.
    """
    totals = totals_as_of(
        row_count_requests(requests), arrivals, _ARRIVAL_COUNT_COLUMNS, keys=["date"]
    )
    return totals.select("request_id", "requested_at", "date", *_outcome_columns())


def final_status(arrivals: DataFrame) -> DataFrame:
    """Return `date`, `status` and `result` for each folder after all `arrivals`."""
    totals = arrivals.groupBy("date").agg(
        *(F.sum(name).alias(name) for name in _ARRIVAL_COUNT_COLUMNS)
    )
    return totals.select("date", *_outcome_columns())


def latest_successful_runs(runs: DataFrame) -> DataFrame:
    """Return each date's latest successful run in `row_count_runs` and the failure count since.

    The input files are append-only, so runs that find no folder always precede the successful
    runs, and runs that fail on an unreadable file always follow them.
    """
    run = struct("requested_at", "request_id", "result")
    per_date = runs.groupBy("date").agg(
        F.max(when(col("status").isin(*SUCCESSFUL), run)).alias("last"),
        count_if(col("status") == ERROR).alias("failed_since"),
    )
    published = per_date.filter(col("last").isNotNull())
    return published.select("date", "last.request_id", "last.result", "failed_since")


def find_stale_dates(requests: DataFrame, row_arrivals: DataFrame) -> DataFrame:
    """Return dates with rows uploaded after `last_run`, with `late_rows` and the total `result`.

    `row_arrivals` holds the count of `rows` per folder `date` and `uploaded_at`.
    """
    valid_requests = row_count_requests(requests)
    last_runs = valid_requests.groupBy("date").agg(
        F.max("requested_at").alias("last_run")
    )
    late_rows = when(col("uploaded_at") > col("last_run"), col("rows"))
    return (
        row_arrivals.join(last_runs, "date")
        .groupBy("date", "last_run")
        .agg(F.sum(late_rows).alias("late_rows"), F.sum("rows").alias("result"))
        .filter(col("late_rows") > 0)
    )


def find_unrequested_dates(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the rows of `counts` whose `date` has no valid row count request."""
    return counts.join(
        row_count_requests(requests).select("date").distinct(), "date", "anti"
    )


def _outcome_columns() -> list[Column]:
    return status_and_result(col("rows"), col("rowless") > 0, col("unreadable") > 0)


def _verdict() -> Column:
    job = col("job_name")
    return (
        when(job.isNull() | ~job.isin(CSV_SUM, ROW_COUNT), "unknown_job")
        .when(coalesce("bucket_arg", lit("")) == "", "no_bucket")
        .when(
            (job == ROW_COUNT) & parse_date_strict(col("date_arg")).isNull(), "bad_date"
        )
        .otherwise("ok")
    )


def _filter_valid_requests(requests: DataFrame, job_name: str) -> DataFrame:
    return requests.filter((col("job_name") == job_name) & (_verdict() == "ok"))
