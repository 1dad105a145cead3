"""Tests for reading and summing integer CSV files and quarantining malformed lines."""

import itertools
import re
from pathlib import Path

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col

from daytally.functions.csv_lines import is_skipped, line_value
from daytally.jobs.csv_sum import quarantine_bad_lines, sum_csv
from daytally.operators.counts import sum_column
from daytally.sinks.parquet import read_result
from daytally.sources.csv_files import read_csv_lines, read_typed_csv
from daytally.streaming.jobs import start_csv_sum
from tests.snapshots import (
    INCLUDED_CSV_NAMES,
    CSV_LINES,
    IGNORED_CSV_NAMES,
    SKIPPED_CSV_LINES,
)
from tests.support import to_multiset


def test_parses_each_line_format_to_expected_value(spark, bucket):
    expected = []
    for i, (line, value) in enumerate(CSV_LINES.items()):
        bucket.put_csv(f"{i}.csv", *SKIPPED_CSV_LINES, line)
        expected.append((f"{i}.csv", value))
    parsed_df = read_typed_csv(spark, bucket.csv_folder)
    assert parsed_df.dtypes == [("file_name", "string"), ("field", "int")]
    assert to_multiset(parsed_df) == to_multiset(expected)


def test_typed_reader_and_line_parser_agree_on_all_short_lines(spark, bucket):
    def parse_line(line):
        field = line.split(",")[0]
        if len(field) > 1 and field[0] == field[-1] == '"':
            field = field[1:-1]
        return int(field) if re.fullmatch("[+-]?[0-9]+", field) else None

    lines = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product('17-+", \t#\\.', repeat=n)
    ]
    expected = to_multiset(
        (parse_line(line),) for line in lines if line.strip() and line[0] != "#"
    )
    bucket.put_csv("all.csv", *lines)

    assert (
        to_multiset(read_typed_csv(spark, bucket.csv_folder).select("field"))
        == expected
    )
    line_col = col("line_text")
    data_lines_df = read_csv_lines(spark, bucket.csv_folder).filter(
        ~is_skipped(line_col)
    )
    assert to_multiset(data_lines_df.select(line_value(line_col))) == expected


def test_lenient_mode_accepts_same_integers_as_spark_csv_reader(spark, bucket):
    lenient_cases = {'"5': 5, '"5" ': 5, '"5"\t,x': 5, '"-5\\': -5, '"5,6': None}
    lenient_cases |= {"１２": 12, "1٢": 12, "𝟓": None}
    cases = {
        line: value
        for line, value in (CSV_LINES | lenient_cases).items()
        if len(line) < 100
    }
    for i, line in enumerate(cases):
        bucket.put_csv(f"{i}.csv", line)
    expected = to_multiset(
        (f"{i}.csv", value) for i, value in enumerate(cases.values())
    )
    assert (
        to_multiset(read_typed_csv(spark, bucket.csv_folder, lenient=True)) == expected
    )


def test_batch_and_streaming_use_same_parsing_rules_and_input_folder(spark, bucket):
    bucket.put_csv("wide.csv", "3" + "," * 2_000_000)
    bucket.put_csv("marks.csv", "\ufeff10", "\f", "\x1a")
    bucket.put_csv("backup/input_data/a.csv", "100")
    fields_df = read_typed_csv(spark, bucket.csv_folder).select("field")
    assert to_multiset(fields_df) == to_multiset(zip([3, 10, None, None]))
    start_csv_sum(spark, bucket).awaitTermination()
    assert (
        to_multiset(read_result(spark, bucket.csv_total))
        == to_multiset(sum_csv(spark, bucket))
        == to_multiset([(13,)])
    )


@pytest.mark.parametrize("read", [read_typed_csv, read_csv_lines])
def test_reads_only_visible_csv_files_and_decodes_file_names(spark, bucket, read):
    for name in (
        *INCLUDED_CSV_NAMES,
        *IGNORED_CSV_NAMES,
        "old/a.csv",
        "year=2019/a.csv",
    ):
        bucket.put_csv(name, "1")
    for subfolder in ("x", "backup/input_data", bucket.csv_folder.lstrip("/")):
        bucket.put_csv(f"{subfolder}/a.csv", "1")
    assert to_multiset(
        read(spark, bucket.csv_folder).select("file_name")
    ) == to_multiset(zip(INCLUDED_CSV_NAMES))


def test_total_can_exceed_int32_and_is_overwritten_on_rerun(spark, bucket):
    bucket.put_csv("a.csv", "2147483647", "2147483647", "x")
    for _ in range(2):
        assert to_multiset(sum_csv(spark, bucket)) == to_multiset([(4294967294,)])
    bucket.put_csv("b.csv", "6")
    assert sum_csv(spark, bucket).dtypes == [("result", "bigint")]
    stored_df = read_result(spark, f"{bucket.root}/output_data/sum_data.parquet")
    assert to_multiset(stored_df) == to_multiset([(4294967300,)])


@pytest.mark.parametrize("lines", [(), ("# nothing yet",), ("x", "y")])
def test_total_is_single_null_row_without_valid_values(spark, bucket, lines):
    bucket.put_csv("a.csv", *lines)
    assert to_multiset(sum_csv(spark, bucket)) == to_multiset([(None,)])


@pytest.mark.parametrize("names", [(), IGNORED_CSV_NAMES])
def test_sum_raises_and_writes_nothing_without_csv_files(spark, bucket, names):
    for name in names:
        bucket.put_csv(name, "1")
    with pytest.raises(FileNotFoundError, match="No file matches"):
        sum_csv(spark, bucket)
    assert not Path(bucket.csv_total).exists()


def test_sum_raises_on_int64_overflow(spark):
    df = spark.createDataFrame([(2**63 - 1,)] * 2, "field LONG")
    with pytest.raises(ArithmeticException):
        sum_column(df, "field").collect()


def test_quarantine_contains_only_malformed_lines_from_latest_run(spark, bucket):
    bucket.put_csv("a.csv", "gone")
    quarantine_bad_lines(spark, bucket)
    bucket.put_csv("a.csv", "1", '"2"', "# a, b", "", "3,4", "x", "x", " 5", ",9")
    assert to_multiset(quarantine_bad_lines(spark, bucket)) == to_multiset(
        [
            ("a.csv", "3,4", "extra_fields", 3),
            ("a.csv", "x", "not_integer", None),
            ("a.csv", "x", "not_integer", None),
            ("a.csv", " 5", "not_integer", None),
            ("a.csv", ",9", "not_integer", None),
        ]
    )
