"""Test that every CLI command runs and reports success or failure through its exit code."""

import re
from pathlib import Path

import pytest

from daytally.cli import main
from daytally.jobs.inspection import INSPECTIONS
from daytally.streaming.jobs import STREAMS
from tests.support import (
    TRUNCATED_PARQUET,
    FEB_18,
    JAN_19,
    REISSUED_EXPORT_SCHEMA,
    MAR_19,
    LocalBucket,
    to_multiset,
    get_file_mtimes,
    make_transaction,
    transactions,
)


@pytest.fixture
def run(spark, bucket):
    bucket.put_rows(JAN_19, "a.parquet", transactions(3))
    bucket.put_rows(
        FEB_18, "a.parquet", transactions(2, fraud_tx=1), REISSUED_EXPORT_SCHEMA
    )
    bucket.put_csv("a.csv", "40", "2", "x")
    return lambda command, *args: main(
        [*command.split(), *map(str, args), "--bucket", bucket.root]
    )


@pytest.mark.parametrize(
    "command, result",
    [
        ("csv-sum", "sum_data.parquet"),
        ("csv-quarantine", "csv_quarantine"),
        ("row-count --date 2020-01-19", "2020-01-19_row_count.parquet"),
        ("backfill", "2020-02-18_row_count.parquet"),
        ("refresh", "2020-02-18_row_count.parquet"),
        ("row-count --date 2020-01-19 --write-once", "2020-01-19_row_count.parquet"),
        ("count-all", "row_counts"),
        ("count-all --resumable", "row_counts_resumable"),
        ("sample-file --date 2020-01-19 --cell-width 20", "sample_data.parquet"),
    ],
)
def test_job_writes_result_to_bucket(run, bucket, command, result):
    assert run(command) == 0
    assert list(Path(bucket.output(result)).rglob("part-*.parquet"))


@pytest.mark.parametrize(
    "command, rows",
    [
        ("sample-file --date 2020-01-19 --size 2", 2),
        ("sample-dates --size 1", 2),
        ("sample-random --fraction 1", 5),
        ("export --max-rows-per-file 2", 5),
        ("load --date 2020-02-18", 2),
        ("date-check", 2),
        ("baseline --first-scored 2020-02-01", 2),
    ],
)
def test_export_writes_rows_to_output_path(spark, run, tmp_path, command, rows):
    assert run(command, "--output", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == rows


@pytest.mark.parametrize(
    "command",
    [
        "empty-check",
        "baseline --first-scored 2020-02-01",
        "preview --date 2020-02-18 --label fraud_tx",
        *(f"inspect {name}" for name in INSPECTIONS),
        *(f"stream {name}" for name in STREAMS),
    ],
)
def test_command_succeeds(run, command):
    assert run(command) == 0


def test_inspect_prints_and_saves_table(spark, run, tmp_path, capsys):
    assert run("inspect labels", "--save", tmp_path / "out") == 0
    assert "|tx_fraud|count|" in capsys.readouterr().out
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        [(0, 3), (1, 2)]
    )


@pytest.mark.parametrize(
    "day, diff", [(JAN_19, (3, 2, 1, 2, 1, 1)), (MAR_19, (0, 2, 0, 0, 2, 1))]
)
def test_diff_compares_pending_redelivery_with_same_date(
    spark, run, bucket, tmp_path, day, diff
):
    rows = [make_transaction(0, fraud_tx=0), make_transaction(1, fraud_tx=1)]
    LocalBucket(bucket.location, "waiting").put_rows(
        day, "a.parquet", rows, REISSUED_EXPORT_SCHEMA
    )
    assert run("diff --reissued-prefix waiting", "--save", tmp_path / "out") == 0
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        [(day, *diff)]
    )


def test_partial_failure_publishes_valid_date_and_exits_1(run, bucket, caplog):
    bucket.put_bytes(JAN_19, "b.parquet", TRUNCATED_PARQUET)
    assert run("row-count --date 2020-01-19 2020-02-18") == 1
    assert [bucket.published(JAN_19), bucket.published(FEB_18)] == [None, [2]]
    assert "b.parquet" in caplog.text


def test_corrupt_date_is_skipped_only_with_skip_broken(
    spark, run, bucket, tmp_path, caplog
):
    bucket.put_bytes(JAN_19, "b.parquet", TRUNCATED_PARQUET)
    assert run("inspect labels --skip-broken", "--save", tmp_path / "out") == 0
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        [(1, 2)]
    )
    assert "2020-01-19: b.parquet" in caplog.text
    assert run("inspect labels") == 1


@pytest.mark.parametrize("command", ["backfill", "refresh"])
def test_backfill_and_refresh_fail_on_corrupt_but_not_missing_parquet(
    run, bucket, command
):
    bucket.put_bytes(MAR_19, "notes.txt", b"to follow")
    bucket.put_bytes(JAN_19, "a.parquet", TRUNCATED_PARQUET)
    assert run(command) == 1
    assert bucket.published(FEB_18) == [2]
    bucket.put_rows(JAN_19, "a.parquet", transactions(3))
    assert run(command) == 0


@pytest.mark.parametrize(
    "command, message",
    [
        ("row-count --date 2020-1-19", "YYYY-MM-DD"),
        ("row-count --date 2020-03-19", "no Parquet file"),
        ("sample-file --date 2020-03-19", "no Parquet file"),
        ("inspect labels --date 2020-03-19", "no Parquet file"),
        ("csv-sum --path-style", "not an s3a:// address"),
    ],
)
def test_failure_is_logged_and_exits_1(run, caplog, command, message):
    assert run(command) == 1
    assert message in caplog.text


@pytest.mark.parametrize(
    "target", ["", "/data", "/x/../data/input/", "/data/input/2020-01-19"]
)
def test_rejects_output_path_that_would_overwrite_input(run, bucket, caplog, target):
    mtimes_before = get_file_mtimes(bucket.root)
    assert run("export", "--output", bucket.root + target) == 1
    assert run("inspect labels", "--save", f"file://{bucket.root}{target}") == 1
    assert caplog.text.count("ValueError: Writing to") == 2
    assert get_file_mtimes(bucket.root) == mtimes_before


def test_rejects_empty_or_missing_bucket_argument(spark, caplog):
    assert main(["csv-sum", "--bucket", ""]) == 1
    assert "bucket is required" in caplog.text
    with pytest.raises(SystemExit):
        main(["csv-sum"])


@pytest.mark.parametrize(
    "command, names", [("inspect", INSPECTIONS), ("stream", STREAMS)]
)
def test_help_describes_every_inspection_and_stream(capsys, command, names):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert re.findall(
        r"^([a-z-]+)\n    \S", capsys.readouterr().out, re.MULTILINE
    ) == list(names)


def test_snapshot_reports(spark, snapshot_dir, tmp_path, capsys):
    snapshot_args = ["--snapshot", snapshot_dir("sf0.001")]
    assert main(["report", "label_counts", *snapshot_args]) == 0
    assert "|tx_fraud|count|" in capsys.readouterr().out
    assert (
        main(
            [
                "store",
                "unrequested_date_backfill",
                *snapshot_args,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert list(tmp_path.glob("*_row_count.parquet"))
