"""Tests for bucket URIs, object store configuration and work folders."""

import uuid
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from daytally import Bucket
from daytally.concurrency import for_each_date
from daytally.jobs.csv_sum import sum_csv
from daytally.jobs.row_count import count_dates
from daytally.jobs.sampling import sample_first_file
from daytally.sources.arrow_stores import create_s3_filesystem
from daytally.sources.object_store import ObjectStore
from daytally.storage import SHARED_FOLDER_SETTING, Folder, new_work_folder
from tests.support import (
    TRUNCATED_PARQUET,
    FEB_18,
    JAN_19,
    LocalBucket,
    to_multiset,
    transactions,
)

# Dummy endpoint and credentials for testing.
STORE = ObjectStore(
    "https://store.invalid", "nowhere-1", True, "made-up-id", "made-up-secret"
)


@pytest.mark.parametrize(
    "location, root",
    [
        ("deliveries", "s3a://deliveries"),
        ("s3a://deliveries/team/", "s3a://deliveries/team"),
        ("hdfs://cluster/deliveries", "hdfs://cluster/deliveries"),
        ("./deliveries", "./deliveries"),
    ],
)
def test_bucket_paths(location, root):
    bucket = Bucket(location)
    assert bucket.csv_folder == f"{root}/input_data"
    assert bucket.date_folders == f"{root}/data/input"
    assert bucket.csv_total == f"{root}/output_data/sum_data.parquet"
    assert Bucket(location, dates_prefix="/parquet/").date_folders == f"{root}/parquet"


@pytest.mark.parametrize("location", [None, ""])
def test_rejects_missing_bucket_location(location):
    with pytest.raises(ValueError, match="bucket is required"):
        Bucket(location)


def test_store_settings_are_bucket_scoped_and_repr_hides_credentials():
    assert STORE.settings(Bucket("s3a://deliveries/team")) == {
        "fs.s3a.bucket.deliveries.endpoint": "https://store.invalid",
        "fs.s3a.bucket.deliveries.endpoint.region": "nowhere-1",
        "fs.s3a.bucket.deliveries.path.style.access": "true",
        "fs.s3a.bucket.deliveries.access.key": "made-up-id",
        "fs.s3a.bucket.deliveries.secret.key": "made-up-secret",
    }
    assert ObjectStore().settings(Bucket("deliveries")) == {}
    assert "made-up" not in repr(STORE)


def test_task_filesystem_uses_bucket_endpoint_and_credentials(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.s3a.endpoint", "https://elsewhere.invalid")
    STORE.connect(session, Bucket("deliveries"))
    _, (serialized_options,) = create_s3_filesystem(
        Folder(session, str(tmp_path)), "deliveries"
    ).__reduce__()
    assert {
        "endpoint_override": STORE.endpoint,
        "region": STORE.region,
        "force_virtual_addressing": False,
        "access_key": STORE.access_key,
        "secret_key": STORE.secret_key,
    }.items() <= serialized_options.items()


def test_rejects_incomplete_credentials_or_local_bucket():
    with pytest.raises(ValueError, match="both"):
        ObjectStore(access_key="made-up-id")
    with pytest.raises(ValueError, match="not an s3a:// address"):
        STORE.settings(Bucket("/deliveries"))


def test_jobs_access_bucket_only_via_s3a_uri(spark, tmp_path):
    local_bucket = LocalBucket(str(tmp_path))
    local_bucket.put_rows(JAN_19, "a.parquet", transactions(7))
    local_bucket.put_bytes(FEB_18, "a.parquet", TRUNCATED_PARQUET)
    local_bucket.put_csv("a.csv", "4", "5")
    # Replace the S3A connector with Hadoop ViewFS so the bucket URI resolves to the local folder.
    bucket = Bucket(f"deliveries-{uuid.uuid4().hex}")
    session = spark.newSession()
    session.conf.set(
        "fs.s3a.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    session.conf.set(
        f"fs.viewfs.mounttable.{bucket.location}.linkFallback", tmp_path.as_uri()
    )

    df = STORE.read_dates(session, bucket, [JAN_19])

    assert df.inputFiles() == [f"{bucket.root}/data/input/2020-01-19/a.parquet"]
    assert to_multiset(df.drop("date")) == to_multiset(transactions(7))
    hadoop_conf = Folder(session, bucket.root)._files.getConf()
    assert all(
        hadoop_conf.get(key) == value for key, value in STORE.settings(bucket).items()
    )
    assert to_multiset(sum_csv(session, bucket)) == to_multiset([(9,)])
    assert sample_first_file(session, bucket, JAN_19).rows.count() == 5
    status_df = count_dates(session, bucket, [JAN_19, FEB_18]).select("status")
    assert to_multiset(status_df) == to_multiset(
        [("ok",), ("error",)]
    ) and local_bucket.published(JAN_19) == [7]


def test_creates_unique_work_folders_under_shared_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {SHARED_FOLDER_SETTING: str(tmp_path)}.get)
    folders = {new_work_folder(spark, "test").removeprefix("file:") for _ in range(2)}
    assert len(folders) == 2 and set(map(Path, folders)) == set(tmp_path.iterdir())


def test_work_folder_requires_shared_folder_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_work_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "test")


def test_staging_cleanup_removes_only_staging_folder(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.touch("taken/earlier")
    with pytest.raises(RuntimeError), folder.staging() as staging:
        folder.touch(f"{staging}/result/new")
        assert not folder.move_if_free(f"{staging}/result", "taken")
        raise RuntimeError
    assert folder.subfolders() == ["taken"] and folder.exists("taken/earlier")


def test_failed_date_does_not_block_other_dates(spark):
    dates = [JAN_19 + timedelta(n) for n in range(40)]
    processed_dates = []

    def process_date(day):
        if day == JAN_19:
            raise OSError("refused")
        processed_dates.append(day)

    with pytest.raises(OSError, match="refused"):
        for_each_date(spark, process_date, dates)
    assert sorted(processed_dates) == dates[1:]
