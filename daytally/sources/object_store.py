"""Connect to a bucket in an S3-compatible object store."""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from daytally.bucket import SCHEME, Bucket
from daytally.sources.date_folders import Dates, read_dates


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for Hadoop's S3A connector, which must be on Spark's classpath.

    Unset fields fall back to the cluster configuration. Without keys, S3A looks for credentials in
    the environment and the instance's IAM role.
    """

    endpoint: str | None = None
    region: str | None = None
    path_style: bool | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if bool(self.access_key) != bool(self.secret_key):
            raise ValueError("Give both an access key and a secret key, or neither")

    def settings(self, bucket: Bucket) -> dict[str, str]:
        """Return the Hadoop settings, scoped to this bucket so that no other bucket is affected."""
        if not bucket.root.startswith(SCHEME):
            raise ValueError(f"{bucket.root} is not an {SCHEME} address")
        options = {
            "endpoint": self.endpoint,
            "endpoint.region": self.region,
            "path.style.access": (
                None if self.path_style is None else str(self.path_style).lower()
            ),
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "session.token": self.session_token,
        }
        prefix = f"fs.s3a.bucket.{urlsplit(bucket.root).netloc}"
        return {f"{prefix}.{key}": value for key, value in options.items() if value}

    def connect(self, spark: SparkSession, bucket: Bucket) -> None:
        """Apply the settings to the session.

        Call this before the bucket is first used: Hadoop caches one client per bucket.
        """
        for key, value in self.settings(bucket).items():
            spark.conf.set(key, value)

    def read_dates(
        self, spark: SparkSession, bucket: Bucket, dates: Dates | None = None
    ) -> DataFrame:
        """Read the date folders directly from the bucket, without downloading them first."""
        self.connect(spark, bucket)
        return read_dates(spark, bucket.date_folders, dates)
