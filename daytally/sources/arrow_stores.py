"""Build Arrow file systems that give tasks the same storage access the session has via Hadoop."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from daytally.bucket import SCHEME
from daytally.storage import Folder


def get_arrow_filesystem(spark: SparkSession, path: str) -> fs.FileSystem:
    """Return a serializable Arrow file system rooted at `path`, for use in tasks.

    Hadoop mount tables are resolved first. Buckets are accessed with the endpoint, region and
    credentials configured for them in the session.
    """
    folder = Folder(spark, path)
    uri = folder.resolved_uri
    parsed = urlsplit(uri)
    if uri.startswith(SCHEME):
        filesystem = create_s3_filesystem(folder, parsed.netloc)
        root = parsed.netloc + unquote(parsed.path)
    else:
        filesystem, root = fs.FileSystem.from_uri(uri)
    # Fail fast on the driver, rather than in every task, if Arrow cannot access the store.
    filesystem.get_file_info(root)
    return fs.SubTreeFileSystem(root, filesystem)


def create_s3_filesystem(folder: Folder, bucket_name: str) -> fs.S3FileSystem:
    """Create an Arrow S3 client from the S3A config. Per-bucket settings override global ones."""

    def get_setting(key: str) -> str | None:
        bucket_key = f"fs.s3a.bucket.{bucket_name}.{key}"
        global_key = f"fs.s3a.{key}"
        return folder.setting(bucket_key) or folder.setting(global_key) or None

    return fs.S3FileSystem(
        endpoint_override=get_setting("endpoint"),
        region=get_setting("endpoint.region"),
        scheme="http" if get_setting("connection.ssl.enabled") == "false" else "https",
        force_virtual_addressing=get_setting("path.style.access") != "true",
        access_key=get_setting("access.key"),
        secret_key=get_setting("secret.key"),
        session_token=get_setting("session.token"),
    )
