"""File system operations that the DataFrame API does not provide.

They use the session's Hadoop file systems, so they access the same stores with the same
credentials as `spark.read`. PySpark has no public API for these, and this is the only module that
calls into the JVM directly.
"""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Container, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A folder on any file system that the session can access. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(self._settings)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _entry(self, name: str = ""):
        return self._hadoop_path(self / name)

    def _absolute(self):
        return self._files.makeQualified(self._entry())

    @property
    def uri(self) -> str:
        """The fully qualified URI, percent-encoded as in Spark's file metadata."""
        return self._absolute().toUri().toString().rstrip("/")

    @property
    def resolved_uri(self) -> str:
        """The URI after resolving mount tables and symlinks."""
        ancestor, suffix = self._absolute(), "."
        while ancestor.getParent() and not self._files.exists(ancestor):
            ancestor, suffix = ancestor.getParent(), f"./{ancestor.getName()}/{suffix}"
        return (
            self._hadoop_path(self._files.resolvePath(ancestor), suffix)
            .toUri()
            .toASCIIString()
        )

    def setting(self, key: str) -> str | None:
        """Return a value from the Hadoop configuration used to access the folder."""
        return self._settings.getTrimmed(key)

    def overlaps(self, other: Folder) -> bool:
        """Return whether the two folders are the same or one contains the other."""
        path, other_path = (
            folder._absolute().toString().rstrip("/") + "/" for folder in (self, other)
        )
        return path.startswith(other_path) or other_path.startswith(path)

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._files.exists(self._entry(name))

    def subfolders(self, include: Container[str] | None = None) -> list[str]:
        """Return the sorted names of immediate subfolders, optionally limited to `include`."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._entry())
        paths = _fetch_java_strings(
            self._spark, self._hadoop.FileUtil.stat2Paths(entries)
        )
        return sorted(
            name
            for index, name in enumerate(map(posixpath.basename, paths))
            if (include is None or name in include) and entries[index].isDirectory()
        )

    def has_file(self, glob: str) -> bool:
        """Return whether any file directly in this folder matches the glob pattern."""
        if not self.exists():
            return False
        matches = self._files.listStatus(self._entry(), self._hadoop.GlobFilter(glob))
        return any(entry.isFile() for entry in matches)

    def visible_entries(self, name: str) -> dict[str, bool]:
        """Map a subfolder's non-hidden entries to whether they are files. For small folders."""
        entries = self._files.listStatus(
            self._entry(name), self._hadoop.GlobFilter("[!_.]*")
        )
        return {entry.getPath().getName(): entry.isFile() for entry in entries}

    def make(self, name: str = "") -> None:
        """Create the folder, or the named subfolder."""
        self._files.mkdirs(self._entry(name))

    def touch(self, name: str) -> None:
        """Create an empty marker file and any missing parent folders."""
        self._files.create(self._entry(name)).close()

    def move_if_free(self, source: str, target: str) -> bool:
        """Rename an entry unless the target exists, and return whether it was renamed."""
        if self.exists(target):
            return False
        return self._files.rename(self._entry(source), self._entry(target))

    def copy(self, source: str, target: str) -> None:
        """Copy a small file or folder to a target that does not exist yet."""
        copy_args = self._files, self._entry(source), self._files, self._entry(target)
        self._hadoop.FileUtil.copy(*copy_args, False, False, self._settings)

    def overwrite_file(self, source: str, target: str) -> None:
        """Atomically replace an existing file with `source`. Readers never see a partial file."""
        src, dst = (
            self._files.resolvePath(self._entry(name)) for name in (source, target)
        )
        options = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(dst.toUri(), self._settings)
        context.rename(src, dst, options)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a hidden staging subfolder, yield its name and delete it on exit."""
        name = self._make_unique("_staging")
        try:
            yield name
        finally:
            self._files.delete(self._entry(name), True)

    def temporary(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its URI."""
        temp_path = self._entry(self._make_unique(prefix))
        self._files.deleteOnExit(temp_path)
        return self._files.resolvePath(temp_path).toString()

    def _make_unique(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        return name


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder for this application under the cluster's shared folder."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        shared_dir = f"file://{tempfile.gettempdir()}"
    return Folder(spark, shared_dir).temporary(f"daytally-{purpose}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `spark.read` treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _fetch_java_strings(spark: SparkSession, java_array: object) -> list[str]:
    """Fetch a Java array as strings in one Py4J call. Iterating takes two calls per element."""
    joined = spark._jvm.scala.Predef.genericWrapArray(java_array).mkString("\0")
    return joined.split("\0") if joined else []
