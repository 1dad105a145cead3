"""Input file filters and column expressions for parsing source file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    replace,
    substring,
    substring_index,
    url_decode,
    when,
)

# Spark's per-row file metadata columns. The path and name are percent-encoded.
FILE_PATH = "_metadata.file_path"
FILE_NAME = "_metadata.file_name"
ROW_INDEX = "_metadata.row_index"

DATE_WIDTH = len("YYYY-MM-DD")


def data_file_glob(extension: str) -> str:
    """Return a case-sensitive glob for this extension, excluding names starting with `_` or `.`."""
    return f"[!_.]*.{extension}"


def is_data_file(name: Column, extension: str) -> Column:
    """Check whether the file name matches `data_file_glob(extension)`."""
    return (
        name.endswith(f".{extension}") & ~name.startswith("_") & ~name.startswith(".")
    )


def is_in_folder(folder_uri: str) -> Column:
    """Check whether the source file is directly inside `folder_uri` (percent-encoded)."""
    return _is_under_folder(folder_uri, 0)


def is_in_date_folder(folder_uri: str) -> Column:
    """Check whether the source file is directly inside a date subfolder of `folder_uri`."""
    return _is_under_folder(folder_uri, DATE_WIDTH + 1) & folder_date().isNotNull()


def folder_date() -> Column:
    """The date of the folder that holds the row's file. Spark prunes files by a filter on it."""
    # This runs for every row, and slicing by offset is much cheaper than searching for slashes.
    start = -(octet_length(FILE_NAME) + 1 + DATE_WIDTH)
    folder_name = substring(col(FILE_PATH).cast("binary"), start, DATE_WIDTH)
    return folder_name.cast("string").try_cast("date")


def parent_date(path: Column | str) -> Column:
    """Parse the date prefix of a path's parent folder name."""
    return substring(substring_index(path, "/", -2), 1, DATE_WIDTH).cast("date")


def percent_decode(encoded: Column) -> Column:
    """Decode Spark's percent-encoded file metadata, treating `+` as a literal character."""
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)


def _is_under_folder(folder_uri: str, subpath_length: int) -> Column:
    """Check whether the file path is `folder_uri/`, `subpath_length` bytes, then the file name."""
    parent_length = octet_length(FILE_PATH) - octet_length(FILE_NAME)

    def matches_prefix(prefix: str) -> Column:
        return (parent_length == len(prefix.encode()) + subpath_length) & col(
            FILE_PATH
        ).startswith(prefix)

    # Spark uses two forms for a URI without a host: `file:/a` and `file:///a`.
    normalized_uri = folder_uri.replace(":///", ":/", 1) + "/"
    if "://" in normalized_uri:
        return matches_prefix(normalized_uri)
    return matches_prefix(normalized_uri) | matches_prefix(
        normalized_uri.replace(":/", ":///", 1)
    )
