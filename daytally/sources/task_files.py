"""List folders and read Parquet footers inside Spark tasks using Arrow file systems."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A Parquet file ends with its footer, the 4-byte footer length and these magic bytes.
_MAGIC = b"PAR1"
_FOOTER_PREFETCH_BYTES = 64 * 1024
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
# Maps primitive Arrow types to the types Spark reads them as, where the names differ.
_SPARK_TYPES = {
    "null": "void",
    "bool": "boolean",
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "decimal(20,0)",
    "date32[day]": "date",
    "large_string": "string",
    "large_binary": "binary",
}
# Errors specific to one path. Any other is a storage or cluster failure and must fail the task.
_PATH_ERRORS = (FileNotFoundError, PermissionError)


def list_folder(filesystem: FileSystem, folder: str, glob: str) -> Iterator[dict]:
    """Yield a record for each matching file directly in the folder.

    Missing or inaccessible folders and `key=value` subfolders yield error records, because they
    prevent Spark from reading the folder.
    """
    try:
        entries = filesystem.get_file_info(FileSelector(folder))
    except _PATH_ERRORS as error:
        yield {"folder": folder, "file_name": ".", "error": str(error)}
        return
    for entry in entries:
        record = {"folder": folder, "file_name": entry.base_name}
        if entry.is_file and fnmatchcase(entry.base_name, glob):
            yield record | {"uploaded_at": entry.mtime}
        elif (
            not entry.is_file
            and "=" in entry.base_name
            and not entry.base_name.startswith(".")
        ):
            yield record | {
                "error": "what it holds does not lie directly in a date folder"
            }


def read_footer(filesystem: FileSystem, path: str, with_columns: bool) -> dict:
    """Return a file's `rows` and optionally its `columns`, or an `error` if it is unreadable."""
    try:
        tail = _read_tail(filesystem, path)
    except _PATH_ERRORS as error:
        return {"error": str(error)}
    return parse_footer(tail, with_columns)


def parse_footer(tail: bytes | pa.Buffer, with_columns: bool) -> dict:
    """Parse a file's in-memory trailing bytes into the same result as `read_footer`."""
    try:
        footer = pq.read_metadata(pa.BufferReader(tail))
        return {
            "rows": footer.num_rows,
            "columns": _columns(footer) if with_columns else None,
        }
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError) as error:
        return {"error": str(error)}


def _read_tail(filesystem: FileSystem, path: str) -> bytes:
    """Read a file's trailing bytes, including the full footer if it has one."""
    with filesystem.open_input_file(path) as file:
        file_size = file.size()
        prefetch_size = min(file_size, _FOOTER_PREFETCH_BYTES)
        tail = file.read_at(prefetch_size, file_size - prefetch_size)
        required_size = int.from_bytes(tail[-8:-4], "little") + 8
        if tail.endswith(_MAGIC) and prefetch_size < required_size <= file_size:
            return file.read_at(required_size, file_size - required_size)
        return tail


def _columns(footer: pq.FileMetaData) -> list[tuple[str, str]]:
    if schema_json := (footer.metadata or {}).get(_SPARK_SCHEMA_KEY):
        schema = StructType.fromJson(json.loads(schema_json))
        return [(field.name, field.dataType.simpleString()) for field in schema]
    return [
        (field.name, _to_spark_type(field.type))
        for field in footer.schema.to_arrow_schema()
    ]


def _to_spark_type(dtype: pa.DataType) -> str:
    if pa.types.is_dictionary(dtype):
        return _to_spark_type(dtype.value_type)
    if pa.types.is_map(dtype):
        return (
            f"map<{_to_spark_type(dtype.key_type)},{_to_spark_type(dtype.item_type)}>"
        )
    if pa.types.is_struct(dtype):
        return f"struct<{','.join(f'{field.name}:{_to_spark_type(field.type)}' for field in dtype)}>"
    if pa.types.is_nested(dtype):
        return f"array<{_to_spark_type(dtype.value_type)}>"
    if pa.types.is_decimal(dtype):
        return f"decimal({dtype.precision},{dtype.scale})"
    if pa.types.is_timestamp(dtype):
        # Arrow reads legacy INT96 timestamps with nanosecond precision.
        return "timestamp" if dtype.tz or dtype.unit == "ns" else "timestamp_ntz"
    if pa.types.is_fixed_size_binary(dtype):
        return "binary"
    return _SPARK_TYPES.get(str(dtype), str(dtype))
