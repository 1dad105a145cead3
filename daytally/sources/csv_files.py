"""Read a folder of headerless CSV files with one integer per line and `#` comments.

The files are read as text. A CSV parser would tokenize extra fields only to drop them, and would
fail on lines that exceed its column limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from daytally.functions.csv_lines import is_skipped, lenient_line_value, line_value
from daytally.functions.files import (
    FILE_NAME,
    data_file_glob,
    is_in_folder,
    percent_decode,
)
from daytally.storage import Folder, escape_glob

# Recursive lookup disables partition discovery, which would make Spark ignore all other files if
# a `key=value` subfolder existed. Files in subfolders are then filtered out without being opened.
_FILE_OPTIONS = {"pathGlobFilter": data_file_glob("csv"), "recursiveFileLookup": "true"}

# Short lines are slow to parse, so opening a file costs no more than parsing this many bytes.
# With Spark's 4 MB default, one task would get all the larger files and become a straggler.
CSV_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}


def read_typed_csv(
    spark: SparkSession, folder: str, *, lenient: bool = False
) -> DataFrame:
    """Return one row (`file_name`, `field`) per line, skipping blank lines and comments.

    Extra fields are dropped and malformed values become null. See `lenient_line_value` for the
    additional number formats that `lenient` accepts.
    """
    return load_typed_csv(spark.read, folder, lenient=lenient)


def load_typed_csv(
    reader: DataFrameReader | DataStreamReader, folder: str, *, lenient: bool = False
) -> DataFrame:
    """Load the same rows as `read_typed_csv` using the given batch or streaming reader."""
    line = col("line_text")
    parse_value = lenient_line_value if lenient else line_value
    lines_df = _load_lines(reader, folder).filter(~is_skipped(line))
    return lines_df.select("file_name", parse_value(line).alias("field"))


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row (`file_name`, `line_text`) per raw line of the folder's CSV files.

    A leading byte order mark (BOM) indicates the encoding and is excluded from the first line.
    """
    return _load_lines(spark.read, folder)


def _load_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    lines_df = reader.options(**_FILE_OPTIONS).text(escape_glob(folder))
    top_level_df = lines_df.filter(
        is_in_folder(Folder(lines_df.sparkSession, folder).uri)
    )
    file_name = percent_decode(col(FILE_NAME)).alias("file_name")
    return top_level_df.select(file_name, col("value").alias("line_text"))
