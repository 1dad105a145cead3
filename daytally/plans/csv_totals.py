"""Reports that break down the CSV total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.operators.csv_totals import find_duplicate_files, file_totals
from daytally.sources.snapshot import Snapshot

PARSED_CSV_LINES_SQL = r"""
SELECT *,
       starts_with(line_text, '#') OR regexp_full_match(line_text, '[ \t]*') AS is_skipped,
       CASE WHEN regexp_full_match(split_part(line_text, ',', 1), '[+-]?[0-9]+|"[+-]?[0-9]+"')
            THEN TRY_CAST(trim(split_part(line_text, ',', 1), '"') AS INTEGER) END AS field
FROM csv_lines
WHERE ends_with(file_name, '.csv') AND file_name[1] NOT IN ('_', '.')
"""


def csv_file_totals(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Break down the CSV sum by file, with counts of skipped, unparseable and summed lines.

    Returns `line_count` (`skipped` + `null_values` + `summed`) and the subtotal (`result`) per
    `file_name`.
    """
    return file_totals(Snapshot(spark, snapshot_dir).csv_lines())


CSV_FILE_TOTALS_SQL = f"""
SELECT file_name,
       count(*) AS line_count,
       count(*) FILTER (is_skipped) AS skipped,
       count(*) FILTER (NOT is_skipped AND field IS NULL) AS null_values,
       count(field) AS summed,
       sum(field)::BIGINT AS result
FROM ({PARSED_CSV_LINES_SQL})
GROUP BY file_name
"""


def copied_csv_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find duplicate CSV files that were re-uploaded under another name and inflate the sum.

    Returns one row per duplicate with its `file_name`, the earliest file with identical lines
    (`copy_of`) and the amount it adds to the total (`result`).
    """
    return find_duplicate_files(Snapshot(spark, snapshot_dir).csv_lines())


COPIED_CSV_FILES_SQL = f"""
SELECT file_name,
       first(file_name) OVER (PARTITION BY content ORDER BY uploaded_at, file_name) AS copy_of,
       result
FROM (SELECT file_name,
             string_agg(line_no || ' ' || line_text, chr(10) ORDER BY line_no) AS content,
             max(uploaded_at) AS uploaded_at,
             sum(field)::BIGINT AS result
      FROM ({PARSED_CSV_LINES_SQL})
      GROUP BY file_name)
QUALIFY file_name <> copy_of
"""
