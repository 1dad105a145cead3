"""The published row counts: one small Parquet result `<date>_row_count.parquet` per date."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daytally.bucket import ROW_COUNT_SUFFIX
from daytally.concurrency import filter_dates, for_each_date
from daytally.frames import create_literal_df
from daytally.functions.dates import as_date
from daytally.functions.files import FILE_PATH, parent_date
from daytally.schemas import DATED_RESULT_SCHEMA, RESULT_SCHEMA
from daytally.sinks.dated_table import DatePartitionedTable
from daytally.sinks.parquet import write_table
from daytally.storage import SUCCESS_MARKER, Folder, escape_glob
from daytally.tuning import limit_listing_parallelism

log = logging.getLogger(__name__)


class DailyResults:
    """Reads and publishes the daily row counts in an output folder.

    Each result has a `result` column and one row, or is empty if its date had no rows. Counts are
    passed as a DataFrame with one row (`date`, `result`) per date, where null means no rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)

    def path(self, day: date) -> str:
        return self._folder / _result_name(day)

    def dates(self, candidates: Iterable[date] | None = None) -> list[date]:
        """Return the sorted dates that have a committed result, ignoring incomplete writes."""
        started_dates = self._begun(candidates)
        return filter_dates(
            self._spark,
            lambda day: self._folder.exists(_marker_path(day)),
            started_dates,
        )

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read `date` and `result` for the given dates (default: all). Empty results are null."""
        committed_dates = self.dates(dates)
        paths = [escape_glob(self.path(day)) for day in committed_dates]
        with limit_listing_parallelism(self._spark):
            df = self._spark.read.schema(RESULT_SCHEMA).parquet(*paths)
        counts = df.select(parent_date(FILE_PATH).alias("date"), "result")
        return create_literal_df(self._spark, zip(committed_dates), "date DATE").join(
            counts, "date", "left"
        )

    def publish(self, counts: DataFrame) -> None:
        """Write the counts, overwriting existing results for those dates only."""
        self._store(_collect_counts_by_date(counts), replace=True)

    def publish_once(self, counts: DataFrame) -> dict[date, bool]:
        """Write counts for dates with no existing result. Return whether each date was written."""
        return self._store(_collect_counts_by_date(counts), replace=False)

    def _begun(self, candidates: Iterable[date] | None) -> list[date]:
        folders = self._folder.subfolders(
            None if candidates is None else set(map(_result_name, candidates))
        )
        names = (name for name in folders if name.endswith(ROW_COUNT_SUFFIX))
        return list(
            filter(
                None, (as_date(name.removesuffix(ROW_COUNT_SUFFIX)) for name in names)
            )
        )

    def _store(
        self, counts: Mapping[date, int | None], replace: bool
    ) -> dict[date, bool]:
        skipped_dates = set() if replace else set(self.dates(counts))
        pending_counts = {
            day: count
            for day, count in sorted(counts.items())
            if day not in skipped_dates
        }
        written_by_date = dict.fromkeys(sorted(counts), False)
        if pending_counts:
            # Spark cannot customize partition folder names, so stage all dates, then move them.
            with self._folder.staging() as staging_dir:
                self._stage(pending_counts, staging_dir)
                commit_result = partial(
                    self._install, staging_dir, pending_counts, replace
                )
                written_by_date |= for_each_date(
                    self._spark, commit_result, pending_counts
                )
        for day, written in written_by_date.items():
            if written:
                log.info("Stored %s", self.path(day))
            else:
                log.warning("Refused to replace %s", self.path(day))
        return written_by_date

    def _stage(self, counts: Mapping[date, int | None], staging_dir: str) -> None:
        """Stage a single-file `date=...` partition per date, using at most two Spark jobs."""
        if nonzero_counts := [(day, count) for day, count in counts.items() if count]:
            counts_df = create_literal_df(
                self._spark, nonzero_counts, DATED_RESULT_SCHEMA
            )
            DatePartitionedTable(self._spark, self._folder / staging_dir).replace_all(
                counts_df
            )
        if empty_dates := [day for day, count in counts.items() if not count]:
            self._write(None, self._folder / f"{staging_dir}/empty")
            copy_empty = partial(self._folder.copy, f"{staging_dir}/empty")
            for_each_date(
                self._spark,
                lambda day: copy_empty(f"{staging_dir}/date={day}"),
                empty_dates,
            )

    def _install(
        self,
        staging_dir: str,
        counts: Mapping[date, int | None],
        replace: bool,
        day: date,
    ) -> bool:
        folder = self._folder
        source_dir = f"{staging_dir}/date={day}"
        target_dir = _result_name(day)
        if not folder.move_if_free(source_dir, target_dir):
            if not replace and folder.exists(_marker_path(day)):
                return False
            (staged_file,), existing_entries = folder.visible_entries(
                source_dir
            ), folder.visible_entries(target_dir)
            if (
                list(existing_entries.values()) == [True]
                and target_dir not in existing_entries
            ):
                folder.overwrite_file(
                    f"{source_dir}/{staged_file}",
                    f"{target_dir}/{min(existing_entries)}",
                )
            else:
                # Anything but a single-file folder comes from an interrupted or external writer.
                self._write(counts[day], self.path(day))
        folder.touch(_marker_path(day))
        return True

    def _write(self, count: int | None, path: str) -> None:
        write_table(
            create_literal_df(self._spark, [(count,)] if count else [], RESULT_SCHEMA),
            path,
        )


def _result_name(day: date) -> str:
    return f"{day}{ROW_COUNT_SUFFIX}"


def _marker_path(day: date) -> str:
    return f"{_result_name(day)}/{SUCCESS_MARKER}"


def _collect_counts_by_date(counts: DataFrame) -> dict[date, int | None]:
    return dict(counts.select("date", "result").collect())
