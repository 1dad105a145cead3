"""Job input and output paths within a bucket."""

from __future__ import annotations

from dataclasses import dataclass

# Upstream producers and downstream consumers depend on this bucket layout.
SCHEME = "s3a://"
CSV_FOLDER = "input_data"
DATE_FOLDERS_PREFIX = "data/input"
OUTPUT_FOLDER = "output_data"
CSV_TOTAL_NAME = "sum_data.parquet"
ROW_COUNT_SUFFIX = "_row_count.parquet"
SAMPLE_NAME = "sample_data.parquet"


@dataclass(frozen=True)
class Bucket:
    """A bucket identified by name (accessed via S3A) or by any path or URI.

    `dates_prefix` is the prefix within the bucket that contains the `YYYY-MM-DD` folders.
    """

    location: str
    dates_prefix: str = DATE_FOLDERS_PREFIX

    def __post_init__(self) -> None:
        if not self.location:
            raise ValueError("A bucket is required and must not be empty")

    @property
    def root(self) -> str:
        return (
            self.location.rstrip("/")
            if "/" in self.location
            else SCHEME + self.location
        )

    @property
    def csv_folder(self) -> str:
        return f"{self.root}/{CSV_FOLDER}"

    @property
    def date_folders(self) -> str:
        return f"{self.root}/{self.dates_prefix.strip('/')}"

    @property
    def output_folder(self) -> str:
        return f"{self.root}/{OUTPUT_FOLDER}"

    @property
    def csv_total(self) -> str:
        return self.output(CSV_TOTAL_NAME)

    def output(self, name: str) -> str:
        """Return the path of a named result in the output folder."""
        return f"{self.output_folder}/{name}"
