"""Strict `YYYY-MM-DD` parsing, and timestamp arithmetic independent of the session time zone."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import hour, make_dt_interval, when

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def as_date(text: str) -> date | None:
    """Parse `text` as `YYYY-MM-DD` without trimming or padding. Return None if invalid."""
    try:
        return date.fromisoformat(text) if re.fullmatch(_DATE_PATTERN, text) else None
    except ValueError:
        return None


def require_date(value: str | date) -> date:
    """Validate a date argument."""
    day = as_date(str(value))
    if day is None:
        raise ValueError(f"{value!r} is not a real date in the form YYYY-MM-DD")
    return day


def parse_date_strict(text: Column) -> Column:
    """Column equivalent of `as_date`. A plain cast would also accept `2020-1-7` and `2020-03`."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` column to the hour.

    `date_trunc` would convert via the session time zone and shift times in a daylight saving gap.
    """
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
