"""Helpers for quoting column names and formatting values for previews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    replace,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

_ELLIPSIS = "..."
_ESCAPES = {"\t": "\\t", "\n": "\\n"}


def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def format_preview_cell(field: StructField, width: int | None = None) -> Column:
    """Format a value as a non-null, single-line string, truncated to `width` code points if set.

    Fractional seconds are dropped from timestamps only when `width` is set.
    """
    if width is not None and width <= len(_ELLIPSIS):
        raise ValueError(
            f"A cell must be wider than {len(_ELLIPSIS)} characters, not {width}"
        )
    text = named(field.name).cast("string")
    if width is not None and isinstance(
        field.dataType, (TimestampType, TimestampNTZType)
    ):
        text = substring_index(text, ".", 1)
    for character, escape in _ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    text = coalesce(text, lit("NULL"))
    if width is None:
        return text
    truncated = concat(substring(text, 1, width - len(_ELLIPSIS)), lit(_ELLIPSIS))
    return when(length(text) > width, truncated).otherwise(text)
