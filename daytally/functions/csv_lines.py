"""Column expressions for parsing lines of integer CSV files."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_extract,
    substring_index,
    translate,
    when,
)

COMMENT = "#"

_INTEGER = "[+-]?[0-9]+"
# Fast path: nearly all lines match this pattern and need no splitting or range check.
_SIMPLE_INTEGER_LINE = r"\A-?[0-9]{1,9}\z"

# An optionally quoted integer in the first field. The closing quote may be missing at end of line.
_LENIENT_LINE = rf'\A(?:{_INTEGER}(?:,|\z)|"{_INTEGER}(?:"[ \t]*(?:,|\z)|\\?\z))'
_UNICODE_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x10000))))
_ASCII_DIGITS = "".join(str(unicodedata.decimal(digit)) for digit in _UNICODE_DIGITS)


def is_skipped(line: Column) -> Column:
    """Check whether a line is blank or starts with the comment character, and so yields no row."""
    # Avoid unnecessary trimming: a blank line must sort before "!", the first visible character.
    is_blank = (line < "!") & (btrim(line, lit(" \t")) == "")
    return line.startswith(COMMENT) | is_blank


def line_value(line: Column) -> Column:
    """Parse the first field, optionally quoted, as a 32-bit integer. Return null if invalid."""
    field = substring_index(line, ",", 1)
    # The cast alone would also accept numbers padded with whitespace.
    is_integer = field.rlike(rf'\A(?:{_INTEGER}|"{_INTEGER}")\z')
    return when(line.rlike(_SIMPLE_INTEGER_LINE), line.cast("int")).when(
        is_integer, btrim(field, lit('"')).try_cast("int")
    )


def lenient_line_value(line: Column) -> Column:
    """Like `line_value`, but as lenient as Spark's CSV reader.

    Also accepts non-ASCII digits, spaces or tabs after a closing quote, and unclosed quotes (`"12`).
    """
    normalized = translate(line, _UNICODE_DIGITS, _ASCII_DIGITS)
    return when(line.rlike(_SIMPLE_INTEGER_LINE), line.cast("int")).when(
        normalized.rlike(_LENIENT_LINE),
        regexp_extract(normalized, _INTEGER, 0).try_cast("int"),
    )
