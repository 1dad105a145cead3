"""Helpers for reading text columns and adding result columns to DataFrames of any schema."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit

from daytally.functions.cells import named


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing null with an empty string."""
    return coalesce(named(name).cast("string"), lit(""))


def make_struct(**fields: Column | str) -> Column:
    """Build a struct column with one field per keyword argument."""
    columns = (
        col(value) if isinstance(value, str) else value for value in fields.values()
    )
    return F.struct(*(column.alias(name) for name, column in zip(fields, columns)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is evaluated once per row: Catalyst inlines projections into the filters and
    expressions that use them, but never inlines a generator.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(named(name) for name in df.columns if name.lower() not in field_names), fields
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )
