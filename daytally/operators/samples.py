"""Row sampling and preview formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from daytally.frames import materialize, materialize_if_small
from daytally.functions.cells import named, format_preview_cell
from daytally.functions.files import FILE_NAME, ROW_INDEX

SAMPLE_SIZE = 5

_MAX_BROADCAST_GROUPS = 100_000
_BUCKETS_PER_SAMPLE_ROW = 8


def take_rows(rows: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return the first `size` rows read, materialized so they are stable across actions."""
    # Unlike a limit inside a plan, `take` stops scanning files once it has enough rows.
    return materialize(
        rows.sparkSession.createDataFrame(
            rows.take(validate_sample_size(size)), rows.schema
        )
    )


def take_ordered_rows(
    rows: DataFrame, key: Sequence[str], size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first `size` rows in ascending order of `key`, nulls last.

    If the leading key column is an integer, a first pass scans only that column to find an upper
    bound for the sample. Predicate pushdown then skips the row groups above the bound.
    """
    validate_sample_size(size)
    if isinstance(rows.schema[key[0]].dataType, IntegralType):
        first_key = named(key[0])
        lowest = (
            rows.select(first_key)
            .filter(first_key.isNotNull())
            .orderBy(first_key)
            .take(size)
        )
        if len(lowest) == size:
            rows = rows.filter(first_key <= lowest[-1][0])
    return rows.orderBy(_ascending(key)).limit(size)


def first_rows_per_group(
    rows: DataFrame,
    group: str,
    key: Sequence[str],
    size: int = SAMPLE_SIZE,
    max_broadcast_groups: int = _MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Like `take_ordered_rows`, but per `group` and with a leading `position` column.

    Each task keeps only `size` rows per group before the shuffle, so skewed groups are not a
    problem, but Spark sorts all rows to do so. If there are few enough groups to broadcast an
    upper bound for each, rows above the bound are filtered out before that sort.
    """
    first_key = named(key[0])
    bounds = materialize_if_small(
        _compute_upper_bounds(rows, group, first_key, validate_sample_size(size)),
        max_broadcast_groups,
    )
    if bounds is not None:
        within_bound = bounds["_reach"].isNull() | (first_key <= bounds["_reach"])
        same_group = named(group).eqNullSafe(bounds["_group"])
        rows = rows.join(broadcast(bounds), same_group & within_bound, "semi")
    position = row_number().over(
        Window.partitionBy(named(group)).orderBy(_ascending(key))
    )
    return rows.select(position.alias("position"), "*").filter(col("position") <= size)


def sample_rows(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row with probability `fraction`. Requires Parquet input with a `date` column.

    Sampling hashes the row's position in its file. Unlike `DataFrame.sample`, this does not depend
    on cluster size, and unlike hashing the values, it samples duplicate rows independently.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    position_hash = xxhash64(lit(seed), "date", FILE_NAME, ROW_INDEX)
    return rows.filter(shiftrightunsigned(position_hash, 11) < int(fraction * 2**53))


def preview_cells(sample: DataFrame, width: int | None = None) -> DataFrame:
    """Format every column as a display string, truncated to `width` characters if given."""
    return sample.select(
        *(format_preview_cell(f, width).alias(f.name) for f in sample.schema.fields)
    )


def preview_text(sample: DataFrame, size: int, width: int | None = None) -> str:
    """Format up to `size` rows as an aligned table. Unlike `DataFrame.show`, it can be logged."""
    lines = [sample.columns, *preview_cells(sample, width).take(size)]
    widths = [max(map(len, cells)) for cells in zip(*lines)]
    return "\n".join(
        " | ".join(map(str.ljust, line, widths)).rstrip() for line in lines
    )


def validate_sample_size(size: int) -> int:
    """Validate a sample size."""
    if size < 1:
        raise ValueError(f"A sample must have at least one row, not {size}")
    return size


def _ascending(key: Sequence[str]) -> list[Column]:
    return [named(name).asc_nulls_last() for name in key]


def _compute_upper_bounds(
    rows: DataFrame, group: str, first_key: Column, size: int
) -> DataFrame:
    """Return an upper bound (`_reach`) covering at least `size` rows per `_group`, or null.

    Values are hashed into a few buckets. Each bucket's minimum comes from a different row, so the
    `size`-th smallest minimum is a valid bound and can be aggregated without sorting the rows.
    """
    bucket = pmod(F.hash(first_key), lit(size * _BUCKETS_PER_SAMPLE_ROW))
    minima = rows.groupBy(named(group).alias("_group"), bucket).agg(
        F.min(first_key).alias("low")
    )
    upper_bound = get(sort_array(collect_list("low")), size - 1)
    return minima.groupBy("_group").agg(upper_bound.alias("_reach"))
