"""Lookup joins on a heavily skewed join key, such as the terminal ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from daytally.frames import materialize_to_storage

MAX_BROADCAST_ROWS = 1_000_000
HOT_KEYS = 10_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    max_hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Left join `rows` with a materialized `lookup` table that has one narrow row per key.

    Lookups of up to `max_broadcast_rows` rows are broadcast. Larger ones use `hot_key_join`.
    """
    if lookup.count() <= max_broadcast_rows:
        return rows.join(broadcast(lookup), key, "left")
    return hot_key_join(rows, lookup, key, max_hot_keys)


def hot_key_join(
    rows: DataFrame, lookup: DataFrame, key: str, max_hot_keys: int = HOT_KEYS
) -> DataFrame:
    """Left join `rows` with `lookup`, using a broadcast for hot keys and a shuffle for the rest.

    A key is hot if it occurs in more than 1 / `max_hot_keys` of the rows, so there are fewer than
    `max_hot_keys` of them. Both sides are scanned more than once.
    """
    hot_counts = (
        rows.groupBy(key).count().filter(col("count") > rows.count() // max_hot_keys)
    )
    hot_keys = broadcast(
        materialize_to_storage(
            hot_counts.select(col(key).alias("_hot_key")), "hot-keys"
        )
    )
    is_hot = col(key).eqNullSafe(col("_hot_key"))
    hot_lookup = broadcast(lookup.join(hot_keys, is_hot, "semi"))
    hot_rows = rows.join(hot_keys, is_hot, "semi").join(hot_lookup, key, "left")
    other_rows = rows.join(hot_keys, is_hot, "anti").join(lookup, key, "left")
    return hot_rows.unionByName(other_rows)
