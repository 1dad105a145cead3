"""Approximate aggregations with known error bounds and small shuffles at any cardinality."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

from daytally.functions.cells import named

DISTINCT_IDS = {
    "transaction_id": "transaction_ids",
    "customer_id": "customers",
    "terminal_id": "terminals",
}

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_HLL_BITS = 14
_MERGE_GROUPS = 256


def frequent_values(
    rows: DataFrame,
    name: str = "terminal_id",
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Return non-null values found in at least `min_share` of rows, with an estimated `count`.

    There are no false negatives, no value below `min_share - error` is reported, and each count is
    off by less than `error` times the row count. Uses fixed-size Misra-Gries sketches in one pass.
    """
    if not 0 < error < min_share <= 1:
        raise ValueError(
            f"Need 0 < error < min_share <= 1, not {error} and {min_share}"
        )
    # The sketch error is below 3 / max_items_tracked of the rows, i.e. half the allowed error.
    max_items_tracked = lit(math.ceil(6 / error))
    threshold = min_share - error / 2
    max_results = lit(math.ceil(1 / (min_share - error)) + 1)

    partial_sketches = rows.groupBy(_merge_group()).agg(
        call_function("approx_top_k_accumulate", named(name), max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # Group by a constant so that empty input yields no group. Spark cannot merge zero sketches.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("rows"),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), max_results)
    return (
        merged_sketch.select("rows", inline(top_items))
        .filter(col("item").isNotNull() & (col("count") >= threshold * col("rows")))
        .select(col("item").alias(name), "count")
    )


def distinct_per_date(
    rows: DataFrame, names: Mapping[str, str] = DISTINCT_IDS
) -> DataFrame:
    """Return the exact `row_count` and HyperLogLog distinct counts (excluding nulls) per date.

    `names` maps each integer or string input column to its output column name.
    """
    partial_sketches = rows.groupBy("date", _merge_group()).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(named(name), _HLL_BITS).alias(alias)
            for name, alias in names.items()
        ),
    )
    return partial_sketches.groupBy("date").agg(
        F.sum("row_count").alias("row_count"),
        *(
            hll_sketch_estimate(hll_union_agg(alias)).alias(alias)
            for alias in names.values()
        ),
    )


def _merge_group() -> Column:
    """Return the grouping key for a two-stage merge, so no single task receives every sketch."""
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group")
