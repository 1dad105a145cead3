"""Document fingerprints as threshold-scaled sketches (FracMinHash).

A sketch contains every shingle hash in the lowest `fraction` of the hash range. Sketches therefore
grow with the text and merge exactly. Unlike fixed-size sketches, they support containment queries
between texts of very different lengths, such as a paragraph and a book.

Short texts may have no hash below the threshold, which would make them all look identical. A sketch
therefore also keeps the `min_hashes` lowest hashes; 0 disables this. Two sketches are compared only
up to the smaller of their maximum hashes, since both are complete within that range.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    lpad,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    try_element_at,
)

from daytally.functions.cells import named
from daytally.llm.batches import map_texts
from daytally.llm.columns import make_struct, text_or_empty, with_struct_fields
from daytally.llm.shingles import require_shingle_length, shingle_hashes

SHINGLE_WORDS = 5
FRACTION = 1 / 8
MIN_HASHES = 16

# Hashes are truncated to 63 bits to preserve their order as Spark's signed integers.
_HASH_RANGE = 1 << 63


def sketch_documents(
    docs: DataFrame,
    *,
    fraction: float = FRACTION,
    shingle_words: int = SHINGLE_WORDS,
    min_hashes: int = MIN_HASHES,
    text_col: str = "text",
) -> DataFrame:
    """Add a `sketch` column without a shuffle.

    Null texts and texts with no words get an empty sketch. Long texts are not truncated,
    duplicate rows get identical sketches, and empty input produces empty output.
    """
    hashes = sketch(text_or_empty(text_col), fraction, shingle_words, min_hashes)
    return with_struct_fields(docs, make_struct(sketch=hashes))


def sketch(
    text: Column,
    fraction: float = FRACTION,
    shingle_words: int = SHINGLE_WORDS,
    min_hashes: int = MIN_HASHES,
) -> Column:
    """Return sorted, distinct shingle hashes within the threshold or among the lowest `min_hashes`."""
    require_shingle_length(shingle_words)
    threshold = _hash_threshold(fraction, min_hashes)

    def compute_sketch(text: str) -> np.ndarray:
        hashes = np.sort(shingle_hashes(text, shingle_words) >> np.uint64(1)).view(
            np.int64
        )
        distinct = np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        return distinct[: max(distinct.searchsorted(threshold, "right"), min_hashes)]

    return map_texts(
        lambda texts: list(map(compute_sketch, texts)), text, pa.list_(pa.int64())
    )


def merge(
    *sketches: Column, fraction: float = FRACTION, min_hashes: int = MIN_HASHES
) -> Column:
    """Merge sketches into the sketch of their union. Pass the parameters they were built with."""
    threshold = _hash_threshold(fraction, min_hashes)
    hashes = sort_array(array_distinct(concat(*sketches)))
    return F.filter(
        hashes, lambda value, index: (value <= threshold) | (index < min_hashes)
    )


def merge_sketches_by_group(
    sketches: DataFrame,
    group_col: str,
    *,
    fraction: float = FRACTION,
    min_hashes: int = MIN_HASHES,
) -> DataFrame:
    """Merge the sketches of each `group`. Returns one row per `hash`, as group size is unbounded."""
    within_threshold = col("hash") <= _hash_threshold(fraction, min_hashes)
    exploded = sketches.select(
        named(group_col).alias("group"), explode("sketch").alias("hash")
    )
    hashes = exploded.distinct()
    # Spark also applies this limit before the shuffle, so large groups do not cause skew.
    rank = row_number().over(Window.partitionBy("group").orderBy("hash"))
    bottom_k = (
        hashes.withColumn("rank", rank).filter(col("rank") <= min_hashes).drop("rank")
    )
    return hashes.filter(within_threshold).unionByName(
        bottom_k.filter(~within_threshold)
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query text's shingles that occur in the reference text.

    Returns null if `query` has no hash within the range covered by `reference`.
    """
    return try_divide(
        size(array_intersect(query, reference)),
        _count_comparable_hashes(query, reference),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts. Identical sketches score 1, even if empty."""
    intersection_size = size(array_intersect(left, right))
    union_size = (
        _count_comparable_hashes(left, right)
        + _count_comparable_hashes(right, left)
        - intersection_size
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def as_hex(hashes: Column) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    return lower(array_join(transform(hashes, lambda h: lpad(F.hex(h), 16, "0")), ""))


def _count_comparable_hashes(hashes: Column, other: Column) -> Column:
    """Count the hashes in the range where the `other` sketch is known to be complete."""
    upper_bound = coalesce(try_element_at(other, lit(-1)), lit(_HASH_RANGE - 1))
    descending = sort_array(array_append(hashes, upper_bound), asc=False)
    return size(hashes) + 1 - array_position(descending, upper_bound)


def _hash_threshold(fraction: float, min_hashes: int) -> int:
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}")
    if min_hashes < 0:
        raise ValueError(
            f"The least number of hashes must not be negative, as is {min_hashes}"
        )
    return math.ceil(fraction * _HASH_RANGE) - 1
