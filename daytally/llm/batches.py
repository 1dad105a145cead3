"""Apply Python functions to a text column in chunks of about 1 MB.

Spark's Arrow batches are sized by row count and can be large. Splitting them by byte size keeps a
task's working memory proportional to the chunk size or the longest text, whichever is larger.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 1 << 20
# Spark sends batches of up to 64 MB to Python and keeps several copies of each off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

_SQL_TYPES = {
    pa.binary(): "BINARY",
    pa.bool_(): "BOOLEAN",
    pa.float64(): "DOUBLE",
    pa.int32(): "INT",
    pa.int64(): "BIGINT",
    pa.string(): "STRING",
}


def use_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size if none is set. It is not restored, as queries run lazily."""
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, BATCH_BYTES))


def map_texts(
    func: Callable[[list[str]], Sequence], text_col: Column, result_type: pa.DataType
) -> Column:
    """Apply `func` to chunks of a text column as an Arrow UDF. It must return one value per text.

    These UDFs share a Python worker within a projection, while each `map_partition` uses its own.
    """

    @arrow_udf(_to_sql_type(result_type))
    def process_batch(batch: pa.Array) -> pa.Array:
        results = [pa.array(func(texts), result_type) for texts in text_chunks([batch])]
        return pa.chunked_array(results, result_type).combine_chunks()

    return process_batch(text_col.cast("binary"))


def map_partition(
    func: Callable[[Iterable[pa.Array]], Iterable[pa.Array]],
    input_col: Column,
    result_type: pa.DataType,
) -> Column:
    """Apply `func` to each partition's batch iterator. It must produce one value per input row."""

    @arrow_udf(_to_sql_type(result_type))
    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)

    return process_partition(input_col)


def text_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[str]]:
    """Yield lists of whole texts totaling about `chunk_bytes` bytes each.

    Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    for batch in batches:
        for chunk in slice_by_size(batch, pc.binary_length(batch), chunk_bytes):
            yield [(text or b"").decode(errors="replace") for text in chunk.to_pylist()]


def slice_by_size(
    values: pa.Array, sizes: pa.Array, target_size: int
) -> Iterator[pa.Array]:
    """Split `values` into consecutive slices whose sizes sum to about `target_size` each."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (values[start:stop] for start, stop in pairwise([*starts, len(values)]))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Serialize, compress and broadcast a model with its code. The model's size must be bounded."""
    compressed = zlib.compress(cloudpickle.dumps(model), level=1)
    return spark.sparkContext.broadcast(
        _CallOnUnpickle(pickle.loads, _CallOnUnpickle(zlib.decompress, compressed))
    )


class _CallOnUnpickle:
    """A wrapper that unpickles to the result of `func(arg)`."""

    def __init__(self, func: Callable, arg: object) -> None:
        self._call = func, (arg,)

    def __reduce__(self) -> tuple:
        return self._call


def _to_sql_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"ARRAY<{_to_sql_type(arrow_type.value_type)}>"
    if pa.types.is_struct(arrow_type):
        fields = ", ".join(
            f"`{field.name}`: {_to_sql_type(field.type)}" for field in arrow_type
        )
        return f"STRUCT<{fields}>"
    return _SQL_TYPES[arrow_type]
