"""Encode texts as byte-level BPE token ids, and decode ids back to bytes.

Each partition uses its own in-process DuckDB instance, so no shuffle is needed. Only the vocabulary
is broadcast, and its size does not depend on the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import size

from daytally.functions.cells import named
from daytally.llm.batches import (
    map_partition,
    broadcast_model,
    slice_by_size,
    text_chunks,
)
from daytally.llm.bpe_queries import PartitionCodec, VocabularyTables
from daytally.llm.bpe_vocabulary import Vocabulary
from daytally.llm.columns import text_or_empty, with_struct_fields

_TOKEN_IDS = pa.field("token_ids", pa.list_(pa.int32()))
_DECODED = pa.field("decoded", pa.binary())
_TOKEN_BATCH_SIZE = 1 << 18

_CodecOperation = Callable[
    [PartitionCodec, Iterable[pa.Array]], Iterator[list[pa.Array]]
]


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    round_trip: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add `token_ids` and `n_tokens`, plus the `decoded` bytes if `round_trip` is True.

    Each split pattern match is encoded independently, without special tokens. Ties are broken by
    merging the leftmost pair first. Null and empty texts have no tokens; long texts and words are
    never truncated. Duplicate rows get identical ids, and empty input produces empty output.
    """

    def encode(
        codec: PartitionCodec, batches: Iterable[pa.Array]
    ) -> Iterator[list[pa.Array]]:
        for ids in map(codec.encode, text_chunks(batches)):
            yield [ids, codec.decode(ids)] if round_trip else [ids]

    fields = [_TOKEN_IDS, _DECODED] if round_trip else [_TOKEN_IDS]
    encoded_df = _apply_codec(
        docs_df, vocabulary, encode, text_or_empty(text_col).cast("binary"), fields
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


def decode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column. Partial sequences may not be valid UTF-8.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """

    def decode(
        codec: PartitionCodec, batches: Iterable[pa.Array]
    ) -> Iterator[list[pa.Array]]:
        for batch in batches:
            for ids in slice_by_size(
                batch, pc.list_value_length(batch), _TOKEN_BATCH_SIZE
            ):
                yield [codec.decode(ids)]

    return _apply_codec(
        docs_df, vocabulary, decode, named(ids_col).try_cast("array<int>"), [_DECODED]
    )


def _apply_codec(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    operation: _CodecOperation,
    input_col: Column,
    fields: list[pa.Field],
) -> DataFrame:
    broadcast_tables = broadcast_model(
        docs_df.sparkSession, VocabularyTables(vocabulary)
    )

    def process_partition(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        with closing(PartitionCodec(broadcast_tables.value)) as codec:
            for columns in operation(codec, batches):
                yield pa.StructArray.from_arrays(columns, fields=fields)

    return with_struct_fields(
        docs_df, map_partition(process_partition, input_col, pa.struct(fields))
    )
