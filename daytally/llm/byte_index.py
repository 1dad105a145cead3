"""Find near-duplicate 64-bit fingerprints using an inverted index of positional bytes.

Two fingerprints within Hamming distance d have matching bytes in at least 8 - d positions.
Candidate pairs from each posting list are filtered on this minimum number of matching bytes,
then verified by computing their exact Hamming distance.

A single (position, byte) posting list holds 1/256 of all fingerprints, too many to compare, so the
index uses composite keys of `key_bytes` bytes. This causes no false negatives: a pair's first
`key_bytes` matching positions are among the first d + `key_bytes`, and every such combination
is indexed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from daytally.frames import materialize_to_storage
from daytally.llm.columns import make_struct
from daytally.llm.components import union_components

# With three-byte keys and ten billion fingerprints, posting lists average 600 entries.
KEY_BYTES = 3
BLOCK_SIZE = 1024

_FINGERPRINT_BYTES = 8
_POSTING_KEY_COLS = ["positions", "bytes"]
_TILE_KEY_COLS = [*_POSTING_KEY_COLS, "tile"]


def node_id(fingerprint: Column | str) -> Column:
    """Return a fingerprint's graph node id. XXH64 is collision-free for eight-byte inputs."""
    return xxhash64(fingerprint)


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    key_bytes: int = KEY_BYTES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) connecting the nodes of distinct fingerprints within `max_distance`.

    Each task returns a spanning forest of the near-duplicate pairs it finds, not the pairs.
    `key_bytes` and `block_size` control how work is distributed and do not affect connectivity.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"The distance must be from 0 to {_FINGERPRINT_BYTES - 1} bits, not {max_distance}"
        )
    if min(key_bytes, block_size) < 1:
        raise ValueError(
            "A key needs at least one byte and a block at least one fingerprint"
        )
    postings_df = _build_postings(
        fingerprints_df, max_distance, min(key_bytes, _FINGERPRINT_BYTES - max_distance)
    )
    tiles_df = (
        _build_tiles(postings_df, block_size)
        .repartition(*_TILE_KEY_COLS)
        .sortWithinPartitions(*_TILE_KEY_COLS)
    )

    def build_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(batch, max_distance)
            for batch in _rebatch_by_tile(batches)
        )

    nodes_df = tiles_df.withColumn("node", node_id("fingerprint"))
    return nodes_df.mapInArrow(build_forests, "a BIGINT, b BIGINT")


def _build_postings(
    fingerprints_df: DataFrame, max_distance: int, key_bytes: int
) -> DataFrame:
    """Explode each fingerprint into its index keys: a `positions` bitmask and the masked `bytes`."""

    def build_key(positions: tuple[int, ...]) -> Column:
        mask = bytes(
            0xFF if position in positions else 0
            for position in range(_FINGERPRINT_BYTES)
        )
        return make_struct(
            positions=lit(sum(1 << position for position in positions)),
            bytes=col("fingerprint").bitwiseAND(
                int.from_bytes(mask, "little", signed=True)
            ),
        )

    keys = map(build_key, combinations(range(max_distance + key_bytes), key_bytes))
    return fingerprints_df.select("fingerprint", inline(array(*keys)))


def _build_tiles(postings_df: DataFrame, block_size: int) -> DataFrame:
    """Split long posting lists into blocks, with one tile per block pair. Short lists get one tile."""
    block_counts_df = postings_df.groupBy(*_POSTING_KEY_COLS).agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    skewed_keys_df = materialize_to_storage(
        block_counts_df.filter("blocks > 2"), "long-lists"
    )
    num_blocks = col("blocks")
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    other_block_ids = array_remove(sequence(lit(0), num_blocks - 1), block_id)
    tile_ids = transform(
        other_block_ids,
        lambda other: least(block_id, other) * num_blocks + greatest(block_id, other),
    )
    tile_id = explode(coalesce(tile_ids, array(lit(0)))).alias("tile")
    return postings_df.join(skewed_keys_df, _POSTING_KEY_COLS, "left").select(
        *_POSTING_KEY_COLS, tile_id, "fingerprint"
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no tile spans a batch boundary."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tile_ids = _tile_ids(batch)
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start:
            yield batch[:last_tile_start]
        pending = [batch[last_tile_start:]]
    yield from pending


def _tile_ids(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[name].to_numpy() for name in _TILE_KEY_COLS])
    return np.append(0, np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0)))


def _build_spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Link each node in the batch to the smallest node id in its connected component."""
    nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in _find_close_pairs(batch, max_distance):
        roots = union_components(roots, node_indices[left], node_indices[right])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[roots[has_parent]], "b": nodes[has_parent]})


def _find_close_pairs(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs within `max_distance`, in order of increasing row offset."""
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    positions = batch["positions"].to_numpy()
    prefix_masks = (1 << np.frexp(positions)[1]) - 1
    tile_ids = np.append(_tile_ids(batch), -1)
    indices = np.arange(len(batch))
    for offset in count(1):
        indices = indices[tile_ids[indices] == tile_ids[indices + offset]]
        if not len(indices):
            return
        diff_bits = fingerprints[indices] ^ fingerprints[indices + offset]
        match_masks = np.packbits(diff_bits.view(np.uint8) == 0, bitorder="little")
        has_min_matches = (
            np.bitwise_count(match_masks) >= _FINGERPRINT_BYTES - max_distance
        )
        # Deduplicate across posting lists: keep a pair only under its first matching positions.
        is_candidate = has_min_matches & (
            match_masks & prefix_masks[indices] == positions[indices]
        )
        verified = indices[is_candidate][
            np.bitwise_count(diff_bits[is_candidate]) <= max_distance
        ]
        yield verified, verified + offset
