"""Cluster and deduplicate near-duplicate documents using SimHash fingerprints.

Fingerprints are deduplicated before comparison, so a set of exact duplicates costs no more than one
document. Groups are connected components: A and C are in the same group if both are close to B.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, md5, row_number, unhex

from daytally.frames import materialize_to_storage
from daytally.functions.cells import named
from daytally.llm.batches import map_texts
from daytally.llm.byte_index import link_fingerprints, node_id
from daytally.llm.columns import make_struct, text_or_empty, unique_column_name
from daytally.llm.components import connected_components
from daytally.llm.shingles import require_shingle_length, shingle_hashes
from daytally.operators.lookup import hot_key_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_BATCH_SIZE = (1 << 16) - 1


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the signed 64-bit SimHash. A bit is set if over half of the shingle hashes set it."""
    require_shingle_length(shingle_words)

    def compute_fingerprints(texts: list[str]) -> list[int]:
        return [_majority_bits(shingle_hashes(text, shingle_words)) for text in texts]

    return map_texts(compute_fingerprints, text, pa.int64())


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the lowest id in its group).

    Null and empty texts get fingerprint 0 and are clustered normally; long texts are not truncated.
    Duplicate rows are preserved. `component_id` is null only if all ids in the group are null. Empty
    input produces empty output, and only the id and text columns are read.
    """
    fingerprint = simhash(text_or_empty(text_col), shingle_words).alias("fingerprint")
    members = materialize_to_storage(
        docs.select(named(id_col).alias("member"), fingerprint), "simhashes"
    )
    groups = materialize_to_storage(
        _cluster_fingerprints(members, max_distance), "groups"
    )
    min_ids = materialize_to_storage(
        groups.groupBy("label").agg(F.min("member").alias("component_id")), "names"
    )
    components = hot_key_join(groups, min_ids, "label").select(
        "fingerprint", "component_id"
    )
    assignments = hot_key_join(
        members, materialize_to_storage(components, "components"), "fingerprint"
    )
    return assignments.select(
        col("member").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the lowest id in each group (see `near_duplicate_groups`).

    Null ids sort last, and a text digest breaks ties. Among rows with the same id and text, an
    arbitrary one is kept. The texts are shuffled once, keyed by a digest of the id and text.
    """
    doc_id = named(id_col)
    text = text_or_empty(text_col)
    digest = unhex(md5(concat_ws(":", md5(text), doc_id.cast("string"))))
    sort_key = make_struct(unnamed=doc_id.isNull(), id=doc_id, digest=digest)
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    members = materialize_to_storage(
        docs.select(sort_key.alias("member"), fingerprint), "simhashes"
    )
    join_key = unique_column_name(docs, "member")
    row_num_col = unique_column_name(docs, "copy")
    groups = _cluster_fingerprints(members, max_distance).groupBy("label")
    canonical_keys = groups.agg(F.min("member").digest.alias(join_key)).select(join_key)

    # Spark also applies this limit before the shuffle, so heavily duplicated rows do not cause skew.
    row_num = row_number().over(Window.partitionBy(join_key).orderBy(join_key))
    deduped = (
        docs.withColumn(join_key, digest)
        .withColumn(row_num_col, row_num)
        .filter(col(row_num_col) == 1)
    )
    return deduped.join(canonical_keys, join_key, "left_semi").drop(
        join_key, row_num_col
    )


def _cluster_fingerprints(members: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its lowest `member` and its component `label`."""
    min_members = members.groupBy("fingerprint").agg(F.min("member").alias("member"))
    fingerprints = materialize_to_storage(min_members, "fingerprints")
    labels = connected_components(link_fingerprints(fingerprints, max_distance))
    labelled = fingerprints.withColumn("node", node_id("fingerprint")).join(
        labels, "node", "left"
    )
    return labelled.select(
        "fingerprint", "member", coalesce("label", "node").alias("label")
    )


def _majority_bits(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
