"""Test SimHash fingerprints, edges and groups against a brute-force all-pairs comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import pytest
import xxhash

from daytally.frames import create_literal_df
from daytally.llm import byte_index
from daytally.llm.components import connected_components
from daytally.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
    split_words,
)
from tests.support import to_multiset, setting


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))
    )


def groups_of(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return set(map(frozenset, components.values()))


def close_groups(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = (
        pair
        for pair in pairs
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    )
    return groups_of(fingerprints, edges)


def corpus():
    near_duplicates = [prose("shared", 400) + f" tail {n}" * (n % 5) for n in range(60)]
    texts = [*near_duplicates, *[prose("copied")] * 50, *map(prose, range(40))]
    return [
        *enumerate(random.Random(1).sample(texts, len(texts))),
        *make_edge_case_rows(70_000),
    ]


@pytest.fixture(scope="module")
def expected():
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in corpus()]
    groups = []
    for group in close_groups([fingerprint for _, fingerprint in doc_fingerprints], 4):
        members = [member for member in doc_fingerprints if member[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        groups.append([(*member, min_doc_id) for member in members])
    return groups


def test_groups_match_all_pairs_comparison(spark, expected):
    assert any(
        len({fingerprint for _, fingerprint, _ in group}) > 5 for group in expected
    )
    groups = near_duplicate_groups(
        with_colliding_columns(make_documents(spark, corpus()), "component_id")
    )
    assert to_multiset(groups) == to_multiset(
        row for group in expected for row in group
    )


def test_deduplication_keeps_one_row_per_group(spark, expected):
    docs = with_colliding_columns(make_documents(spark, corpus()))
    deduplicated = drop_near_duplicates(docs).collect()
    assert list(deduplicated[0].__fields__) == docs.columns
    assert_colliding_columns_preserved(deduplicated)
    assert to_multiset((row.doc_id,) for row in deduplicated) == to_multiset(
        (group[0][2],) for group in expected
    )


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "distance, key_bytes, block", [(4, 3, 1024), (4, 1, 8), (7, 3, 30)]
)
def test_index_finds_all_components_across_key_and_block_sizes(
    spark, distance, key_bytes, block
):
    rng, values = random.Random(distance), {0}

    def flip_bits(bits, count):
        positions = rng.sample(range(8), count)
        return bits ^ sum(
            1 << 8 * position + rng.randrange(8) for position in positions
        )

    for _ in range(150):
        base = rng.getrandbits(64)
        values |= {base, flip_bits(base, distance), flip_bits(base, distance + 1)}
    values |= {flip_bits(base, rng.randint(2, 4)) for _ in range(250)}
    df = create_literal_df(spark, zip(map(signed, values)), "fingerprint BIGINT")
    fingerprints = dict(
        df.select(byte_index.node_id("fingerprint"), "fingerprint").collect()
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        edges = byte_index.link_fingerprints(df, distance, key_bytes, block).collect()
    actual = groups_of(
        fingerprints.values(), ((fingerprints[a], fingerprints[b]) for a, b in edges)
    )
    assert actual == close_groups(fingerprints.values(), distance)


def test_tile_size_is_bounded_for_skewed_posting_lists(spark):
    postings = byte_index._build_postings(spark.range(3000).toDF("fingerprint"), 4, 3)
    tile_sizes = (
        byte_index._build_tiles(postings, 100)
        .groupBy("positions", "bytes", "tile")
        .count()
    )
    assert tile_sizes.agg({"count": "max"}).first()[0] < 300


def test_path_and_star_graphs_each_form_one_component(spark):
    rng = random.Random(3)
    nodes = [rng.getrandbits(63) for _ in range(400)]
    edges = [*pairwise(nodes[:80]), *((nodes[80], leaf) for leaf in nodes[80:] * 2)]
    components = defaultdict(set)
    edges_df = create_literal_df(spark, edges, "a LONG, b LONG")
    for node, label in connected_components(edges_df).collect():
        components[label].add(node)
    assert set(map(frozenset, components.values())) == groups_of(nodes, edges)
