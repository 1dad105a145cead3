"""Test that source mixing meets its targets and matches a sort and prefix sum reference."""

import random
from collections import Counter, defaultdict

import pytest

from daytally.frames import create_literal_df
from daytally.llm.mixing import MixConfig, _size_and_sampling_key, mix_sources, resample
from daytally.llm.prefix_sums import with_prefix_sum
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
    split_words,
)
from tests.support import to_multiset, setting

MIX = MixConfig(weights=(1, 2, 3))
DISABLE_COALESCING = ("spark.sql.adaptive.coalescePartitions.enabled", False)


def corpus():
    sources = (
        ["big"] * 200 + ["Zed"] * 40 + ["é"] * 2 + ["🛒"] * 30 + ["～"] * 9 + [""] * 20
    )
    rows = [(n, prose(n, 5 + n % 60), "en", source) for n, source in enumerate(sources)]
    return [*rows, (900, "", "en", "no words"), *make_edge_case_rows(3000)]


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_mix_matches_full_epochs_plus_prefix_sum_sampling(spark):
    docs = with_colliding_columns(make_documents(spark, corpus()), "size", "TAKEN")
    with setting(spark, *DISABLE_COALESCING):
        rows = (
            mix_sources(docs, MIX)
            .withColumn("drawn", _size_and_sampling_key(MIX)["key"])
            .collect()
        )
    assert len(rows) == len(corpus())
    assert_colliding_columns_preserved(rows)
    sizes, rows_by_key = Counter(), defaultdict(list)
    for row in rows:
        assert row.size == len(split_words(row.text))
        sizes[row.source] += row.size
        rows_by_key[row.drawn, str(row.source)].append(row)
    targets = reference_targets(sizes)
    prefix_sums = Counter()
    assert targets["é"] == 3 * sizes["é"]
    for _, group in sorted(rows_by_key.items()):
        source = group[0].source
        size = sum(row.size for row in group)
        epochs, remainder = divmod(targets[source], sizes[source] or 1)
        copies = epochs + (prefix_sums[source] + size / 2 < remainder) if size else 0
        prefix_sums[source] += size
        for row in group:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert (row.copies, row.taken) == (copies, copies * row.size)

    mixed_df = resample(docs.repartition(3), MIX)
    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df.select("doc_id", "text", "size")) == to_multiset(
        (row.doc_id, row.text, "mine") for row in rows for _ in range(row.copies)
    )


def test_sampling_respects_configured_weights_size_and_quality(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "if(id < 10000, 'web', if(id < 11000, NULL, 'left out')) AS source",
        "if(id = 0, NULL, 10) AS tokens",
        "CASE id WHEN 1 THEN NULL WHEN 3 THEN double('NaN') ELSE 1 + id % 2 * 3 END AS quality",
    )
    config = MixConfig(
        {"web": 1, None: 2}, budget_share=0.15, size_col="tokens", quality_col="quality"
    )
    mixed_df = mix_sources(docs, config)
    tokens_by_source = dict(mixed_df.groupBy("source").sum("taken").collect())
    assert tokens_by_source == {"web": 6000, None: 12_000, "left out": 0}
    by_quality = dict(
        mixed_df.filter("source = 'web'").groupBy("quality").sum("copies").collect()
    )
    assert by_quality[4] / by_quality[1] == pytest.approx(4, rel=0.25)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents(spark, []), MIX).collect() == []


@pytest.mark.parametrize("weights", [(), (0,), {"a": -1}, (1, float("nan"))])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights must"):
        MixConfig(weights)


def test_prefix_sums_carry_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaab"), rng.randrange(90), rng.randrange(9)) for _ in range(500)
    ]
    df = create_literal_df(spark, rows, "name STRING, rank INT, n INT")
    with setting(spark, *DISABLE_COALESCING):
        actual = to_multiset(with_prefix_sum(df, ["name"], "rank", "n"))
    assert actual == to_multiset(
        (*row, sum(n for name, rank, n in rows if name == row[0] and rank < row[1]))
        for row in rows
    )
