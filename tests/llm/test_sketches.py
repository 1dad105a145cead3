"""Test sketch hash selection, exact merging, and containment in much larger documents."""

import pytest
from pyspark.sql.functions import col, collect_list, expr, flatten, lit

from daytally.frames import create_literal_df
from daytally.llm import sketches
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    with_colliding_columns,
)

ALL_HASHES_SQL = r"""
transform(array(regexp_extract_all(
    translate(nvl(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), r'\S+', 0
)), words -> sort_array(array_distinct(
    transform(
        filter(words, (word, at) -> at = 0 OR at + 5 <= size(words)),
        (word, at) -> shiftrightunsigned(xxhash64(array_join(slice(words, at + 1, 5), ' ')), 1)
    )
)))[0]
"""


def retained_hashes(hashes, min_hashes):
    return [
        h
        for rank, h in enumerate(sorted(set(hashes)))
        if h < 2**60 or rank < min_hashes
    ]


@pytest.mark.parametrize("min_hashes", [0, sketches.MIN_HASHES])
def test_sketch_retains_hashes_below_threshold_and_bottom_k(spark, min_hashes):
    docs = with_colliding_columns(
        make_documents(spark, make_edge_case_rows()), "Sketch"
    )
    sketched = sketches.sketch_documents(docs, min_hashes=min_hashes)
    rows = sketched.withColumn("hashes", expr(ALL_HASHES_SQL)).collect()
    assert len(rows) == len(
        make_edge_case_rows()
    ) and "Exchange" not in get_executed_plan(sketched)
    assert [row.sketch for row in rows] == [
        retained_hashes(row.hashes, min_hashes) for row in rows
    ]
    assert max(len(row.sketch) for row in rows) == pytest.approx(40_000 / 8, rel=0.1)
    assert_colliding_columns_preserved(rows)
    assert sketches.sketch_documents(make_documents(spark, [])).collect() == []


def test_containment_detects_overlap_with_much_larger_document(spark):
    shared = prose("inside", 1500)
    unique = prose("outside", 500)
    texts = [
        (f"{shared} {unique}", f"{prose(1, 40_000)} {shared} {prose(2, 40_000)}", None)
    ]
    small, large, empty = (sketches.sketch(col(name)) for name in "abc")
    result_df = create_literal_df(spark, texts, "a STRING, b STRING, c STRING").select(
        sketches.containment(small, large),
        sketches.jaccard_similarity(small, large),
        sketches.containment(small, sketches.merge(large, small)),
        sketches.containment(empty, large),
        sketches.jaccard_similarity(empty, empty),
    )
    estimates = pytest.approx(0.75, abs=0.07), pytest.approx(0.018, abs=0.005)
    assert result_df.first() == (*estimates, 1, None, 1)


def test_jaccard_similarity_distinguishes_short_texts(spark):
    rows = [(f"note {n}", f"note {n + 1}") for n in range(100)]
    left = sketches.sketch(col("a"))
    right = sketches.sketch(col("b"))
    result_df = create_literal_df(spark, rows, "a STRING, b STRING").select(
        sketches.jaccard_similarity(left, left),
        sketches.jaccard_similarity(left, right),
    )
    assert set(result_df.collect()) == {(1, 0)}


def test_multiple_sketch_columns_share_one_python_worker(spark):
    texts_df = create_literal_df(spark, [("one", "two")], "a STRING, b STRING")
    sketched = texts_df.select(sketches.sketch(texts_df.a), sketches.sketch(texts_df.b))
    assert get_executed_plan(sketched).count("ArrowEvalPython [") == 1


def test_containment_of_short_passage_ignores_hashes_above_threshold(spark):
    words = prose("book", 5000).split()
    rows = [(" ".join(words[i : i + 20]), " ".join(words)) for i in range(0, 1000, 20)]
    passage = sketches.sketch(col("a"))
    document = sketches.sketch(col("b"))
    pairs_df = create_literal_df(spark, rows, "a STRING, b STRING")
    scores = [
        row[0]
        for row in pairs_df.select(sketches.containment(passage, document)).collect()
    ]
    assert set(scores) <= {1, None} and scores.count(1) > len(rows) / 2


@pytest.mark.parametrize("min_hashes", [0, sketches.MIN_HASHES])
def test_merged_sketch_matches_sketch_of_shingle_union(spark, min_hashes):
    rows = [(n, prose(n % 5), "en", "ab"[n % 2]) for n in range(9)]
    docs = make_documents(
        spark, rows + [(n, prose(n, 12), "en", "short") for n in range(9, 13)]
    )
    sketched = sketches.sketch_documents(docs, min_hashes=min_hashes)
    groups = sketched.groupBy("source").agg(
        flatten(collect_list(expr(ALL_HASHES_SQL))).alias("hashes"),
        sketches.merge(flatten(collect_list("sketch")), min_hashes=min_hashes).alias(
            "merged"
        ),
    )
    expected = []
    for source, hashes, merged in sorted(groups.collect()):
        assert merged == retained_hashes(hashes, min_hashes)
        expected += [(source, value) for value in merged]
    result_df = sketches.merge_sketches_by_group(
        sketched, "source", min_hashes=min_hashes
    )
    assert sorted(result_df.collect()) == expected


def test_hex_encoding_is_fixed_width(spark):
    hex_df = spark.range(1).select(sketches.as_hex(lit([1, 171])))
    assert hex_df.first()[0] == f"{1:016x}{171:016x}"


@pytest.mark.parametrize(
    "options",
    [{"fraction": 0}, {"fraction": 1.5}, {"shingle_words": 0}, {"min_hashes": -1}],
)
def test_rejects_invalid_parameters(spark, options):
    with pytest.raises(ValueError, match="must"):
        sketches.sketch(col("text"), **options)
