"""Test quality rule counts, label model accuracy estimates and weighted voting."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import rand, when

from daytally.llm.quality_rules import (
    BAD,
    drop_low_quality,
    fit_label_model,
    judge_documents,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents,
    junk,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    with_colliding_columns,
    split_words,
)
from tests.support import to_multiset

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_counts_match_reference(spark):
    half_repeated = "a " * 50 + " ".join(map(str, range(50)))
    texts = [
        prose(1, 49),
        prose(1, 50),
        half_repeated,
        "a " + half_repeated,
        "a a a",
        "a a a a",
    ]
    rows = [*enumerate([*texts, *map(junk, range(4))]), *make_edge_case_rows()]
    verdicts_df = judge_documents(
        with_colliding_columns(make_documents(spark, rows), "n_words")
    )
    assert to_multiset(verdicts_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (n, *reference_counts(t)) for n, t in rows
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_estimates_rule_accuracies_without_labels(spark):
    accuracies = {"sharp": 0.95, "fair": 0.85, "weak": 0.7, "coin": 0.5}
    truth_df = spark.range(60_000).select(
        when(rand(0) < 0.7, 1).otherwise(-1).alias("truth")
    )
    votes = (
        when(rand(100 * seed) < 0.3, 0)
        .when(rand(1000 * seed) < accuracy, truth_df.truth)
        .otherwise(-truth_df.truth)
        for seed, accuracy in enumerate(accuracies.values(), start=1)
    )
    model = fit_label_model(truth_df.select(*votes).toDF(*accuracies))
    estimated = {rule: model.accuracy(rule) for rule in accuracies}
    assert estimated == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


@pytest.mark.parametrize("clean, spoiled", [(80, 16), (40, 0), (4, 60)])
def test_drops_junk_and_keeps_clean_texts_despite_one_failed_rule(
    spark, clean, spoiled
):
    good = [prose("refrain", 200) + "\nSing it again." * 12, *map(prose, range(clean))]
    verdicts_df = judge_documents(
        make_documents(spark, enumerate([*good, *map(junk, range(spoiled))]))
    )
    rows = sorted(verdicts_df.collect())
    assert rows[0].votes.repeated_lines == BAD
    assert [row.kept for row in rows] == [True] * len(good) + [False] * spoiled


def test_filter_keeps_passing_rows_without_shuffle(spark):
    docs = with_colliding_columns(
        make_documents(spark, [*enumerate(map(junk, range(4))), *make_edge_case_rows()])
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert re.findall("Exchange|ArrowEvalPython", get_executed_plan(filtered_df)) == [
        "ArrowEvalPython"
    ]
    assert_colliding_columns_preserved(filtered_df.collect())
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        zip([1006, 2000, 2000, 2000, None])
    )


@pytest.mark.parametrize("operator", [judge_documents, drop_low_quality])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []
