"""Test the line CRF against brute-force enumeration and its scores on unseen documents."""

from itertools import pairwise, product

import numpy as np
import pytest

from daytally.frames import create_literal_df
from daytally.llm.line_crf import LineCrf, forward_backward, chain_positions
from daytally.llm.line_features import NUM_FEATURES, split_lines
from daytally.llm.quality_classifier import fit_quality_classifier, score_documents
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents,
    junk,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
)

LABEL_SCHEMA = "doc_id BIGINT, quality INT"
CHAINS = np.array([1, 0, 7, 2, 5])


@pytest.fixture(scope="module")
def model(spark):
    texts = [*map(prose, range(60)), *map(junk, range(40)), junk(99), None]
    labels = [(n, int(n < 60)) for n in range(100)] * 2
    labels += [(100, 0), (100, 1), (101, 1), (None, 0), (3, None), (4, 7), (999, 1)]
    docs = with_colliding_columns(make_documents(spark, enumerate(texts)), "quality")
    return fit_quality_classifier(
        docs,
        with_colliding_columns(create_literal_df(spark, labels, LABEL_SCHEMA), "text"),
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    scores = rng.normal(0, 2, CHAINS.sum())
    transitions = rng.normal(0, 2, (2, 2))
    log_partition, marginals = 0, []
    for chain in filter(len, np.split(scores, np.cumsum(CHAINS))):
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            [p @ chain + sum(transitions[s] for s in pairwise(p)) for p in paths]
        )
        log_partition += np.log(weights.sum())
        marginals.extend(weights @ paths / weights.sum())
    actual = forward_backward(scores, transitions, chain_positions(CHAINS))
    assert actual[0] == pytest.approx(log_partition) and actual[1] == pytest.approx(
        marginals
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    features = rng.normal(0, 0.3, (CHAINS.sum(), NUM_FEATURES))
    data = features, chain_positions(CHAINS), rng.choice([0, 1, np.nan], CHAINS.sum())
    params = rng.normal(0, 0.5, 3 * NUM_FEATURES + 5)
    loss, gradient = LineCrf.from_vector(params).loss(*data)
    steps = 1e-6 * np.eye(len(params))
    perturbed_losses = [
        LineCrf.from_vector(params + step).loss(*data)[0] for step in steps
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_classifies_unseen_documents(spark, model):
    texts = [*map(prose, range(200, 220)), *map(junk, range(200, 220))]
    rows = sorted(
        score_documents(make_documents(spark, enumerate(texts)), model).collect()
    )
    assert (
        min(row.score for row in rows[:20])
        > 0.8
        > 0.2
        > max(row.score for row in rows[20:])
    )


def test_mixed_document_score_matches_fraction_of_good_text(spark, model):
    good, bad = prose("mixed", 600), junk(300, 150)
    row = score_documents(
        make_documents(spark, [(1, f"{good}\n\n{bad}")]), model
    ).first()
    lengths = list(map(len, split_lines(row.text)))
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))
    assert row.score == pytest.approx(len(good) / len(row.text), abs=0.05)


def test_scores_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (3000, "Line.\n" * 50_000)]
    scored = score_documents(
        with_colliding_columns(make_documents(spark, rows), "score"), model
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.score for row in scored if not (row.text or "").strip()} == {0}
    assert len({(row.text, row.score) for row in scored}) == len(
        {row.text for row in scored}
    )
    assert_colliding_columns_preserved(scored)


def test_scores_are_independent_of_partitioning(spark, model):
    docs = make_documents(
        spark, enumerate([*map(prose, range(8)), *map(junk, range(8))] * 2)
    )
    partitioned, coalesced = (
        score_documents(df, model).collect() for df in (docs, docs.coalesce(1))
    )
    assert sorted(partitioned) == sorted(coalesced)


def test_model_fitted_without_labels_scores_one_half(spark):
    empty_df = make_documents(spark, [])
    model = fit_quality_classifier(empty_df, create_literal_df(spark, [], LABEL_SCHEMA))
    assert score_documents(empty_df, model).collect() == []
    assert (
        score_documents(make_documents(spark, [(1, "Text")]), model).first().score
        == 0.5
    )
