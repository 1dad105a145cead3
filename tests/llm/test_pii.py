"""Test PII patterns, tagging and redaction. All addresses, numbers and keys are synthetic."""

import re
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm.char_tagger import (
    OVERLAP,
    WINDOW,
    LabelledText,
    merge_window_paths,
    viterbi,
)
from daytally.llm.char_tagger_training import (
    loss_and_gradients,
    train_tagger,
    init_tagger,
)
from daytally.llm.pii import find_all_spans, find_pii, fit_pii_tagger, redact_pii
from daytally.llm.pii_examples import generate_examples
from daytally.llm.pii_patterns import Span, find_pattern_spans
from tests.llm.support import (
    SYLLABLES,
    assert_colliding_columns_preserved,
    make_documents,
    junk,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
)
from tests.support import to_multiset

KEY = "9f3c07ab5e1d4862b0c97a3f5d18e6420bd7c5a1"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
}


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [prose(n, 200, lang) for lang in SYLLABLES for n in range(15)]
    texts += [*map(junk, range(8)), "Mail a.b@example.org today."]
    rows = [*enumerate(texts), *make_edge_case_rows(3000)]
    return fit_pii_tagger(with_colliding_columns(make_documents(spark, rows)))


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(["a", "@", ".", "_", " ", "1.", "256", "0", "@b.c"]),
        max_size=16,
    )
)
def test_patterns_find_leftmost_matches(fragments):
    text = "".join(fragments)
    expected = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if kind == "email" or max(map(int, match[0].split("."))) <= 255
    ]
    assert [
        span for span in find_pattern_spans(text) if span.kind in REFERENCE_PATTERNS
    ] == expected


@pytest.mark.parametrize(
    "text, spans",
    [
        ("🛒 4111-1111 1111-1111", [("card", 2, 21)]),
        ("4111111111111112 or 7 4111111111111111 or 000000000000", []),
        ("+1 (202) 555-0143, +12345678, +1234567890123456", [("phone", 0, 17)]),
        ("+4222222222222", [("card", 1, 14), ("phone", 0, 14)]),
        ("999.1.2.3.4 and 0255.0.0.1 and ١.٢.٣.٤", [("ip", 16, 26)]),
    ],
)
def test_drops_invalid_matches_without_rescanning(text, spans):
    assert list(find_pattern_spans(text)) == spans


def test_long_character_runs_are_scanned_in_linear_time():
    assert not list(
        find_pattern_spans("a" * 500_000 + " @ + " + "7" * 500_000 + ".1.2.3")
    )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    emissions = rng.normal(-4, 3, (5, 3, 90))
    transitions = rng.normal(size=(3, 3))
    emissions[:, 0] = 0

    def find_best_path(window):
        def score_path(path):
            return window[range(5), path].sum() + sum(
                transitions[pair] for pair in pairwise(path)
            )

        return list(max(product(range(3), repeat=5), key=score_path))

    expected = list(map(find_best_path, emissions.transpose(2, 0, 1)))
    assert (
        viterbi(emissions, transitions).T.tolist() == expected and [0] * 5 in expected
    )


@pytest.mark.parametrize("name", ["embedding", "lstm", "output", "transitions"])
def test_gradients_match_finite_differences(name):
    rng = np.random.default_rng(2)
    model = init_tagger(("a", "b"), rng)
    model = replace(model, lstm=np.float64(model.lstm), output=np.float64(model.output))
    batch = rng.integers(256, size=(7, 3)), rng.integers(3, size=(7, 3))
    loss, gradients = loss_and_gradients(model, *batch)
    direction = rng.normal(size=getattr(model, name).shape)
    perturbed = replace(model, **{name: getattr(model, name) + 1e-7 * direction})
    finite_difference = (loss_and_gradients(perturbed, *batch)[0] - loss) / 1e-7
    assert (gradients[name] * direction).sum() == pytest.approx(
        finite_difference, rel=1e-3
    )


def test_merges_window_paths_where_tags_agree():
    paths = np.zeros((2, WINDOW), np.uint8)
    paths[0, WINDOW - OVERLAP - 9 : WINDOW - OVERLAP + 14] = 1
    paths[1, 5:50] = 1
    second_window_offsets = np.flatnonzero(merge_window_paths(paths)) - (
        WINDOW - OVERLAP
    )
    assert second_window_offsets.tolist() == list(range(-9, 50))


def test_tagger_has_high_precision_and_recall_on_held_out_examples(tagger):
    held_out = list(generate_examples([prose("unseen", 3000)], 200, seed=5))
    predicted = tagger.find_spans([ex.text for ex in held_out])
    n_correct = sum(
        len(set(spans) & set(ex.spans)) for spans, ex in zip(predicted, held_out)
    )
    assert n_correct > 0.95 * max(
        sum(map(len, predicted)), sum(len(ex.spans) for ex in held_out)
    )


def test_spans_are_not_split_or_duplicated_at_window_boundaries(tagger):
    prefixes = [
        prose("before")[:length] + " " for length in range(WINDOW - 90, WINDOW + 10)
    ]
    actual = find_all_spans(
        [f"{prefix}{KEY} {prose('after')}" for prefix in prefixes], tagger
    )
    assert actual == [
        [("secret", len(prefix), len(prefix + KEY), False)] for prefix in prefixes
    ]


def test_tagger_supplements_patterns_and_ignores_non_pii_numbers(spark, tagger):
    text = (
        "Écris à jo@example.org or +1 (202) 555-0143 from 192.0.2.17 on 2021-03-04 for $12.50, "
        f'or call 202-555-0199 and pay 9807 9157 6280 4491 with token = "{KEY}" in version 3.1.'
    )
    docs = make_documents(spark, [(1, text)])
    spans = find_pii(docs, tagger).first().spans
    assert [
        (span.kind, text[span.start : span.end], span.by_pattern) for span in spans
    ] == [
        ("email", "jo@example.org", True),
        ("ip", "192.0.2.17", True),
        ("card", "9807 9157 6280 4491", False),
        ("phone", "+1 (202) 555-0143", True),
        ("phone", "202-555-0199", False),
        ("secret", KEY, False),
    ]
    assert redact_pii(docs, tagger).first().text == (
        "Écris à [EMAIL] or [PHONE] from [IP] on 2021-03-04 for $12.50, "
        'or call [PHONE] and pay [CARD] with token = "[SECRET]" in version 3.1.'
    )


def test_merges_overlapping_spans_into_one_placeholder(spark, tagger):
    docs = make_documents(spark, [(1, "Dial +4222222222222 now")])
    assert redact_pii(docs, tagger).first().text == "Dial [PHONE] now"


def test_pii_free_and_edge_case_rows_are_unchanged(spark, tagger):
    docs = with_colliding_columns(
        make_documents(
            spark, [*make_edge_case_rows(), *enumerate(map(junk, range(20, 28)))]
        )
    )
    rows = find_pii(with_colliding_columns(docs, "spans"), tagger).collect()
    assert [row.spans for row in rows] == [[]] * docs.count()
    assert_colliding_columns_preserved(rows)
    assert to_multiset(redact_pii(docs, tagger)) == to_multiset(docs)
    assert (
        find_pii(docs.limit(0), tagger).isEmpty()
        and redact_pii(docs.limit(0), tagger).isEmpty()
    )


def test_learns_new_entity_type_from_labelled_spans():
    def make_example(seed):
        prefix = prose(seed, 9).lower() + " Dr. "
        name = prose(-seed, 1).rstrip(".")
        span = Span("name", len(prefix), len(prefix + name))
        return LabelledText(f"{prefix}{name} {prose(seed, 12).lower()}", [span])

    tagger = train_tagger(list(map(make_example, range(100))), steps=80)
    assert tagger.find_spans([make_example(500).text]) == [make_example(500).spans]
