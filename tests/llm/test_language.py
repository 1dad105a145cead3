"""Test cross-parsing against a naive substring search, and language ID on unseen text."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm.language import LanguageModel, fit_language_model, identify_languages
from daytally.llm.suffix_automaton import PADDING, CrossParser
from tests.llm.support import (
    SYLLABLES,
    assert_colliding_columns_preserved,
    make_documents,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
)


def reference_phrases(text, model_text):
    count = 0
    while text:
        longest = max(
            length for length in range(len(text) + 1) if text[:length] in model_text
        )
        text, count = text[max(longest, 1) :], count + 1
    return count


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.text("abc", max_size=40), st.lists(st.text("aabbcd", max_size=30), min_size=1)
)
def test_phrase_counts_match_greedy_longest_match_reference(model_text, texts):
    blocks = np.array(
        [list(text.encode().ljust(30, PADDING)) for text in texts], np.uint8
    )
    actual = CrossParser(model_text.encode()).count_phrases(blocks.T)
    assert actual.tolist() == [reference_phrases(text, model_text) for text in texts]


def test_identifies_language_of_unseen_and_edge_case_texts(spark):
    counts = {"en": 200, "de": 20, "ru": 1}
    train_rows = [
        (n, prose(n, 80, lang), lang) for lang in SYLLABLES for n in range(counts[lang])
    ]
    invalid_rows = [(1, prose(1, 80, "de"), None), (2, None, "xx"), (3, "123", "yy")]
    model = fit_language_model(
        with_colliding_columns(make_documents(spark, train_rows + invalid_rows))
    )
    assert model.languages == ["de", "en", "ru"]

    held_out = [
        (n, prose(-n, 8, lang), lang) for lang in SYLLABLES for n in range(1, 30)
    ]
    held_out.append((0, f"{prose(0, 2000, 'en')} {prose(0, 9000, 'ru')}", "ru"))
    edge_cases = [
        (n, t, "en" if any(map(str.isalpha, t or "")) else "und")
        for n, t in make_edge_case_rows()
    ]
    docs = with_colliding_columns(make_documents(spark, held_out + edge_cases), "score")
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(held_out + edge_cases)
    assert all(row.lang_pred == row.lang for row in rows if row.doc_id != 1005)
    assert all(
        row.score == 0 if row.lang == "und" else 1 / 3 < row.score <= 1 for row in rows
    )
    assert_colliding_columns_preserved(rows)


def test_ties_break_alphabetically_and_batching_does_not_affect_counts():
    model = LanguageModel({"zz": ["same words"], "aa": ["same words"]})
    assert model.predict(["some words"]) == [("aa", 0.5)]
    assert model.predict(["", "7"]) == [("und", 0.0)] * 2
    texts = [prose(n, 300) for n in range(3)]
    unbatched_counts = [model.count_phrases([text])[0].tolist() for text in texts]
    assert model.count_phrases(texts).tolist() == unbatched_counts


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(make_documents(spark, []))
    assert identify_languages(make_documents(spark, []), model).collect() == []
    assert identify_languages(make_documents(spark, [(1, "Text")]), model).first()[
        -2:
    ] == ("und", 0)
