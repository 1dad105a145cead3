"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

Each text is split greedily into the longest phrases that occur in a language's training text. The
phrase count times the log of the training text's length estimates the cross entropy. The language
with the lowest normalised phrase count is predicted.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daytally.functions.cells import named
from daytally.llm.batches import map_texts, broadcast_model
from daytally.llm.columns import text_or_empty, with_struct_fields
from daytally.llm.suffix_automaton import PADDING, CrossParser
from daytally.llm.training import (
    SampleLimits,
    sample_texts_by_label,
    softmax,
    text_key_columns,
)

UNDETERMINED = "und"
# Also limits the broadcast size: the automata use roughly 200 to 700 bytes per byte of text.
TRAINING_SAMPLE = SampleLimits(rows=2_000, characters=256_000)
# Texts are parsed in full, vectorised over blocks. Phrases cannot cross block boundaries.
BLOCK_BYTES = 512

_NON_LETTERS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + "'"
)
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


class LanguageModel:
    """Language classifier with one suffix automaton per language, built from its training texts."""

    def __init__(self, texts_by_lang: Mapping[str, Iterable[str]]) -> None:
        corpora = {
            lang: b" ".join(map(normalise, texts_by_lang[lang]))
            for lang in sorted(texts_by_lang)
        }
        self.languages = [lang for lang, corpus in corpora.items() if corpus.strip()]
        self._parsers = [CrossParser(corpora[lang]) for lang in self.languages]
        # A larger corpus yields longer matches for any text, so each of its phrases costs more.
        self._phrase_costs = np.array(
            [math.log(len(corpora[lang])) for lang in self.languages]
        )

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        costs = (
            self.count_phrases(texts) * self._phrase_costs / self._phrase_costs.mean()
        )
        return [
            (
                (self.languages[text_costs.argmin()], score)
                if text_costs.any()
                else (UNDETERMINED, 0.0)
            )
            for text_costs, score in zip(costs, softmax(-costs).max(axis=1).tolist())
        ]

    def count_phrases(self, texts: list[str]) -> np.ndarray:
        """Return phrase counts with one row per text and one column per language."""
        normalised = list(map(normalise, texts))
        block_counts = [math.ceil(len(text) / BLOCK_BYTES) for text in normalised]
        padded = b"".join(
            t.ljust(n * BLOCK_BYTES, PADDING) for t, n in zip(normalised, block_counts)
        )
        blocks = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
        text_indices = np.repeat(np.arange(len(texts)), block_counts)
        phrase_counts = (parser.count_phrases(blocks) for parser in self._parsers)
        return np.column_stack(
            [np.bincount(text_indices, counts, len(texts)) for counts in phrase_counts]
        )


def fit_language_model(
    docs: DataFrame,
    *,
    limits: SampleLimits = TRAINING_SAMPLE,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on each language's labelled texts that contain a letter, sampled up to `limits`."""
    text = text_or_empty(text_col)
    lang = named(lang_col).cast("string")
    candidates = docs.filter(text.rlike(r"\p{L}")).select(
        *text_key_columns(text), lang.alias("label")
    )
    return LanguageModel(sample_texts_by_label(docs, text_col, candidates, limits))


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and a `score` that approaches 1 as its phrase count margin grows.

    Only the text column is read, without truncation. The result is `und` with score 0 if the text is
    null or has no letters, or the model has no languages. Ties go to the language that sorts first.
    Duplicate rows get identical results, and empty input gives empty output.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    prediction = map_texts(
        lambda texts: model_bc.value.predict(texts),
        text_or_empty(text_col),
        _PREDICTION_TYPE,
    )
    return with_struct_fields(docs, prediction)


def normalise(text: str) -> bytes:
    """Return lowercase words between single spaces as UTF-8, without ASCII digits or punctuation."""
    if not any(map(str.isalpha, text)):
        return b""
    return b" ".join(
        [b"", *text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split(), b""]
    )
