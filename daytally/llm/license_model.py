"""Logistic regression that predicts a paragraph's licence family from its word n-grams.

Features are binary indicators for the unigrams and bigrams that occur in licence texts.
Class 0 is `unknown`: non-licence text and licences outside the known families.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import regex

from daytally.llm.license_templates import (
    NOTICE_FORMATS,
    OTHER_LICENSE_NAMES,
    TEMPLATES,
    UNKNOWN,
    LicenseTemplate,
)
from daytally.llm.training import minimise, softmax

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
SPELLINGS = ("licence", "license")

_EXAMPLES_PER_WORDING = 48
_MIN_EXCERPT_LENGTH = 10
_CALIBRATION_FRACTION = 0.25
_REG_PARAM = 0.05
# Paragraphs with at least this fraction of a template's n-grams are not used as negative examples.
_SUSPECT_SIMILARITY = 0.7


def ngrams(text: str) -> set[str]:
    """Return the lowercase word unigrams and bigrams in the text."""
    words = regex.findall(TOKEN_PATTERN, text.lower().replace(*SPELLINGS))
    return {*words, *map(" ".join, pairwise(words))}


@dataclass(frozen=True)
class LicenseModel:
    """Licence classifier with calibrated `weights`: one row per n-gram, one column per family."""

    templates: Sequence[LicenseTemplate]
    families: list[str]
    weights: dict[str, list[float]]
    biases: list[float]

    @classmethod
    def fit(
        cls,
        paragraphs: Sequence[str],
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        seed: int = 0,
    ) -> LicenseModel:
        """Train on the templates, both alone and combined with the given non-licence paragraphs.

        The model is then calibrated on held-out examples, using a single temperature for all
        classes and a bias offset for the unknown class.
        """
        families = [UNKNOWN, *sorted({template.family for template in templates})]
        labelled_texts = [
            (template.text, families.index(template.family)) for template in templates
        ]
        labelled_texts += [(name, 0) for name in OTHER_LICENSE_NAMES]
        vocabulary = set().union(
            *map(ngrams, [*NOTICE_FORMATS, *(text for text, _ in labelled_texts)])
        )
        columns = {ngram: column for column, ngram in enumerate(sorted(vocabulary))}

        rng = random.Random(seed)
        examples = list(
            _generate_examples(
                labelled_texts, _filter_negative_paragraphs(paragraphs, templates), rng
            )
        )
        rng.shuffle(examples)
        holdout_size = int(len(examples) * _CALIBRATION_FRACTION)
        weights = _fit_logistic_regression(
            _DesignMatrix(examples[holdout_size:], columns, len(families))
        )
        weights = _calibrate_weights(
            weights, _DesignMatrix(examples[:holdout_size], columns, len(families))
        ).round(3)
        return cls(
            templates,
            families,
            dict(zip(columns, weights.tolist())),
            weights[-1].tolist(),
        )


class _DesignMatrix:
    """Sparse binary feature matrix with a trailing intercept column and one-hot labels."""

    def __init__(
        self, examples: list[tuple[str, int]], columns: dict[str, int], num_classes: int
    ):
        rows = [
            [
                *sorted(columns[ngram] for ngram in ngrams(text) if ngram in columns),
                len(columns),
            ]
            for text, _ in examples
        ]
        self.labels = np.eye(num_classes)[[label for _, label in examples]]
        self.width = len(columns) + 1
        self._rows = np.repeat(np.arange(len(rows)), list(map(len, rows)))
        self._columns = np.fromiter(chain.from_iterable(rows), np.int64)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(self._rows, w[self._columns]) for w in weights.T]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(self._columns, e[self._rows]) for e in errors.T]
        )


def _filter_negative_paragraphs(
    paragraphs: Sequence[str], templates: Sequence[LicenseTemplate]
) -> list[str]:
    template_ngrams = [ngrams(template.text) for template in templates]
    return [
        paragraph
        for paragraph, paragraph_ngrams in zip(paragraphs, map(ngrams, paragraphs))
        if all(
            len(paragraph_ngrams & ngram_set) < _SUSPECT_SIMILARITY * len(ngram_set)
            for ngram_set in template_ngrams
        )
    ]


def _generate_examples(
    labelled_texts: list[tuple[str, int]], negatives: list[str], rng: random.Random
) -> Iterator[tuple[str, int]]:
    for text, label in labelled_texts * _EXAMPLES_PER_WORDING:
        notice = (
            _sample_excerpt(text, rng)
            if text.endswith(".")
            else rng.choice(NOTICE_FORMATS).format(text)
        )
        prefix = rng.choice(negatives) if negatives and rng.random() < 0.4 else ""
        yield f"{prefix} {notice}", label
    yield from (
        (paragraph, 0) for paragraph in [*negatives, *[""] * _EXAMPLES_PER_WORDING]
    )


def _sample_excerpt(sentence: str, rng: random.Random) -> str:
    """Sample a contiguous span of words, since long notices are often truncated or reworded."""
    words = sentence.split()
    length = rng.randint(min(_MIN_EXCERPT_LENGTH, len(words)), len(words))
    start = rng.randint(0, len(words) - length)
    return " ".join(words[start : start + length])


def _fit_logistic_regression(design: _DesignMatrix) -> np.ndarray:
    def objective(flat_weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _cross_entropy(
            design.times(flat_weights.reshape(design.width, -1)), design.labels
        )
        gradient = design.transposed_times(errors).ravel() + _REG_PARAM * flat_weights
        return loss + _REG_PARAM * np.square(flat_weights).sum() / 2, gradient

    initial_weights = np.zeros(design.width * design.labels.shape[1])
    return minimise(objective, initial_weights, tolerance=1e-3).reshape(
        design.width, -1
    )


def _calibrate_weights(weights: np.ndarray, design: _DesignMatrix) -> np.ndarray:
    logits = design.times(weights)
    is_unknown = np.eye(weights.shape[1])[0]
    # As in Platt scaling, smooth the labels by 1 / (n + 2) for a class with n examples.
    smoothing = (1 / (design.labels @ design.labels.sum(axis=0) + 2))[:, None]
    targets = design.labels * (1 - smoothing) + smoothing / weights.shape[1]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _cross_entropy(
            logits * params[0] + is_unknown * params[1], targets
        )
        return loss, np.array([(errors * logits).sum(), errors[:, 0].sum()])

    inverse_temperature, offset = minimise(objective, np.array([1.0, 0.0]))
    calibrated = weights * inverse_temperature
    calibrated[-1, 0] += offset
    return calibrated


def _cross_entropy(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    probabilities = softmax(logits)
    return -(targets * np.log(probabilities + 1e-300)).sum(), probabilities - targets
