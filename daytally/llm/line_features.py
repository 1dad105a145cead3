"""Extract numeric features for each line of a text, independent of language and vocabulary."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np

from daytally.llm.characters import SHAPES, text_shape

_SHAPE_TO_INDEX = bytes.maketrans(SHAPES, bytes(range(len(SHAPES))))
_NUM_SHAPE_PAIRS = len(SHAPES) ** 2
# Smoothing terms added to the ratio denominators, so that short lines give a weaker signal.
_EXTRA_CHARACTERS, _EXTRA_WORDS = 10, 3
_LINE_BATCH_SIZE = 10_000

NUM_FEATURES = _NUM_SHAPE_PAIRS + 4


@dataclass(frozen=True)
class LineFeatures:
    """Flattened lines of several texts: line `counts` per text, `lengths` and `features` per line."""

    counts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def split_lines(text: str) -> list[str]:
    """Return the non-blank lines of a text."""
    return [line for line in text.split("\n") if line.strip()]


def extract_line_features(texts: list[str]) -> LineFeatures:
    """Compute character-shape bigram frequencies, length and repetition features for each line."""
    lines_by_text = list(map(split_lines, texts))
    lines = list(chain.from_iterable(lines_by_text))
    lengths = np.fromiter(map(len, lines), np.int64)
    features = np.empty((len(lines), NUM_FEATURES), np.float32)
    for start in range(0, len(lines), _LINE_BATCH_SIZE):
        batch = slice(start, start + _LINE_BATCH_SIZE)
        features[batch, :_NUM_SHAPE_PAIRS] = np.sqrt(
            _shape_pair_frequencies(lines[batch], lengths[batch])
        )
    dup_word_ratios = np.fromiter(map(_duplicate_word_ratio, lines), float)
    is_duplicate = np.fromiter(
        chain.from_iterable(map(_flag_duplicate_lines, lines_by_text)), float
    )
    extra_features = (
        np.log1p(lengths) / 5,
        dup_word_ratios,
        dup_word_ratios**2,
        is_duplicate,
    )
    features[:, _NUM_SHAPE_PAIRS:] = np.column_stack(extra_features)
    return LineFeatures(
        np.fromiter(map(len, lines_by_text), np.int64), lengths, features
    )


def _shape_pair_frequencies(lines: list[str], lengths: np.ndarray) -> np.ndarray:
    shape_ids = np.frombuffer(
        text_shape(" ".join(["", *lines, ""])).translate(_SHAPE_TO_INDEX), np.uint8
    )
    bin_indices = np.repeat(np.arange(len(lines)) * _NUM_SHAPE_PAIRS, lengths + 1)
    bin_indices += shape_ids[:-1] * len(SHAPES) + shape_ids[1:]
    counts = np.bincount(bin_indices, minlength=len(lines) * _NUM_SHAPE_PAIRS).reshape(
        -1, _NUM_SHAPE_PAIRS
    )
    return counts / (lengths + _EXTRA_CHARACTERS)[:, None]


def _duplicate_word_ratio(line: str) -> float:
    words = line.split()
    return (len(words) - len(set(words))) / (len(words) + _EXTRA_WORDS)


def _flag_duplicate_lines(lines: list[str]) -> list[bool]:
    occurrences = Counter(lines)
    return [occurrences[line] > 1 for line in lines]
