"""A character-level BiLSTM-CRF for tagging spans in text.

Texts are split into overlapping windows, which run through the network in batches of hundreds.
Arrays are therefore time-major, with the window (batch) dimension last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from daytally.llm.characters import code_points, shapes
from daytally.llm.pii_patterns import Span

WINDOW, OVERLAP = 256, 32
NUM_SYMBOLS = 256
# Model inputs are padded with newlines at both ends.
PADDING = "\n"

_STRIDE = WINDOW - OVERLAP
_WINDOW_BATCH_SIZE = 1024


class LabelledText(NamedTuple):
    """A text and all of its annotated spans."""

    text: str
    spans: Sequence[Span]


class LstmStep(NamedTuple):
    """The activations of both LSTM directions at one time step."""

    inputs: np.ndarray
    gates: np.ndarray
    earlier_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class CharTagger:
    """A BiLSTM-CRF tagger. Tag 0 is the outside tag and always scores 0; tag n is `kinds[n - 1]`.

    `embedding` has one column per symbol. `lstm` and `output` have one matrix per direction. The
    `lstm` rows hold the weights for the input, forget and output gates and the candidate cell state.
    """

    kinds: tuple[str, ...]
    embedding: np.ndarray
    lstm: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    def find_spans(self, texts: list[str]) -> list[list[Span]]:
        """Predict spans over the full length of each text."""
        window_counts = [max(math.ceil(len(text) / _STRIDE), 1) for text in texts]
        windows = np.concatenate(
            [_sliding_windows(text, count) for text, count in zip(texts, window_counts)]
        )
        batches = np.array_split(windows, math.ceil(len(windows) / _WINDOW_BATCH_SIZE))
        paths = np.concatenate([self._decode(batch.T).T for batch in batches])
        paths_by_text = np.split(paths, np.cumsum(window_counts)[:-1])
        return [
            (
                self._spans(merge_window_paths(text_paths)[OVERLAP // 2 :][: len(text)])
                if text_paths.any()
                else []
            )
            for text, text_paths in zip(texts, paths_by_text)
        ]

    def steps(self, symbols: np.ndarray) -> Iterator[LstmStep]:
        """Run both LSTM directions over a batch of windows, yielding each step's activations."""
        hidden_size = self.output.shape[2]
        num_windows = symbols.shape[1]
        # sigmoid(x) = 0.5 * tanh(x / 2) + 0.5, so a single tanh call computes all gates.
        weights = (
            self.lstm * np.repeat(np.float32([0.5, 0.5, 0.5, 1]), hidden_size)[:, None]
        )
        hidden = cell = np.zeros((2, hidden_size, num_windows), weights.dtype)
        bias_input = np.ones((2, 1, num_windows), weights.dtype)
        for step_symbols in np.stack([symbols, symbols[::-1]], axis=1):
            embedded = self.embedding.take(step_symbols, axis=1).swapaxes(0, 1)
            inputs = np.concatenate([embedded, hidden, bias_input], axis=1)
            gates = (
                (weights @ inputs)
                .reshape(2, 4, hidden_size, num_windows)
                .swapaxes(0, 1)
            )
            np.tanh(gates, out=gates)
            gates[:3] *= 0.5
            gates[:3] += 0.5
            prev_cell = cell
            cell = gates[1] * cell + gates[0] * gates[3]
            tanh_cell = np.tanh(cell)
            hidden = gates[2] * tanh_cell
            yield LstmStep(inputs, gates, prev_cell, tanh_cell, hidden)

    def emissions(
        self, steps: Iterator[LstmStep], seq_len: int, num_windows: int
    ) -> np.ndarray:
        """Compute the emission score for each tag at each character."""
        scores = np.zeros(
            (seq_len, len(self.transitions), num_windows), self.output.dtype
        )
        for t, step in enumerate(steps):
            forward_scores, backward_scores = self.output @ step.hidden
            scores[t, 1:] += forward_scores
            scores[-1 - t, 1:] += backward_scores
        return scores

    def _decode(self, symbols: np.ndarray) -> np.ndarray:
        return viterbi(
            self.emissions(self.steps(symbols), *symbols.shape), self.transitions
        )

    def _spans(self, tags: np.ndarray) -> list[Span]:
        """Convert each run of nonzero tags to a span, choosing its kind by majority vote."""
        runs = np.flatnonzero(np.diff(tags > 0, prepend=False, append=False)).reshape(
            -1, 2
        )
        return [
            Span(self.kinds[np.bincount(tags[start:end]).argmax() - 1], start, end)
            for start, end in runs.tolist()
        ]


def encode_symbols(text: str) -> np.ndarray:
    """Encode ASCII characters by code point and all other characters by shape class."""
    codes = code_points(text)
    return np.where(codes < 128, codes.astype(np.uint8), shapes(codes) + np.uint8(128))


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each window. Modifies `emissions` in place."""
    scores = emissions
    transitions = transitions - transitions[0, 0]
    for t in range(1, len(scores)):
        scores[t] += (scores[t - 1][:, None] + transitions[:, :, None]).max(axis=0)
    # A path with no spans scores exactly 0, so only backtrack windows with a positive best score.
    tagged_windows = np.flatnonzero(scores[-1].max(axis=0) > 0)
    paths = np.zeros((len(scores), scores.shape[2]), np.uint8)
    transition_scores = 0
    for t in reversed(range(len(scores))):
        paths[t, tagged_windows] = tags = (
            scores[t][:, tagged_windows] + transition_scores
        ).argmax(axis=0)
        transition_scores = transitions[:, tags]
    return paths


def merge_window_paths(paths: np.ndarray) -> np.ndarray:
    """Merge a text's tag paths (one row per window) into a single path for the whole text.

    Adjacent windows are joined where their tags agree, as close as possible to the middle of the
    overlap, so a span that crosses windows is neither duplicated nor split.
    """
    prev_overlap = paths[:-1, _STRIDE:]
    next_overlap = paths[1:, :OVERLAP]
    offsets = np.arange(OVERLAP)
    split_points = (
        np.abs(offsets - OVERLAP // 2) + OVERLAP * (prev_overlap != next_overlap)
    ).argmin(axis=1)
    merged = paths[:, :_STRIDE].copy()
    merged[1:, :OVERLAP] = np.where(
        offsets < split_points[:, None], prev_overlap, next_overlap
    )
    return np.append(merged, paths[-1, _STRIDE:])


def _sliding_windows(text: str, num_windows: int) -> np.ndarray:
    padded = (PADDING * (OVERLAP // 2) + text).ljust(
        num_windows * _STRIDE + OVERLAP, PADDING
    )
    return sliding_window_view(encode_symbols(padded), WINDOW)[::_STRIDE]
