"""A linear-chain conditional random field that labels lines bad (0) or good (1)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from daytally.llm.line_features import NUM_FEATURES, LineFeatures
from daytally.llm.training import minimise

# A document's longest lines inherit its label until they cover this fraction of its characters.
# Its other lines, such as a clean heading above low-quality text, stay unlabelled.
_LABELLED_FRACTION = 0.8
# Documents concatenated per training chain. Otherwise training would never see a label change.
_TEXTS_PER_CHAIN = 4
_REG_PARAM = 0.1
# Scores are clipped to this magnitude to keep products from overflowing.
_CERTAINTY_SCORE = 100.0


@dataclass(frozen=True)
class LineCrf:
    """A CRF whose emission score for good is linear in the features of a line and its neighbours.

    `weights` has one column each for the previous, current and next line. `transitions` scores
    each pair of consecutive labels.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(cls, lines: LineFeatures, text_labels: np.ndarray) -> LineCrf:
        """Maximise the likelihood of the partially observed line labels, with an L2 penalty."""
        line_labels = _known_labels(lines, text_labels)
        chain_lengths = np.bincount(
            np.arange(len(lines.counts)) // _TEXTS_PER_CHAIN, lines.counts
        )
        positions = chain_positions(chain_lengths.astype(np.int64))
        features = lines.features.astype(np.float64)

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls.from_vector(parameters).loss(
                features, positions, line_labels
            )
            return (
                loss + _REG_PARAM * parameters @ parameters / 2,
                gradient + _REG_PARAM * parameters,
            )

        return cls.from_vector(
            minimise(objective, np.zeros(3 * NUM_FEATURES + 5), tolerance=1e-4)
        )

    @classmethod
    def from_vector(cls, parameters: np.ndarray) -> LineCrf:
        """Build a model from a flat vector of weights, bias and transitions, in that order."""
        return cls(
            parameters[:-5].reshape(-1, 3),
            parameters[-5],
            parameters[-4:].reshape(2, 2),
        )

    def marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return the probability that each line is good, given all lines of its text."""
        positions = chain_positions(lines.counts)
        scores = self._scores(lines.features, positions)
        return forward_backward(scores, self.transitions, positions)[1]

    def loss(
        self, features: np.ndarray, positions: np.ndarray, line_labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient. Labels are 1, 0 or NaN (unknown)."""
        scores = self._scores(features, positions)
        label_mask = np.stack([line_labels != 1, line_labels != 0])
        unconstrained = forward_backward(scores, self.transitions, positions)
        constrained = forward_backward(scores, self.transitions, positions, label_mask)
        loss, score_grad, transition_grad = (
            u - c for u, c in zip(unconstrained, constrained)
        )
        grad_as_next, grad_as_previous = _neighbours(score_grad, positions)
        weight_grads = [
            np.einsum("lf,l->f", features, g)
            for g in (grad_as_previous, score_grad, grad_as_next)
        ]
        return (
            loss,
            np.r_[
                np.column_stack(weight_grads).ravel(),
                score_grad.sum(),
                transition_grad.ravel(),
            ],
        )

    def _scores(self, features: np.ndarray, positions: np.ndarray) -> np.ndarray:
        as_previous, as_current, as_next = np.einsum(
            "lf,kf->kl", features, self.weights.T.copy()
        )
        context_scores = (
            _neighbours(as_previous, positions)[0] + _neighbours(as_next, positions)[1]
        )
        return np.clip(
            as_current + context_scores + self.bias, -_CERTAINTY_SCORE, _CERTAINTY_SCORE
        )


def chain_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each line's index within its chain, for concatenated chains of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def forward_backward(
    scores: np.ndarray,
    transitions: np.ndarray,
    positions: np.ndarray,
    label_mask: np.ndarray | bool = True,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, per-line P(good) and expected transition counts."""
    emissions = np.stack([np.ones_like(scores), np.exp(scores)]) * label_mask
    # A chain's first step ignores the previous label, which keeps the chains independent.
    potentials = (
        np.where(positions > 0, np.exp(transitions)[:, :, None], 1.0) * emissions
    )
    max_length = int(positions.max(initial=0)) + 1
    ones = np.ones((2, 1))
    forward = _cumulative_products(potentials, max_length).sum(axis=0)
    backward = _cumulative_products(
        potentials.transpose(1, 0, 2)[:, :, ::-1], max_length
    ).sum(axis=0)[:, ::-1]
    forward_pairs = np.hstack([ones / 2, forward])[:, None, :-1] * potentials
    pair_marginals = forward_pairs * np.hstack([backward, ones])[:, 1:]
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    log_partition = np.log(forward_pairs.sum(axis=(0, 1))).sum()
    return (
        log_partition,
        pair_marginals[:, 1].sum(axis=0),
        (pair_marginals * (positions > 0)).sum(axis=2),
    )


def _cumulative_products(matrices: np.ndarray, window_size: int) -> np.ndarray:
    """Multiply each matrix by at least `window_size - 1` predecessors, normalised to sum to 1.

    The stride doubles on every pass, so a text of a million lines takes twenty passes.
    """
    products = np.ascontiguousarray(matrices / matrices.sum(axis=(0, 1)))
    for stride in 1 << np.arange((window_size - 1).bit_length()):
        combined = np.einsum(
            "ijl,jkl->ikl", products[:, :, :-stride], products[:, :, stride:]
        )
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
    return products


def _neighbours(
    values: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next line's value for each line, or 0 at chain boundaries."""
    return np.roll(values, 1) * (positions > 0), np.roll(values * (positions > 0), -1)


def _known_labels(lines: LineFeatures, text_labels: np.ndarray) -> np.ndarray:
    line_labels = np.full(len(lines.lengths), np.nan)
    for stop, count, label in zip(np.cumsum(lines.counts), lines.counts, text_labels):
        lengths = lines.lengths[stop - count : stop]
        longest_first = np.argsort(-lengths, kind="stable")
        chars_before = np.cumsum(lengths[longest_first]) - lengths[longest_first]
        line_labels[
            stop
            - count
            + longest_first[chars_before < _LABELLED_FRACTION * lengths.sum()]
        ] = label
    return line_labels
