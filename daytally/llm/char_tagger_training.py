"""Train the character tagger on labelled spans: CRF likelihood, backpropagation and Adam."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from daytally.llm.char_tagger import (
    OVERLAP,
    PADDING,
    NUM_SYMBOLS,
    CharTagger,
    LabelledText,
    encode_symbols,
)
from daytally.llm.characters import shapes

EMBEDDING_SIZE, HIDDEN_SIZE = 8, 12
TRAINING_STEPS = 600

_BATCH_WINDOWS, _BATCH_LENGTH = 48, 96
# Fraction of each batch sampled near span boundaries. The rest is sampled uniformly.
_NEAR_SPAN_FRACTION = 0.7
_LEARNING_RATE = 0.04
_MOMENTUM = 0.9
_SMOOTHING = 0.99
_MAX_GRADIENT = 5.0
_PARAMETERS = ("embedding", "lstm", "output", "transitions")


def train_tagger(
    examples: Sequence[LabelledText], steps: int = TRAINING_STEPS, seed: int = 0
) -> CharTagger:
    """Train a tagger for the span kinds in the examples. Deterministic for the same arguments."""
    rng = np.random.default_rng(seed)
    kinds = tuple(sorted({span.kind for example in examples for span in example.spans}))
    if not 0 < len(kinds) < 256:
        raise ValueError(
            f"The examples must have 1 to 255 kinds of span, not {len(kinds)}"
        )
    symbols, tags = _concat_examples(examples, kinds)
    span_boundaries = np.flatnonzero(np.diff(tags))
    tagger = init_tagger(kinds, rng)
    avg_grad = dict.fromkeys(_PARAMETERS, 0)
    avg_sq_grad = dict.fromkeys(_PARAMETERS, 0)
    similarity = _symbol_similarity_matrix()
    for step in range(steps):
        near_span = rng.random(_BATCH_WINDOWS) < _NEAR_SPAN_FRACTION
        random_positions = rng.integers(len(tags), size=_BATCH_WINDOWS)
        anchors = np.where(
            near_span, rng.choice(span_boundaries, _BATCH_WINDOWS), random_positions
        )
        starts = anchors - rng.integers(_BATCH_LENGTH, size=_BATCH_WINDOWS)
        batch_indices = (starts + np.arange(_BATCH_LENGTH)[:, None]) % len(tags)
        _, grads = loss_and_gradients(
            tagger, symbols[batch_indices], tags[batch_indices]
        )
        # Share gradients within each character class, since its members mostly behave alike.
        grads["embedding"] += grads["embedding"] @ similarity
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads.values()))
        lr = _LEARNING_RATE * min(1, 2 * (1 - step / steps))
        for name, grad in grads.items():
            grad = grad * _MAX_GRADIENT / max(grad_norm, _MAX_GRADIENT)
            avg_grad[name] = _MOMENTUM * avg_grad[name] + (1 - _MOMENTUM) * grad
            avg_sq_grad[name] = (
                _SMOOTHING * avg_sq_grad[name] + (1 - _SMOOTHING) * grad**2
            )
            getattr(tagger, name)[...] -= (
                lr * avg_grad[name] / (np.sqrt(avg_sq_grad[name]) + 1e-6)
            )
    return tagger


def init_tagger(kinds: tuple[str, ...], rng: np.random.Generator) -> CharTagger:
    """Initialise random weights, with equal embeddings for similar symbols and open forget gates."""
    embedding = rng.normal(size=(EMBEDDING_SIZE, NUM_SYMBOLS))[
        :, _symbol_similarity_matrix().argmax(axis=0)
    ]
    lstm = rng.normal(0, 0.25, (2, 4 * HIDDEN_SIZE, EMBEDDING_SIZE + HIDDEN_SIZE + 1))
    lstm[:, :, -1] = np.repeat([0, 1.5, 0, 0], HIDDEN_SIZE)
    output = rng.normal(0, 0.1, (2, len(kinds), HIDDEN_SIZE))
    transitions = 3 * (np.eye(len(kinds) + 1) - 1)
    return CharTagger(kinds, *map(np.float32, (embedding, lstm, output, transitions)))


def loss_and_gradients(
    tagger: CharTagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, dict[str, np.ndarray]]:
    """Return the tags' mean negative log-likelihood per window and each parameter's gradient."""
    steps = list(tagger.steps(symbols))
    emissions = tagger.emissions(steps, *symbols.shape)
    loss, d_emissions, d_transitions = _crf_loss(emissions, tagger.transitions, tags)
    d_output = np.stack([d_emissions[:, 1:], d_emissions[::-1, 1:]], axis=1)
    d_hidden = tagger.output.mT @ d_output

    inputs, gates, prev_cells, cell_tanh, hidden = map(np.stack, zip(*steps))
    input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
    dh_dc = output_gate * (1 - cell_tanh**2)
    d_gates = np.stack(
        [
            candidate * input_gate * (1 - input_gate),
            prev_cells * forget_gate * (1 - forget_gate),
            hidden * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ],
        axis=2,
    )
    d_preactivations = d_gates.reshape(len(steps), 2, -1, symbols.shape[1])
    w_input, w_hidden, _ = np.split(
        tagger.lstm.mT.copy(), [len(tagger.embedding), -1], axis=1
    )
    dh = dc = 0
    for t in reversed(range(len(steps))):
        dh = dh + d_hidden[t]
        dc = dc + dh * dh_dc[t]
        d_gates[t] *= np.stack([dc, dc, dh, dc], axis=1)
        dh = w_hidden @ d_preactivations[t]
        dc = dc * forget_gate[t]

    d_embedded = np.moveaxis(w_input @ d_preactivations, 2, 0)
    input_ids = np.stack([symbols, symbols[::-1]], axis=1).ravel()
    return loss, {
        "embedding": np.stack(
            [np.bincount(input_ids, row.ravel(), NUM_SYMBOLS) for row in d_embedded]
        ),
        "lstm": (d_preactivations @ inputs.mT).sum(axis=0),
        "output": (d_output @ hidden.mT).sum(axis=0),
        "transitions": d_transitions,
    }


def _crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its emission and transition gradients by scaled forward-backward."""
    exp_emissions = np.exp(emissions, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scale = np.ones((len(exp_emissions), 1, exp_emissions.shape[2]))
    for t in range(len(exp_emissions)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scale[t] = forward[t].sum(axis=0)
        forward[t] /= scale[t]
    exp_emissions /= scale
    for t in reversed(range(len(exp_emissions) - 1)):
        backward[t] = exp_transitions @ (exp_emissions[t + 1] * backward[t + 1])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        emissions.dtype
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = (forward[:-1] @ (exp_emissions * backward)[1:].mT).sum(
        axis=0
    ) * exp_transitions
    loss = (
        np.log(scale).sum()
        - (one_hot * emissions).sum()
        - (observed_counts * transitions).sum()
    )
    num_windows = tags.shape[1]
    d_emissions = (
        ((forward * backward - one_hot) / num_windows).round(15).astype(emissions.dtype)
    )
    return (
        loss / num_windows,
        d_emissions,
        (expected_counts - observed_counts) / num_windows,
    )


def _concat_examples(
    examples: Sequence[LabelledText], kinds: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    separator = PADDING * OVERLAP
    symbols = encode_symbols("".join(example.text + separator for example in examples))
    tags, offset = np.zeros_like(symbols), 0
    for text, spans in examples:
        for kind, start, end in spans:
            tags[offset : offset + len(text)][start:end] = kinds.index(kind) + 1
        offset += len(text) + len(separator)
    return symbols, tags


def _symbol_similarity_matrix() -> np.ndarray:
    """Return a 0/1 matrix marking symbol pairs that are equal or both lowercase, uppercase or digits."""
    symbols = np.arange(NUM_SYMBOLS)
    symbol_shapes = np.where(symbols < 128, shapes(symbols), symbols - 128)
    class_ids = np.where(np.isin(symbol_shapes, list(b"aA0")), symbol_shapes, symbols)
    return (class_ids[:, None] == class_ids).astype(np.float64)
