"""Shared classifier training utilities: bounded stratified sampling and an L-BFGS optimiser."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from daytally.frames import create_literal_df, materialize_to_storage
from daytally.llm.columns import text_or_empty

# Spark applies a `row_number` limit before the shuffle if the limit is at most 1000.
_ROWS_PER_BUCKET = 250
# A text is considered long if it exceeds this fraction of its label's character budget.
_LONG_TEXT_FRACTION = 1 / 16


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of distinct texts and total characters in a training sample."""

    rows: int
    characters: int

    def __post_init__(self) -> None:
        if not 0 < self.rows <= self.characters:
            raise ValueError(
                "A sample needs a row, and at least as many characters as rows"
            )


def text_key_columns(text: Column) -> list[Column]:
    """Return the `digest` and `length` columns used in place of the full text during sampling."""
    return [xxhash64(text).alias("digest"), F.length(text).alias("length")]


def sample_texts_by_label(
    docs: DataFrame, text_col: str, candidates: DataFrame, limits: SampleLimits
) -> dict[Hashable, list[str]]:
    """Sample texts from `docs` by label. `candidates` has the `text_key_columns` and a `label`.

    The limits are split evenly across labels. Sampling by digest deduplicates texts and is
    independent of ids and partitioning. Long texts are considered last. A text that exceeds the
    remaining budget is skipped, unless its label would have no texts, in which case it is truncated.
    """
    valid = candidates.filter("label IS NOT NULL AND length > 0")
    deduped = materialize_to_storage(
        valid.select("label", "digest", "length").distinct(), "candidates"
    )
    num_labels = deduped.select("label").distinct().count()
    if num_labels > limits.rows:
        raise ValueError(
            f"{num_labels} labels cannot be learned from a sample of {limits.rows} rows"
        )
    if not num_labels:
        return {}
    max_chars = limits.characters // num_labels
    selected = _select_within_limits(deduped, limits.rows // num_labels, max_chars)

    digests = create_literal_df(
        docs.sparkSession, ((d,) for _, d in selected), "digest BIGINT"
    )
    texts = docs.select(text_or_empty(text_col).alias("text")).withColumn(
        "digest", xxhash64("text")
    )
    matched = texts.join(broadcast(digests), "digest", "left_semi")
    text_by_digest = dict(
        matched.select("digest", substring("text", 1, max_chars)).distinct().collect()
    )
    sample = defaultdict(list)
    for label, digest in selected:
        sample[label].append(text_by_digest[digest])
    return dict(sorted(sample.items()))


def _select_within_limits(
    candidates: DataFrame, max_rows: int, max_chars: int
) -> list[tuple[Hashable, int]]:
    """Select (label, digest) pairs within the per-label row and character limits."""
    num_buckets = math.ceil(max_rows / _ROWS_PER_BUCKET)
    flagged = candidates.withColumn(
        "is_long", col("length") > max_chars * _LONG_TEXT_FRACTION
    )
    window = Window.partitionBy("label", pmod("digest", lit(num_buckets))).orderBy(
        "is_long", "digest"
    )
    sampled = flagged.withColumn("turn", row_number().over(window)).filter(
        f"turn <= {max_rows // num_buckets}"
    )
    selected, chars_used = [], Counter()
    sorted_rows = sorted(
        sampled.select("is_long", "digest", "label", "length").collect()
    )
    for _, digest, label, length in sorted_rows:
        if not chars_used[label] or chars_used[label] + length <= max_chars:
            chars_used[label] += length
            selected.append((label, digest))
    return selected


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Find the minimiser of a smooth function with L-BFGS. `objective` returns (value, gradient)."""
    x, history = x0, deque(maxlen=10)
    value, gradient = objective(x)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * _dot(gradient, direction):
                break
        else:
            break
        delta_x = step_size * direction
        delta_grad = new_gradient - gradient
        improvement = value - new_value
        if _dot(delta_x, delta_grad) > 0:
            history.append((delta_x, delta_grad))
        x = x + delta_x
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return x


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities along the last axis."""
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(math.sqrt(_dot(gradient, gradient)), 1)
    result, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(_dot(delta_x, result) / _dot(delta_x, delta_grad))
        result -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    result *= _dot(delta_x, delta_grad) / _dot(delta_grad, delta_grad)
    for delta_x, delta_grad in history:
        result += (
            alphas.pop() - _dot(delta_grad, result) / _dot(delta_x, delta_grad)
        ) * delta_x
    return result


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float((left * right).sum())
