"""Filter documents by rules whose reliability is learned without labels (weak supervision).

Each rule votes good, votes bad or abstains. Agreement between the rules indicates how accurate each
is on good and on bad documents. Expectation-maximisation (Dawid and Skene, 1979) estimates these
accuracies from corpus-wide counts of each vote pattern. A document is kept if its posterior
probability of being good meets the threshold, so it does not have to pass every rule.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, exp, get, inline, lit, when

from daytally.frames import materialize_to_storage
from daytally.functions.cells import named
from daytally.llm.columns import make_struct, text_or_empty, with_struct_fields
from daytally.llm.text_signals import compute_signals

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_PROBABILITY = 0.5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Limits the number of vote patterns collected to the driver to 3 ** MAX_RULES.
MAX_RULES = 12

# Prior pseudo-counts for each rule's votes (bad, abstain, good) on bad and on good documents.
_PRIOR_VOTES = np.array([[1, 1, 0.1], [0.1, 1, 1]])
_MAX_STEPS, _TOLERANCE = 1000, 1e-9

Rule = Callable[[Column], Column]


def vote(bad: Column, good: Column | bool = False) -> Column:
    """Return a rule's vote: `BAD` if `bad` holds, else `GOOD` if `good` holds, else `ABSTAIN`."""
    return when(bad, BAD).when(lit(good), GOOD).otherwise(ABSTAIN)


# Each rule takes the struct of a text's signals.
RULES: Mapping[str, Rule] = {
    "length": lambda s: vote(s.n_words < MIN_WORDS),
    "word_length": lambda s: vote(~s.word_chars.between(3 * s.n_words, 10 * s.n_words)),
    "symbols": lambda s: vote(s.n_symbols > 0.1 * s.n_words),
    "noise": lambda s: vote(s.n_noisy_words > 0.1 * s.n_words),
    "capitals": lambda s: vote(s.n_capitals > 0.5 * s.n_letters),
    "digits": lambda s: vote(s.n_digits > 0.3 * s.word_chars),
    "repeated_lines": lambda s: vote(s.n_dup_lines > 0.3 * s.n_lines),
    "repeated_phrases": lambda s: vote(s.n_repeat_words > 0.4 * s.n_words),
    "top_word": lambda s: vote((s.n_top_word > 0.25 * s.n_words) & (s.n_top_word > 3)),
    "plain_words": lambda s: vote(
        bad=s.n_plain_words < 0.7 * s.n_words, good=s.n_plain_words > 0.8 * s.n_words
    ),
    "sentences": lambda s: vote(
        bad=s.n_words > 150 * (s.n_sentences + 1),
        good=(s.n_sentences > 0)
        & s.n_words.between(3 * s.n_sentences, 50 * s.n_sentences),
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and a confusion matrix for each rule.

    `chances` holds each rule's probabilities of voting bad, abstaining and voting good (columns),
    given a bad or a good document (rows).
    """

    good_share: float
    chances: Mapping[str, np.ndarray]

    def accuracy(self, rule: str) -> float:
        """Return the rule's estimated accuracy, excluding abstentions."""
        joint_bad, joint_good = self.chances[rule] * [
            [1 - self.good_share],
            [self.good_share],
        ]
        return (joint_bad[0] + joint_good[2]) / (1 - joint_bad[1] - joint_good[1])

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its struct of votes."""
        log_odds = lit(_logit(self.good_share))
        for rule, vote_probs in self.chances.items():
            log_odds += get(lit(_vote_log_odds(vote_probs).tolist()), votes[rule] - BAD)
        return 1 / (1 + exp(-log_odds))


def judge_documents(
    docs: DataFrame,
    *,
    rules: Mapping[str, Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return only `doc_id`, the signals, `votes`, `probability`, `base_failed` and `kept` per row.

    `base_failed` flags documents rejected regardless of votes: those with fewer than `MIN_WORDS`
    words, or with more than `MAX_REPEAT_PERCENT` percent of their words in repeated runs. This
    includes null and empty texts. Long texts are not truncated, and `min_probability` is inclusive.
    Duplicate rows are each counted and get the same result, ids may be null, and empty input
    produces empty output. Only the id and text columns are read, in a single pass.
    """
    signals = compute_signals(text_or_empty(text_col)).alias("signals")
    signals_df = materialize_to_storage(
        docs.select(named(id_col).alias("doc_id"), signals), "signals"
    )
    verdict_cols = _verdict_columns(signals_df, col("signals"), rules, min_probability)
    scored_df = with_struct_fields(signals_df, make_struct(**verdict_cols))
    return scored_df.select("doc_id", "signals.*", *verdict_cols)


def drop_low_quality(
    docs: DataFrame,
    *,
    rules: Mapping[str, Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `judge_documents` keeps. Texts are read twice, not shuffled or stored."""
    return docs.filter(
        _verdict_columns(
            docs, compute_signals(text_or_empty(text_col)), rules, min_probability
        )["kept"]
    )


def fit_label_model(votes_df: DataFrame) -> LabelModel:
    """Fit the label model on a DataFrame with one row per document and one column per rule."""
    if not 0 < len(votes_df.columns) <= MAX_RULES:
        raise ValueError(
            f"There must be 1 to {MAX_RULES} rules, not {len(votes_df.columns)}"
        )
    pattern_counts = sorted(
        votes_df.groupBy(*map(named, votes_df.columns)).agg(count("*")).collect()
    )
    pattern_matrix = np.array(pattern_counts, np.int64).reshape(
        -1, len(votes_df.columns) + 1
    )
    good_prior, vote_probs = _expectation_maximisation(
        pattern_matrix[:, :-1], pattern_matrix[:, -1]
    )
    return LabelModel(good_prior, dict(zip(votes_df.columns, vote_probs)))


def _verdict_columns(
    df: DataFrame, signals: Column, rules: Mapping[str, Rule], min_probability: float
) -> dict[str, Column]:
    votes = make_struct(**{name: rule(signals) for name, rule in rules.items()})
    probability = fit_label_model(df.select(inline(array(votes)))).probability(votes)
    is_repetitive = 100 * signals.n_repeat_words > MAX_REPEAT_PERCENT * signals.n_words
    base_failed = (signals.n_words < MIN_WORDS) | is_repetitive
    passes_filter = ~base_failed & (probability >= min_probability)
    return {
        "votes": votes,
        "probability": probability,
        "base_failed": base_failed,
        "kept": passes_filter,
    }


def _expectation_maximisation(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate the class prior and per-rule vote probabilities, starting from a soft majority vote."""
    one_hot_votes = np.eye(3)[patterns - BAD]
    posterior = 1 / (1 + np.exp(-2.0 * patterns.sum(axis=1)))
    for _ in range(_MAX_STEPS):
        class_counts = counts * np.stack([1 - posterior, posterior])
        vote_counts = (
            np.einsum("cp,prv->rcv", class_counts, one_hot_votes) + _PRIOR_VOTES
        )
        vote_probs = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        good_prior = float((class_counts[1].sum() + 1) / (counts.sum() + 2))
        log_odds = _logit(good_prior) + np.einsum(
            "prv,rv->p", one_hot_votes, _vote_log_odds(vote_probs)
        )
        previous_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.abs(posterior - previous_posterior).max(initial=0) < _TOLERANCE:
            break
    return good_prior, vote_probs


def _vote_log_odds(vote_probs: np.ndarray) -> np.ndarray:
    """Return each vote's contribution to the log-odds that a document is good.

    A bad vote never raises the odds, a good vote never lowers them, and contributions are monotonic
    (bad <= abstain <= good). Otherwise, on a mostly low-quality corpus, the model could learn one
    kind of low-quality text as the good class.
    """
    log_ratios = np.log(vote_probs[..., 1, :] / vote_probs[..., 0, :])
    return np.maximum.accumulate(
        log_ratios.clip([-np.inf, -np.inf, 0], [0, np.inf, np.inf]), axis=-1
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
