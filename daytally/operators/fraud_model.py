"""Baseline model for predicting the fraud label from the other columns.

A logistic regression on amount, time of day and channel estimates each transaction's fraud odds.
The odds are then multiplied by the terminal's risk: its ratio of observed to expected frauds in
the training data, smoothed towards 1 for terminals with few rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, exp, expr, lit

from daytally.frames import materialize, materialize_to_storage
from daytally.functions.dates import require_date
from daytally.operators.lookup import lookup_join
from daytally.schemas import LABEL, TRANSACTION_COLUMNS

# The regression's only inputs. They have about 4,000 combinations regardless of the row count.
_BASE_FEATURE_EXPRS = (
    # Amounts above e^10 (about 22,000) are mostly data entry errors and would dominate the fit.
    "floor(least(log1p(abs(coalesce(double(tx_amount), 0))), 10) * 10) / 10 AS log_amount",
    "coalesce(tx_amount < 0, false) AS is_refund",
    "hour(tx_datetime) div 6 AS day_quarter",
    "array_position(array('pos', 'online', 'atm'), lower(trim(nvl(tx_channel, '')))) AS channel_no",
)
# The reference category is a point-of-sale payment in the afternoon.
_FEATURES = {
    "log_amount": "log_amount",
    "no_amount": "log_amount = 0",
    "refund": "is_refund",
    "night": "day_quarter <=> 0",
    "morning": "day_quarter <=> 1",
    "evening": "day_quarter <=> 3",
    "no_time": "day_quarter IS NULL",
    "online": "channel_no = 2",
    "atm": "channel_no = 3",
    "unknown_channel": "channel_no = 0",
}
# Smoothing pseudocount added to each terminal's observed and expected frauds.
_PRIOR_FRAUDS = 3.0


@dataclass(frozen=True)
class FraudModel:
    """Regression coefficients in log-odds, and a materialized table of `risk` per terminal."""

    intercept: float
    slopes: Mapping[str, float]
    terminal_risks: DataFrame

    @classmethod
    def fit(cls, transactions: DataFrame) -> FraudModel:
        """Train on the rows labelled 0 or 1, after removing exact duplicates."""
        training = materialize_to_storage(
            _deduplicate_transactions(_filter_labelled(transactions)), "training-rows"
        )
        intercept, slopes = _fit_regression(training)
        expected_frauds = F.sum(_sigmoid(_log_odds(intercept, slopes)))
        risk = (F.sum(LABEL) + _PRIOR_FRAUDS) / (expected_frauds + _PRIOR_FRAUDS)
        risks = (
            training.dropna(subset="terminal_id")
            .groupBy("terminal_id")
            .agg(risk.alias("risk"))
        )
        return cls(intercept, slopes, materialize_to_storage(risks, "terminal-risks"))

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add `score`, the predicted fraud probability. Input labels are not used."""
        joined = lookup_join(transactions, self.terminal_risks, "terminal_id")
        log_odds = _log_odds(self.intercept, self.slopes) + expr(
            "coalesce(log(risk), 0)"
        )
        score = _sigmoid(log_odds).alias("score")
        return joined.selectExpr("*", *_BASE_FEATURE_EXPRS).select(
            *transactions.columns, score
        )


def score_later_dates(transactions: DataFrame, cutoff_date: str | date) -> DataFrame:
    """Train on the dates before `cutoff_date` and score every row on or after it."""
    is_holdout = col("date") >= require_date(cutoff_date)
    return FraudModel.fit(transactions.filter(~is_holdout)).score(
        transactions.filter(is_holdout)
    )


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return one row of metrics for the rows labelled 0 or 1, or no row if there are none.

    `expected_frauds` is the sum of the scores, and is close to `frauds` if they are calibrated.
    `model_auc` and `amount_auc` are the exact ROC AUCs when ranking by score and by amount alone,
    with null amounts ranked lowest. They are null unless both classes are present.
    """
    amount = coalesce(col("tx_amount").cast("double"), lit(-math.inf)).alias("amount")
    rows = materialize_to_storage(
        _filter_labelled(scored).select(LABEL, "score", amount), "scores"
    )
    totals = rows.agg(
        count("*").alias("labelled_rows"),
        F.sum(LABEL).alias("frauds"),
        F.sum("score").alias("expected_frauds"),
    )
    totals = materialize(totals.filter(col("labelled_rows") > 0))
    has_both_labels = any(
        0 < row.frauds < row.labelled_rows for row in totals.collect()
    )

    def roc_auc(name: str) -> Column:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=name, labelCol=LABEL, numBins=0
        )
        return lit(evaluator.evaluate(rows) if has_both_labels else None).cast("double")

    return totals.withColumns(
        {"model_auc": roc_auc("score"), "amount_auc": roc_auc("amount")}
    )


def _filter_labelled(transactions: DataFrame) -> DataFrame:
    return transactions.filter(col(LABEL).isin(0, 1))


def _deduplicate_transactions(labelled: DataFrame) -> DataFrame:
    """Deduplicate by a hash of the transaction columns and return terminal, label and features."""
    row_hash = f"xxhash64({', '.join(TRANSACTION_COLUMNS)}) AS identity"
    return (
        labelled.selectExpr(row_hash, "terminal_id", LABEL, *_BASE_FEATURE_EXPRS)
        .distinct()
        .drop("identity")
    )


def _fit_regression(training: DataFrame) -> tuple[float, dict[str, float]]:
    """Fit on feature combinations weighted by count, so iterations never rescan the input."""
    group_columns = training.drop("terminal_id").columns
    weighted = materialize(
        training.groupBy(*group_columns).agg(count("*").alias("weight"))
    )
    label_counts = Counter()
    for label, weight in weighted.select(LABEL, "weight").collect():
        label_counts[label] += weight
    if len(label_counts) < 2:
        return math.log((label_counts[1] + 1) / (label_counts[0] + 1)), {}

    features = array(*(expr(f"double({feature})") for feature in _FEATURES.values()))
    regression = LogisticRegression(
        labelCol=LABEL, weightCol="weight", regParam=1 / label_counts.total(), tol=1e-5
    )
    # The aggregated data is so small that more partitions would only slow each iteration down.
    model = regression.fit(
        weighted.withColumn("features", array_to_vector(features)).coalesce(1)
    )
    return model.intercept, dict(zip(_FEATURES, model.coefficients.toArray().tolist()))


def _log_odds(intercept: float, slopes: Mapping[str, float]) -> Column:
    terms = [
        f"{slope:.17e} * double({_FEATURES[name]})" for name, slope in slopes.items()
    ]
    return expr(" + ".join([f"{intercept:.17e}", *terms]))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
